"""Helpers shared by the corpus operators: stored intermediate tables and size-checked joins."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.session import work_dir

#: A list of ids up to this length (16 bytes each) is sent to every executor; a longer one is joined by a shuffle.
BROADCAST_IDS = 2_000_000
#: Rows that a Python worker gets at once while a table is written: whole texts are wide, and each task holds a batch.
BATCH_ROWS = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, batch_rows: int = BATCH_ROWS, options: Mapping[str, int] = MappingProxyType({})) -> DataFrame:
    """Write ``df`` to a new folder of the shared working folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.  Python workers get
    ``batch_rows`` rows at once; ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/corpus/{uuid.uuid4().hex}"
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, batch_rows)
    try:
        df.write.options(**options).parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return spark.read.schema(df.schema).parquet(path)


def quoted(name: str) -> Column:
    """The column of exactly this name, also when it holds dots or blanks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _listed(ids: DataFrame) -> DataFrame:
    ids = ids if ids.count() > BROADCAST_IDS else F.broadcast(ids)
    return ids.toDF("_listed_id")


def drop_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is not in ``ids`` (one column, stored); rows without an id stay."""
    return docs.join(_listed(ids), quoted(id_col) == F.col("_listed_id"), "left_anti")


def keep_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is in ``ids`` (one column, stored)."""
    return docs.join(_listed(ids), quoted(id_col) == F.col("_listed_id"), "left_semi")
