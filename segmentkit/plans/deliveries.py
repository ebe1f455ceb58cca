"""Jobs that combine delivered text files and store the result."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.operators import deliveries
from segmentkit.sources.store import SnapshotStore
from segmentkit.sources.textfiles import read_delimited, write_delimited


def combine_branch_exports(spark: SparkSession, files: Mapping[int, str], branches: DataFrame,
                           store: SnapshotStore) -> DataFrame:
    """Write all branches' invoices as the newest version of the combined text export, and return it read back."""
    combined = deliveries.union_branch_exports(spark, files, branches)
    path = store.next_path("invoice_text")
    write_delimited(combined, path)
    return read_delimited(spark, path, combined.columns).withColumns(
        {name: F.col(name).cast("long") for name in ("row_seq", "branch_id")})


def combine_survey_exports(spark: SparkSession, files: Mapping[str, str], store: SnapshotStore) -> DataFrame:
    """Store the coded answers of all survey files."""
    return store.write("survey_answers", deliveries.conform_survey_exports(spark, files))
