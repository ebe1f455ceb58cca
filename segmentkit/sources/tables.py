"""Reading the warehouse, lookup and export tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

WAREHOUSE_TABLES = ("member", "service", "visit", "visit_line")
EXPORT_TABLES = ("member_export", "catalog_export", "invoice_export", "line_export")
LOOKUP_TABLES = ("branch_site", "segment_taxonomy")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table.  Column pruning and filters reach the Parquet scan.

    Naive timestamps are read as UTC instants (``TIMESTAMP``), the type every job uses.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return as_utc(df)


def as_utc(df: DataFrame) -> DataFrame:
    """Cast naive timestamp columns to UTC timestamps (the session time zone is UTC)."""
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    if not ntz:
        return df
    return df.withColumns({c: F.col(c).cast("timestamp") for c in ntz})


def is_live(prefix: str | None = None) -> Column:
    col = F.col(f"{prefix}.deleted_at") if prefix else F.col("deleted_at")
    return col.isNull()


def live(df: DataFrame) -> DataFrame:
    """Rows that are not tombstoned."""
    return df.filter(F.col("deleted_at").isNull())


def tombstoned(df: DataFrame) -> DataFrame:
    """Rows that carry a tombstone."""
    return df.filter(F.col("deleted_at").isNotNull())


class Tables:
    """Lazy access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def live(self, name: str) -> DataFrame:
        return live(read_table(self.spark, self.data_dir, name))


class UpdatedTables(Tables):
    """The input tables, each in the newest version written to ``store`` since this object was made."""

    def __init__(self, spark: SparkSession, data_dir: str, store):
        super().__init__(spark, data_dir)
        self.store = store
        self.start = {name: store.version(name) for name in WAREHOUSE_TABLES}

    def __getattr__(self, name: str) -> DataFrame:
        if name in WAREHOUSE_TABLES and self.store.version(name) > self.start[name]:
            return self.store.read(name)
        return super().__getattr__(name)

    def live(self, name: str) -> DataFrame:
        return live(getattr(self, name))
