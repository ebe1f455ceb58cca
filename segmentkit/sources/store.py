"""A snapshot store for result and warehouse tables.

Parquet has no row updates, so every write produces a new numbered snapshot
``<root>/<table>/v=<n>`` and readers always take the highest complete one.  A path that
is being read is never overwritten, so a job may read a table and write its next
version in the same plan.  The table-maintenance operations of the warehouse
(insert-if-absent, upsert, scoped replacement, tombstones) are expressed as
DataFrame transformations that produce the next snapshot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmentkit.session import work_dir


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path object."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


class SnapshotStore:
    """Versioned Parquet tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or work_dir(spark) + "/tables").rstrip("/")

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> SnapshotStore:
        """The store of results from one data folder, apart from those of any other."""
        place = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
        return cls(spark, f"{work_dir(spark)}/tables/{place}")

    def version(self, name: str) -> int:
        """The newest snapshot's number, -1 without one."""
        return max(self._versions(name), default=-1)

    def _versions(self, name: str) -> list[int]:
        fs, path = filesystem(self.spark, f"{self.root}/{name}")
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            leaf = status.getPath().getName()
            if leaf.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(leaf[2:]))
        return sorted(out)

    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def path(self, name: str, version: int | None = None) -> str:
        versions = self._versions(name)
        if version is None:
            if not versions:
                raise FileNotFoundError(f"table {name} has no snapshot")
            version = versions[-1]
        return f"{self.root}/{name}/v={version}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def read_or(self, name: str, empty_like: DataFrame) -> DataFrame:
        if self.exists(name):
            return self.read(name)
        return empty_like.limit(0)

    def next_path(self, name: str) -> str:
        """The folder of the next snapshot, which isn't there yet or was left unfinished."""
        return f"{self.root}/{name}/v={self.version(name) + 1}"

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as the next snapshot of ``name`` and return it read back."""
        path = self.next_path(name)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)


def recorded(df: DataFrame, id_column: str) -> DataFrame:
    """``df`` with an id per row and the time of the run, for rows that are stored at once."""
    return df.select(F.expr("uuid()").alias(id_column), *df.columns, F.current_timestamp().alias("created_at"))


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under an explicit order (never rely on file order)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def insert_if_absent(existing: DataFrame, new_rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add rows whose key is not stored yet; a stored row always wins."""
    fresh = new_rows.join(existing.select(*key), list(key), "left_anti")
    return existing.unionByName(fresh.select(*existing.columns))


def upsert(existing: DataFrame, updates: DataFrame, key: Sequence[str], columns: Sequence[str],
           as_of: Column, stamp: str = "updated_at") -> DataFrame:
    """Overwrite ``columns`` of matched rows (null is a valid new value) and insert the rest.

    ``updates`` holds one row per key.  Matched rows whose values change get ``stamp``
    set to ``as_of``; unmatched update rows are inserted with null for absent columns.
    """
    u = updates.select(*key, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_hit", F.lit(True))
    joined = existing.withColumn("_old", F.lit(True)).join(u, list(key), "full_outer")
    matched = F.col("_hit").isNotNull()
    inserted = F.col("_old").isNull()
    changed = F.lit(False)
    for c in columns:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_new_{c}"))
    out = []
    for c in existing.columns:
        if c in columns:
            out.append(F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == stamp:
            out.append(F.when(inserted | (matched & changed), as_of).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def replace_scope(existing: DataFrame, new_rows: DataFrame, scope_cols: Sequence[str],
                  scopes: DataFrame) -> DataFrame:
    """Replace every row of the written scopes, even when the new rows for a scope are empty."""
    kept = existing.join(scopes.select(*scope_cols).distinct(), list(scope_cols), "left_anti")
    return kept.unionByName(new_rows.select(*existing.columns))


def tombstone(df: DataFrame, predicate: Column, as_of: Column) -> DataFrame:
    """Set ``deleted_at`` on live rows that match ``predicate``."""
    return df.withColumn(
        "deleted_at",
        F.when(F.col("deleted_at").isNull() & predicate, as_of).otherwise(F.col("deleted_at")))


def restore(df: DataFrame, predicate: Column) -> DataFrame:
    """Clear the tombstone of matching rows."""
    return df.withColumn("deleted_at", F.when(predicate, F.lit(None)).otherwise(F.col("deleted_at")))
