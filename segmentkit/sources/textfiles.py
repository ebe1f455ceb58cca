"""Delimited text files: each is read by its own header, and written so that every value comes back unchanged.

Values are kept as text.  Quoted values may hold delimiters, quotes and line breaks; outer spaces, leading zeros and
letter case stay.  An empty text is null, and rows without any value are dropped.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.sources.store import filesystem

#: Quotes inside a quoted value are doubled.
FORMAT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: A quoted line break keeps a file from being split among tasks, so written files stay small.
ROWS_PER_FILE = 500_000


class MissingColumn(ValueError):
    """A file lacks a required column."""


def plain_heading(text: str) -> str:
    """A heading without byte-order mark and letter case, its blanks of any kind as single spaces."""
    return " ".join(text.replace("\ufeff", " ").split()).lower()


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The file at ``path``, or the non-empty data files of the folder; a missing path is an error."""
    fs, place = filesystem(spark, path)
    if not fs.exists(place):
        raise FileNotFoundError(path)
    found = [s for s in fs.listStatus(place) if s.isFile() and s.getPath().getName()[0] not in "._" and s.getLen()]
    return sorted(s.getPath().toString() for s in found)


def read_header(spark: SparkSession, path: str, delimiter: str = ",") -> tuple[str, ...]:
    """The headings in the first line of a file; nothing beyond it is read."""
    fs, place = filesystem(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(place), "UTF-8"))
    try:
        line = reader.readLine() or ""
    finally:
        reader.close()
    return tuple(plain_heading(heading) for heading in next(csv.reader([line.replace("\ufeff", "")], delimiter=delimiter), []))


def read_delimited(spark: SparkSession, path: str, columns: Mapping[str, Sequence[str]] | Sequence[str],
                   delimiter: str = ",") -> DataFrame:
    """The ``columns`` of a delimited file, or of all files of a folder, as text.

    ``columns`` may map each name to other headings that stand for it.  The order of a file's columns doesn't matter
    and further ones are left out; one that is missing, or there twice, stops the run.  Files with the same header are
    read together.
    """
    accepted = {name: {plain_heading(h) for h in (name, *(columns[name] if isinstance(columns, Mapping) else ()))}
                for name in columns}
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file in data_files(spark, path):
        layouts.setdefault(read_header(spark, file, delimiter), []).append(file)
    parts = []
    for header, files in layouts.items():
        places = {name: [i for i, heading in enumerate(header) if heading in wanted] for name, wanted in accepted.items()}
        wrong = [name for name, at in places.items() if len(at) != 1]
        if wrong:
            raise MissingColumn(f"{files[0]}: not exactly one column for {', '.join(wrong)}")
        cells = spark.read.options(**FORMAT).csv(
            files, schema=", ".join(f"_{i} string" for i in range(len(header))), header=True, sep=delimiter,
            multiLine=True, encoding="UTF-8")
        cells = cells.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in cells.columns])
        filled = cells.filter(F.coalesce(*cells.columns).isNotNull())
        parts.append(filled.select(*[F.col(f"_{at[0]}").alias(name) for name, at in places.items()]))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"`{name}` string" for name in columns))
    return reduce(DataFrame.unionByName, parts)


def write_delimited(df: DataFrame, path: str, delimiter: str = ",") -> None:
    """Write ``df`` to the new folder ``path`` as delimited files, each with a header row."""
    df.write.option("maxRecordsPerFile", ROWS_PER_FILE).options(**FORMAT).csv(
        path, header=True, sep=delimiter, quoteAll=True, emptyValue="", nullValue="", encoding="UTF-8")
