"""Deliveries of text files: invoices per branch and answers per survey, each combined into one table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.functions.cleanse import pseudonym
from segmentkit.sources.textfiles import read_delimited

INVOICE_COLUMNS = ("row_seq", "invoice_no", "customer", "invoice_date", "invoice_time", "status", "location", "gross_total")

#: The questions as the survey forms word them, by the code of the comparison.
QUESTIONS = {
    "l_r": ["Seberapa setuju Anda bahwa Lama Hubungan (L) pelanggan lebih penting daripada Kunjungan Terakhir (R)?"],
    "l_f": ["Seberapa setuju Anda bahwa Lama Hubungan (L) pelanggan lebih penting daripada Frekuensi Kedatangan (F)?"],
    "l_m": ["Seberapa setuju Anda bahwa Lama Hubungan (L) pelanggan lebih penting daripada Total Uang yang Dihabiskan (M)?"],
    "r_f": ["Seberapa setuju Anda bahwa Kunjungan Terakhir (R) lebih menandakan pelanggan aktif daripada Total Kunjungan (F)?"],
    "r_m": ["Seberapa setuju Anda bahwa Kunjungan Terakhir (R) lebih penting diprioritaskan daripada Nilai Transaksi Besar (M)?"],
    "f_m": ["Seberapa setuju Anda bahwa Frekuensi Kedatangan (F) lebih berharga daripada Besarnya Nominal Sekali Transaksi (M)?"],
    "p_r_f": ["Seberapa setuju Anda bahwa jasa yang Baru Saja Laku (R) lebih sukses dibanding jasa yang Sering Diulang (F)?"],
    "p_r_m": ["Seberapa setuju Anda bahwa jasa yang Sedang Tren (R) lebih penting dipromosikan dibanding jasa Penyumbang Omzet (M)?"],
    "p_f_m": [
        "Seberapa setuju Anda bahwa jasa Murah tapi Laku Keras (F) lebih berharga dibanding jasa Mahal tapi Jarang Laku (M)?",
        "Seberapa setuju Anda bahwa Jasa Berulang (F) lebih berharga dibanding jasa Mahal tapi Jarang Laku (M)?",
    ],
}


def union_branch_exports(spark: SparkSession, files: Mapping[int, str], branches: DataFrame) -> DataFrame:
    """All branches' invoice files as one export, each row tagged with its branch.

    ``files`` gives the file or folder of each branch of ``branches`` (``location_id``, ``branch_name``; a row per
    branch).  A branch without one stops the run.  A file without rows adds none.
    """
    parts = []
    for branch, name in branches.select("location_id", "branch_name").orderBy("location_id").collect():
        if branch not in files:
            raise FileNotFoundError(f"no invoice file for branch {branch}")
        rows = read_delimited(spark, files[branch], INVOICE_COLUMNS)
        parts.append(rows.withColumns({"row_seq": F.col("row_seq").cast("long"), "branch_id": F.lit(branch).cast("long"),
                                       "branch_name": F.lit(name)}))
    return reduce(DataFrame.unionByName, parts)


def conform_survey_exports(spark: SparkSession, files: Mapping[str, str],
                           questions: Mapping[str, list[str]] = QUESTIONS) -> DataFrame:
    """The answers of all survey files, one column per comparison, with pseudonymous respondents.

    ``files`` gives the file or folder of each panel.  Columns are found by the question's code or any of its wordings;
    a file that lacks a question stops the run.
    """
    columns = {"row_seq": [], "respondent_name": [], "email": [], **questions}
    parts = [read_delimited(spark, path, columns).withColumn("panel", F.lit(panel)) for panel, path in sorted(files.items())]
    return reduce(DataFrame.unionByName, parts).select(
        F.col("row_seq").cast("long").alias("row_seq"), "panel", pseudonym("respondent_name").alias("respondent_key"),
        pseudonym("email").alias("email_key"), *questions)
