"""Whole-table cleansing jobs over the raw exports and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.functions import cleanse as C
from segmentkit.sources.tables import Tables

DEFAULT_BRAND = "Trial"


def run_clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line export prices parsed with '.' for thousands and ',' for decimals."""
    t = Tables(spark, data_dir)
    return t.line_export.select("row_seq", C.clean_price("price").alias("price"))


def run_clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice gross totals with everything but digits and dots removed."""
    t = Tables(spark, data_dir)
    return t.invoice_export.select("row_seq", C.clean_amount("gross_total").alias("gross_total"))


def run_clean_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration text of line and catalogue exports as minutes."""
    t = Tables(spark, data_dir)
    lines = t.line_export.select(F.lit("line_export").alias("table_name"), "row_seq",
                                 C.clean_duration("duration").alias("minutes"))
    items = t.catalog_export.select(F.lit("catalog_export").alias("table_name"), "row_seq",
                                    C.clean_duration("duration").alias("minutes"))
    return lines.unionByName(items)


def run_clean_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer export gender as true, false or null."""
    t = Tables(spark, data_dir)
    return t.member_export.select("row_seq", C.clean_gender("gender").alias("gender"))


def run_clean_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice date and time text as UTC timestamps."""
    t = Tables(spark, data_dir)
    return t.invoice_export.select("row_seq", C.invoice_timestamp("invoice_time", "invoice_date").alias("invoice_ts"))


def run_mask_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member names masked for display."""
    t = Tables(spark, data_dir)
    return t.member.select("member_id", C.mask_name("name").alias("masked_name"))


def run_pseudonymize_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey respondent names and emails replaced by short stable pseudonyms."""
    t = Tables(spark, data_dir)
    return t.survey_response.select("row_seq", C.pseudonym("respondent_name").alias("respondent_key"),
                                    C.pseudonym("email").alias("email_key"))


def run_scrub_brand(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND) -> DataFrame:
    """Line export service names without the brand word."""
    t = Tables(spark, data_dir)
    return t.line_export.select("row_seq", C.scrub_word(F.col("service"), brand).alias("service"))


# Reference SQL (DuckDB dialect) over the input tables registered as views.
CLEAN_GENDER_SQL = """
SELECT row_seq,
       CASE WHEN lower(trim(gender)) IN ('male', 'm', 'laki-laki', 'l', 'pria') THEN TRUE
            WHEN lower(trim(gender)) IN ('female', 'f', 'perempuan', 'p', 'wanita') THEN FALSE
       END AS gender
FROM member_export
"""

CLEAN_DURATIONS_SQL = """
SELECT 'line_export' AS table_name, row_seq,
       CAST(coalesce(TRY_CAST(nullif(regexp_extract(lower(duration), '([0-9]+)\\s*h', 1), '') AS INTEGER), 0) * 60
          + coalesce(TRY_CAST(nullif(regexp_extract(lower(duration), '([0-9]+)\\s*m', 1), '') AS INTEGER), 0)
            AS INTEGER) AS minutes
FROM line_export
UNION ALL
SELECT 'catalog_export', row_seq,
       CAST(coalesce(TRY_CAST(nullif(regexp_extract(lower(duration), '([0-9]+)\\s*h', 1), '') AS INTEGER), 0) * 60
          + coalesce(TRY_CAST(nullif(regexp_extract(lower(duration), '([0-9]+)\\s*m', 1), '') AS INTEGER), 0)
            AS INTEGER)
FROM catalog_export
"""

# Trim of Unicode edge space (no-break space included), as the jobs do.
_TRIM = "regexp_replace({0}, '^[\\s\\x{{00A0}}\\x{{2007}}\\x{{202F}}\\x{{3000}}]+|[\\s\\x{{00A0}}\\x{{2007}}\\x{{202F}}\\x{{3000}}]+$', '', 'g')"

CLEAN_PRICES_SQL = """
SELECT row_seq,
       CASE WHEN regexp_full_match(t, '[0-9]+(\\.[0-9]{3})*(,[0-9]+)?')
                THEN CAST(replace(replace(t, '.', ''), ',', '.') AS DOUBLE)
            WHEN regexp_full_match(t, '[0-9]*\\.[0-9]+') THEN CAST(t AS DOUBLE)
            ELSE 0.0 END AS price
FROM (SELECT row_seq, """ + _TRIM.format("price") + """ AS t FROM line_export)
"""

CLEAN_AMOUNTS_SQL = """
SELECT row_seq,
       CASE WHEN regexp_full_match(k, '[0-9]+\\.?[0-9]*|\\.[0-9]+') THEN CAST(k AS DOUBLE) END AS gross_total
FROM (SELECT row_seq, regexp_replace(gross_total, '[^0-9.]', '', 'g') AS k FROM invoice_export)
"""

CLEAN_TIMESTAMPS_SQL = """
SELECT row_seq,
       CAST(coalesce(try_strptime(invoice_time, '%d %b %Y %H:%M'),
                     try_strptime(invoice_time, '%Y-%m-%d %H:%M:%S'),
                     CASE WHEN regexp_full_match(""" + _TRIM.format("invoice_date") + """, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          THEN try_strptime(""" + _TRIM.format("invoice_date") + """, '%Y-%m-%d') END) AS TIMESTAMP)
           AS invoice_ts
FROM invoice_export
"""

MASK_NAMES_SQL = """
SELECT member_id,
       CASE WHEN length(t) > 2 THEN left(t, 1) || '***' || right(t, 1) ELSE t END AS masked_name
FROM (SELECT member_id, """ + _TRIM.format("name") + """ AS t FROM member)
"""

PSEUDONYMIZE_RESPONDENTS_SQL = """
SELECT row_seq,
       CASE WHEN respondent_name IS NULL OR """ + _TRIM.format("respondent_name") + """ = '' THEN 'Anonymous'
            ELSE upper(left(sha256(respondent_name), 8)) END AS respondent_key,
       CASE WHEN email IS NULL OR """ + _TRIM.format("email") + """ = '' THEN 'Anonymous'
            ELSE upper(left(sha256(email), 8)) END AS email_key
FROM survey_response
"""

SCRUB_BRAND_SQL = """
SELECT row_seq, """ + _TRIM.format("regexp_replace(service, '(?i)Trial[ _]?', '', 'g')") + """ AS service
FROM line_export
"""
