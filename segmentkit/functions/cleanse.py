"""Column expressions that parse and clean the text exports.

Every function takes and returns a ``Column`` and compiles to native Spark expressions,
so cleansing stays inside whole-stage code generation and runs on every executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gender words of the customer export: values meaning male, then values meaning female.
MALE_WORDS = ("male", "m", "laki-laki", "l", "pria")
FEMALE_WORDS = ("female", "f", "perempuan", "p", "wanita")

# Invoice time layouts, tried in this order.
INVOICE_TIME_FORMATS = ("dd MMM yyyy HH:mm", "yyyy-MM-dd HH:mm:ss")

_UNICODE_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Trim Unicode white space (tabs and no-break spaces included) from both ends."""
    return F.regexp_replace(_col(c), _UNICODE_EDGE_SPACE, "")


def squeeze_spaces(c: Column | str) -> Column:
    """Trim and collapse inner runs of Unicode white space into one space."""
    return utrim(F.regexp_replace(_col(c), r"(?U)\s+", " "))


def is_blank(c: Column | str) -> Column:
    """Null, empty or only white space."""
    c = _col(c)
    return c.isNull() | (utrim(c) == "")


def clean_price(c: Column | str) -> Column:
    """Money text where '.' groups thousands and ',' marks decimals, as a double.

    ``150.000`` -> 150000, ``1.250,50`` -> 1250.5, plain numbers pass; null, blank and any
    other text (currency prefix, sign, letters) -> 0.
    """
    t = utrim(_col(c))
    grouped = t.rlike(r"^[0-9]+(\.[0-9]{3})*(,[0-9]+)?$")
    plain = t.rlike(r"^[0-9]*\.[0-9]+$")
    parsed = (F.when(grouped, F.translate(F.translate(t, ".", ""), ",", ".").try_cast("double"))
              .when(plain, t.try_cast("double")))
    return F.coalesce(parsed, F.lit(0.0))


def clean_amount(c: Column | str) -> Column:
    """Keep only digits and dots, then read a decimal number; otherwise null (signs are lost)."""
    kept = F.regexp_replace(_col(c), r"[^0-9.]", "")
    return F.when(kept.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"), kept.try_cast("double"))


def clean_duration(c: Column | str) -> Column:
    """Minutes from text like ``1h 45min``: 60 x the digits before h + the digits before m.

    A missing part is 0, so ``45`` -> 0 and ``1.5h`` -> 300 (only the 5 is read).
    """
    t = F.lower(_col(c))
    hours = F.regexp_extract(t, r"([0-9]+)\s*h", 1).try_cast("int")
    minutes = F.regexp_extract(t, r"([0-9]+)\s*m", 1).try_cast("int")
    return (F.coalesce(hours, F.lit(0)) * 60 + F.coalesce(minutes, F.lit(0))).cast("int")


def clean_gender(c: Column | str,
                 male: Sequence[str] = MALE_WORDS, female: Sequence[str] = FEMALE_WORDS) -> Column:
    """Free-text gender to true (male), false (female) or null."""
    t = F.lower(utrim(_col(c)))
    return (F.when(t.isin(*male), F.lit(True))
            .when(t.isin(*female), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def parse_invoice_time(c: Column | str, formats: Sequence[str] = INVOICE_TIME_FORMATS) -> Column:
    """The first format that parses, as a UTC timestamp; null if none does."""
    c = _col(c)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in formats])


def parse_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a DATE, else null."""
    c = utrim(_col(c))
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def invoice_timestamp(time_col: Column | str, date_col: Column | str) -> Column:
    """Invoice time in one of the known layouts, else the invoice date at midnight."""
    return F.coalesce(parse_invoice_time(time_col), F.to_timestamp(parse_iso_date(date_col)))


def date_and_clock(date_col: Column | str, clock_col: Column | str) -> Column:
    """``yyyy-MM-dd`` plus ``HH:mm`` as a UTC timestamp; null when either fails to parse."""
    d = parse_iso_date(date_col)
    clock = utrim(_col(clock_col))
    ok = clock.rlike(r"^[0-9]{1,2}:[0-9]{2}$")
    return F.when(ok, F.try_to_timestamp(F.concat_ws(" ", F.date_format(d, "yyyy-MM-dd"), F.lpad(clock, 5, "0")),
                                        F.lit("yyyy-MM-dd HH:mm")))


def mask_name(c: Column | str) -> Column:
    """First character + ``***`` + last character for trimmed names longer than two."""
    t = utrim(_col(c))
    return F.when(F.char_length(t) > 2,
                  F.concat(F.substring(t, 1, 1), F.lit("***"), F.substring(t, -1, 1))).otherwise(t)


def pseudonym(c: Column | str) -> Column:
    """First 8 hex digits of SHA-256 of the untrimmed value, upper case; blank -> Anonymous."""
    c = _col(c)
    return F.when(is_blank(c), F.lit("Anonymous")).otherwise(F.upper(F.substring(F.sha2(c, 256), 1, 8)))


def scrub_word(c: Column | str, word: str) -> Column:
    """Remove every case-insensitive occurrence of ``word`` with one following space or underscore."""
    pattern = "(?i)" + _quote(word) + "[ _]?"
    return utrim(F.regexp_replace(_col(c), pattern, ""))


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def upper_status(c: Column | str, blank_as: str = "NAN") -> Column:
    """Trimmed upper-case status; a blank cell becomes ``blank_as``."""
    t = F.upper(utrim(_col(c)))
    return F.when(t == "", F.lit(blank_as)).otherwise(t)


def slug(c: Column | str) -> Column:
    """Lower-case words joined by hyphens, punctuation dropped."""
    t = F.lower(utrim(_col(c)))
    t = F.regexp_replace(t, r"[^\w\s-]", "")
    return F.regexp_replace(F.regexp_replace(t, r"[-\s]+", "-"), r"^-+|-+$", "")
