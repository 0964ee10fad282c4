"""Object keys of landed and trusted files, and notification fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LANDING_PREFIX = "landing/"
LANDING_SUFFIX = ".csv"
# The vendor's exchange suffix, removed from symbols in landing file names.
EXCHANGE_SUFFIX = ".SA"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def landing_key(symbol: str | Column, as_of: str | Column) -> Column:
    """``landing/dd-MM-yyyy/raw_<symbol without every .SA>.csv`` for a run date."""
    return F.concat(F.lit(LANDING_PREFIX), F.date_format(_col(as_of), "dd-MM-yyyy"), F.lit("/raw_"),
                    F.replace(_col(symbol), F.lit(EXCHANGE_SUFFIX), F.lit("")), F.lit(LANDING_SUFFIX))


def landing_date(key: str | Column) -> Column:
    """The run date in a landing key's folder; NULL if the folder is no date."""
    return F.try_to_timestamp(F.split_part(_col(key), F.lit("/"), F.lit(2)), F.lit("dd-MM-yyyy")).cast("date")


def trusted_key(key: str | Column) -> Column:
    """landing → trusted, then .csv → .parquet, then raw_ → clean_ (every occurrence, in that order)."""
    k = F.replace(_col(key), F.lit("landing"), F.lit("trusted"))
    k = F.replace(k, F.lit(".csv"), F.lit(".parquet"))
    return F.replace(k, F.lit("raw_"), F.lit("clean_"))


def is_landing_csv(key: str | Column) -> Column:
    """True for keys under ``landing/`` that end in ``.csv`` (case-sensitive)."""
    k = _col(key)
    return k.startswith(LANDING_PREFIX) & k.endswith(LANDING_SUFFIX)


def decode_key(key: str | Column) -> Column:
    """URL-decode an object key (``%xx`` as UTF-8 bytes, ``+`` as space); bad escapes give NULL."""
    return F.try_url_decode(_col(key))


def hex_to_bigint(hex_text: str | Column) -> Column:
    """Hexadecimal text (up to 16 digits) to a signed 64-bit value; empty or absent gives NULL."""
    h = _col(hex_text)
    unsigned = F.conv(h, 16, 10).cast("decimal(20,0)")
    signed = F.when(unsigned >= F.lit(str(2 ** 63)).cast("decimal(20,0)"),
                    unsigned - F.lit(str(2 ** 64)).cast("decimal(20,0)")).otherwise(unsigned)
    return F.when(h.rlike("^[0-9a-fA-F]{1,16}$"), signed.cast("bigint"))
