"""Column-expression helpers built only from Spark built-ins.

They stay inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def endpoint_family(name="endpoint_name") -> Column:
    """Endpoint name without a trailing ``_<digits>`` (``stockprices_97`` -> ``stockprices``)."""
    return F.regexp_replace(col(name), r"_[0-9]+$", "")


def utc_day(ts="fetch_timestamp") -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def epoch_millis_to_utc_date(ms) -> Column:
    return F.date_from_unix_date(F.floor(col(ms) / F.lit(86_400_000)).cast("int"))


def date_prefix(text) -> Column:
    """A date from the first 10 characters (``YYYY-MM-DD``), NULL when they do not parse."""
    return F.call_function("try_to_date", F.substring(col(text), 1, 10), F.lit("yyyy-MM-dd"))


def dec(c, precision: int, scale: int) -> Column:
    """Round half up to ``decimal(precision, scale)``; NULL when the value overflows."""
    return col(c).try_cast(f"decimal({precision},{scale})")


def safe_div(num, den) -> Column:
    """``num / den``; NULL when the divisor is zero or NULL."""
    return F.try_divide(col(num), col(den))


def name_is_index(name="company_name") -> Column:
    """True when a name starts with an index or market-list prefix (case ignored); NULL names are stocks."""
    from fjordlens.catalog import INDEX_NAME_PREFIXES
    pattern = "(?i)^(" + "|".join(INDEX_NAME_PREFIXES) + ")"
    return F.coalesce(col(name).rlike(pattern), F.lit(False))
