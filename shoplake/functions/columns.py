"""Column-level helpers: ISO timestamp parsing, calendar buckets and text keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes: 'YYYY-MM-DD HH:MM:SS', 'YYYY-MM-DDTHH:MM:SS' and 'YYYY-MM-DD'.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(c: str | Column, what: str = "timestamp") -> Column:
    """Text to TIMESTAMP_NTZ. NULL stays NULL; any other shape raises an error.

    A date alone means midnight. Impossible dates (2021-02-30) also fail.
    """
    text = _col(c)
    normalized = F.when(F.length(text) == 10, F.concat(text, F.lit(" 00:00:00"))) \
                  .otherwise(F.regexp_replace(text, "T", " "))
    return (F.when(text.isNull(), F.lit(None).cast("timestamp_ntz"))
             .when(text.rlike(ISO_DATETIME),
                   F.to_timestamp_ntz(normalized, F.lit("yyyy-MM-dd HH:mm:ss")))
             .otherwise(F.raise_error(F.concat(F.lit(f"invalid {what}: "), text))
                        .cast("timestamp_ntz")))


def parse_timestamp(c: str | Column, fmt: str | None = None, what: str = "timestamp") -> Column:
    """Text to TIMESTAMP_NTZ: ISO shapes by default, else the given pattern.

    With a pattern, text that does not match raises an error (ANSI parsing).
    """
    if fmt is None:
        return parse_iso_timestamp(c, what)
    text = _col(c)
    return F.when(text.isNull(), F.lit(None).cast("timestamp_ntz")) \
            .otherwise(F.to_timestamp_ntz(text, F.lit(fmt)))


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month, as DATE; NULL stays NULL."""
    return F.trunc(F.to_date(_col(ts)), "month")


def year_of(ts: str | Column) -> Column:
    return F.year(_col(ts)).cast("int")


def year_range(ts: str | Column, year: int) -> Column:
    """``ts`` within calendar ``year``, written as a half-open range so the
    bounds reach the Parquet reader as pushed filters."""
    c = _col(ts)
    start = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return (c >= start) & (c < end)


# White space: ASCII spacing characters plus every Unicode separator
# (no-break space, ideographic space, line and paragraph separators).
WHITE_SPACE = r"[\s\p{Z}]"


def name_key(c: str | Column) -> Column:
    """Name without outer white space, inner runs collapsed, Unicode lower case."""
    stripped = F.regexp_replace(_col(c), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
    return F.lower(F.regexp_replace(stripped, rf"{WHITE_SPACE}+", " "))


def email_key(c: str | Column) -> Column:
    """E-mail trimmed of surrounding white space, Unicode lower case."""
    return F.lower(F.regexp_replace(_col(c), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", ""))


def email_domain(c: str | Column) -> Column:
    """Text after the last '@', trimmed and lower-cased; NULL without '@'."""
    e = _col(c)
    domain = F.substring_index(e, "@", -1)
    return F.when(e.contains("@"), F.lower(F.trim(domain)))


def line_revenue(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """quantity * unit_price as exact decimal; NULL when either factor is NULL."""
    return _col(quantity) * _col(unit_price)
