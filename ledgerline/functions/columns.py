"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from Spark's own functions, so it stays inside
whole-stage code generation; nothing runs Python per row.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

# Keywords the log reports look for, in report order.
LOG_KEYWORDS = ("error", "warning", "info")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_key(c: ColumnOrName) -> Column:
    """A date or timestamp as its calendar day, text ``yyyy-MM-dd``; null stays null."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def month_key(c: ColumnOrName) -> Column:
    """A date or timestamp as its calendar month, text ``yyyy-MM``; null stays null."""
    return F.date_format(_col(c), "yyyy-MM")


def time_text(c: ColumnOrName) -> Column:
    """A timestamp as text ``yyyy-MM-dd HH:mm:ss``, not truncated to the day."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def parse_wall_clock(c: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse time text to TIMESTAMP_NTZ, keeping the wall-clock time as written.

    ISO text (``2024-01-02 01:00:00``, ``2024-01-02T01:00:00``, with or without fraction or a
    zone offset) is read by a cast; an offset does not move the time, so the day is the one
    written. Other layouts can be passed as Spark datetime patterns. Null stays null; text that
    no layout reads fails the job rather than being dropped silently.
    """
    text = _col(c).cast("string")
    branches = [text.try_cast("timestamp_ntz")]
    for fmt in formats:
        branches.append(F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz"))
    parsed = F.coalesce(*branches) if len(branches) > 1 else branches[0]
    return F.when(text.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.coalesce(
            parsed,
            F.raise_error(F.concat(F.lit("date text is not a time: "), text)).cast(
                "timestamp_ntz"
            ),
        )
    )


def written_day(c: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """The calendar day written in time text, as ``yyyy-MM-dd``; fails on non-time text."""
    return day_key(parse_wall_clock(c, formats))


def line_total(price: ColumnOrName, quantity: ColumnOrName) -> Column:
    """``price * quantity``, null if either is null.

    Decimal operands give an exact decimal product. Integral columns read from text should be
    widened with ``widen_integrals`` first, so that whole-number prices cannot overflow a 32-bit
    product.
    """
    return _col(price) * _col(quantity)


def widen_integrals(df: DataFrame, *names: str) -> DataFrame:
    """Cast the named 8-, 16- and 32-bit integer columns to BIGINT; other types are kept."""
    small = (T.ByteType, T.ShortType, T.IntegerType)
    fields = {f.name: f.dataType for f in df.schema.fields}
    casts = {n: F.col(n).cast("bigint") for n in names if isinstance(fields.get(n), small)}
    return df.withColumns(casts) if casts else df


def money_sum(c: ColumnOrName) -> Column:
    """Sum as DOUBLE, computed exactly on decimals first; null when nothing is summed."""
    return F.sum(_col(c)).cast("double")


def money_mean(c: ColumnOrName) -> Column:
    """Mean of the non-null values as DOUBLE: exact decimal sum divided by the count.

    Dividing the exact sum once gives the same bits on every partitioning, which a running
    floating-point average does not.
    """
    col = _col(c)
    n = F.count(col)
    return F.when(n > 0, F.sum(col).cast("double") / n)


def ascii_lower(c: ColumnOrName) -> Column:
    """Lower-case ASCII letters only; every other character is kept as it is."""
    return F.translate(_col(c), string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(c: ColumnOrName) -> Column:
    """Upper-case ASCII letters only; every other character is kept as it is."""
    return F.translate(_col(c), string.ascii_lowercase, string.ascii_uppercase)


def has_keyword(c: ColumnOrName, word: str) -> Column:
    """Whether the text contains ``word`` as a substring, ignoring the case of ASCII letters."""
    return ascii_lower(c).contains(word.lower())


def keyword_count_columns(c: ColumnOrName, keywords: Iterable[str] = LOG_KEYWORDS) -> list[Column]:
    """One ``count_if`` aggregate per keyword, named after it; null text counts for none."""
    return [
        F.count_if(F.coalesce(has_keyword(c, k), F.lit(False))).alias(k) for k in keywords
    ]


def key_value_line(key: ColumnOrName, value: ColumnOrName) -> Column:
    """Render ``key: value``."""
    return F.format_string("%s: %d", _col(key), _col(value))


def sum_where(cond: Column, value: ColumnOrName) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds, as DOUBLE; null when nothing is summed."""
    return F.sum(F.when(cond, _col(value))).cast("double")


def date_then_id_key(date: ColumnOrName, row_id: ColumnOrName) -> Column:
    """One exact DECIMAL(38,0) sort key ordering rows by ``date``, then by a BIGINT ``row_id``.

    ``max_by(value, date_then_id_key(...))`` picks the value of the latest row. A struct key would
    do the same, but a struct in the aggregation buffer forces a sort-based aggregate, which
    sorts every input row; the packed decimal keeps the hash aggregate with map-side combining.
    Days since 1970 are scaled by 10^20, which exceeds the 2^64 span of the shifted id.
    """
    days = F.unix_date(_col(date)).cast("decimal(38,0)")
    shifted = _col(row_id).cast("decimal(38,0)") + F.lit(str(2**63)).cast("decimal(38,0)")
    return days * F.lit(str(10**20)).cast("decimal(38,0)") + shifted


# Full-width forms of the printable ASCII characters (U+FF01..U+FF5E) and their ASCII
# counterparts (U+0021..U+007E), in the same order, built from the fixed offset between them.
FULL_WIDTH_ASCII = "".join(chr(c) for c in range(0xFF01, 0xFF5F))
HALF_WIDTH_ASCII = "".join(chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F))


def fold_product_name(c: ColumnOrName) -> Column:
    """A spelling-insensitive product key: full-width letters and digits folded to ASCII,
    ASCII letters lower-cased and surrounding spaces removed."""
    folded = F.translate(_col(c), FULL_WIDTH_ASCII, HALF_WIDTH_ASCII)
    return F.trim(ascii_lower(folded))
