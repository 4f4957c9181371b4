"""Column expressions shared by the jobs."""

from ledgerline.functions.columns import (
    LOG_KEYWORDS,
    ascii_lower,
    ascii_upper,
    date_then_id_key,
    day_key,
    has_keyword,
    key_value_line,
    keyword_count_columns,
    line_total,
    money_mean,
    money_sum,
    month_key,
    parse_wall_clock,
    sum_where,
    time_text,
    widen_integrals,
    written_day,
)

__all__ = [
    "LOG_KEYWORDS",
    "ascii_lower",
    "ascii_upper",
    "date_then_id_key",
    "day_key",
    "has_keyword",
    "key_value_line",
    "keyword_count_columns",
    "line_total",
    "money_mean",
    "money_sum",
    "month_key",
    "parse_wall_clock",
    "sum_where",
    "time_text",
    "widen_integrals",
    "written_day",
]
