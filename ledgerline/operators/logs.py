"""Application log reports over lines (``value``; ``log_file`` and ``line_no`` where known).

A keyword matches as a substring, ignoring the case of ASCII letters only: 'information'
counts for info, 'terrorist' for error, a line may count for several keywords, and non-ASCII
look-alikes ('İNFO', full-width letters) match nothing. All keyword counts over a table come
from one aggregation, so the lines are scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    LOG_KEYWORDS,
    ascii_upper,
    has_keyword,
    key_value_line,
    keyword_count_columns,
)
from ledgerline.sources.tables import require_columns


# A parsed line opens with "yyyy-MM-dd HH:mm:ss", an optional fraction, one space and the level.
LINE_HEAD = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)? ([^ ]+)"


def keyword_counts(lines: DataFrame, keywords: Sequence[str] = LOG_KEYWORDS) -> DataFrame:
    """One row with a count per keyword of the lines containing it; zeros on no lines."""
    require_columns(lines, ["value"], "log lines")
    return lines.agg(*keyword_count_columns("value", keywords))


def _keyword_sql(keywords: Sequence[str]) -> str:
    lower = "translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return ", ".join(
        f"COUNT(*) FILTER (WHERE contains({lower}, '{k}')) AS {k}" for k in keywords
    )


LOG_KEYWORD_COUNTS_SQL = f"SELECT {_keyword_sql(LOG_KEYWORDS)} FROM log_lines"


def keyword_rows(counts: DataFrame, keywords: Sequence[str] = LOG_KEYWORDS) -> DataFrame:
    """Turn the one-row keyword counts into (``position``, ``keyword``, ``line_count``) rows."""
    rows = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("position"),
                F.lit(k).alias("keyword"),
                F.col(k).cast("bigint").alias("line_count"),
            )
            for i, k in enumerate(keywords, start=1)
        ]
    )
    return counts.select(F.inline(rows))


LOG_KEYWORD_ROWS_SQL = f"""
WITH c AS ({LOG_KEYWORD_COUNTS_SQL})
SELECT 1 AS position, 'error' AS keyword, error AS line_count FROM c
UNION ALL SELECT 2, 'warning', warning FROM c
UNION ALL SELECT 3, 'info', info FROM c
"""


def summary_lines(counts: DataFrame, keywords: Sequence[str] = LOG_KEYWORDS) -> DataFrame:
    """The text report: one ``keyword: N`` line per keyword, ordered by keyword position."""
    return (
        keyword_rows(counts, keywords)
        .orderBy("position")
        .select(key_value_line("keyword", "line_count").alias("line"))
    )


def keyword_counts_per_file(
    lines: DataFrame, keywords: Sequence[str] = LOG_KEYWORDS
) -> DataFrame:
    """Per log file: its lines and the keyword line counts."""
    require_columns(lines, ["log_file", "value"], "log lines")
    return lines.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"), *keyword_count_columns("value", keywords)
    )


LOG_KEYWORD_COUNTS_PER_FILE_SQL = f"""
SELECT log_file, COUNT(*) AS lines, {_keyword_sql(LOG_KEYWORDS)} FROM log_lines GROUP BY 1
"""


def level_counts_per_day(lines: DataFrame) -> DataFrame:
    """Lines per (day, level) read from the timestamp and level word that open each line.

    The level is upper-cased for ASCII letters only, so 'Warning' and 'WARNING' merge while
    'WARN' and non-ASCII spellings stay apart. Lines that do not open that way form one group
    with day and level null.
    """
    require_columns(lines, ["value"], "log lines")
    v = F.col("value")
    parsed = F.coalesce(v.rlike(LINE_HEAD), F.lit(False))
    day = F.when(parsed, F.regexp_extract(v, LINE_HEAD, 1))
    level = F.when(parsed, ascii_upper(F.regexp_extract(v, LINE_HEAD, 3)))
    return lines.groupBy(day.alias("day"), level.alias("level")).agg(
        F.count(F.lit(1)).alias("lines")
    )


LOG_LEVEL_COUNTS_PER_DAY_SQL = f"""
WITH p AS (SELECT value, regexp_matches(value, '{LINE_HEAD}') AS ok FROM log_lines)
SELECT CASE WHEN ok THEN regexp_extract(value, '{LINE_HEAD}', 1) END AS day,
       CASE WHEN ok THEN translate(regexp_extract(value, '{LINE_HEAD}', 3),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') END AS level,
       COUNT(*) AS lines
FROM p GROUP BY 1, 2
"""


def keyword_counts_per_day(lines: DataFrame, keywords: Sequence[str] = LOG_KEYWORDS) -> DataFrame:
    """Per day written at the head of the line: its lines and the keyword line counts.

    Lines that do not open with a timestamp and level form one group with a null day. Tracks
    error and warning rates over time.
    """
    require_columns(lines, ["value"], "log lines")
    v = F.col("value")
    day = F.when(F.coalesce(v.rlike(LINE_HEAD), F.lit(False)), F.regexp_extract(v, LINE_HEAD, 1))
    return lines.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), *keyword_count_columns("value", keywords)
    )


LOG_KEYWORD_COUNTS_PER_DAY_SQL = f"""
SELECT CASE WHEN regexp_matches(value, '{LINE_HEAD}') THEN regexp_extract(value, '{LINE_HEAD}', 1)
       END AS day, COUNT(*) AS lines, {_keyword_sql(LOG_KEYWORDS)}
FROM log_lines GROUP BY 1
"""


def dedup_lines(lines: DataFrame) -> DataFrame:
    """Each (``log_file``, ``line_no``) once: lines the collector shipped twice are dropped.

    Rows sharing file and line number are copies, so this is the set of distinct whole rows;
    the same text on different line numbers is kept.
    """
    require_columns(lines, ["log_file", "line_no", "value"], "log lines")
    # Whole-row distinct keeps a hash aggregate (keeping "any value" per key would not), and
    # copies are dropped map-side before the shuffle.
    return lines.select("log_file", "line_no", "value").distinct()


LOG_LINE_DEDUP_SQL = "SELECT DISTINCT log_file, line_no, value FROM log_lines"


#: What comes before the message of a complete line: a time, a level and a thread in brackets.
MESSAGE_HEAD = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})? [^ ]+ \[[^\]]*\] "
)
_TIME_HEAD = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line once, with ``logged_at``, ``level``, ``thread`` and ``message``.

    A line that does not open with a valid time, a level and a thread in brackets has null in all
    four. The level's ASCII letters are upper-cased; the message is the rest, unchanged.
    """
    rows = dedup_lines(lines).withColumn("_head", F.regexp_extract("value", MESSAGE_HEAD, 0))
    front = F.substring_index("_head", " ", 3)  # time and level
    at = F.substring_index("_head", " ", 2).try_cast("timestamp_ntz")
    thread = F.expr("substring(_head, length(substring_index(_head, ' ', 3)) + 3)")
    rows = rows.withColumn("logged_at", F.when(F.col("_head") != "", at))
    parsed = F.col("logged_at").isNotNull()
    return rows.select(
        "log_file", "line_no", "value", "logged_at",
        F.when(parsed, ascii_upper(F.substring_index(front, " ", -1))).alias("level"),
        F.when(parsed, F.regexp_replace(thread, r"\] $", "")).alias("thread"),
        F.when(parsed, F.expr("substring(value, length(_head) + 1)")).alias("message"),
    )


_PARSED_SQL = r"""
SELECT DISTINCT log_file, line_no,
  TRY_CAST(regexp_extract(value, '^([0-9-]{10} [0-9:]{8}(\.[0-9]{1,6})?) [^ ]+ \[[^\]]*\] ', 1)
           AS TIMESTAMP) AS logged_at,
  translate(regexp_extract(value, '^[0-9-]{10} [0-9:.]+ ([^ ]+) \[', 1),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS level,
  regexp_extract(value, '^[0-9-]{10} [0-9:.]+ [^ ]+ \[([^\]]*)\] ', 1) AS thread,
  regexp_replace(value, '^[0-9-]{10} [0-9:.]+ [^ ]+ \[[^\]]*\] ', '') AS message
FROM log_lines
"""
LOG_TABLE_LOAD_SQL = f"SELECT * FROM ({_PARSED_SQL}) WHERE logged_at IS NOT NULL"


def message_patterns(lines: DataFrame) -> DataFrame:
    """Messages that differ only in their numbers, as one row per ``level`` and ``pattern``.

    A pattern has ``#`` for every run of digits 0 to 9. ``lines`` and ``files`` count its lines and
    the log files they are in; ``first_seen`` and ``last_seen`` tell new problems from old ones.
    Counts are added up per file first, so a pattern that fills a third of all lines sends one row
    per file and task.
    """
    pattern = F.regexp_replace("message", "[0-9]+", "#")
    per_file = (
        parse_lines(lines).where("logged_at IS NOT NULL")
        .groupBy("level", pattern.alias("pattern"), "log_file")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("logged_at").alias("first_seen"),
             F.max("logged_at").alias("last_seen"))
    )
    return per_file.groupBy("level", "pattern").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("files"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
    )


LOG_MESSAGE_PATTERNS_SQL = f"""
SELECT level, regexp_replace(message, '[0-9]+', '#', 'g') AS pattern, COUNT(*) AS lines,
       COUNT(DISTINCT log_file) AS files, MIN(logged_at) AS first_seen, MAX(logged_at) AS last_seen
FROM ({LOG_TABLE_LOAD_SQL}) GROUP BY 1, 2
"""


def error_incidents(lines: DataFrame, gap_minutes: int = 15) -> DataFrame:
    """Each node's error lines grouped into incidents: ``node, started_at, ended_at, error_lines``.

    An error line mentions 'error' (as the keyword counts do) and opens with a valid time. It belongs
    to the same incident as the node's previous one if at most ``gap_minutes`` lie between them.
    ``node`` is the log file's path up to its last slash. Incidents are first built within a day;
    only those are put in order per node, to join the ones that touch at midnight, so no task
    sorts all lines of a busy node.
    """
    found = dedup_lines(lines).where(has_keyword("value", "error")).select(
        F.regexp_replace("log_file", "/[^/]*$", "").alias("node"),
        F.regexp_extract("value", _TIME_HEAD, 0).try_cast("timestamp_ntz").alias("started_at"),
    )
    times = (
        found.where("started_at IS NOT NULL").groupBy("node", "started_at")
        .agg(F.count(F.lit(1)).alias("error_lines"))
        .withColumn("ended_at", F.col("started_at"))
    )
    daily = _joined_spans(times.withColumn("_day", F.to_date("started_at")), ["node", "_day"], gap_minutes)
    return _joined_spans(daily, ["node"], gap_minutes)


def _joined_spans(spans: DataFrame, keys: Sequence[str], gap_minutes: int) -> DataFrame:
    """Join spans of time that follow each other within ``gap_minutes``, for each of ``keys``."""
    order = Window.partitionBy(*keys).orderBy("started_at")
    last = F.lag("ended_at").over(order)
    opens = last.isNull() | (
        F.col("started_at") > last + F.expr(f"INTERVAL {int(gap_minutes)} MINUTE")
    )
    return (
        spans.withColumn("_opens", opens.cast("int"))
        .withColumn("_span", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "_span")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
             F.sum("error_lines").alias("error_lines"))
        .select("node", "started_at", "ended_at", "error_lines")
    )


LOG_ERROR_INCIDENTS_SQL = r"""
WITH times AS (
  SELECT regexp_replace(log_file, '/[^/]*$', '') AS node,
    TRY_CAST(regexp_extract(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
             AS TIMESTAMP) AS t
  FROM (SELECT DISTINCT log_file, line_no, value FROM log_lines)
  WHERE contains(translate(value, 'EROR', 'eror'), 'error')
), opened AS (
  SELECT node, t, CASE WHEN t - lag(t) OVER w <= INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS opens
  FROM times WHERE t IS NOT NULL WINDOW w AS (PARTITION BY node ORDER BY t)
), numbered AS (
  SELECT *, SUM(opens) OVER (PARTITION BY node ORDER BY t ROWS UNBOUNDED PRECEDING) AS span FROM opened
)
SELECT node, MIN(t) AS started_at, MAX(t) AS ended_at, COUNT(*) AS error_lines
FROM numbered GROUP BY node, span
"""
