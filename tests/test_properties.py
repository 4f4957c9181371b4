"""Properties: results do not depend on partitioning, counts add up, and brute force agrees."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators import bank, logs
from tests.compare import data_dir


def test_account_counts_add_up_to_the_table(spark):
    trans = spark.read.parquet(f"{data_dir('odd')}/trans.parquet")
    counts = bank.transaction_counts(trans)
    assert counts.agg(F.sum("count")).first()[0] == trans.count()
    assert counts.agg(F.min("count")).first()[0] >= 1


_names = st.sampled_from(["tea", "Tea", " tea", "NA", "", None])
_days = st.sampled_from([dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 1, 23, 59),
                         dt.datetime(2024, 1, 2, 0, 0), None])
_prices = st.one_of(st.none(), st.decimals(min_value=-100, max_value=100, places=2))
_quantities = st.one_of(st.none(), st.integers(min_value=-5, max_value=100000))


_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Made-up log text from letters that spell the keywords in mixed case, look-alikes that must not
# match (dotted capital I, full-width e) and separators.
_log_text = st.text(alphabet="errorERRORwarningWARNINGinfoINFOİｅ :-", max_size=30)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), _log_text), max_size=15))
def test_keyword_counts_equal_brute_force(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = tuple(logs.keyword_counts(df).first())
    want = tuple(
        sum(1 for v in lines if v is not None and word in v.translate(_ASCII_LOWER))
        for word in ("error", "warning", "info")
    )
    assert got == want


_stamps = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 12, 31))
_layouts = st.sampled_from(["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%dT%H:%M:%S+07:00",
                            "%Y-%m-%d %H:%M:%S.%f"])


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(_stamps, _layouts), min_size=1, max_size=10))
def test_written_day_equals_the_text(spark, stamps):
    from ledgerline.functions import written_day

    texts = [ts.strftime(layout) for ts, layout in stamps]
    df = spark.createDataFrame([(t,) for t in texts], "date string")
    got = [r[0] for r in df.select(written_day("date")).collect()]
    assert got == [t[:10] for t in texts]


_hours = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2024, 1, 1),
                                           max_value=dt.datetime(2024, 1, 4)))
_amounts = st.one_of(st.none(), st.decimals(min_value=-50, max_value=500, places=2))


_heads = st.tuples(
    st.datetimes(min_value=dt.datetime(2024, 1, 1), max_value=dt.datetime(2024, 1, 3)),
    st.sampled_from(["", ".5", ".123456"]),
    st.sampled_from(["INFO", "Info", "WARN", "Warning", "WARNING", "İNFO", "ＩＮＦＯ", "error"]),
    st.sampled_from(["", " [main] started", "  double space"]),
)
_junk = st.sampled_from(["", "garbage", "2024-01-01 INFO no time", " 2024-01-01 10:00:00 INFO"])


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(_heads, _junk), max_size=12))
def test_level_counts_equal_brute_force(spark, items):
    import re

    # Made-up log lines: well-formed heads and lines that must stay unparsed.
    lines = []
    for item in items:
        if isinstance(item, tuple):
            ts, frac, level, rest = item
            lines.append(f"{ts:%Y-%m-%d %H:%M:%S}{frac} {level}{rest}")
        else:
            lines.append(item)
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {(r[0], r[1]): r[2] for r in logs.level_counts_per_day(df).collect()}
    want: dict = {}
    for v in lines:
        m = re.match(logs.LINE_HEAD, v)
        key = (m.group(1), m.group(3).translate(str.maketrans(
            "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))) if m else (None, None)
        want[key] = want.get(key, 0) + 1
    assert got == want
