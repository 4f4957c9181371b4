"""Column expressions: time parsing, ASCII-only case folding, products and rendering.

The values here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerline.functions import (
    ascii_lower,
    ascii_upper,
    day_key,
    has_keyword,
    key_value_line,
    line_total,
    money_mean,
    parse_wall_clock,
    widen_integrals,
    written_day,
)


def test_written_day_keeps_the_day_written(spark):
    df = spark.createDataFrame(
        [("2024-01-02T01:00:00+07:00",), ("2024-01-01 23:59:59",), ("2024-01-03T08:00:00",),
         ("2024-01-04 05:06:07.123456",), (None,)],
        "date string",
    )
    got = [r[0] for r in df.select(written_day("date")).collect()]
    assert got == ["2024-01-02", "2024-01-01", "2024-01-03", "2024-01-04", None]


def test_text_that_is_not_a_time_fails(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00",), ("not a date",)], "date string")
    with pytest.raises(PySparkException, match="not a time"):
        df.select(written_day("date")).collect()


def test_extra_formats_are_tried(spark):
    df = spark.createDataFrame([("02/01/2024 10:00",)], "date string")
    got = df.select(parse_wall_clock("date", ["dd/MM/yyyy HH:mm"])).first()[0]
    assert got == dt.datetime(2024, 1, 2, 10, 0)


def test_ascii_only_case_folding(spark):
    # Made-up log text: Turkish dotted capital I and full-width letters must not fold.
    df = spark.createDataFrame(
        [("ERROR disk",), ("İNFO start",), ("ＩＮＦＯ wide",), ("more information",),
         ("terrorist list",), ("WARN short",), ("",), (None,)],
        "value string",
    )
    rows = df.select(
        has_keyword("value", "error").alias("e"),
        has_keyword("value", "warning").alias("w"),
        has_keyword("value", "info").alias("i"),
    ).collect()
    assert [(r.e, r.w, r.i) for r in rows] == [
        (True, False, False), (False, False, False), (False, False, False),
        (False, False, True), (True, False, False), (False, False, False),
        (False, False, False), (None, None, None),
    ]
    assert df.select(ascii_lower(F.lit("AbÇ"))).first()[0] == "abÇ"
    assert df.select(ascii_upper(F.lit("Warning ç"))).first()[0] == "WARNING ç"


def test_whole_number_products_do_not_overflow(spark):
    df = spark.createDataFrame([(100000, 100000), (None, 3)], "price int, quantity int")
    wide = widen_integrals(df, "price", "quantity")
    assert dict(wide.dtypes) == {"price": "bigint", "quantity": "bigint"}
    assert [r[0] for r in wide.select(line_total("price", "quantity")).collect()] == [
        10_000_000_000, None,
    ]


def test_exact_mean_and_rendering(spark):
    df = spark.createDataFrame(
        [("a", 10.0), ("a", None), ("b", None)], "k string, v double"
    ).withColumn("v", F.col("v").cast("decimal(18,2)"))
    got = dict(df.groupBy("k").agg(money_mean("v")).collect())
    assert got == {"a": 10.0, "b": None}
    line = spark.range(1).select(key_value_line(F.lit("error"), F.lit(7))).first()[0]
    assert line == "error: 7"
    assert spark.range(1).select(day_key(F.lit(dt.date(2024, 3, 5)))).first()[0] == "2024-03-05"
