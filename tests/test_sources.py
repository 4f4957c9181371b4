"""Readers and writers: round trips, overwrite versus append, null tokens and empty inputs.

The rows and files written here are made up for the tests.
"""

import os

from pyspark.sql import functions as F
from ledgerline.sources import (
    read_csv,
    read_csv_null_tokens,
    write_csv,
    write_lines,
    write_parquet,
    write_table,
)


def test_csv_round_trip_keeps_text(spark, scratch):
    rows = [(1, 'a""b,c', "  padded "), (2, 'say "hi"', "x,y"), (3, None, ""), (4, "NA", "ü 中")]
    df = spark.createDataFrame(rows, "id bigint, a string, b string")
    path = write_csv(df, os.path.join(scratch, "out"))
    write_csv(df, path)  # a second write replaces the first
    back = read_csv(spark, path, schema="id bigint, a string, b string")
    got = sorted(tuple(r) for r in back.collect())
    # Null and the empty string share an empty field, so both read back as null.
    assert got == [(1, 'a""b,c', "  padded "), (2, 'say "hi"', "x,y"), (3, None, None),
                   (4, "NA", "ü 中")]


def test_null_tokens_and_inference(spark, scratch):
    path = os.path.join(scratch, "tokens.csv")
    with open(path, "w") as f:
        f.write("date,product_name,price,quantity\n")
        f.write("2024-01-01 09:00:00,NA,1.50,2\n2024-01-01 09:00:00,tea,N/A,3\n")
        f.write("2024-01-01 10:00:00,null,2.00,1\n,jam,1.00,100000\n")
    cleaned = read_csv_null_tokens(
        spark, path, "date STRING, product_name STRING, price DECIMAL(18,2), quantity BIGINT"
    )
    assert [tuple(r) for r in cleaned.collect()][0][1] is None
    assert cleaned.where(F.col("price").isNull()).count() == 1
    inferred = read_csv(spark, path)
    assert dict(inferred.dtypes)["quantity"] == "bigint"
    assert inferred.where(F.col("product_name") == "NA").count() == 1


def test_parquet_and_text_overwrite(spark, scratch):
    df = spark.range(5).withColumn("v", F.lit("x"))
    path = os.path.join(scratch, "p")
    write_parquet(df, path)
    write_parquet(df, path)
    assert spark.read.parquet(path).count() == 5
    text = os.path.join(scratch, "t")
    write_lines(df.select(F.col("v")), text)
    write_lines(df.select(F.col("v")), text, single_file=True)
    assert spark.read.text(text).count() == 5


def test_catalog_table_overwrite(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS sources_test LOCATION '{scratch}/db'")
    df = spark.range(3)
    write_table(df, "sources_test.numbers")
    write_table(df, "sources_test.numbers")
    assert spark.table("sources_test.numbers").count() == 3


def test_null_token_reader_keeps_quoted_and_padded_text(spark, scratch):
    df = spark.createDataFrame([('a""b,c', "  padded ", 1)], "a string, b string, n bigint")
    path = write_csv(df, os.path.join(scratch, "q"))
    back = read_csv_null_tokens(spark, path, "a STRING, b STRING, n BIGINT")
    assert [tuple(r) for r in back.collect()] == [('a""b,c', "  padded ", 1)]
