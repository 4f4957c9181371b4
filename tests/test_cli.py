"""The command line runs a report end to end in its own Spark application."""

import os
import re
import shlex
import subprocess
import sys

from ledgerline import __main__ as cli
from tests.compare import data_dir

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_report_to_csv(scratch):
    out = os.path.join(scratch, "top")
    env = dict(os.environ, PYTHONPATH=REPO)
    result = subprocess.run(
        [sys.executable, "-m", "ledgerline", "report", "top_products_by_revenue",
         "--tables", data_dir("sf0.001"), "--out", out, "--format", "csv"],
        env=env, capture_output=True, text=True, timeout=600,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    parts = [p for p in os.listdir(out) if p.endswith(".csv")]
    lines = [line for p in parts for line in open(os.path.join(out, p)).read().splitlines()]
    assert lines[0] == "rank,product_name,total_sales"
    assert len(lines) == 11


def test_report_partitioned_by_month(spark, scratch):
    out = os.path.join(scratch, "monthly")
    env = dict(os.environ, PYTHONPATH=REPO)
    result = subprocess.run(
        [sys.executable, "-m", "ledgerline", "report", "monthly_product_revenue",
         "--tables", data_dir("sf0.001"), "--out", out, "--partition-by", "month"],
        env=env, capture_output=True, text=True, timeout=600,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert any(name.startswith("month=2024-") for name in os.listdir(out))
    back = spark.read.parquet(out)
    assert back.count() == spark.read.parquet(
        os.path.join(data_dir("sf0.001"), "sales_data.parquet")
    ).selectExpr("date_format(date, 'yyyy-MM') AS m", "product_name").distinct().count()


def test_hourly_load_twice_appends_each_file_once(spark, scratch):
    import datetime as dt

    source = os.path.join(scratch, "in")
    os.makedirs(source)
    # Made-up drop files of two stores.
    for name, body in (("a.csv", "2024-01-02 10:00:00,5.00\n2024-01-01 09:00:00,3.00\n"),
                       ("b.csv", "2024-01-03 08:00:00,2.00\n")):
        with open(os.path.join(source, name), "w") as f:
            f.write("date,sales_amount\n" + body)
    env = dict(os.environ, PYTHONPATH=REPO)
    args = [sys.executable, "-m", "ledgerline", "hourly-load", "--source", source,
            "--checkpoint", os.path.join(scratch, "ck"), "--target", os.path.join(scratch, "m"),
            "--run-ts", "2024-08-01T00:00:00"]
    for _ in range(2):
        result = subprocess.run(args, env=env, capture_output=True, text=True, timeout=600)
        assert result.returncode == 0, result.stderr[-2000:]
    rows = sorted(tuple(r) for r in spark.read.parquet(os.path.join(scratch, "m")).select(
        "execution_date_time", "total_sales").collect())
    assert rows == [(dt.datetime(2024, 8, 1), 2.0), (dt.datetime(2024, 8, 1), 3.0)]


def test_every_command_line_of_the_help_parses():
    # The usage lines of the module, with made-up values in place of the capitals.
    text = re.sub(r"\n {8}", " ", cli.__doc__)
    lines = [x.split("ledgerline ", 1)[1] for x in text.splitlines() if x.startswith("    python -m ledgerline ")]
    assert len(lines) >= 12
    for line in lines:
        cli._parser().parse_args(shlex.split(re.sub(r"[\[\]]", "", line)))
