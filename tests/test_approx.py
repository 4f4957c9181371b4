"""Sketch reports stay within their stated error bounds of exact answers computed by DuckDB."""

import pandas as pd
import pytest

from ledgerline.operators import approx
from ledgerline.plans import reports
from tests.compare import data_dir, duck

FOLDERS = ["sf0.001", "odd"]


def _within(estimate, exact, rel=0.05, small=20, abs_small=1):
    return abs(estimate - exact) <= (abs_small if exact < small else rel * exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_products_per_day(spark, folder):
    root = data_dir(folder)
    got = {r["date"]: r for r in reports.approx_distinct_products_per_day(spark, root).collect()}
    exact = duck(root).execute(
        "SELECT strftime(date, '%Y-%m-%d'), COUNT(DISTINCT product_name), COUNT(*) "
        "FROM sales_data GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for day, distinct, lines in exact:
        assert got[day]["lines"] == lines
        assert _within(got[day]["products_estimate"], distinct)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_clients_per_district(spark, folder):
    root = data_dir(folder)
    got = {
        r["district_id"]: r
        for r in reports.approx_distinct_clients_per_district(spark, root).collect()
    }
    exact = duck(root).execute(
        "SELECT a.district_id, COUNT(DISTINCT d.client_id), COUNT(*) FROM disp d "
        "JOIN account a ON d.account_id = a.account_id WHERE d.client_id IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for district, distinct, links in exact:
        assert got[district]["links"] == links
        assert _within(got[district]["clients_estimate"], distinct)


def _rank_ok(values, picked, target, slack):
    """Some position of ``picked`` in sorted ``values`` (1-based) is within ``slack`` of target."""
    ordered = sorted(float(v) for v in values)
    positions = [i + 1 for i, v in enumerate(ordered) if v == float(picked)]
    return positions and min(abs(p - target) for p in positions) <= max(slack, 1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_median_amount_per_account(spark, folder):
    root = data_dir(folder)
    got = reports.approx_median_amount_per_account(spark, root).toPandas()
    amounts = duck(root).execute(
        "SELECT account_id, amount FROM trans WHERE account_id IS NOT NULL AND amount IS NOT NULL"
    ).df()
    groups = dict(tuple(amounts.groupby("account_id")["amount"]))
    assert len(got) == len(groups)
    for row in got.itertuples():
        values = list(groups[row.account_id])
        assert row.n == len(values)
        assert _rank_ok(values, row.median_amount, row.n / 2, 0.01 * row.n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_amount_quantiles(spark, folder):
    root = data_dir(folder)
    got = reports.approx_amount_quantiles(spark, root).toPandas()
    amounts = duck(root).execute("SELECT type, amount FROM trans WHERE amount IS NOT NULL").df()
    keys = amounts["type"].where(amounts["type"].notna(), "<null>")
    groups = {k: list(v) for k, v in amounts.groupby(keys)["amount"]}
    assert len(got) == 4 * len(groups)
    for row in got.itertuples():
        key = "<null>" if pd.isna(row.type) else row.type
        values = groups[key]
        assert row.n == len(values)
        assert _rank_ok(values, row.amount, row.q * row.n, 0.001 * row.n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_products(spark, folder):
    root = data_dir(folder)
    got = {r["product_name"]: r["lines_estimate"] for r in
           reports.approx_heavy_products(spark, root).collect()}
    counts = dict(duck(root).execute(
        "SELECT product_name, COUNT(*) FROM sales_data WHERE product_name IS NOT NULL GROUP BY 1"
    ).fetchall())
    n = sum(counts.values())
    for name, c in counts.items():
        if c >= 0.01 * n:
            assert name in got
        if c < 0.005 * n:
            assert name not in got
    for name, estimate in got.items():
        assert counts[name] - 0.005 * n <= estimate <= counts[name]


def test_heavy_products_with_many_tasks_and_a_long_tail(spark):
    # A made-up stream: one product with 30% of lines, a few mid-size ones, a long tail of
    # singletons, spread over many tasks so the per-task summaries must be merged.
    rows = [("hot",)] * 3000 + [(f"mid{i}",) for i in range(5) for _ in range(200)]
    rows += [(f"tail{i}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "product_name string").repartition(16)
    got = {r["product_name"]: r["lines_estimate"] for r in approx.heavy_products(df).collect()}
    n = len(rows)
    assert "hot" in got and 3000 - 0.005 * n <= got["hot"] <= 3000
    assert all(f"mid{i}" in got for i in range(5))
    assert not any(name.startswith("tail") for name in got)
