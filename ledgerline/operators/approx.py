"""Sketch-based reports: distinct counts, quantiles and heavy hitters in bounded memory.

Every sketch is an aggregate that Spark merges map-side, so a hot key (the busiest account, the
best-selling product) contributes one small sketch per task to the shuffle, never its rows.

- distinct counts use HyperLogLog++ (``approx_count_distinct``);
- quantiles use Greenwald-Khanna summaries (``percentile_approx``);
- heavy hitters use Misra-Gries counters, one summary per task, merged by adding counters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import day_key
from ledgerline.settings import checkpointed
from ledgerline.sources.tables import require_columns

# Relative standard deviation of the distinct-count sketches. At 1% the estimate stays within
# 5% of the true count with overwhelming probability, and small counts are exact in practice
# (linear counting over 16384 registers).
DISTINCT_RSD = 0.01


def distinct_products_per_day(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per calendar day: estimated distinct non-null product names, and the exact line count."""
    require_columns(sales, ["date", "product_name"], "sales")
    return sales.groupBy(day_key("date").alias("date")).agg(
        F.approx_count_distinct("product_name", rsd).alias("products_estimate"),
        F.count(F.lit(1)).alias("lines"),
    )


def distinct_clients_per_district(
    disp: DataFrame, account: DataFrame, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Per district of the linked account: estimated distinct clients and the exact link count.

    Links with a null client are ignored and links to missing accounts drop out; a null
    district is its own group. ``account`` has one row per account, so the join keeps the
    number of links.
    """
    require_columns(disp, ["client_id", "account_id"], "disp")
    links = disp.where(F.col("client_id").isNotNull()).select("client_id", "account_id")
    located = links.join(account.select("account_id", "district_id"), "account_id", "inner")
    return located.groupBy("district_id").agg(
        F.approx_count_distinct("client_id", rsd).alias("clients_estimate"),
        F.count(F.lit(1)).alias("links"),
    )


def median_amount_per_account(trans: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per account: the number of non-null amounts and an approximate median amount.

    The median's rank is within ``n / accuracy`` of the middle rank.
    """
    require_columns(trans, ["account_id", "amount"], "trans")
    return (
        trans.where(F.col("account_id").isNotNull() & F.col("amount").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count("amount").alias("n"),
            F.percentile_approx("amount", 0.5, accuracy).alias("median_amount"),
        )
    )


AMOUNT_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def amount_quantiles(
    trans: DataFrame, quantiles: Sequence[float] = AMOUNT_QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Per movement type (null is a group) and quantile ``q``: the amount count and an amount
    whose rank is within ``n / accuracy`` of ``q * n``."""
    require_columns(trans, ["type", "amount"], "trans")
    qs = [float(q) for q in quantiles]
    per_type = (
        trans.where(F.col("amount").isNotNull())
        .groupBy("type")
        .agg(
            F.count("amount").alias("n"),
            F.percentile_approx("amount", qs, accuracy).alias("_values"),
        )
    )
    q_array = F.array(*[F.lit(q) for q in qs])
    return per_type.select(
        "type", "n", F.posexplode("_values").alias("_pos", "amount")
    ).select(
        "type",
        F.element_at(q_array, F.col("_pos") + 1).alias("q"),
        "n",
        "amount",
    )


def _misra_gries(key: str, capacity: int):
    """Per-task Misra-Gries summary over column ``key`` with ``capacity`` counters.

    Each Arrow batch is counted exactly, added to the running counters, and when more than
    ``capacity`` keys are held the (capacity+1)-th largest count is subtracted from all of them
    and non-positive counters are dropped. The result undercounts any key by at most
    n / (capacity + 1) for the task's n rows. A last row with a null key carries n.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        seen = 0
        for pdf in batches:
            values = pdf[key].dropna()
            seen += len(values)
            for name, count in values.value_counts(sort=False).items():
                counters[name] = counters.get(name, 0) + int(count)
            if len(counters) > capacity:
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = {k: c - cut for k, c in counters.items() if c > cut}
        names = list(counters) + [None]
        counts = list(counters.values()) + [seen]
        totals = [False] * len(counters) + [True]
        yield pd.DataFrame({key: names, "lines": counts, "is_total": totals})

    return summarize


def heavy_products(sales: DataFrame, support: float = 0.01, error: float = 0.005) -> DataFrame:
    """Products with at least ``support`` of all named sale lines, found in one pass.

    With N named lines, the result holds every product with at least ``support * N`` lines and
    none with fewer than ``(support - error) * N``; ``lines_estimate`` is never above the true
    count and at most ``error * N`` below it. Each task keeps ``ceil(1 / error)`` counters, so
    memory and shuffle volume do not grow with the number of distinct products.
    """
    require_columns(sales, ["product_name"], "sales")
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    capacity = math.ceil(1 / error)
    # The per-task summaries hold at most capacity + 1 rows per task; store them once, so the
    # input is read in a single pass and the total and the estimates both come from them.
    summaries = checkpointed(
        sales.select("product_name")
        .where(F.col("product_name").isNotNull())
        .mapInPandas(
            _misra_gries("product_name", capacity),
            "product_name string, lines long, is_total boolean",
        )
    )
    total = summaries.where("is_total").agg(F.sum("lines")).first()[0] or 0
    return (
        summaries.where(~F.col("is_total"))
        .groupBy("product_name")
        .agg(F.sum("lines").alias("lines_estimate"))
        .where(F.col("lines_estimate") >= F.lit((support - error) * total))
        .select("product_name", F.col("lines_estimate").cast("bigint").alias("lines_estimate"))
    )
