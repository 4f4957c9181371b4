"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words. Among all ways to repeat or skip its documents that
meet the target, entropy balancing picks the rates closest to treating all documents alike:
every document starts from the same rate, which is then tilted exponentially by its size and
bounded by the number of copies allowed,

    rate = most / (1 + exp(-(start + multiplier * size / mean size)))

with one multiplier per source. The multipliers solve a convex dual by Newton's method; each
iteration is one grouped sum in Spark over the counts of documents per source and size. A source
whose target is all it can give needs no solution: its documents get the full rate.

Rates are then rounded to whole copies, largest documents first. Each document carries the words
it gained or lost over to the next, so a source ends within about one short document of its
target, and the same input always gives the same mix. Only ids and sizes travel through all this;
texts meet their copies in one join at the end.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import SMALL_ROWS
from ledgerline.settings import staged
from ledgerline.sources.tables import read_table, require_columns

WEIGHTS = (3.0, 1.0, 2.0)
BUDGET = 1.5
MOST_COPIES = 2
#: Documents that one task rounds together; larger sources are dealt to several.
ROUNDED_TOGETHER = 5_000
NEWTON_STEPS = 50


def share_targets(sizes: list[int], weights: list[float], budget: float, most: float) -> list[float]:
    """Split ``budget`` by weight; a target stops at ``most`` times its size, and the excess is
    shared again by weight among the others until none is above."""
    targets, open_ = [0.0] * len(sizes), [i for i, n in enumerate(sizes) if n]
    while open_:
        unit = budget / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else weights[i] * unit
            budget -= targets[i]
        if not full:
            break
        open_ = [i for i in open_ if i not in full]
    return targets


def _source_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table with one row per source, marked for broadcast if there are few sources."""
    df = spark.createDataFrame(rows, schema)
    return F.broadcast(df) if len(rows) <= SMALL_ROWS else df


def _multipliers(counts: DataFrame, sources: list[dict], start: float, most: int) -> np.ndarray:
    """The dual's solution: per source, the multiplier whose rates meet its target.

    ``counts`` has ``place, size, n``. A Newton step that leaves the range known to hold the
    solution is replaced by halving that range, so every source converges. Sources that give all
    they can get infinity and take no part.
    """
    target = np.array([s["target"] for s in sources])
    full = target >= most * np.array([s["words"] for s in sources])
    tilt = np.where(full, np.inf, 0.0)
    low, high = np.full(len(sources), -1e4), np.full(len(sources), 1e4)
    left = np.flatnonzero(~full)
    for _ in range(NEWTON_STEPS):
        if not len(left):
            break
        now = _source_table(
            counts.sparkSession,
            [(int(i), float(tilt[i]), float(sources[i]["mean"])) for i in left],
            "place int, tilt double, mean double",
        )
        rate = F.lit(float(most)) / (1 + F.exp(-(start + F.col("tilt") * F.col("size") / F.col("mean"))))
        words = F.col("n") * F.col("size") * F.col("rate")
        slope = words * (1 - F.col("rate") / most) * F.col("size") / F.col("mean")
        sums = (
            counts.join(now, "place")
            .withColumn("rate", rate)
            .groupBy("place")
            .agg(F.sum(words).alias("words"), F.sum(slope).alias("slope"))
            .collect()  # one row for each source
        )
        unsolved = []
        for i, got, slope_ in sums:
            miss = got - target[i]
            if abs(miss) <= 1e-6 * max(target[i], 1):
                continue
            low[i], high[i] = (low[i], tilt[i]) if miss > 0 else (tilt[i], high[i])
            step = tilt[i] - miss / max(slope_, 1e-300)
            tilt[i] = step if low[i] < step < high[i] else (low[i] + high[i]) / 2
            unsolved.append(i)
        left = np.array(unsolved, int)
    return tilt


def _round_rates(table: pa.Table, start: float, most: int) -> pa.Table:
    """Whole copies for documents of one source, largest first."""
    size, tilt = table.column("size").to_numpy(), table.column("tilt").to_numpy()
    order = np.lexsort((table.column("text_key").to_numpy(), -size))
    tilted = start + tilt * np.maximum(size, 1) / table.column("mean").to_numpy()
    rates = most / (1 + np.exp(-np.clip(tilted, -700, 700)))
    copies, owed = np.ones(len(size), np.int64), 0.0
    for i in order[size[order] > 0].tolist():
        n, rate = int(size[i]), float(rates[i])
        owed += n * rate
        copies[i] = min(max(round(owed / n), math.floor(rate)), math.ceil(rate))
        owed -= n * int(copies[i])
    keep = table.select(["doc_id", "source", "text_key", "size", "source_size", "target"])
    return keep.append_column("copies", pa.array(copies))


def mix_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    budget: float = BUDGET,
    most: int = MOST_COPIES,
) -> DataFrame:
    """How often the mix takes each row of ``docs``: ``doc_id, source, text_key`` (a hash of the
    id and the text), ``size, source_size, target`` and ``copies``.

    Sizes are word counts (null texts: 0). Sources, ordered by code point with null last, weigh
    ``weights`` in turn and share ``budget`` times all words; no target exceeds ``most`` times
    its source. The driver holds a few numbers per source. Documents without words are taken once.
    """
    require_columns(docs, ["doc_id", "text", "source"], "documents")
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    sized = staged(
        docs.select("doc_id", "source", _text_key().alias("text_key"), size.alias("size")), "sizes"
    )
    counts = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")).alias("words"), F.sum("n").alias("n")
    )
    sources = [r.asDict() for r in totals.collect()]
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["words"] for r in sources]
    shares = [weights[i % len(weights)] for i in range(len(sources))]
    for r, target in zip(sources, share_targets(sizes, shares, budget * sum(sizes), most)):
        r.update(target=target, mean=max(r["words"] / r["n"], 1e-9))
    start = math.log(budget / (most - budget)) if 0 < budget < most else 0.0
    places = _source_table(
        docs.sparkSession, [(i, r["source"]) for i, r in enumerate(sources)], "place int, name string"
    )
    same = F.col("source").eqNullSafe(F.col("name"))
    placed = staged(counts.join(places, same).select("place", "size", "n"), "size_counts")
    tilts = _multipliers(placed, sources, start, most)
    solved = _source_table(
        docs.sparkSession,
        [(r["source"], r["words"], r["target"], r["n"] // ROUNDED_TOGETHER + 1, r["mean"], float(t))
         for r, t in zip(sources, tilts)],
        "name string, source_size bigint, target double, groups bigint, mean double, tilt double",
    )
    dealt = sized.join(solved, same).withColumn("group", F.pmod("text_key", "groups"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return dealt.drop("name", "groups").groupBy("source", "group").applyInArrow(
        lambda table: _round_rates(table, start, most),
        f"doc_id {kind}, source string, text_key bigint, size bigint, source_size bigint, "
        "target double, copies bigint",
    )


def _text_key():
    return F.xxhash64("doc_id", "text")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all ``documents`` takes from each: ``doc_id, size, source_size, target,
    taken`` (words, repeats counted)."""
    return mix_documents(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def take_mix(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: skipped rows are gone, repeated ones appear repeatedly.

    Rows that repeat an id with its text and source are all taken equally often.
    """
    taken = mix_documents(docs).groupBy("source", "text_key").agg(
        F.round(F.avg("copies")).cast("int").alias("copies")
    ).where("copies > 0")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    same = (F.col("text_key") == F.col("key")) & F.col("source").eqNullSafe(F.col("from"))
    return (
        docs.select(row, _text_key().alias("key"), F.col("source").alias("from"))
        .join(taken, same)
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )
