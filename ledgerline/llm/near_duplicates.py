"""Near duplicates: texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. Texts that share a band of MinHash values are put in one loose group. Buckets link every text
   to their first one only, so a bucket of a million texts makes a million links, not pairs.
2. Inside a group, texts are compared by Bayesian pruning: their MinHash values are compared a few
   at a time, and a pair is dropped as soon as the posterior probability that it reaches the
   threshold falls below a tolerance.
3. The surviving pairs are verified exactly on their shingle sets.

Links are counted where they are found and never listed: a task returns, for each text, how many
documents it is linked to, and just enough links to connect the texts. Large groups are cut into
blocks, and each pair of blocks is compared by a task of its own. Equal texts take part once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.exact_dedup import text_digest
from ledgerline.llm.tables import small_side
from ledgerline.operators.components import connected_components
from ledgerline.settings import staged
from ledgerline.sources.tables import read_table, require_columns

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: 26 bands of 5 values: a pair at the threshold shares none with a probability of 1 in 30,000.
BANDS, ROWS = 26, 5
#: MinHash values compared before each decision, and the probability of a link given up.
STEP = 13
TOLERANCE = 1e-5
#: Texts of a group that meet in one task.
BLOCK = 1_000

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(1, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 2**63, BANDS * ROWS, np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles; a shorter text is one shingle."""
    words = WORD.findall(text or "")
    if not words:
        return np.zeros(0, np.uint64)
    ids = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    n = max(1, len(ids) - SHINGLE_WORDS + 1)
    out = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(ids))):
        out = (out ^ ids[i : i + n]) * _MIX
        out ^= out >> np.uint64(31)
    return np.unique(out)


def minhash(found: np.ndarray) -> np.ndarray:
    """One 32-bit minimum for each of the hash functions."""
    low = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for i in range(0, len(found), 2048):
        part = found[i : i + 2048]
        low = np.minimum(low, (_FACTORS[:, None] * part + _SHIFTS[:, None]).min(1))
    return (low >> np.uint64(32)).astype(np.uint32)


@lru_cache
def least_matches(threshold: float, tolerance: float) -> list[tuple[int, int]]:
    """(values compared, matches needed): below them, the posterior probability of reaching
    ``threshold`` is under ``tolerance`` (every similarity is equally likely beforehand)."""
    s = (np.arange(4000) + 0.5) / 4000
    needed = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        for m in range(n + 1):
            log = m * np.log(s) + (n - m) * np.log1p(-s)
            p = np.exp(log - log.max())
            if p[s >= threshold].sum() / p.sum() >= tolerance:
                break
        needed.append((n, m))
    return needed


def similar_pairs(
    left: list[np.ndarray], right: list[np.ndarray] | None, threshold: float = THRESHOLD
) -> Iterator[tuple[int, np.ndarray]]:
    """For each left text, the right texts that reach the threshold; without ``right``, the left
    texts that come after it."""
    a = np.array([minhash(x) for x in left])
    b = a if right is None else np.array([minhash(x) for x in right])
    others = left if right is None else right
    sizes = np.array([len(x) for x in others])
    # Shingles get small numbers, so that a text's own can be ticked off and counted in others.
    names, places = np.unique(np.concatenate(others), return_inverse=True)
    numbered = np.split(places, np.cumsum(sizes)[:-1])
    own_ones = np.zeros(len(names), np.int64)
    needed = least_matches(threshold, TOLERANCE)
    for i, own in enumerate(left):
        n = len(own)
        alive = np.flatnonzero((sizes >= threshold * n) & (threshold * sizes <= n))
        if right is None:
            alive = alive[alive > i]
        matches, done = np.zeros(len(alive), np.int64), 0
        for upto, least in needed:
            if not len(alive):
                break
            matches += (b[alive, done:upto] == a[i, done:upto]).sum(1)
            keep = matches >= least
            alive, matches, done = alive[keep], matches[keep], upto
        if len(alive):
            at = np.minimum(np.searchsorted(names, own), len(names) - 1)
            at = at[names[at] == own]
            own_ones[at] = 1
            starts = np.cumsum(sizes[alive]) - sizes[alive]
            common = np.add.reduceat(
                own_ones[np.concatenate([numbered[j] for j in alive.tolist()])], starts
            )
            own_ones[at] = 0
            alive = alive[common >= threshold * (n + sizes[alive] - common)]
        yield i, alive


def _compare(table: pa.Table) -> pa.Table:
    """Compare the texts of one block, or of two blocks with each other."""
    digests, copies = table.column("digest").to_pylist(), table.column("copies").to_numpy()
    side = table.column("side").to_numpy()
    sets = [shingles(t) for t in table.column("text").to_pylist()]
    first, second = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    links = np.zeros(len(sets), np.int64)
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    joined = []
    one_block = bool(table.column("one_block")[0].as_py())
    pairs = (
        similar_pairs([sets[i] for i in first], None if one_block else [sets[i] for i in second])
        if one_block or len(second) and len(first)
        else ()
    )
    for i, partners in pairs:
        i, partners = first[i], (first if one_block else second)[partners]
        links[i] += copies[partners].sum()
        links[partners] += copies[i]
        for j in partners.tolist():
            a, b = find(int(i)), find(j)
            if a != b:
                root[a] = b
                joined.append((digests[i], digests[j]))
    linked = np.flatnonzero(links)
    return pa.table({
        "src": pa.array([digests[i] for i in linked] + [a for a, _ in joined], pa.string()),
        "dst": pa.array([None] * len(linked) + [b for _, b in joined], pa.string()),
        "links": pa.array(links[linked].tolist() + [0] * len(joined), pa.int64()),
    })


def _loose_groups(docs: DataFrame) -> DataFrame:
    """``key`` -> ``group``: texts connected by shared MinHash bands (keys are 64-bit hashes of
    texts; two texts that share one by accident are only compared once more)."""

    def bands(batches):
        for batch in batches:
            keys, texts = batch.column("key").to_numpy(), batch.column("text").to_pylist()
            for i in range(0, len(texts), 500):
                found = [(k, s) for k, t in zip(keys[i : i + 500], texts[i : i + 500])
                         if len(s := shingles(t))]
                if not found:
                    continue
                values = np.array([minhash(s) for _, s in found], np.uint64)
                hashes = np.arange(BANDS, dtype=np.uint64) * _MIX
                for r in range(ROWS):
                    hashes = (hashes ^ values[:, r::ROWS]) * _MIX
                    hashes ^= hashes >> np.uint64(29)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([k for k, _ in found], BANDS).astype(np.int64)),
                     pa.array(hashes.ravel().view(np.int64))],
                    names=["key", "bucket"],
                )

    rows = staged(docs.select("key", "text").mapInArrow(bands, "key bigint, bucket bigint"), "bands")
    firsts = rows.groupBy("bucket").agg(F.min("key").alias("dst"), F.max("key").alias("last"))
    links = rows.join(firsts.where("dst < last").drop("last"), "bucket").select(
        F.col("key").alias("src"), "dst"
    )
    return connected_components(links).select(
        F.col("node").alias("key"), F.col("component").alias("group")
    )


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per distinct text that is linked to another: ``digest, class_digest, links``.

    ``class_digest`` is the same for all texts connected by links, and ``links`` counts the
    documents with another text that reach the threshold.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    digest = text_digest("text")
    keyed = docs.select(digest.alias("digest"), "text").withColumn("key", F.xxhash64("digest"))
    groups = small_side(_loose_groups(keyed))
    texts = staged(
        keyed.join(groups, "key")
        .groupBy("digest")
        .agg(F.first("group").alias("group"), F.first("text").alias("text"),
             F.count(F.lit(1)).alias("copies")),
        "grouped_texts",
    )
    sizes = texts.groupBy("group").count().where("count > 1").select(
        "group", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")
    )
    own = texts.join(small_side(sizes), "group").withColumn(
        "own", F.pmod(F.xxhash64("digest", F.lit(1)), "blocks").cast("int")
    )
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "group",
        F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high"),
        (F.col("own") > F.col("other")).cast("int").alias("side"),
        (F.col("own") == F.col("other")).alias("one_block"),
        "digest", "copies", "text",
    )
    found = staged(
        met.groupBy("group", "low", "high").applyInArrow(
            _compare, "src string, dst string, links bigint"
        ),
        "links",
    )
    classes = connected_components(found.where("dst IS NOT NULL").select("src", "dst"))
    links = found.groupBy("src").agg(F.sum("links").alias("links"))
    return classes.join(links, F.col("node") == F.col("src")).select(
        F.col("node").alias("digest"), F.col("component").alias("class_digest"), "links"
    )


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id, class_id, class_size`` and ``n_links``.

    A class holds all documents connected by links, equal texts included; its id is the smallest
    ``doc_id`` in it. ``n_links`` counts the other documents that are equal or similar enough.
    Null texts equal empty ones.
    """
    rows = docs.groupBy("doc_id", text_digest("text").alias("digest")).count()
    found = small_side(near_duplicate_classes(docs))
    labelled = staged(
        rows.join(found, "digest", "left").withColumn(
            "class_digest", F.coalesce("class_digest", "digest")
        ),
        "labelled",
    )
    texts = labelled.groupBy("digest").agg(F.sum("count").alias("copies"))
    classes = labelled.groupBy("class_digest").agg(
        F.min("doc_id").alias("class_id"), F.sum("count").alias("class_size")
    )
    return (
        labelled.join(texts, "digest")
        .join(classes, "class_digest")
        .select(
            "doc_id",
            "class_id",
            "class_size",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.explode(F.sequence(F.lit(1), "count")).alias("row"),
        )
        .drop("row")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one text of each class: that of the smallest ``doc_id``. Rows with equal
    texts are left to exact de-duplication."""
    found = near_duplicate_classes(docs)
    ids = docs.select("doc_id", text_digest("text").alias("digest")).join(
        small_side(found.select("digest", "class_digest")), "digest"
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "digest"))
    keepers = ids.groupBy("class_digest").agg(first.alias("first")).select("first.digest")
    dropped = small_side(ids.select("digest").distinct().join(keepers, "digest", "left_anti"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return (
        docs.select(row, text_digest("text").alias("digest"))
        .join(dropped, "digest", "left_anti")
        .select("row.*")
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate report over all of ``documents``."""
    return near_duplicate_report(read_table(spark, root, "documents"))
