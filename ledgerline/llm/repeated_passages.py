"""Removing passages that occur more than once anywhere in a corpus, byte for byte.

A byte goes if it lies in a string of ``PASSAGE`` bytes that also starts somewhere else, in the
same text or another. Such strings are found by sorting suffixes, but only where it is needed:

1. Every passage-long window is represented by its *anchor*, the 50-byte string in it with the
   smallest hash. Equal windows have equal anchors at the same distance, so a window whose anchor
   occurs once in the corpus is unique. Consecutive windows share an anchor, which leaves about
   one anchor for 75 bytes to count.
2. If all places of an anchor have the same surroundings, all their windows are repeated.
3. Only the remaining windows are sorted. Those of one anchor at one distance are merge-sorted as
   suffixes; two suffixes are compared by a binary search for their common extension over prefix
   polynomial hashes, and neighbours that agree for a whole passage are verified byte by byte.

An anchor may have too many places to sort in one task, such as one near the end of a line that a
third of all texts share. The windows of such *crowded* anchors are counted by Spark instead.

Polynomial hashes only propose what may be equal, since texts can be written to collide in them.
What goes is confirmed byte by byte or, for surroundings and crowded windows, by BLAKE2b digests
under a key drawn for each run. Copies of a whole text share their findings.
"""

from __future__ import annotations

import os
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import mark_likely, stored_for_now
from ledgerline.settings import staged
from ledgerline.sources.tables import read_table, require_columns

PASSAGE = 200
ANCHOR = 50
#: Bytes of surroundings that are sorted together in one go.
SORTED_BYTES = 8_000_000
#: Anchors with more places than this are crowded.
SORTED_PLACES = 20_000

_BASE = 0x9E3779B97F4A7C15
_SPAN = PASSAGE - ANCHOR + 1
_LOW = np.uint64(511)  # room for the places in two blocks of _SPAN windows


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class _PrefixHashes:
    """Polynomial hashes modulo 2**64 of all prefixes of a byte string, and so of any part."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n), out=self.sums[1:])
        self.undo = _powers(pow(_BASE, -1, 2**64), n + 1)

    def __call__(self, start: np.ndarray, length) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.undo[start]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _digests(data: bytes, starts: np.ndarray, ends: np.ndarray, key: bytes, longs: int) -> np.ndarray:
    """A keyed digest of each part of ``data``, as one row of ``longs`` 64-bit numbers."""
    view, size = memoryview(data), 8 * longs
    parts = zip(starts.tolist(), ends.tolist())
    found = [blake2b(view[a:b], digest_size=size, key=key).digest() for a, b in parts]
    return np.frombuffer(b"".join(found), np.int64).reshape(-1, longs)


def text_anchors(data: bytes, key: bytes) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first window, number of windows, distance from the first
    window to the anchor, hash of the anchor, digest of the run's surroundings."""
    if len(data) < PASSAGE:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = _PrefixHashes(np.frombuffer(data, np.uint8))
    n = len(data) - ANCHOR + 1
    grams = _mixed(hashes(np.arange(n), ANCHOR))
    blocks = np.concatenate([grams, np.full(-n % _SPAN, 2**64 - 1, np.uint64)]).reshape(-1, _SPAN)
    place = np.arange(_SPAN, dtype=np.uint64)
    # A window covers the end of one block and the start of the next; the low bits hold the place,
    # so that the leftmost of equal hashes wins.
    ends = np.minimum.accumulate(((blocks & ~_LOW) | place)[:, ::-1], 1)[:, ::-1].ravel()
    starts = np.minimum.accumulate((blocks & ~_LOW) | (place + np.uint64(_SPAN)), 1).ravel()
    windows = n - _SPAN + 1
    first = np.arange(windows)
    low = ends[:windows].copy()
    across = first % _SPAN != 0
    low[across] = np.minimum(low, starts[_SPAN - 1 : _SPAN - 1 + windows])[across]
    anchor = first - first % _SPAN + (low & _LOW).astype(np.int64)
    runs = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    sizes = np.diff(np.append(runs, windows))
    away = anchor[runs] - runs
    around = _digests(data, runs, runs + sizes + PASSAGE - 1, key, 1)[:, 0]
    return runs, sizes, away, grams[anchor[runs]].view(np.int64), around


class SuffixSorter:
    """Finds which windows of byte strings ("surroundings") are equal, by sorting suffixes."""

    def __init__(self, parts: list[bytes]):
        self.data = np.frombuffer(b"".join(parts) + bytes(8), np.uint8)
        self.hashes = _PrefixHashes(self.data)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of suffixes ``a`` and ``b``, up to a passage."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), PASSAGE)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.hashes(a, middle) == self.hashes(b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def _before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts before ``b``; equal passages count as ``ties`` says."""
        n = self.common(a, b)
        return np.where(n == PASSAGE, ties, self.data[a + n] < self.data[b + n])

    def sort(self, suffixes: np.ndarray, group: np.ndarray) -> np.ndarray:
        """``suffixes`` merge-sorted within each group; ``group`` is ascending."""
        n = len(suffixes)
        begins = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])[:n])
        sizes = np.diff(np.append(begins, n))
        begin, end = np.repeat(begins, sizes), np.repeat(begins + sizes, sizes)
        at, width = np.arange(n), 1
        while width < sizes.max(initial=0):
            run = (at - begin) // width
            pair = begin + (run - run % 2) * width
            other = begin + (run ^ 1) * width
            low, high = np.minimum(other, end), np.minimum(other + width, end)
            first, second = low.copy(), run % 2 == 1
            todo = np.flatnonzero(low < high)
            while len(todo):  # how much of the other run sorts before each suffix
                middle = (low[todo] + high[todo]) // 2
                less = self._before(suffixes[middle], suffixes[todo], second[todo])
                low[todo[less]], high[todo[~less]] = middle[less] + 1, middle[~less]
                todo = todo[low[todo] < high[todo]]
            merged = np.empty_like(suffixes)
            merged[pair + (at - begin) % width + low - first] = suffixes
            suffixes, width = merged, width * 2
        return suffixes

    def repeated(self, suffixes: np.ndarray, group: np.ndarray) -> np.ndarray:
        """The suffixes whose first passage equals that of another one in their group."""
        ordered = self.sort(suffixes, group)
        a, b = ordered[:-1], ordered[1:]
        near = np.flatnonzero(group[1:] == group[:-1])
        near = near[self.hashes(a[near], PASSAGE) == self.hashes(b[near], PASSAGE)]
        same = np.ones(len(near), bool)
        for i in range(PASSAGE):  # no pair is taken on the word of its hashes
            same &= self.data[a[near] + i] == self.data[b[near] + i]
        return np.union1d(a[near[same]], b[near[same]])


def _repeated_windows(rows: pa.Table) -> pa.Table:
    """Sort the surroundings of whole anchors; one row for each run of repeated windows."""
    anchors, away = rows.column("anchor").to_numpy(), rows.column("away").to_numpy()
    texts = rows.column("around").to_pylist()
    seen: dict[tuple, int] = {}
    kind = np.array([seen.setdefault(k, len(seen)) for k in zip(anchors, away, texts)])
    counts = np.bincount(kind)
    keys = list(seen)
    sizes = np.array([len(k[2]) - PASSAGE + 1 for k in keys])
    begins = np.cumsum([0, *(len(k[2]) for k in keys[:-1])])
    owner = np.repeat(np.arange(len(keys)), sizes)
    window = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    start = begins[owner] + window
    anchor = np.array([k[0] for k in keys])[owner]
    distance = np.array([k[1] for k in keys])[owner] - window
    order = np.lexsort((distance, anchor))
    step = np.concatenate([[False], (np.diff(anchor[order]) != 0) | (np.diff(distance[order]) != 0)])
    found = SuffixSorter([k[2] for k in keys]).repeated(start[order], np.cumsum(step))
    hit = (counts[owner] > 1) | np.isin(start, found)
    # Runs of repeated windows within each kind of surroundings.
    edge = np.concatenate([[True], owner[1:] != owner[:-1]])
    opens = np.flatnonzero(hit & (edge | ~np.concatenate([[False], hit[:-1]])))
    closes = np.flatnonzero(hit & np.concatenate([edge[1:] | ~hit[1:], [True]]))
    by_kind = np.searchsorted(owner[opens], np.arange(len(keys) + 1))
    runs = np.diff(by_kind)[kind]
    row = np.repeat(np.arange(len(kind)), runs)
    run = by_kind[kind][row] + np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs)
    first = rows.column("first").to_numpy()[row]
    return pa.table({
        "text_key": rows.column("text_key").take(pa.array(row)),
        "start": pa.array((first + window[opens[run]]).astype(np.int64)),
        "end": pa.array((first + window[closes[run]] + PASSAGE).astype(np.int64)),
    })


def _sort_anchors(batches):
    """Feed ``_repeated_windows`` with as many whole anchors at a time as fit ``SORTED_BYTES``."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size < SORTED_BYTES:
            continue
        rows = pa.Table.from_batches(held)
        anchors = rows.column("anchor").to_numpy()
        cut = int(np.searchsorted(anchors, anchors[-1]))
        if cut:
            yield from _repeated_windows(rows.slice(0, cut)).to_batches()
            held = rows.slice(cut).combine_chunks().to_batches()
            size = sum(b.nbytes for b in held)
    if held and sum(b.num_rows for b in held):
        yield from _repeated_windows(pa.Table.from_batches(held)).to_batches()


def _digest_windows(batches, key: bytes):
    """One row for each window of the surroundings, with a 128-bit digest of its bytes."""
    for batch in batches:
        for rows in (batch.slice(i, 2_000) for i in range(0, batch.num_rows, 2_000)):
            around = rows.column("around").to_pylist()
            sizes = np.array([len(x) for x in around])
            windows = sizes - PASSAGE + 1
            row = np.repeat(np.arange(len(sizes)), windows)
            place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            start = (np.cumsum(sizes) - sizes)[row] + place
            found = _digests(b"".join(around), start, start + PASSAGE, key, 2)
            yield pa.RecordBatch.from_arrays(
                [rows.column("text_key").take(pa.array(row)),
                 pa.array(rows.column("first").to_numpy()[row] + place),
                 pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())],
                names=["text_key", "start", "low", "high"],
            )


def _counted_windows(around: DataFrame, key: bytes) -> DataFrame:
    """Repeated windows among ``around``, found by counting digests in partial sums, so that no
    task has to hold all places of an anchor."""
    windows = staged(
        around.select("text_key", "first", "around").mapInArrow(
            lambda batches: _digest_windows(batches, key),
            "text_key binary, start bigint, low bigint, high bigint",
        ),
        "crowded_windows",
    )
    repeated = windows.groupBy("low", "high").count().where("count > 1").drop("count")
    return windows.join(repeated, ["low", "high"]).selectExpr(
        "text_key", "start", f"start + {PASSAGE} AS end"
    )


def repeated_spans(docs: DataFrame, sorted_places: int = SORTED_PLACES) -> DataFrame:
    """``text_key, start, end``: byte ranges of ``docs`` (``text_key``, ``data``, both binary) that
    are covered by repeated passages. Ranges may overlap; rows with one key hold one text.

    ``sorted_places`` decides only how the windows of an anchor are compared, not the result.
    """
    key = os.urandom(16)

    def anchors(batches):
        for batch in batches:
            keys = batch.column("text_key")
            for i in range(0, batch.num_rows, 200):
                texts = batch.column("data")[i : i + 200].to_pylist()
                found = [text_anchors(d or b"", key) for d in texts]
                first, windows, away, anchor, around = map(np.concatenate, zip(*found))
                row = np.repeat(np.arange(i, i + len(found)), [len(f[0]) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(row)), pa.array(first.astype(np.int64)),
                     pa.array(windows.astype(np.int16)), pa.array(away.astype(np.int16)),
                     pa.array(anchor), pa.array(around)],
                    names=["text_key", "first", "windows", "away", "anchor", "around"],
                )

    fields = "text_key binary, first bigint, windows smallint, away smallint, anchor bigint"
    found = docs.select("text_key", "data").mapInArrow(anchors, f"{fields}, around bigint")
    with stored_for_now(found, "anchors") as rows:
        shared = rows.groupBy("anchor").agg(
            F.count(F.lit(1)).alias("n"), F.min("around").alias("low"), F.max("around").alias("high")
        )
        marks = rows.join(shared.where("n > 1"), "anchor").select(
            "text_key", "first", "windows", "away", "anchor", F.expr("low = high").alias("whole"),
            F.expr(f"low < high AND n > {sorted_places}").alias("crowded"),
        )
        marked = staged(marks, "marked_anchors")
    whole = marked.where("whole").selectExpr(
        "text_key", "first AS start", f"first + windows + {PASSAGE - 1} AS end"
    )

    def surroundings(runs: DataFrame) -> DataFrame:
        by_text = runs.groupBy("text_key").agg(
            F.collect_set(F.struct("first", "windows", "away", "anchor")).alias("runs")
        )
        likely = mark_likely(docs, runs.select("text_key"), "text_key").where("likely")
        found = likely.join(by_text, "text_key").select(
            "text_key", "data", F.explode("runs").alias("run")
        )
        return found.selectExpr(
            "text_key", "run.first", "run.away", "run.anchor",
            f"substring(data, CAST(run.first + 1 AS INT), run.windows + {PASSAGE - 1}) AS around",
        )

    sorted_ = (
        surroundings(marked.where("NOT whole AND NOT crowded"))
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_sort_anchors, "text_key binary, start bigint, end bigint")
    )
    spans, crowded = whole.union(sorted_), marked.where("crowded")
    return spans if crowded.isEmpty() else spans.union(_counted_windows(surroundings(crowded), key))


def remove_repeats(docs: DataFrame, sorted_places: int = SORTED_PLACES) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_bytes``, ``spans`` (removed byte ranges, longest
    possible, as ``start``/``end``) and ``kept`` (the remaining bytes).

    Texts are taken as UTF-8, null texts as empty. Texts shorter than a passage keep everything.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    data = F.coalesce("text", F.lit("")).cast("binary")
    key = F.unhex(F.left(F.sha2(data, 256), F.lit(24)))  # 96 bits tell all texts apart
    keyed = docs.select("doc_id", key.alias("text_key"), data.alias("data"))
    # Copies of a text share a key; each range is kept once for all of them.
    ranges = staged(repeated_spans(keyed, sorted_places), "repeated_spans")
    spans = ranges.groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("found"))
    marked = mark_likely(keyed, ranges.select("text_key"), "text_key")
    texts = marked.where("likely").join(spans, "text_key", "left").select("doc_id", "data", "found")
    untouched = marked.where("NOT likely").select(
        "doc_id", "data", F.lit(None).cast(spans.schema["found"].dataType).alias("found")
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            spans, kept = [], []
            for text, found in zip(batch.column("data").to_pylist(), batch.column("found")):
                merged: list[dict] = []
                for s in sorted(found.as_py() or (), key=lambda s: s["start"]):
                    if merged and s["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], s["end"])
                    else:
                        merged.append(s)
                cuts = [0, *(x for s in merged for x in (s["start"], s["end"])), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
                spans.append(merged)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t) for t in batch.column("data").to_pylist()]),
                 pa.array(spans, kind), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"],
            )

    return texts.union(untouched).mapInArrow(
        cut,
        f"doc_id {id_type}, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, "
        "kept binary",
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What repeated passages take from each of ``documents``: ``doc_id, n_bytes, n_removed,
    n_spans, kept_sha256``."""
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
