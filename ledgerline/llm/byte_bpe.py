"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside Spark tasks.

A text is split into words by the vocabulary's pattern, and each different word of a task is
encoded once. The words go to an in-memory DuckDB database as one row for each byte. A recursive
query joins neighbouring tokens with the table of merges, and in every step contracts each word's
leftmost pair of lowest rank, until no word has a pair left to merge.

Most merges are *calm*: no pair that they can create ranks before them. All places of a calm merge
are contracted in the same step, which gives the same tokens and keeps the steps few where one
word repeats itself thousands of times, such as a line of dashes.

Decoding joins ids with the vocabulary and puts their bytes together in the order of their places.
"""

from __future__ import annotations

import base64
import os
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_table, require_columns

#: How the vocabulary was trained to split texts.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: A space before other white space or the end: there, the pattern may not split before it.
OPEN_SPACE = r" (?:[\x09-\x0d\x1c-\x20\x{85}\pZ]|$)"
#: Bytes of new words to encode, and of text to handle, at once.
WORD_BYTES = 500_000
TEXT_BYTES = 4_000_000
#: Words whose ids a worker keeps.
KEPT_WORDS = 600_000
MEMORY = "300MB"

MERGES = """
CREATE TABLE merges AS
WITH cuts AS (
  SELECT id, spelled, unnest(generate_series(2, length(spelled) - 2, 2)) AS n FROM vocabulary
), pairs AS (
  SELECT a.id AS a, b.id AS b, cuts.id AS merged
  FROM cuts
  JOIN vocabulary a ON a.spelled = cuts.spelled[:n]
  JOIN vocabulary b ON b.spelled = cuts.spelled[n + 1:]
)
SELECT *, merged NOT IN (
  SELECT a FROM pairs WHERE merged < a UNION ALL SELECT b FROM pairs WHERE merged < b
) AS calm
FROM pairs
"""

#: From ``bytes`` (word, place, id) to the tokens each word ends with.
CONTRACT = """
WITH RECURSIVE parts AS (
  SELECT word, place, id, 0 AS step FROM bytes
  UNION ALL
  SELECT word, place, id, step FROM (
    WITH pairs AS MATERIALIZED (
      SELECT p.*, merged, calm
      FROM (
        SELECT *, lead(place) OVER w AS next, row_number() OVER w AS n,
          CASE WHEN lead(word) OVER w = word THEN lead(id) OVER w END AS next_id
        FROM parts WINDOW w AS (ORDER BY place)
      ) p
      LEFT JOIN merges ON a = id AND b = next_id
    ), lowest AS (  -- each word's lowest rank, and the leftmost place that has it
      SELECT word, min((merged::BIGINT << 32) + place) AS best
      FROM pairs WHERE merged IS NOT NULL GROUP BY word
    ), found AS (  -- pairs that overlap have consecutive n, hence the same chain
      SELECT place, next, merged, n - row_number() OVER (ORDER BY place) AS chain
      FROM pairs JOIN lowest USING (word)
      WHERE merged = best >> 32 AND (calm OR place = best & 4294967295)
    ), contracted AS (  -- of overlapping pairs, every other one from the left
      SELECT place, next, merged
      FROM (SELECT *, row_number() OVER (PARTITION BY chain ORDER BY place) AS turn FROM found)
      WHERE turn % 2 = 1
    )
    SELECT pairs.word, pairs.place, coalesce(c.merged, pairs.id) AS id, step + 1 AS step
    FROM pairs
    SEMI JOIN lowest USING (word)
    LEFT JOIN contracted c ON c.place = pairs.place
    ANTI JOIN contracted gone ON gone.next = pairs.place
  )
)
SELECT word, id
FROM parts JOIN (SELECT word, max(step) AS step FROM parts GROUP BY word) USING (word, step)
ORDER BY place
"""

#: Bytes are spelled as the characters with the same numbers, so that they can be put together.
DECODE = """
SELECT text, string_agg(letters, '' ORDER BY place) AS letters
FROM tokens JOIN vocabulary USING (id) GROUP BY text ORDER BY text
"""


def load_ranks(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The rank file (base64 token, rank), read by the driver and sent to every executor (1 MB).

    ``path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _as_bytes(ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """The ids of each of several texts, as little-endian unsigned 32-bit integers."""
    data = ids.astype("<u4").tobytes()
    return [data[a:b] for a, b in pairwise((4 * np.cumsum([0, *sizes])).tolist())]


class DuckBpe:
    """A vocabulary in DuckDB, and the ids of the words seen so far."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        tokens = {base64.b64decode(t): int(n) for t, n in map(bytes.split, ranks.splitlines())}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": MEMORY})
        self.split = regex.compile(pattern).findall
        self.single = np.array([tokens[bytes([i])] for i in range(256)], np.int32)
        self.whole = {t: np.array([n], "<u4").tobytes() for t, n in tokens.items()}
        self.spaced: dict[str, bytes] = {}  # ids of what follows a space, with that space
        self.plain: dict[str, bytes] = {}  # ids of words that begin with something else
        listed = pa.table({
            "id": pa.array(list(tokens.values()), pa.int32()),
            "spelled": [t.hex() for t in tokens],
            "letters": [t.decode("latin-1") for t in tokens],
        })
        self._fill("vocabulary", listed)
        self.db.execute(MERGES)

    def _fill(self, name: str, table: pa.Table) -> None:
        self.db.register("given", table)
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS FROM given")
        self.db.unregister("given")

    def _contract(self, words: list[bytes]) -> list[bytes]:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        self._fill("bytes", pa.table({
            "word": np.repeat(np.arange(len(words), dtype=np.int32), sizes),
            "place": np.arange(len(data), dtype=np.int32),
            "id": self.single[data],
        }))
        found = self.db.sql(CONTRACT).to_arrow_table()
        counts = np.bincount(found.column("word").to_numpy(), minlength=len(words))
        return _as_bytes(found.column("id").to_numpy(), counts)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of different words; one that is a token as it stands needs no merging."""
        data = [w.encode() for w in words]
        found = [self.whole.get(d) for d in data]
        new = [i for i, ids in enumerate(found) if ids is None]
        part = np.cumsum([len(data[i]) for i in new]) // WORD_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(new)] if new else []
        for a, b in pairwise(cuts):
            for i, ids in zip(new[a:b], self._contract([data[i] for i in new[a:b]])):
                found[i] = ids
        return found

    def _ids(self, split: list[str]) -> bytes:
        return b"".join([self.spaced[w[1:]] if w[0] == " " else self.plain[w] for w in split])

    def _learn(self, split: list[list[str]]) -> None:
        words = {w for ws in split for w in ws}
        new = [w for w in words if (w[1:] not in self.spaced if w[0] == " " else w not in self.plain)]
        for word, ids in zip(new, self._encode_words(new)):
            if word[0] == " ":
                self.spaced[word[1:]] = ids
            else:
                self.plain[word] = ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers.

        The pattern always splits before a space that something else follows, so the pieces
        between spaces are encoded once each, however often they occur.
        """
        if len(self.spaced) + len(self.plain) > KEPT_WORDS:
            self.spaced.clear()
            self.plain.clear()
        texts = texts.fill_null("")
        open_ = pc.match_substring_regex(texts, OPEN_SPACE)
        split = pc.split_pattern(pc.if_else(open_, "", texts), " ")
        starts, found = split.offsets.to_numpy(), split.flatten().dictionary_encode()
        places = found.indices.to_numpy().astype(np.int64)
        pieces = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        first = [pieces[i] for i in places[starts[:-1]]]  # no space comes before these
        for i in np.flatnonzero(open_.to_numpy(zero_copy_only=False)):
            first[i] = texts[i].as_py()
        new = [p for p in pieces if p not in self.spaced]
        split = [self.split(" " + p) for p in new]
        split_first = [self.split(t) for t in first]
        self._learn(split + split_first)
        self.spaced.update(zip(new, map(self._ids, split)))
        parts = [self.spaced[p] for p in pieces] + [self._ids(ws) for ws in split_first]
        places[starts[:-1]] = len(pieces) + np.arange(len(texts))
        joined = pa.array(parts, pa.large_binary()).take(pa.array(places))
        ends = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset :][starts]
        data = joined.buffers()[2].to_pybytes() if len(joined) else b""
        return [data[a:b] for a, b in pairwise(ends.tolist())]

    def decode(self, texts: list[bytes]) -> list[bytes]:
        """The bytes that each list of ids (as ``encode`` gives them) stands for."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) // 4
        ids = np.frombuffer(b"".join(texts), "<u4").astype(np.int32)
        self._fill("tokens", pa.table({
            "text": np.repeat(np.arange(len(texts), dtype=np.int32), sizes),
            "place": np.arange(len(ids), dtype=np.int32),
            "id": ids,
        }))
        found = self.db.sql(DECODE).to_arrow_table()
        out = [b""] * len(texts)
        for text, letters in zip(*(found.column(c).to_pylist() for c in ("text", "letters"))):
            out[text] = letters.encode("latin-1")
        return out


_coders: dict[int, DuckBpe] = {}


def _coder(ranks: Broadcast) -> DuckBpe:
    """This worker process's database, with the words it has learned in earlier tasks."""
    key = hash(ranks.value)
    if key not in _coders:
        _coders.clear()
        _coders[key] = DuckBpe(ranks.value)
    return _coders[key]


def _slices(column: pa.Array):
    """Where to cut a column of texts into parts of about TEXT_BYTES, at least one text each."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // TEXT_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(column)]
    return pairwise(cuts) if len(column) else ()


def encode_texts(docs: DataFrame, ranks: str | None = None, decode: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text of ``docs``; ids are little-endian unsigned
    32-bit integers, one after the other.

    With ``decode``, ``decoded`` holds the bytes that the ids stand for, to check the round trip.
    A null text counts as empty and has no ids. Repeated rows are all returned.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    held = load_ranks(docs.sparkSession, ranks)

    def encode(batches):
        for batch in batches:
            for start, end in _slices(batch.column("text")):
                rows = batch.slice(start, end - start)
                ids = _coder(held).encode(rows.column("text"))
                found = [rows.column("doc_id"), pa.array(ids, pa.binary())]
                if decode:
                    found.append(pa.array(_coder(held).decode(ids), pa.binary()))
                yield pa.RecordBatch.from_arrays(found, names=["doc_id", "ids", "decoded"][: len(found)])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary"
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"{schema}, decoded binary" if decode else schema
    )


def decode_ids(tokens: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id`` and ``decoded``, the bytes that the ``ids`` of each row stand for (null: none)."""
    require_columns(tokens, ["doc_id", "ids"], "tokens")
    held = load_ranks(tokens.sparkSession, ranks)

    def decode(batches):
        for batch in batches:
            for start, end in _slices(batch.column("ids")):
                rows = batch.slice(start, end - start)
                data = _coder(held).decode([x or b"" for x in rows.column("ids").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(data, pa.binary())], names=["doc_id", "decoded"]
                )

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, decoded binary")


def document_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every whole text of ``documents`` and decode it again: ``doc_id, n_tokens,
    ids_sha256, decoded_sha256``."""
    return encode_texts(read_table(spark, root, "documents"), decode=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
