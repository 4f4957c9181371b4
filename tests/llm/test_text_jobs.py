"""Corpus jobs against brute force on small made-up documents, odd rows included."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import (
    exact_dedup,
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    repeated_passages,
    token_files,
)
from ledgerline.llm.tokens import TextEncoder, load_vocabulary

SCHEMA = "doc_id bigint, text string, lang string, source string, n bigint, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _made_up_rows():
    """Invented texts: copies, near copies, shared passages, repeated rows, nulls and a long one.

    The extra columns ``n`` and ``kept`` have names that the jobs use themselves."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(30, 120))) for _ in range(25)]
    texts += [texts[0], texts[0].replace(" ", "\n \t"), texts[1], texts[1] + " end of it"]
    texts += [f"{texts[2]} {texts[3]}", "", " ", "short", "a b a b a b a b a b a b", None, None]
    texts += ["x" * 450, "same line\n" * 60, "ü€𝄞 " * 120, " ".join(rng.choices(words, k=6000))]
    near = texts[4].split()
    for i in range(8):
        near[5 * i] = "changed"
        texts.append(" ".join(near))
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 7, "x")
            for i, t in enumerate(texts)]
    return rows + [rows[0], rows[0], (None, "no id here", None, None, None, None)]


ROWS = _made_up_rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def token_ids(spark):
    tokenizer = Tokenizer.from_str(load_vocabulary(spark).value)
    return lambda text: np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4"
    )


def test_any_text_gets_the_ids_of_the_tokenizer(spark, token_ids):
    # Made-up texts: letters, marks, digits and white space of many kinds in any order.
    pieces = ["a", "B", "é", "ñ", "ª", "日本", "и", "\u0301", "\u00a0", "\u3000", "\x85", "\x1c", " ", " ",
              "  ", "\n", "\r\n", "\t", ".", "'s", "'ll", "1", "²", "_", "Ġ", "𝄞", "the", "ing", "x" * 210]
    rng = random.Random(5)
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 25))) for _ in range(3000)] + [None]
    small = TextEncoder(load_vocabulary(spark).value, cached_words=100)
    for i in range(0, len(texts), 500):
        ids, sizes = small.encode(pa.array(texts[i : i + 500], pa.string()))
        expected = [token_ids(t) for t in texts[i : i + 500]]
        assert sizes.tolist() == [len(x) for x in expected]
        assert ids.tolist() == np.concatenate(expected).tolist()


def test_a_full_encoder_keeps_words_that_come_back(spark, token_ids):
    small = TextEncoder(load_vocabulary(spark).value, cached_words=5)
    learned, learn = [], small._learn
    small._learn = lambda words: (learned.append(sorted(words)), learn(words))
    for text in ("so the first rare one", "so the second time", "so the last"):
        assert small.encode(pa.array([text]))[0].tolist() == token_ids(text).tolist()
    assert learned[1:] == [["second", "time"], ["last"]]
    assert "rare" not in small.words


def _order(row):
    return (row[0] is not None, row[0] or 0)


def test_token_files_round_trip(spark, docs, empty, token_ids, scratch):
    token_files.write_token_files(docs, f"{scratch}/ids")
    got = token_files.read_token_files(spark, f"{scratch}/ids").collect()
    got = sorted(got, key=lambda r: r["start"])
    start = 0
    for row, expected in zip(got, sorted(ROWS, key=_order), strict=True):
        ids = token_ids(expected[1])
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (expected[0], start, len(ids))
        assert row["ids"] == ids.tolist()
        start += len(ids)
    token_files.write_token_files(empty, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_packing_keeps_every_token_once(docs, empty, token_ids):
    rows = packing.pack_documents(docs).collect()
    expected = Counter()
    for row in ROWS:
        ids, start = token_ids(row[1]), 0
        for piece, size in enumerate([len(ids) % 1024 or 1024] + [1024] * ((len(ids) - 1) // 1024)):
            crc = zlib.crc32(ids[start : start + size].tobytes())
            expected[(row[0], piece, start, size, crc)] += 1
            start += size
    assert Counter(tuple(r)[:5] for r in rows) == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 1024) + 1
    assert packing.pack_documents(empty).count() == 0


def test_best_two_fit_replaces_the_smallest():
    counts = np.zeros(11, int)
    counts[[2, 3, 6]] = [2, 1, 1]  # greedy takes 6 and 3; 2 and 2 fit the gap better than 3
    patterns = packing.pack_lengths(counts, 10)
    assert sorted(sorted(lengths) for copies, lengths in patterns for _ in range(copies)) == [[2, 2, 6], [3]]
    counts = np.zeros(11, int)
    counts[[3, 4, 6]] = [1, 2, 1]  # 6 and 4 leave no gap, so nothing is replaced
    patterns = packing.pack_lengths(counts, 10)
    assert sorted(sorted(lengths) for copies, lengths in patterns for _ in range(copies)) == [[3, 4], [4, 6]]


def _plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_copies(docs, empty):
    groups = defaultdict(list)
    for row in ROWS:
        groups[_plain(row[1])].append(row[0])
    expected = Counter()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        for i, n in Counter(ids).items():
            for copy in range(n):
                expected[(i, keep, len(ids), i == keep and copy == 0, digest)] += 1
    assert Counter(map(tuple, exact_dedup.copy_report(docs).collect())) == expected
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(_plain(r["text"]) for r in kept.collect()) == sorted(groups)
    assert exact_dedup.copy_report(empty).count() == exact_dedup.drop_copies(empty).count() == 0


def test_near_duplicates_match_all_pairs(docs, empty):
    sets = []
    for row in ROWS:
        words = WORD.findall(row[1] or "")
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))})
    links = Counter()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            links[i] += i != j and (
                _plain(ROWS[i][1]) == _plain(ROWS[j][1])
                or a != {()} and len(a & b) >= 0.8 * len(a | b)
            )
    expected = Counter((row[0], links[i]) for i, row in enumerate(ROWS))
    got = near_duplicates.near_duplicate_report(docs).collect()
    assert Counter((r["doc_id"], r["n_links"]) for r in got) == expected
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    # One text of each class is left; rows with equal texts are not this job's to remove.
    left = {_plain(r["text"]) for r in kept.collect()}
    assert len(left) == len({r["class_id"] for r in got})
    assert near_duplicates.near_duplicate_report(empty).count() == 0


@pytest.mark.parametrize("sorted_places", [repeated_passages.SORTED_PLACES, 1])
def test_repeated_passages_match_brute_force(docs, empty, sorted_places):
    texts = [(r[1] or "").encode() for r in ROWS]
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    expected = Counter()
    for row, text in zip(ROWS, texts, strict=True):
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(b for b, g in zip(text, gone, strict=False) if not g)
        expected[(row[0], len(text), int((gone[1:] < gone[:-1]).sum()), kept)] += 1
    got = repeated_passages.remove_repeats(docs, sorted_places).collect()
    assert Counter(
        (r["doc_id"], r["n_bytes"], len(r["spans"]), bytes(r["kept"])) for r in got
    ) == expected
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_colliding_hashes_take_no_bytes(monkeypatch):
    # As if texts had been written to collide: all polynomial hashes are equal.
    zeros = lambda self, start, length: np.zeros(len(start), np.uint64)
    monkeypatch.setattr(repeated_passages._PrefixHashes, "__call__", zeros)
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcd", k=200)).encode() for _ in range(40)]
    sorter = repeated_passages.SuffixSorter(texts)
    assert not len(sorter.repeated(np.arange(40) * 200, np.zeros(40, int)))
    runs = [repeated_passages.text_anchors(t, b"key") for t in texts]
    assert len({int(r[3][0]) for r in runs}) == 1 and len({int(r[4][0]) for r in runs}) == 40


def test_many_copies_of_a_row_are_handled_once(spark):
    rng = random.Random(5)
    text = "".join(rng.choices("abcdefgh ", k=3_000))
    rows = [(i // 2, text) for i in range(4_000)] + [(-1, text[:1_000] + "x" * 100)]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"))
    kept = Counter(bytes(r["kept"]).decode() for r in found.collect())
    assert kept == {"": 4_000, "x" * 100: 1}


def test_quality_measures_match_plain_python(docs, empty):
    expected = Counter()
    for row in ROWS:
        text = row[1] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        expected[(row[0], len(words), sum(map(len, words)), len(lines) - len(set(lines)),
                  len(covered), failed)] += 1
    got = quality_rules.quality_verdicts(docs).collect()
    assert Counter((r["doc_id"], r["n_words"], r["word_chars"], r["n_dup_lines"],
                    r["n_repeat_words"], r["base_failed"]) for r in got) == expected
    assert not any(r["kept"] and r["base_failed"] for r in got)
    assert quality_rules.quality_verdicts(empty).count() == 0


def test_small_groups_face_the_limits_of_larger_ones(spark):
    # Made-up texts: 180 sources of two documents, a large one full of symbols, a rare language.
    rng = random.Random(6)

    def text(end=""):
        return " ".join("".join(rng.choices("abcdefgh", k=5)) + end for _ in range(60))

    odd = {0, 11, 22}
    rows = [(i, text("#$%" if i in odd else ""), "aa", f"s{i // 2}") for i in range(360)]
    rows += [(i, text("#$%"), "bb", "code") for i in range(360, 460)]
    rows += [(460, text("#$%"), "cc", None), (461, text(), "cc", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    got = quality_rules.quality_verdicts(docs).collect()
    assert len(got) == len(rows) and not any(r["base_failed"] for r in got)
    assert {r["doc_id"] for r in got if not r["kept"]} == odd | {460}


def test_mix_meets_its_targets(docs, empty):
    got = mixing.mix_documents(docs).collect()
    taken, target, largest, copies = Counter(), {}, Counter(), defaultdict(list)
    for r in got:
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
        copies[r["doc_id"]].append(r["copies"])
        assert 0 <= r["copies"] <= 2
    total = sum(len(WORD.findall(r[1] or "")) for r in ROWS)
    assert len(got) == len(ROWS) and sum(target.values()) == pytest.approx(1.5 * total)
    for source, words in target.items():
        assert taken[source] == pytest.approx(words, abs=largest[source] / 2)
    mixed = mixing.take_mix(docs)
    rows = Counter(tuple(r) for r in mixed.collect())
    assert mixed.columns == docs.columns and set(rows) <= set(ROWS)
    for row, n in Counter(ROWS).items():
        if n == 1:
            assert rows[row] == copies[row[0]][0]
        else:  # repeated rows are taken equally often
            assert rows[row] % n == 0 and abs(rows[row] - sum(copies[row[0]])) <= n / 2
    assert mixing.take_mix(empty).count() == 0


def test_multipliers_match_a_plain_solver(spark):
    # Made-up counts of documents by size for three sources; the last must give all it has.
    sizes = {0: {10: 5, 200: 3}, 1: {1: 40, 7: 2, 900: 1}, 2: {5: 4}}
    wanted = {0: 0.4, 1: 1.7, 2: 2.0}
    sources = []
    for place, counts in sizes.items():
        words = sum(size * n for size, n in counts.items())
        sources.append({"words": words, "mean": words / sum(counts.values()), "target": wanted[place] * words})
    start = 1.0986
    found = mixing._multipliers(
        spark.createDataFrame([(p, s, n) for p in sizes for s, n in sizes[p].items()],
                              "place int, size bigint, n bigint"), sources, start, 2)
    for place in (0, 1):
        low, high = -100.0, 100.0
        for _ in range(200):
            tilt = (low + high) / 2
            words = sum(n * size * 2 / (1 + np.exp(-start - tilt * size / sources[place]["mean"]))
                        for size, n in sizes[place].items())
            low, high = (low, tilt) if words > sources[place]["target"] else (tilt, high)
        assert found[place] == pytest.approx(tilt, rel=1e-3)
    assert found[2] == np.inf


def test_targets_stop_at_twice_their_source():
    assert mixing.share_targets([10, 100, 100], [3, 1, 2], 315, 2) == pytest.approx([20, 98.333333, 196.666667])
    assert mixing.share_targets([0, 0], [3, 1], 0, 2) == [0, 0]


def test_token_files_keep_their_layout(docs, tmp_path):
    token_files.write_token_files(docs, f"{tmp_path}/ids")
    files = [pq.ParquetFile(f) for f in sorted(tmp_path.glob("ids/*.parquet"))]
    assert sum(f.metadata.num_rows for f in files) == len(ROWS)
    for file in (f for f in files if f.metadata.num_rows):
        group = file.metadata.row_group(0)
        columns = {group.column(i).path_in_schema.split(".")[0]: group.column(i) for i in range(group.num_columns)}
        assert any("DICTIONARY" in e for e in columns["ids"].encodings)
        assert {c.compression for c in columns.values()} == {"ZSTD"}
        assert all(c.has_offset_index and c.has_column_index for c in columns.values())
        assert group.total_byte_size <= 40 << 20
