"""Learned corpus jobs on made-up texts and URLs: accuracy on rows they did not see."""

import itertools
import random

import numpy as np

from ledgerline.llm import language_id, toxicity, url_filter

SOUNDS = {"aa": ["ka", "to", "mi", "ren"], "bb": ["sch", "ung", "ver", "ei"]}


def _text(rng, lang, n=40):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_languages_of_unseen_and_mixed_texts(spark):
    rng = random.Random(1)
    rows = [(_text(rng, lang), lang) for lang in SOUNDS for _ in range(30)] + [(None, "aa"), ("x", None)]
    model = language_id.train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    texts = [_text(rng, lang) for lang in SOUNDS for _ in range(10)]
    texts += [_text(rng, "aa", 30) + " " + _text(rng, "bb", 10), None, "", "12 34 !", _text(rng, "bb", 9000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: r for r in language_id.label_languages(docs, model).collect()}
    assert [got[i]["lang_pred"] for i in range(20)] == ["aa"] * 10 + ["bb"] * 10
    assert (got[20]["lang_pred"], got[20]["switches"]) == ("aa", 1)
    assert all((got[i]["lang_pred"], got[i]["score"]) == ("und", 0.0) for i in (21, 22, 23))
    assert got[24]["lang_pred"] == "bb" and all(0 <= r["score"] <= 1 for r in got.values())
    nothing = language_id.label_languages(docs, None).select("lang_pred").distinct().collect()
    assert [r[0] for r in nothing] == ["und"]


def test_words_know_their_whole_text():
    rng = np.random.default_rng(8)
    weights = rng.normal(0, 0.2, (1 << language_id.FEATURE_BITS, 3))
    model = language_id.LanguageModel(["a", "b", "c"], set(), weights, rng.normal(0, 1, (3, 3)) + 3 * np.eye(3))
    words = _text(random.Random(8), "aa", 700).split()
    texts = [words[:n] for n in (200, 0, 64, 1, 128, 65, 700)]
    for text, found in zip(texts, model.word_marginals(texts), strict=True):
        assert len(found) == len(text)
        if text:
            emit = model._emissions(text)[None]
            mask = np.ones(emit.shape[:2], bool)
            whole = language_id.forward_backward(emit, mask, np.exp(model.moves))[0][0]
            assert np.allclose(found, whole, atol=1e-4)


def test_marginals_match_all_label_sequences():
    rng = np.random.default_rng(3)
    emit, moves = rng.uniform(0.1, 1, (1, 5, 3)), rng.uniform(0.1, 1, (3, 3))
    expected = np.zeros((5, 3))
    for labels in itertools.product(range(3), repeat=5):
        weight = np.prod([emit[0, t, x] for t, x in enumerate(labels)])
        weight *= np.prod([moves[x, y] for x, y in itertools.pairwise(labels)])
        expected[range(5), labels] += weight
    expected /= expected.sum(1, keepdims=True)
    assert np.allclose(language_id.forward_backward(emit, np.ones((1, 5), bool), moves)[0][0], expected)


def test_languages_are_learned_from_different_texts(spark, monkeypatch):
    # Made-up texts, each of them 50 times.
    rng = random.Random(7)
    texts = [_text(rng, "aa", 5) for _ in range(20)]
    monkeypatch.setattr(language_id, "fit_language_model", lambda texts: texts)
    rows = spark.createDataFrame([(t, "aa") for t in texts * 50], "text string, lang string")
    learned = language_id.train_language_model(rows, per_language=10)["aa"]
    assert len(learned) == len(set(learned)) == 10


def test_toxic_words_are_found_with_any_ending(spark):
    # Made-up insults: words that begin with "grumf" or "zortle".
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(300):
        words = _text(rng, rng.choice(list(SOUNDS)), rng.choice([20, 60, 400])).split()
        if i % 4 == 0:
            for _ in range(rng.randint(2, 6)):
                words.insert(rng.randrange(len(words)), rng.choice(["grumf", "zortle"]) + rng.choice("abcdef"))
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(i % 4 == 0)))
    rows += [(300, None, "x"), (301, "", "x"), (None, "ka to", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    known = spark.createDataFrame(labels[:200] + [(None, 1), (5, None)], "doc_id bigint, toxic int")
    model = toxicity.train_toxicity(docs, known)
    got = {r["doc_id"]: r for r in toxicity.grade_documents(docs, model).collect()}
    assert [i for i in range(200, 300) if got[i]["toxic"]] == list(range(200, 300, 4))
    assert not any(got[i]["toxic"] for i in (300, 301, None))
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 75
    unlabelled = toxicity.train_toxicity(docs, known.limit(0))
    assert toxicity.drop_toxic(docs, unlabelled).count() == len(rows)


def test_toxicity_keeps_the_ratio_of_all_labels(spark, monkeypatch):
    # Made-up texts: of those with "grumf" a sixth are toxic, of all a tenth.
    rng = random.Random(5)
    rows = []
    for i in range(2000):
        toxic = i % 10 == 0
        said = i // 10 % 5 < 3 if toxic else i % 3 == 1
        rows.append((i, _text(rng, "aa", 12) + (" grumf" if said else ""), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    monkeypatch.setattr(toxicity, "TRAIN_CLEAN", 200)
    model = toxicity.train_toxicity(docs, docs.select("doc_id", "toxic"))  # docs has a toxic column too
    fresh = spark.createDataFrame([(0, "grumf"), (1, "")], "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in toxicity.grade_documents(fresh, model).collect()}
    assert got[0]["severity"] > got[1]["severity"] and not got[0]["toxic"]


def test_rare_suffixes_are_known_from_all_labelled_urls(spark):
    # Made-up URLs that differ only in their suffix: half of the 60 suffixes are bad.
    rng = random.Random(9)
    suffixes = [f"{a}{b}" for a in "abcdef" for b in "klmnopqrst"]

    def url(suffix):
        return f"http://{''.join(rng.choices('abcdefgh', k=6))}.{suffix}/x"

    known = [(url(s), i % 2) for i, s in enumerate(suffixes) for _ in range(10)]
    fresh = [url(s) for s in suffixes]
    got = {r["url"]: r["verdict"] for r in url_filter.judge_urls(
        spark.createDataFrame([(u,) for u in fresh], "url string"),
        spark.createDataFrame(known, "url string, bad int"), rules=(), train_rows=40,
    ).collect()}
    assert [got[u] for u in fresh] == ["allow", "block"] * 30


def test_url_rules_and_trees(spark):
    # Made-up URLs: bad sites have two hyphens and digits in their names.
    rng = random.Random(4)

    def url(bad):
        name = "".join(rng.choices("abcdefgh", k=6))
        name = f"{name[:3]}-{rng.randint(10, 99)}-{name[3:]}" if bad else name
        return f"http://{name}.test.com/en/{rng.randint(1, 99)}"

    known = [(url(i % 3 == 0), int(i % 3 == 0)) for i in range(300)] + [(None, 1)]
    fresh = [url(i % 2 == 0) for i in range(40)]
    fixed = {
        "https://A.Example.NET/en/1?x=1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://a.example.net/de/#top": ("a.example.net", "/de/", "net/", "block"),
        "http://example.com/de/7": ("example.com", "/de/7", "example.com/de/", "block"),
        "http://www.test.org/fr/": ("www.test.org", "/fr/", "org/fr/", "allow"),
        "no scheme": ("", "", None, "block"),
        "http://badexample.net?q=/en/": ("badexample.net", "", None, None),
        None: ("", "", None, "block"),
    }
    urls = spark.createDataFrame([(u, "h") for u in [*fresh, *fixed]], "url string, length string")
    labelled = spark.createDataFrame(known, "url string, bad int")
    got = {r["url"]: r for r in url_filter.judge_urls(urls, labelled).collect()}
    assert [got[u]["verdict"] for u in fresh] == ["block", "allow"] * 20
    for u, (host, path, rule, verdict) in fixed.items():
        assert (got[u]["host"], got[u]["path"], got[u]["rule"]) == (host, path, rule)
        assert verdict is None or got[u]["verdict"] == verdict
    assert url_filter.judge_urls(urls.limit(0), labelled.limit(0)).count() == 0
