"""Language identification with a linear-chain conditional random field over words.

Every word gets a language, so a text that switches languages is labelled run by run. A word's
features are its beginnings and endings, its character trigrams and, for frequent words, the word
itself; learned transitions say how likely the language changes from one word to the next.
Forward-backward gives each word's probabilities, and a document gets the language with the
largest mean.

A text is cut into chains of ``CHAIN`` words, so that thousands of them advance together in numpy.
What the words before and after a chain say is carried into it, so every word gets the
probabilities that one chain over the whole text would give.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import small_side
from ledgerline.sources.tables import read_table, require_columns

WORD = re.compile(r"[^\W\d_]+")
CHAIN = 64
FEATURE_BITS = 18
LEXICON = 2_000
#: At most this many different labelled texts of each language are learned from, chosen by a hash.
TRAIN_DOCS = 250
TRAIN_CHAINS = 2_000
#: How often a training chain changes language, to teach the transitions code-switching.
SWITCH_RATE = 0.05
CACHED_WORDS = 200_000


def word_features(word: str, lexicon: frozenset[str] | set[str]) -> list[int]:
    """Hashed features of a lower-case word."""
    padded = f"^{word}$"
    parts = [f"<{word[:n]}" for n in (1, 2, 3)] + [f">{word[-n:]}" for n in (1, 2, 3)]
    parts += [padded[i : i + 3] for i in range(len(padded) - 2)]
    if word in lexicon:
        parts.append(f"={word}")
    return [zlib.crc32(p.encode("utf-8", "replace")) >> (32 - FEATURE_BITS) for p in parts]


def chain_messages(emit: np.ndarray, mask: np.ndarray, moves: np.ndarray, links: np.ndarray):
    """What the rest of a text says about the first and the last word of each of its chains.

    ``links`` has the number of chains of every text; they follow each other in ``emit``.
    """
    n, steps, k = emit.shape
    before, after = np.ones((2, n, k), emit.dtype)
    own = np.flatnonzero(np.repeat(links > 1, links))
    through = np.zeros((n, k, k), emit.dtype)  # from the first word of a chain to its last
    now = emit[own, 0, :, None] * np.eye(k, dtype=emit.dtype)
    for t in range(1, steps):
        nxt = (now.reshape(-1, k) @ moves).reshape(now.shape) * emit[own, t, None]
        nxt /= nxt.sum((1, 2), keepdims=True)
        now = np.where(mask[own, t, None, None], nxt, now)
    through[own] = now
    first = np.cumsum(links) - links
    for j in range(1, links.max(initial=0)):
        live = links > j
        row = first[live] + j
        said = np.einsum("ni,nij->nj", before[row - 1], through[row - 1]) @ moves
        before[row] = said / said.sum(1, keepdims=True)
        row = (first + links)[live] - j
        said = np.einsum("nij,nj->ni", through[row], after[row]) @ moves.T
        after[row - 1] = said / said.sum(1, keepdims=True)
    return before, after


def forward_backward(emit: np.ndarray, mask: np.ndarray, moves: np.ndarray, before=1, after=1):
    """Marginals of every word, and expected moves between languages.

    ``emit`` (chains, words, languages) and ``moves`` (languages, languages) are potentials, not
    logarithms; ``mask`` marks real words, which fill each chain from its start. ``before`` and
    ``after`` are what is known about the first and the last word of each chain from outside it.
    """
    n, steps, k = emit.shape
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    now = emit[:, 0] * before
    now /= now.sum(1, keepdims=True)
    ahead[:, 0] = now
    for t in range(1, steps):
        now = (now @ moves) * emit[:, t]
        now /= now.sum(1, keepdims=True)
        ahead[:, t] = now
    back[:, -1] = after
    now = back[:, -1]
    for t in range(steps - 2, -1, -1):
        nxt = (emit[:, t + 1] * now) @ moves.T
        now = np.where(mask[:, t + 1, None], nxt / nxt.sum(1, keepdims=True), 1)
        back[:, t] = now
    marginals = ahead * back
    marginals /= marginals.sum(2, keepdims=True)
    return marginals, ahead, back


class LanguageModel:
    """Learned weights of features and moves for a list of languages."""

    def __init__(self, languages: list[str], lexicon: set[str], weights, moves):
        self.languages, self.lexicon = languages, lexicon
        self.weights, self.moves = weights.astype(np.float32), moves.astype(np.float32)
        self.known: dict[str, int] = {}
        self.emits = np.ones((1024, len(languages)), np.float32)

    def __getstate__(self):
        return self.__dict__ | {"known": {}, "emits": self.emits[:1024]}

    def _emissions(self, words: list[str]) -> np.ndarray:
        """Potentials of every word; each distinct word is computed once and remembered."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = list(set(words).difference(self.known))
        if new:
            found = [word_features(w, self.lexicon) for w in new]
            starts = np.cumsum([0, *map(len, found[:-1])])
            flat = np.fromiter(chain.from_iterable(found), np.int64)
            sums = np.add.reduceat(self.weights[flat], starts, axis=0)
            first = len(self.known)
            while len(self.emits) < first + len(new):
                self.emits = np.concatenate([self.emits, np.ones_like(self.emits)])
            top = sums.max(1, keepdims=True)
            self.emits[first : first + len(new)] = np.exp(np.maximum(sums - top, -30))
            self.known.update(zip(new, range(first, first + len(new)), strict=True))
        return self.emits[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def word_marginals(self, texts: list[list[str]]) -> list[np.ndarray]:
        """For each text (a list of lower-case words), one row of probabilities per word."""
        sizes = np.array([len(t) for t in texts])
        words = list(chain.from_iterable(texts))
        if not words:
            return [np.zeros((0, len(self.languages)), np.float32) for _ in texts]
        text = np.repeat(np.arange(len(texts)), sizes)
        place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        links = -(-sizes // CHAIN)
        row = (np.cumsum(links) - links)[text] + place // CHAIN
        emit = np.ones((links.sum(), CHAIN, len(self.languages)), np.float32)
        mask = np.zeros(emit.shape[:2], bool)
        emit[row, place % CHAIN] = self._emissions(words)
        mask[row, place % CHAIN] = True
        moves = np.exp(self.moves)
        around = chain_messages(emit, mask, moves, links)
        found = forward_backward(emit, mask, moves, *around)[0][row, place % CHAIN]
        return np.split(found, np.cumsum(sizes)[:-1])


def _training_chains(texts: list[list[list[str]]], rng) -> tuple[list[str], np.ndarray]:
    """Chains of words that switch language now and then, and the language of each word."""
    words, labels = [], []
    for _ in range(TRAIN_CHAINS):
        left, lang = CHAIN, rng.integers(len(texts))
        while left:
            run = int(min(left, rng.geometric(SWITCH_RATE)))
            source = texts[lang][rng.integers(len(texts[lang]))]
            at = rng.integers(max(1, len(source) - run))
            piece = source[at : at + run]
            words += piece
            labels += [lang] * len(piece)
            left -= len(piece)
            lang = rng.integers(len(texts))
    return words, np.array(labels)


def fit_language_model(
    texts: dict[str, list[str]], steps: int = 60, rate: float = 0.3, decay: float = 1e-4
) -> LanguageModel:
    """Learn from whole texts of one language each, by gradient ascent on the likelihood."""
    languages = sorted(texts)
    split = [[w for t in texts[x] if (w := WORD.findall(t.lower()))] for x in languages]
    counts = Counter(chain.from_iterable(chain.from_iterable(split)))
    lexicon = {w for w, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:LEXICON]}
    k = len(languages)
    words, labels = _training_chains(split, np.random.default_rng(0))
    found = [word_features(w, lexicon) for w in words]
    flat = np.fromiter(chain.from_iterable(found), np.int64)
    sizes = np.array([len(f) for f in found])
    starts, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(words)), sizes)
    used, flat = np.unique(flat, return_inverse=True)
    truth = np.eye(k)[labels].reshape(-1, CHAIN, k)
    seen_moves = np.einsum("ntj,ntk->jk", truth[:, :-1], truth[:, 1:])
    w, m = np.zeros((len(used), k)), np.zeros((k, k))
    past_w, past_m = np.full_like(w, 1e-8), np.full_like(m, 1e-8)
    mask = np.ones(truth.shape[:2], bool)
    for _ in range(steps):
        sums = np.add.reduceat(w[flat], starts, axis=0)
        emit = np.exp(np.maximum(sums - sums.max(1, keepdims=True), -30)).reshape(truth.shape)
        moves = np.exp(m)
        marginals, ahead, back = forward_backward(emit, mask, moves)
        pairs = ahead[:, :-1, :, None] * moves * (emit * back)[:, 1:, None, :]
        pairs /= pairs.sum((2, 3), keepdims=True)
        miss = (truth - marginals).reshape(-1, k)
        g = np.stack([np.bincount(flat, miss[owner, j], len(used)) for j in range(k)], 1)
        g = g / len(words) - decay * w
        gm = (seen_moves - pairs.sum((0, 1))) / len(words) - decay * m
        past_w += g**2
        past_m += gm**2
        w += rate * g / np.sqrt(past_w)
        m += rate * gm / np.sqrt(past_m)
    weights = np.zeros((1 << FEATURE_BITS, k))
    weights[used] = w
    return LanguageModel(languages, lexicon, weights, m)


def train_language_model(labelled: DataFrame, per_language: int = TRAIN_DOCS):
    """Learn from ``labelled`` (``text``, ``lang``); None if no row has both a word and a label.

    The driver holds at most ``per_language`` texts of each language: those with the lowest hashes,
    chosen for all languages in one pass.
    """
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select(
        "lang", "text", F.xxhash64("text").alias("order")
    )
    lowest = Window.partitionBy("lang").orderBy("order")
    chosen = (
        known.select("lang", "order").distinct()
        .withColumn("place", F.row_number().over(lowest))
        .where(F.col("place") <= per_language)
        .drop("place")
    )
    found = known.join(small_side(chosen), ["lang", "order"]).dropDuplicates(["lang", "order"])
    texts: dict[str, list[str]] = {}
    for r in found.orderBy("lang", "order").collect():
        texts.setdefault(r["lang"], []).append(r["text"])
    texts = {lang: own for lang, own in texts.items() if any(WORD.search(t) for t in own)}
    return fit_language_model(texts) if texts else None


def label_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """One row per input row: ``doc_id, lang_pred, score`` and ``switches``.

    ``score`` is the mean probability of the language over all words; ``switches`` counts the
    places where the most likely language changes. Texts that are null or have no letter get
    ``und``, 0 and 0, and so does every text without a model.
    """
    require_columns(docs, ["doc_id", "text"], "documents")

    @F.pandas_udf("lang_pred string, score double, switches int")
    def label(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for i in range(0, len(texts), 250):
            words = [
                WORD.findall(t.lower()) if t and model else [] for t in texts.iloc[i : i + 250]
            ]
            words = [
                w if any(c.isalpha() for x in w for c in x) else [] for w in words
            ]
            for found in model.word_marginals(words) if model else words:
                if not len(found):
                    rows.append(("und", 0.0, 0))
                    continue
                means, best = found.mean(0, dtype=np.float64), found.argmax(1)
                top = int(means.argmax())
                rows.append((model.languages[top], min(1.0, float(means[top])),
                             int((best[1:] != best[:-1]).sum())))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "switches"])

    return docs.select("doc_id", label("text").alias("found")).select("doc_id", "found.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out.

    A document is held out if the crc32 of its id leaves 1 when divided by 3.
    """
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1,
                          F.lit(False))
    model = train_language_model(docs.where(~held_out))
    return label_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "switches"
    )
