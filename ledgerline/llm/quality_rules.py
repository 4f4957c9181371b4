"""Quality rules whose limits come from the corpus itself.

A fixed cut-off that suits English news drops good German or good code. Here every language and
source gets its own limits: mergeable quantile sketches (one small sketch per task and group,
merged by Spark) estimate the quartiles of each measure, and a document fails when it lies far
outside the usual range of its group. The quartiles of a few documents follow any odd one among
them, so small groups take the limits of their language, and those of a rare language the limits
of the whole corpus. Two plain rules come first: too few words, or too much of the text repeating
itself.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import small_side
from ledgerline.settings import staged
from ledgerline.sources.tables import read_table, require_columns

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: How far outside its group's quartiles a measure may lie, as a multiple of their distance.
REACH = 3.0
#: Measures of a document, and the least distance between quartiles that is assumed for each, so
#: that a group of nearly identical documents does not condemn small differences.
MEASURES = {
    "chars_per_word": ("word_chars / nullif(n_words, 0)", 1.0),
    "symbol_share": ("n_symbols / nullif(word_chars, 0)", 0.02),
    "dup_line_share": ("n_dup_lines / nullif(n_lines, 0)", 0.1),
    "repeat_share": ("n_repeat_words / nullif(n_words, 0)", 0.1),
}
SKETCH_ACCURACY = 1000
#: Limits are learned from at least this many documents, if the corpus has them.
LEAST_DOCS = 100


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts behind the rules, for every whole text.

    A word is a run of characters other than ASCII white space. ``n_repeat_words`` counts the
    words in 3-word windows found twice or more in the text: the windows are sorted by hash
    together with their places, so that equal ones meet, and the places of those that have an
    equal neighbour cover up to three words each. A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id",
        "lang",
        "source",
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
    )
    counted = split.selectExpr(
        "doc_id",
        "lang",
        "source",
        "size(words) AS n_words",
        "word_chars",
        "n_symbols",
        "size(lines) AS n_lines",
        "size(lines) - size(array_distinct(lines)) AS n_dup_lines",
        """CASE WHEN size(words) > 3 THEN transform(sequence(0, size(words) - 3),
             i -> xxhash64(words[i], words[i + 1], words[i + 2])) END AS windows""",
    )
    placed = counted.selectExpr(
        "*",
        """CASE WHEN size(array_distinct(windows)) < size(windows)
             THEN sort_array(transform(windows, (h, i) -> struct(h, i))) END AS placed""",
    ).drop("windows")
    repeated = placed.selectExpr(
        "*",
        """sort_array(transform(filter(placed, (x, k) ->
             coalesce(get(placed, k - 1).h = x.h, false)
             OR coalesce(get(placed, k + 1).h = x.h, false)), x -> x.i)) AS places""",
    ).drop("placed")
    covered = """coalesce(aggregate(transform(places, (p, k) ->
        least(3, coalesce(get(places, k + 1) - p, 3))), 0, (a, b) -> a + b), 0)"""
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    return repeated.selectExpr(
        "doc_id",
        "lang",
        "source",
        *[f"CAST({c} AS BIGINT) AS {c}" for c in counts],
        f"CAST({covered} AS BIGINT) AS n_repeat_words",
    )


def group_quartiles(passed: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """``of_lang, of_source`` and the quartiles of every measure that hold for the group.

    They are those of the group, of its language or of all rows: the first with ``least_docs``.
    """
    pools = staged(
        passed.groupingSets([["lang", "source"], ["lang"], []], "lang", "source").agg(
            F.grouping_id().alias("level"),
            F.count(F.lit(1)).alias("n"),
            F.struct(*[
                F.percentile_approx(m, [0.25, 0.75], SKETCH_ACCURACY).alias(m) for m in MEASURES
            ]).alias("own"),
        ),
        "quartiles",
    )
    languages = pools.where("level = 1").selectExpr("lang AS any_lang", "n AS n_lang", "own AS by_lang")
    corpus = pools.where("level = 3").selectExpr("own AS overall")
    return (
        pools.where("level = 0")
        .join(languages, F.expr("lang <=> any_lang"))
        .crossJoin(F.broadcast(corpus))  # one row
        .selectExpr(
            "lang AS of_lang",
            "source AS of_source",
            f"""CASE WHEN n >= {least_docs} THEN own WHEN n_lang >= {least_docs} THEN by_lang
                 ELSE overall END AS held""",
        )
        .select("of_lang", "of_source", "held.*")
    )


def quality_verdicts(
    docs: DataFrame, reach: float = REACH, least_docs: int = LEAST_DOCS
) -> DataFrame:
    """One row per input row: ``doc_id``, the counts, ``base_failed`` and ``kept``.

    Null languages and sources form groups of their own. Limits are learned from the documents
    that pass the two plain rules.
    """
    require_columns(docs, ["doc_id", "text", "lang", "source"], "documents")
    failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    judged = staged(
        text_measures(docs).selectExpr(
            "*", f"{failed} AS base_failed", *[f"{x} AS {m}" for m, (x, _) in MEASURES.items()]
        ),
        "text_measures",
    )
    limits = small_side(
        group_quartiles(judged.where("NOT base_failed"), least_docs).selectExpr(
            "of_lang",
            "of_source",
            *[
                f"{m}[{i}] {sign} {reach} * greatest({m}[1] - {m}[0], {least}) AS {side}_{m}"
                for m, (_, least) in MEASURES.items()
                for i, sign, side in ((0, "-", "low"), (1, "+", "high"))
            ],
        )
    )
    usual = " AND ".join(f"coalesce({m} BETWEEN low_{m} AND high_{m}, true)" for m in MEASURES)
    return judged.join(
        limits, F.expr("lang <=> of_lang AND source <=> of_source"), "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        f"NOT base_failed AND {usual} AS kept",
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts over all of ``documents``."""
    return quality_verdicts(read_table(spark, root, "documents"))
