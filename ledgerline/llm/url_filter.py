"""URL filtering: rules first, then gradient-boosted trees on how the URL looks.

The trees see only lexical features (length, depth, digits, character entropy, hyphens,
parameters, and how often labelled URLs with the same suffix were bad), so they also judge sites
that nobody has listed. They learn from labelled URLs.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import small_side
from ledgerline.settings import checkpoint_root
from ledgerline.sources.tables import read_table, require_columns

#: (host, path, verdict): fits the host and its subdomains where the URL's path starts so.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
#: Words that label a URL as bad when its host has one between dots or hyphens.
BAD_SITE_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "xxx")
#: The trees are fitted to at most this many labelled URLs, chosen by a hash.
TRAIN_ROWS = 50_000
FEATURES = ("length", "host_length", "depth", "digits", "entropy", "hyphens", "parameters",
            "suffix_urls", "suffix_bad")


def url_parts(urls: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII lower case) and ``path``; both are empty without a ``://``."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)"))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return urls.withColumns({
        "host": F.coalesce(F.translate(host, upper, lower), F.lit("")),
        "path": F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")),
    })


def _lexical(urls: DataFrame) -> DataFrame:
    url, host = F.coalesce("url", F.lit("")), F.col("host")
    count = "length(host) - length(replace(host, c, ''))"
    return urls.withColumns({
        "length": F.length(url).cast("double"),
        "host_length": F.length(host).cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "digits": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": F.expr(f"""aggregate(array_distinct(split(host, '')), 0D, (sum, c) ->
            sum - CASE WHEN c = '' THEN 0D ELSE ({count}) / length(host)
                * ln(({count}) / length(host)) END)"""),
        "hyphens": F.regexp_count(host, F.lit("-")).cast("double"),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
        "suffix": F.element_at(F.split(host, r"\."), -1),
    })


def judge_urls(
    urls: DataFrame, labelled: DataFrame, rules: tuple = RULES, train_rows: int = TRAIN_ROWS
) -> DataFrame:
    """``urls`` (any columns, with ``url``) with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest rule that fits decides; the trees decide the rest, learned from ``labelled``
    (``url``, ``bad`` 0 or 1). A URL without a host is blocked, since nothing can be fetched
    from it. If the labelled URLs are all alike, every URL gets their label (none: allowed).
    """
    checkpoint_root(urls.sparkSession)
    parts = url_parts(urls.select(F.struct(*[F.col(f"`{c}`") for c in urls.columns]).alias("row"),
                                  "url"))
    rule = verdict = F.lit(None).cast("string")
    for host, path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col(
            "path"
        ).startswith(path)
        rule = F.when(fits, host + path).otherwise(rule)
        verdict = F.when(fits, says).otherwise(verdict)
    known = labelled.where("url IS NOT NULL AND bad IN (0, 1)").select(
        "url", F.col("bad").cast("double").alias("bad")
    )
    train = _lexical(url_parts(known.orderBy(F.xxhash64("url"), "url").limit(train_rows)))
    suffixes = small_side(_lexical(url_parts(known)).groupBy("suffix").agg(
        F.count("bad").cast("double").alias("suffix_urls"), F.avg("bad").alias("suffix_bad")
    ))
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

    def vectors(df: DataFrame) -> DataFrame:
        return assemble.transform(
            df.join(suffixes, "suffix", "left").fillna(0.0, ["suffix_urls", "suffix_bad"])
        )

    kinds = [r["bad"] for r in train.select("bad").distinct().collect()]
    judged = _lexical(parts.withColumns({"rule": rule, "says": verdict}))
    if len(kinds) == 2:
        trees = GBTClassifier(labelCol="bad", maxDepth=4, maxIter=20, seed=7)
        model = trees.fit(vectors(train).select("features", "bad"))
        judged = model.transform(vectors(judged)).withColumn(
            "bad", vector_to_array("probability")[1] >= 0.5
        )
    else:
        judged = judged.withColumn("bad", F.lit(kinds == [1.0]))
    learned = F.when(F.col("bad") | (F.col("host") == ""), "block").otherwise("allow")
    return judged.select("row.*", "host", "path", "rule", F.coalesce("says", learned).alias("verdict"))


def labelled_by_site_words(urls: DataFrame, words: tuple = BAD_SITE_WORDS) -> DataFrame:
    """``url, bad``: URLs whose host contains one of ``words`` are labelled bad."""
    found = F.col("host").rlike(rf"(^|[.-])({'|'.join(words)})([.-]|$)")
    return url_parts(urls.select("url").where("url IS NOT NULL")).select(
        "url", found.cast("int").alias("bad")
    )


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on the URL of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, labelled_by_site_words(pages)).select(
        "page_id", "host", "path", "rule", "verdict"
    )
