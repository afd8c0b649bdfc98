"""URL filter: a short list of rules, and a classifier for what no rule covers.

The classifier is a logistic regression on hashed character n-grams of host and
path.  It learns from a small table of labelled URLs, and the rules can label one.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import written

# (verdict, host, path): a rule fits its host and all subdomains below the path.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
GRAM = 4
BUCKETS = 1 << 14
LABELLED_ROWS = 20_000


def with_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty without ``://``."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": host, "path": F.regexp_extract(text, pattern, 2)})


def matching_rule(rules: list[tuple[str, str, str]] = RULES) -> Column:
    """(verdict, rule) of the longest rule that fits ``host`` and ``path``, else null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(host + path).alias("rule"))).otherwise(found)
    return found


def _with_features(urls: DataFrame) -> DataFrame:
    """Add hashed n-grams of ``host`` and ``path``, their borders marked."""
    text = F.concat(F.lit("^"), "host", F.lit("|"), "path", F.lit("$"))
    grams = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text) - GRAM + 1, F.lit(1))), lambda i: F.substring(text, i, F.lit(GRAM))
    )
    return HashingTF(numFeatures=BUCKETS, binary=True, inputCol="__grams", outputCol="__features").transform(
        urls.withColumn("__grams", grams)
    )


def classify(urls: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``__predicted`` (allow or block) to rows with ``host`` and ``path``.

    ``labelled`` has ``host``, ``path`` and ``verdict``.  With labels of one
    kind only, everything gets that one; with none, everything is allowed.
    """
    kinds = [r.verdict for r in labelled.select("verdict").distinct().collect()]
    if len(kinds) < 2:
        return urls.withColumn("__predicted", F.lit(kinds[0] if kinds else "allow"))
    training = _with_features(labelled).withColumn("__label", (F.col("verdict") == "block").cast("double"))
    model = LogisticRegression(
        featuresCol="__features", labelCol="__label", predictionCol="__block", probabilityCol="", rawPredictionCol="",
        regParam=0.001, maxIter=30,
    ).fit(training)
    scored = model.transform(_with_features(urls))
    return scored.withColumn("__predicted", F.when(F.col("__block") == 1, "block").otherwise("allow")).drop(
        "__grams", "__features", "__block"
    )


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict``: the rule's, else the classifier's.

    The classifier learns from at most ``labelled_rows`` distinct URLs that rules cover.
    A null URL, or one without ``://``, has an empty host and path and is judged
    as such; repeated rows stay; columns of the four names are replaced, others kept.
    An empty table gives an empty one.
    """
    parts = with_parts(pages).withColumn("__found", matching_rule(rules))
    labelled = (
        parts.where("__found is not null")
        .select("host", "path", F.col("__found.verdict").alias("verdict"))
        .distinct()
        .orderBy(F.xxhash64("host", "path"))
        .limit(labelled_rows)
    )
    # Written, as every pass of the fit reads them.
    judged = classify(parts, written(labelled, "labelled-urls"))
    return judged.withColumns(
        {"rule": F.col("__found.rule"), "verdict": F.coalesce("__found.verdict", "__predicted")}
    ).drop("__found", "__predicted")
