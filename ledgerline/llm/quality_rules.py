"""Quality rules for documents, learned as a decision list from labelled ones.

Each document gets a handful of plain statistics.  Sequential covering turns the
labelled ones into an ordered list of rules: grow a conjunction of thresholds
that singles out bad documents, cut it back on rows held out, keep it if it is
still precise there, set aside what it covers, and go on.  The list becomes a
Spark conditional expression that anyone can read, and is applied to all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Statistics that rules may test: shares per word or per character of words.
FEATURES = {
    "n_words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "capitals_share": "n_capitals / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "digits_share": "n_digits / greatest(word_chars, 1)",
}
SAMPLE_ROWS = 6_000
MOST_RULES = 12
MOST_CONDITIONS = 3
MOST_THRESHOLDS = 40
PRECISION = 0.95
SUPPORT = 5


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules use; a null or empty text has zeros.

    ``n_repeat_words`` counts the words inside windows of eight words that the
    text holds more than once.  Columns of the same names are replaced.
    """
    text = F.coalesce(text, F.lit(""))
    df = docs.withColumn("__text", text).withColumn("__words", F.regexp_extract_all("__text", F.lit(WORD), F.lit(0)))
    lines = F.filter(F.split("__text", "\n"), lambda line: line.rlike(WORD))
    df = df.withColumns(
        {
            "__lines": lines,
            "__hashes": F.transform("__words", lambda w: F.xxhash64(w)),
            "n_words": F.size("__words").cast("long"),
            "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        }
    )
    windows = F.transform(
        F.sequence(F.lit(0), F.size("__hashes") - REPEAT_WINDOW),
        lambda i: F.xxhash64(*[F.get("__hashes", i + k) for k in range(REPEAT_WINDOW)]),
    )
    df = df.withColumn("__windows", F.when(F.size("__hashes") >= REPEAT_WINDOW, windows).otherwise(F.array().cast("array<long>")))
    # Equal windows are neighbours once sorted; most texts have none and skip the sorting.
    df = df.withColumn(
        "__sorted",
        F.when(
            F.size(F.array_distinct("__windows")) < F.size("__windows"),
            F.array_sort(F.transform("__windows", lambda w, i: F.struct(w.alias("window"), i.alias("at")))),
        ).otherwise(F.array().cast("array<struct<window:long,at:int>>")),
    )
    repeated = F.filter(
        F.transform(
            "__sorted",
            lambda s, i: F.when(
                (F.get("__sorted", i + 1)["window"] == s["window"])
                | ((i > 0) & (F.get("__sorted", F.greatest(i - 1, F.lit(0)))["window"] == s["window"])),
                s["at"],
            ),
        ),
        lambda at: at.isNotNull(),
    )
    df = df.withColumn("__repeated", F.array_sort(repeated))
    covered = F.aggregate(
        "__repeated",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words")),
        lambda done, at: F.struct(
            (at + REPEAT_WINDOW).alias("end"),
            (done["words"] + at + REPEAT_WINDOW - F.greatest(at, done["end"])).alias("words"),
        ),
    ).getField("words")
    return df.withColumns(
        {
            "n_symbols": F.regexp_count("__text", F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            "n_repeat_words": covered,
            "n_capitals": F.regexp_count("__text", F.lit(r"\p{Lu}")).cast("long"),
            "n_marks": F.regexp_count("__text", F.lit(r"[!?]")).cast("long"),
            "n_digits": F.regexp_count("__text", F.lit("[0-9]")).cast("long"),
        }
    ).drop("__text", "__words", "__lines", "__hashes", "__windows", "__sorted", "__repeated")


def base_failed() -> Column:
    """Texts that fail whatever is learned: too short, or mostly repetition."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """A threshold on one statistic."""

    feature: str
    above: bool
    value: float

    def holds(self, row: dict) -> bool:
        return row[self.feature] >= self.value if self.above else row[self.feature] <= self.value

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature]).cast("double")
        return value >= self.value if self.above else value <= self.value


Rule = tuple[Condition, ...]


def _best_condition(rows: list[tuple[dict, bool]]) -> tuple[float, Condition | None]:
    """The threshold whose rows are bad most surely and most often (gain in precision times hits)."""
    bad = sum(b for _, b in rows)
    start = bad / len(rows)
    best: tuple[float, Condition | None] = (0.0, None)
    for feature in FEATURES:
        ranked = sorted((row[feature], b) for row, b in rows)
        step = max(1, len(ranked) // MOST_THRESHOLDS)
        below = [0]
        for _, b in ranked:
            below.append(below[-1] + b)
        for i in range(step, len(ranked), step):
            low, high = ranked[i - 1][0], ranked[i][0]
            if low == high:
                continue
            cut = (low + high) / 2
            for above, hits, size in ((False, below[i], i), (True, bad - below[i], len(ranked) - i)):
                gain = hits * (hits / size - start)
                if gain > best[0]:
                    best = (gain, Condition(feature, above, cut))
    return best


def _precision(rule: Rule, rows: list[tuple[dict, bool]]) -> tuple[float, int]:
    hit = [b for row, b in rows if all(c.holds(row) for c in rule)]
    return (sum(hit) + 1) / (len(hit) + 2), len(hit)


def learn_rules(rows: list[tuple[dict, bool]]) -> list[Rule]:
    """Ordered rules for bad documents from (statistics, is bad) rows."""
    grow = [r for i, r in enumerate(rows) if i % 3]
    held = [r for i, r in enumerate(rows) if i % 3 == 0]
    rules: list[Rule] = []
    while len(rules) < MOST_RULES and any(b for _, b in grow):
        rule: Rule = ()
        covered = grow
        while len(rule) < MOST_CONDITIONS and not all(b for _, b in covered):
            _, condition = _best_condition(covered)
            if condition is None:
                break
            rule += (condition,)
            covered = [r for r in covered if condition.holds(r[0])]
        if not rule:
            break
        # Cut back to the shortest start of the rule that is as precise on the rows held out.
        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=lambda r: (round(_precision(r, held)[0], 2), -len(r)))
        precision, size = _precision(rule, held)
        if size < SUPPORT or precision < PRECISION * (size + 1) / (size + 2):
            break
        rules.append(rule)
        grow = [r for r in grow if not all(c.holds(r[0]) for c in rule)]
        held = [r for r in held if not all(c.holds(r[0]) for c in rule)]
    return rules


def labelled_rows(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[tuple[dict, bool]]:
    """Statistics of at most ``sample_rows`` labelled documents that pass the base rules.

    The sample is drawn by a hash of ``doc_id``; only these few numbers reach the driver.
    """
    picked = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    rows = with_statistics(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"))
    features = [F.expr(e).cast("double").alias(name) for name, e in FEATURES.items()]
    found = rows.select("doc_id", (F.col("quality") == 0).alias("bad"), base_failed().alias("failed"), *features).collect()
    found = [r for r in found if not r.failed]
    found.sort(key=lambda r: hash((r.doc_id * 2654435761) % 2**32))
    return [({f: r[f] for f in FEATURES}, r.bad) for r in found]


def rejected_by(rules: list[Rule]) -> Column:
    """The decision list as a conditional expression: the number of the first rule that holds, else null."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        test = rule[0].column()
        for condition in rule[1:]:
            test = test & condition.column()
        verdict = F.when(test, number).otherwise(verdict)
    return verdict


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with statistics, ``base_failed``, ``rule`` (number of the rejecting rule) and ``kept``.

    Without usable labels no rule is learned and only the base rules reject.
    """
    rules = learn_rules(labelled_rows(docs, labels))
    return (
        with_statistics(docs)
        .withColumn("base_failed", base_failed())
        .withColumn("rule", F.when(~F.col("base_failed"), rejected_by(rules)))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their own columns."""
    names = docs.columns
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("__doc"), "doc_id", "text")
    # The row number keeps the optimizer from moving the filter below the statistics,
    # where it would compute each of them many times over.
    judged = judge(whole, labels).withColumn("__row", F.monotonically_increasing_id())
    return judged.where(F.col("kept") & (F.col("__row") >= 0)).select("__doc.*")
