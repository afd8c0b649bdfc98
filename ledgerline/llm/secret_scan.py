"""Credentials and keys inside texts.

Known forms (assignments, access keys, hex digests) are matched by pattern.
Other keys are found as random strings: a long token is tested for what random
text in its inferred encoding shows and ordinary identifiers don't.

* Uniform use of the alphabet (chi-squared), runs above and below its middle,
  and no correlation of neighbours: a token that fails one isn't random.
* Unlikely neighbours: ordinary identifiers have few, which gives each token the
  probability that an ordinary one of its length has as many.  In hex and mixed
  case they are changes between lower case, upper case, digits and signs.  Keys
  in a single case change less, so there they are pairs of letters that words
  seldom have, and letters next to digits.

Those probabilities, weighted by length, go through the Benjamini-Hochberg rule
per document, so a document with many tokens doesn't raise more false alarms.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{16,}"
SHORTEST = 20
# Stands for the characters of known secrets while tokens are looked for; a token next to one is part of it.
HIDDEN = "\uffff"
TOKEN = rf"(?<![A-Za-z0-9+/_\x{{FFFF}}-])[A-Za-z0-9+/_-]{{{SHORTEST},}}+(?!\x{{FFFF}})"
# Elements combined at once, and characters of a piece of text.
BLOCK, PIECE = 64, 512
KINDS = ["assign", "access", "hex", "random"]

# Each alphabet in the order of its values.
ALPHABETS = {
    "hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
# The 200 most frequent letter pairs of program code and of texts in nine European languages, by first letter.  They
# make up 77 % (Polish) to 93 % of the pairs there.
COMMON_PAIRS = (
    "aabcdgiklmnprstuv baeiloru caehikotu daeiou eabcdefgiklmnprstvx faeio gaeinoru haeiot iabcdefgklmnorstv je kaeiot "
    "laefilostu mabeimop nacdefginostuy obcdglmnprstuw paeiloprtu qu racdegimnorstu sacehikopstu taehiorstuy uabeilmnprst "
    "vaeio waeio zaei"
)
LIKELY = "(?=" + "|".join(f"{p[0]}[{p[1:]}]" for p in COMMON_PAIRS.split()) + "|[0-9]{2}|[+/_-].|.[+/_-])"
# How often neighbours are unlikely in ordinary identifiers.  Of hex digits alone they are long numbers.
HEX_CHANGE_RATE = 0.05
CHANGE_RATE = 0.15
RARE_PAIR_RATE = 0.2
REJECT_Z = 3.3  # a randomness test fails beyond this many standard deviations
FALSE_DISCOVERIES = 0.001


def _before(values: str, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an integer array column, all elements before it combined, starting from 0.

    Blocks are combined first, and then the elements within each: time grows
    with the array's length, while appending to one growing array takes its square.
    """
    size, none = F.size(values), F.array().cast("array<int>")

    def append(first: Column, elements: Column) -> Column:
        state = F.struct(first.alias("all"), none.alias("before"))
        return F.aggregate(
            elements,
            state,
            lambda s, x: F.struct(combine(s["all"], x).alias("all"), F.concat(s["before"], F.array(s["all"])).alias("before")),
        ).getField("before")

    starts = F.sequence(F.lit(1), F.greatest(size, F.lit(1)), F.lit(BLOCK))
    sums = F.transform(starts, lambda at: F.aggregate(F.slice(values, at, BLOCK), F.lit(0), combine))
    parts = F.zip_with(starts, append(F.lit(0), sums), lambda at, first: append(first, F.slice(values, at, BLOCK)))
    return F.when(size == 0, none).otherwise(F.flatten(parts))


def _with_spans(df: DataFrame, into: str, text: str, pattern: str, kind: str, group: int = 0, shortest: int = 0) -> DataFrame:
    """Add the leftmost non-overlapping matches as (start, kind number, kind, end, match), in code points.

    The lengths of the matches and of the texts between them give the places.
    Matches whose ``group`` is shorter than ``shortest`` are left out.  Each
    step is a column of its own, so that none is computed twice.
    """
    found = F.size("__matches") > 0
    df = df.withColumn("__matches", F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    df = df.withColumn("__values", F.when(found, F.regexp_extract_all(text, F.lit(pattern), F.lit(group))))
    df = df.withColumn("__gaps", F.when(found, F.transform(F.split(text, pattern), lambda part: F.length(part))))
    df = df.withColumn("__steps", F.when(found, F.transform("__matches", lambda m, i: F.get("__gaps", i) + F.length(m))))
    df = df.withColumn("__before", F.when(found, _before("__steps", lambda x, y: x + y)))

    def span(match: Column, i: Column) -> Column:
        start = F.get("__before", i) + F.get("__gaps", i)
        return F.when(
            F.length(F.get("__values", i)) >= shortest,
            F.struct(
                start.alias("start"),
                F.lit(KINDS.index(kind)).alias("rank"),
                F.lit(kind).alias("kind"),
                (start + F.length(match)).alias("end"),
                match.alias("match"),
            ),
        )

    spans = F.array_compact(F.transform("__matches", span))
    return df.withColumn(into, spans).drop("__matches", "__values", "__gaps", "__steps", "__before")


def _with_replaced(
    df: DataFrame, into: str, text: str, spans: str, filler: Callable[[Column, Column], Column]
) -> DataFrame:
    """Add the text with each span replaced; spans are sorted and may overlap.

    ``filler`` gives what stands for a span, from whether it is apart from all
    before it and how many characters it has that none of them has.
    The text is cut into pieces of equal length first, so that taking a part
    doesn't start from its beginning.
    """
    some = F.size(spans) > 0
    df = df.withColumn("__pieces", F.when(some, F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))))
    df = df.withColumn("__ends", F.when(some, F.transform(spans, lambda s: s["end"])))
    df = df.withColumn("__covered", F.when(some, _before("__ends", lambda x, y: F.greatest(x, y))))

    def part(start: Column, end: Column) -> Column:
        first = F.floor(start / PIECE).cast("int")
        pieces = F.slice("__pieces", first + 1, F.floor((end - 1) / PIECE).cast("int") - first + 1)
        return F.when(end > start, F.substring(F.array_join(pieces, ""), start - first * PIECE + 1, end - start)).otherwise("")

    def renewed(span: Column, i: Column) -> Column:
        covered = F.get("__covered", i)
        size = F.greatest(span["end"] - F.greatest(span["start"], covered), F.lit(0))
        return F.concat(part(covered, span["start"]), filler(span["start"] >= covered, size))

    rest = part(F.array_max("__ends"), F.length(text))
    replaced = F.concat(F.array_join(F.transform(spans, renewed), ""), rest)
    return df.withColumn(into, F.when(some, replaced).otherwise(F.col(text))).drop("__pieces", "__ends", "__covered")


def _normal_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z``, by its logistic approximation."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _add(spans: str, fields: list[str], **more) -> Column:
    """The structs of an array column with more fields, each computed from the ones before."""
    return F.transform(
        spans, lambda s: F.struct(*[s[f].alias(f) for f in fields], *[value(s).alias(f) for f, value in more.items()])
    )


def _squares(values: Column) -> Column:
    """Sum of the squared counts of the distinct values."""
    counts = F.transform(F.array_distinct(values), lambda d: F.size(F.filter(values, lambda v: v == d)).cast("double"))
    return F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * c)


def _with_random_tokens(df: DataFrame, text: str) -> DataFrame:
    """Add ``__tokens``: long tokens that pass every test and their document's false-discovery rule.

    The steps are columns of their own, so that none is computed twice.
    """
    span = ["start", "rank", "kind", "end", "match"]
    df = _with_spans(df, "__tokens", text, TOKEN, "random")
    df = df.withColumn(
        "__tokens",
        _add(
            "__tokens",
            span,
            encoding=lambda s: F.when(s["match"].rlike("^(?=.*[0-9])(?=.*[A-Fa-f])([0-9a-f]+|[0-9A-F]+)$"), "hex")
            .when(s["match"].rlike("^(?=.*[A-Z])[A-Z2-7]+$"), "base32")
            .when(s["match"].rlike("^(?=.*[A-Za-z])([a-z0-9]+|[A-Z0-9]+)$"), "base36")
            .when(s["match"].rlike("^(?=.*[a-z])(?=.*[A-Z])"), "base64"),
            n=lambda s: F.length(s["match"]).cast("double"),
        ),
    )
    df = df.withColumn("__tokens", F.filter("__tokens", lambda s: s["encoding"].isNotNull()))
    fields = [*span, "encoding", "n"]
    df = df.withColumn(
        "__tokens",
        _add(
            "__tokens",
            fields,
            rate=lambda s: F.when(s["encoding"] == "hex", HEX_CHANGE_RATE)
            .when((s["encoding"] == "base64") & s["match"].rlike("[0-9]"), CHANGE_RATE)
            .otherwise(RARE_PAIR_RATE),
        ),
    )
    fields += ["rate"]
    df = df.withColumn(
        "__tokens",
        _add(
            "__tokens",
            fields,
            unlikely=lambda s: F.when(
                s["rate"] == RARE_PAIR_RATE, s["n"] - 1 - F.regexp_count(F.lower(s["match"]), F.lit(LIKELY))
            ).otherwise(F.length(F.regexp_replace(s["match"], "[a-z]+|[A-Z]+|[0-9]+|[+/_-]+", "x")) - 1),
        ),
    )
    alphabet = F.create_map(*[F.lit(x) for pair in ALPHABETS.items() for x in pair])
    fields += ["unlikely"]
    df = df.withColumn(
        "__tokens",
        _add(
            "__tokens",
            fields,
            k=lambda s: F.length(alphabet[s["encoding"]]).cast("double"),
            # Places in the alphabet, counted from its middle.
            places=lambda s: F.transform(
                F.regexp_extract_all(
                    F.when(s["encoding"] != "base64", F.upper(s["match"])).otherwise(
                        F.translate(s["match"], "-_", "+/")
                    ),
                    F.lit("."),
                    F.lit(0),
                ),
                lambda c: F.instr(alphabet[s["encoding"]], c) - (F.length(alphabet[s["encoding"]]) + 1) / 2,
            ),
        ),
    )
    fields += ["k", "places"]
    df = df.withColumn(
        "__tokens",
        _add(
            "__tokens",
            fields,
            products=lambda s: F.zip_with(
                F.slice(s["places"], F.lit(1), F.size(s["places"]) - 1),
                F.slice(s["places"], F.lit(2), F.size(s["places"]) - 1),
                lambda a, b: a * b,
            ),
        ),
    )
    df = df.withColumn(
        "__tokens",
        _add(
            "__tokens",
            span,
            uniform_z=lambda s: (s["k"] / s["n"] * _squares(s["places"]) - s["n"] - (s["k"] - 1))
            / F.sqrt(2 * (s["k"] - 1)),
            runs_z=lambda s: (2 * F.size(F.filter(s["products"], lambda p: p < 0)) - (s["n"] - 1)) / F.sqrt(s["n"] - 1),
            serial_z=lambda s: F.aggregate(s["products"], F.lit(0.0), lambda total, p: total + p)
            / ((s["k"] * s["k"] - 1) / 12 * F.sqrt(s["n"] - 1)),
            # Weighted by length, a token of SHORTEST characters counting as it is.
            chance=lambda s: _normal_tail(
                (s["unlikely"] - s["rate"] * (s["n"] - 1)) / F.sqrt(s["rate"] * (1 - s["rate"]) * (s["n"] - 1))
            )
            * SHORTEST
            / s["n"],
        ),
    )
    df = df.withColumn("__ranked", F.array_sort(F.transform("__tokens", lambda s: s["chance"])))
    allowed = F.transform(
        "__ranked", lambda p, i: F.when(p <= FALSE_DISCOVERIES * (i + 1) / F.size("__ranked"), p).otherwise(-1.0)
    )
    df = df.withColumn("__cutoff", F.array_max(allowed))
    passed = F.filter(
        "__tokens",
        lambda s: (s["uniform_z"] < REJECT_Z)
        & (F.abs(s["runs_z"]) < REJECT_Z)
        & (F.abs(s["serial_z"]) < REJECT_Z)
        & (s["chance"] <= F.col("__cutoff")),
    )
    df = df.withColumn("__tokens", passed).drop("__ranked", "__cutoff")
    return df.withColumn("__tokens", _add("__tokens", span))


def with_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the column ``secrets``: array of (start, rank, kind, end, match), sorted.

    Positions count code points and ``end`` is exclusive.  Kinds may overlap,
    except that ``random`` spans overlap no other.  A null or empty text has
    none.  A column named ``secrets`` is replaced.
    """
    df = df.withColumn("__text", F.coalesce(text, F.lit("")))
    df = _with_spans(df, "__assign", "__text", ASSIGN, "assign", group=2, shortest=12)
    df = _with_spans(df, "__access", "__text", ACCESS, "access", shortest=18)
    df = _with_spans(df, "__hex", "__text", HEX, "hex")
    df = df.withColumn("__known", F.array_sort(F.concat("__assign", "__access", "__hex")))
    # Tokens are looked for in what the known secrets leave, so none needs to be compared with them.
    df = _with_replaced(df, "__left", "__text", "__known", lambda apart, n: F.repeat(F.lit(HIDDEN), n))
    return (
        _with_random_tokens(df, "__left")
        .withColumn("secrets", F.array_sort(F.concat("__known", "__tokens")))
        .drop("__text", "__assign", "__access", "__hex", "__known", "__left", "__tokens")
    )


def redact(df: DataFrame, into: str, text: str = "text", spans: str = "secrets", mark: str = "[redacted]") -> DataFrame:
    """Add the text with every span, or run of overlapping spans, replaced by ``mark``; a null text stays null."""
    return _with_replaced(df, into, text, spans, lambda apart, n: F.when(apart, mark).otherwise(""))
