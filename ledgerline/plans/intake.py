"""Client-intake jobs: cleaning, profile versions and rule-based triage.

A *delivery* is one row of the intake feed.  A sheet row can be delivered
many times (minute poll, periodic re-read, repeats, edits); a *version* is a
distinct (row_number, cleaned profile).  Versions are formed with a plain
grouping on the seven key columns, which compares nulls as equal values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import name_key, to_flag, to_int_prefix, trim_space
from ledgerline.functions.json import profile_json
from ledgerline.operators.lookups import null_safe_anti_join
from ledgerline.schemas import INSTRUMENTS, PROFILE_FIELDS, URGENCY_LEVELS, VERSION_KEY

FLAGS = ["has_children", "owns_property", "has_business"]
MARITAL_STATUSES = ["Married", "Single", "Divorced", "Widowed"]
FEED_POLL = "poll"
FEED_SCHEDULE = "schedule"

TRIAGE_COLUMNS = ["client_name", "recommended_instruments", "rationale", "urgency_flag"]


def clean_intake(raw: DataFrame, mode: str = "parse") -> DataFrame:
    """Type the three flags and the age; every row is kept and other fields pass unchanged.

    ``mode`` selects the flag rule of :func:`ledgerline.functions.to_flag` for
    text columns; a boolean column keeps its value and a numeric one is true
    when non-zero, in either mode.  A flag column absent from the input is
    false.  Cleaning a clean row changes nothing.
    """
    present = set(raw.columns)
    types = {f.name: f.dataType for f in raw.schema.fields}

    def flag(name: str) -> Column:
        if name not in present:
            return F.lit(False)
        kind = types[name]
        if isinstance(kind, T.BooleanType):
            return F.coalesce(F.col(name), F.lit(False))
        if isinstance(kind, T.NumericType):
            return F.coalesce(F.col(name) != 0, F.lit(False))
        return to_flag(F.col(name).cast("string"), mode)

    flags = {f: flag(f) for f in FLAGS}
    return raw.select(
        F.col("row_number").cast("long").alias("row_number"),
        "name",
        to_int_prefix(F.col("age").cast("string")).alias("age"),
        "marital_status",
        *[flags[f].alias(f) for f in FLAGS],
        *[c for c in ("feed", "delivered_at") if c in present],
    )


def feed_rank(feed: Column | str = "feed") -> Column:
    """1 for the minute poll, 0 otherwise: among deliveries of one instant the poll wins."""
    c = F.col(feed) if isinstance(feed, str) else feed
    return F.when(c == F.lit(FEED_POLL), 1).otherwise(0)


def versions(cleaned: DataFrame) -> DataFrame:
    """One row per version with its first delivery time, feed and delivery count.

    The first feed is that of the earliest delivery, the poll when both feeds
    share that instant.
    """
    first = F.min(F.struct(F.col("delivered_at"), (1 - feed_rank()).alias("r"), F.col("feed")))
    return (
        cleaned.groupBy(*VERSION_KEY)
        .agg(first.alias("_first"), F.count("*").alias("deliveries"))
        .select(
            *VERSION_KEY,
            F.col("_first.delivered_at").alias("first_delivered_at"),
            F.col("_first.feed").alias("first_feed"),
            "deliveries",
        )
    )


def _yes(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def urgency(age: Column, married: Column, owns_property: Column, has_business: Column) -> Column:
    """High, Medium or Low by the first matching rule; a null age passes no age test."""
    return (
        F.when(_yes((age >= 65) | has_business), F.lit(URGENCY_LEVELS[0]))
        .when(_yes(age.between(45, 64) | (married & owns_property)), F.lit(URGENCY_LEVELS[1]))
        .otherwise(F.lit(URGENCY_LEVELS[2]))
    )


def instruments(age: Column, has_children: Column, owns_property: Column, has_business: Column) -> Column:
    """The recommended instruments in vocabulary order."""
    trust = _yes(owns_property | has_business)
    (will, living_trust, _irrevocable, pour_over, directive, financial_poa, health_poa,
     beneficiaries, succession, guardianship) = INSTRUMENTS
    picks = [
        (~trust | _yes(age >= 65), will),
        (trust, living_trust),
        (trust, pour_over),
        (F.lit(True), directive),
        (F.lit(True), financial_poa),
        (F.lit(True), health_poa),
        (F.lit(True), beneficiaries),
        (_yes(has_business), succession),
        (_yes(has_children & (age < 55)), guardianship),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in picks]))


def rationale(age: Column, married: Column, has_children: Column, owns_property: Column,
              has_business: Column, level: Column) -> Column:
    """Two sentences naming the facts that decided the urgency, and the plan."""
    high, medium = level == URGENCY_LEVELS[0], level == URGENCY_LEVELS[1]
    reasons = F.concat_ws(
        ", ",
        F.when(high & _yes(age >= 65), F.lit("the client is 65 or older")),
        F.when(high & _yes(has_business), F.lit("the client owns a business")),
        F.when(medium & _yes(age.between(45, 64)), F.lit("the client is between 45 and 64")),
        F.when(medium & _yes(married & owns_property), F.lit("the client is married and owns property")),
    )
    first = F.concat(
        F.lit("Urgency is "),
        level,
        F.lit(" because "),
        F.when(reasons != "", reasons).otherwise(F.lit("the profile is straightforward")),
        F.lit("."),
    )
    extras = F.concat_ws(
        "",
        F.when(_yes(owns_property | has_business), F.lit(", with a living trust to keep assets out of probate")),
        F.when(_yes(has_business), F.lit(", and a succession plan for the business")),
        F.when(_yes(has_children & (age < 55)), F.lit(", and guardianship for the children")),
    )
    second = F.concat(
        F.lit("The plan covers the core incapacity and beneficiary documents"), extras, F.lit(".")
    )
    return F.concat_ws(" ", first, second)


def triage(profiles: DataFrame) -> DataFrame:
    """Add the rule-based triage columns to cleaned profiles; client_name is the name."""
    age = F.col("age")
    married = F.col("marital_status") == F.lit("Married")
    level = urgency(age, married, F.col("owns_property"), F.col("has_business"))
    return profiles.withColumn("urgency_flag", level).select(
        "*",
        F.col("name").alias("client_name"),
        instruments(age, F.col("has_children"), F.col("owns_property"), F.col("has_business")).alias(
            "recommended_instruments"
        ),
        rationale(
            age, married, F.col("has_children"), F.col("owns_property"), F.col("has_business"),
            F.col("urgency_flag"),
        ).alias("rationale"),
    )


def meets_contract() -> Column:
    """True when typed triage columns satisfy the reply contract and the vocabulary.

    The same rules as the reply check, stated on typed columns: a string
    rationale, an urgency of High, Medium or Low, and an array of allowed
    instrument names with no null element.  A missing name is the sheet's and
    passes through as a null client_name.
    """
    names = F.col("recommended_instruments")
    return F.coalesce(
        names.isNotNull()
        & F.forall(names, lambda x: x.isNotNull() & x.isin(*INSTRUMENTS))
        & F.col("rationale").isNotNull()
        & F.col("urgency_flag").isin(*URGENCY_LEVELS),
        F.lit(False),
    )


def checked(results: DataFrame) -> DataFrame:
    """Fail the job if any result breaks the reply contract or names an unknown instrument.

    The check is a filter that is always true for a good row, evaluated in the
    same stage as the triage, so it costs no extra pass.
    """
    return results.where(
        F.assert_true(meets_contract(), "triage result breaks the reply contract").isNull()
    )


def triage_batch(raw: DataFrame) -> DataFrame:
    """Triage every version of a sheet snapshot by rule."""
    cleaned = clean_intake(raw)
    distinct_versions = cleaned.select(*VERSION_KEY).distinct()
    return checked(triage(distinct_versions)).select(*VERSION_KEY, *TRIAGE_COLUMNS)


def catch_up(raw: DataFrame, triaged: DataFrame | None = None) -> DataFrame:
    """Versions only the periodic re-read delivered, triaged; ``triaged`` versions are skipped.

    One grouping finds, per version, whether the poll ever delivered it.
    Passing the results table already written lets a scheduled run skip
    what an earlier run handled.
    """
    cleaned = clean_intake(raw)
    pending = (
        cleaned.groupBy(*VERSION_KEY)
        .agg(
            F.min("delivered_at").alias("first_delivered_at"),
            F.bool_or(F.col("feed") == F.lit(FEED_POLL)).alias("_polled"),
            F.bool_or(F.col("feed") == F.lit(FEED_SCHEDULE)).alias("_scheduled"),
        )
        .where(F.col("_scheduled") & ~F.coalesce(F.col("_polled"), F.lit(False)))
        .drop("_polled", "_scheduled")
    )
    if triaged is not None:
        pending = null_safe_anti_join(pending, triaged, VERSION_KEY)
    return checked(triage(pending)).select(*VERSION_KEY, "first_delivered_at", *TRIAGE_COLUMNS)


def edit_history(raw: DataFrame) -> DataFrame:
    """Sheet rows edited after first delivery: version count, first/last delivery, fields changed.

    A field changed when its values differ between versions; null counts as a value.
    """
    cleaned = clean_intake(raw)

    def changed(c: str) -> Column:
        col = F.col(c)
        differs = ~F.min(col).eqNullSafe(F.max(col))
        mixed_null = (F.count(col) > 0) & (F.count(col) < F.count("*"))
        return F.when(differs | mixed_null, F.lit(c))

    per_row = cleaned.groupBy("row_number").agg(
        F.count_distinct(F.struct(*PROFILE_FIELDS)).alias("versions"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
        F.array_compact(F.array(*[changed(c) for c in PROFILE_FIELDS])).alias("changed_fields"),
    )
    return per_row.where(F.col("versions") >= 2)


def duplicate_clients(raw: DataFrame) -> DataFrame:
    """Clients whose current name stands on several sheet rows, however it was typed.

    ``ages`` has the clients' ages in the order of ``row_numbers``, null where
    unknown, so that a reader can tell namesakes apart.
    """
    named = current_versions(clean_intake(raw)).select(name_key("name").alias("name_key"), "row_number", "age")
    rows = F.array_sort(F.collect_list(F.struct("row_number", "age"))).alias("_rows")
    return (
        named.where(F.col("name_key") != "")
        .groupBy("name_key")
        .agg(F.count("*").alias("clients"), rows)
        .where(F.col("clients") > 1)
        .select("name_key", "clients", F.col("_rows.row_number").alias("row_numbers"), F.col("_rows.age").alias("ages"))
    )


# Expected forms of the raw intake fields, as regular expressions over trimmed text.
NAME_FORM = r"^[\p{L} '\-.]*$"
AGE_FORM = r"^[0-9]{1,3}$"


def quality_report(raw: DataFrame) -> DataFrame:
    """Null, blank, padded and non-standard values of each raw field, in one aggregation."""
    checks = {
        "name": lambda t: ~t.rlike(NAME_FORM),
        "age": lambda t: ~t.rlike(AGE_FORM),
        "marital_status": lambda t: ~t.isin(*MARITAL_STATUSES),
        **{f: (lambda t: ~F.lower(t).isin("true", "false")) for f in FLAGS},
    }
    aggs = []
    for field, nonstandard in checks.items():
        value = F.col(field)
        trimmed = trim_space(value)
        blank = value.isNotNull() & (trimmed == "")
        present = value.isNotNull() & (trimmed != "")
        aggs += [
            F.count_if(value.isNull()).alias(f"{field}__null"),
            F.count_if(blank).alias(f"{field}__blank"),
            F.count_if(present & (value != trimmed)).alias(f"{field}__padded"),
            F.count_if(present & nonstandard(trimmed)).alias(f"{field}__nonstandard"),
        ]
    totals = raw.agg(F.count("*").alias("_rows"), *aggs)
    entries = [
        F.struct(
            F.lit(field).alias("field"),
            F.col("_rows").alias("rows"),
            F.col(f"{field}__null").cast("long").alias("null_rows"),
            F.col(f"{field}__blank").cast("long").alias("blank_rows"),
            F.col(f"{field}__padded").cast("long").alias("padded_rows"),
            F.col(f"{field}__nonstandard").cast("long").alias("nonstandard_rows"),
        )
        for field in checks
    ]
    return totals.select(F.inline(F.array(*entries)))


def profile_versions_json(raw: DataFrame) -> DataFrame:
    """Each version as the compact JSON object the model receives."""
    cleaned = clean_intake(raw).select(*VERSION_KEY).distinct()
    return cleaned.select("row_number", profile_json().alias("profile_json"))


# The fixed instructions sent with every profile.  The urgency tests are those of
# `urgency` above, and the names must match the reply contract exactly.
SYSTEM_MESSAGE = "\n".join(
    [
        "The next message holds one profile of an estate-planning client as JSON; null means unknown.",
        "",
        "Set urgency_flag to the first of these levels whose test the profile passes:",
        "1. High: age >= 65, or has_business is true.",
        "2. Medium: age is from 45 to 64, or marital_status is Married while owns_property is true.",
        "3. Low: every other profile.",
        "",
        "Fill recommended_instruments with names from this list, copied letter for letter:",
        *[f"- {name}" for name in INSTRUMENTS],
        "",
        "Reply with a bare JSON object of four keys: client_name (the profile's name, a string),",
        "recommended_instruments (an array of strings), rationale (a short explanation, a string) and",
        "urgency_flag (a string).",
    ]
)
USER_PREFIX = "Client profile:\n"


def prompts(profiles: DataFrame) -> DataFrame:
    """System and user messages per profile version; the user message ends with the profile JSON."""
    return profiles.select(
        "row_number",
        "profile_json",
        F.lit(SYSTEM_MESSAGE).alias("system_message"),
        F.concat(F.lit(USER_PREFIX), F.col("profile_json")).alias("user_message"),
    )


def current_versions(cleaned: DataFrame) -> DataFrame:
    """Per sheet row, its latest delivery's version and the number of distinct versions.

    Latest is the greatest delivered_at; at one instant the poll wins, then
    the greater profile, so the choice never depends on row order.
    """
    latest = F.max(
        F.struct(
            F.col("delivered_at"),
            feed_rank().alias("_poll"),
            *[F.col(c) for c in PROFILE_FIELDS],
            F.col("feed"),
        )
    )
    return cleaned.groupBy("row_number").agg(
        latest.alias("_v"), F.count_distinct(F.struct(*PROFILE_FIELDS)).alias("versions")
    ).select(
        "row_number",
        *[F.col(f"_v.{c}").alias(c) for c in PROFILE_FIELDS],
        F.col("_v.delivered_at").alias("version_delivered_at"),
        F.col("_v.feed").alias("version_feed"),
        "versions",
    )


RESULT_COLUMNS = ["row_number", *TRIAGE_COLUMNS, "version_delivered_at", "versions"]


def current_results(raw: DataFrame) -> DataFrame:
    """One current triage per sheet row, with the feed of its version kept for later merges."""
    return checked(triage(current_versions(clean_intake(raw)))).select(
        *RESULT_COLUMNS, "version_feed"
    )


def merge_results(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Keep, per row_number, the newer of the stored and the incoming result.

    Newer is the later version_delivered_at, then a poll version; on a full tie
    the incoming result wins.  Merging the same input twice changes nothing.
    """
    if existing is None:
        return incoming
    tagged = existing.withColumn("_incoming", F.lit(0)).unionByName(
        incoming.withColumn("_incoming", F.lit(1))
    )
    best = F.max(
        F.struct(
            F.col("version_delivered_at"),
            feed_rank("version_feed").alias("_poll"),
            F.col("_incoming"),
            F.struct(*[c for c in tagged.columns if c not in ("row_number", "_incoming")]).alias("r"),
        )
    )
    return tagged.groupBy("row_number").agg(best.alias("_b")).select("row_number", "_b.r.*")


def _shares(results: DataFrame, label: str, items: list[str], hit, order: str | None) -> DataFrame:
    """Per listed item, the clients it applies to and their share of all rows, in one pass."""
    from ledgerline.functions import percent, round1

    counts = results.agg(
        F.count("*").alias("_all"),
        *[F.count_if(hit(item)).alias(f"_c{i}") for i, item in enumerate(items)],
    )
    entries = [
        F.struct(
            *([F.lit(i + 1).alias(order)] if order else []),
            F.lit(item).alias(label),
            F.col(f"_c{i}").cast("long").alias("clients"),
        )
        for i, item in enumerate(items)
    ]
    return counts.select("_all", F.inline(F.array(*entries))).select(
        *([order] if order else []), label, "clients", round1(percent("clients", "_all")).alias("share_pct")
    )


def urgency_distribution(results: DataFrame) -> DataFrame:
    """Current clients per urgency level, always three rows, with shares."""
    return _shares(
        results, "urgency_flag", URGENCY_LEVELS, lambda lvl: F.col("urgency_flag") == lvl, None
    )


def instrument_demand(results: DataFrame) -> DataFrame:
    """Current clients recommended each of the ten instruments, with shares."""
    return _shares(
        results,
        "instrument",
        INSTRUMENTS,
        lambda name: F.array_contains("recommended_instruments", name),
        "vocabulary_order",
    )


def export_rows(results: DataFrame) -> DataFrame:
    """Triage results as (row_number, output) records for the JSON Lines export."""
    return results.select(
        "row_number", F.struct(*[F.col(c) for c in TRIAGE_COLUMNS]).alias("output")
    )
