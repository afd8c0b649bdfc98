"""Checks and reports over the triage model's raw replies.

A *request* is one scoring call, identified by request_id and shared by its
repair attempts.  The profile a request scored is found with an as-of match:
the delivery of the same sheet row with the greatest delivered_at not after
the request's first requested_at, the poll winning ties.  Repeated reply rows
are copies and collapse on reply_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import trim_space, utc_day
from ledgerline.functions.dates import millis_between
from ledgerline.functions.json import fields_of, profile_json, with_contract_check
from ledgerline.operators.asof import latest_at_or_before
from ledgerline.plans import intake
from ledgerline.schemas import INSTRUMENTS, REPLY_FIELDS, VERSION_KEY
from ledgerline.sources.tables import read_existing

STATUS_OK = "ok"
STATUS_FAILED = "failed"


def distinct_replies(replies: DataFrame) -> DataFrame:
    """One row per reply_id; repeated rows are identical copies."""
    return replies.dropDuplicates(["reply_id"])


def check_replies(replies: DataFrame) -> DataFrame:
    """Every reply row with ``valid`` and ``errors`` from the output contract.

    Repeated rows stay: callers drop them once only the few columns they need
    are left, so that reply texts are never shuffled.
    """
    return with_contract_check(replies, "raw_response").withColumn("valid", F.size("errors") == 0)


def contract_check(replies: DataFrame) -> DataFrame:
    """Whether each distinct reply meets the output contract, and what breaks it."""
    return distinct_replies(
        check_replies(replies).select("reply_id", "request_id", "attempt", "valid", "errors")
    )


def parse_valid(replies: DataFrame) -> DataFrame:
    """Typed fields of the replies that meet the contract; others are absent."""
    return distinct_replies(
        check_replies(replies)
        .where("valid")
        .select("reply_id", fields_of("_reply").alias("r"))
        .select("reply_id", *[F.col(f"r.{f}").alias(f) for f in REPLY_FIELDS])
    )


def vocabulary_check(replies: DataFrame) -> DataFrame:
    """Valid replies with the recommended names outside the allowed ten, first-seen order."""
    allowed = F.array(*[F.lit(n) for n in INSTRUMENTS])
    unknown = F.array_distinct(
        F.filter("recommended_instruments", lambda x: ~F.array_contains(allowed, x))
    )
    return parse_valid(replies).select(
        "reply_id", unknown.alias("unknown_terms"), (F.size(unknown) == 0).alias("in_vocabulary")
    )


def resolve_requests(checked: DataFrame, answer_fields: list[str] = REPLY_FIELDS) -> DataFrame:
    """Per request, the accepted answer after repairs, or status failed.

    Only ``answer_fields`` of the answer are carried along.  Repeated reply
    rows change nothing here.

    The accepted reply is the valid one with the smallest attempt, then the
    earliest reply, then the smallest reply_id; its parsed fields ride along in
    the same ``min`` so no second pass or join is needed.  row_number and
    model are those of the request's earliest-requested reply.
    """
    fields = fields_of("_reply")
    accepted = F.min(
        F.when(
            F.col("valid"),
            F.struct(
                F.col("attempt"),
                F.col("replied_at"),
                F.col("reply_id"),
                *[fields[f].alias(f) for f in answer_fields],
            ),
        )
    )
    head = F.min(F.struct("requested_at", "reply_id", "row_number", "model"))
    return (
        checked.groupBy("request_id")
        .agg(
            head.alias("_head"),
            F.count_distinct("attempt").cast("int").alias("attempts"),
            accepted.alias("_acc"),
        )
        .select(
            "request_id",
            F.col("_head.row_number").alias("row_number"),
            F.col("_head.model").alias("model"),
            "attempts",
            F.when(F.col("_acc").isNotNull(), F.lit(STATUS_OK))
            .otherwise(F.lit(STATUS_FAILED))
            .alias("status"),
            F.col("_acc.attempt").alias("accepted_attempt"),
            F.col("_acc.reply_id").alias("accepted_reply_id"),
            *[F.col(f"_acc.{f}").alias(f) for f in answer_fields],
            F.col("_head.requested_at").alias("requested_at"),
            F.col("_acc.replied_at").alias("accepted_replied_at"),
        )
    )


RESOLUTION_COLUMNS = [
    "request_id",
    "row_number",
    "model",
    "attempts",
    "status",
    "accepted_attempt",
    "accepted_reply_id",
    *REPLY_FIELDS,
]


def repair_resolution(replies: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Resolve every request; failed requests are kept with status failed.

    With ``out_dir`` the checked replies are first written there, so each
    reply is recorded before any resolution reads it.
    """
    checked = check_replies(replies).drop("raw_response")
    if out_dir is not None:
        checked.write.mode("overwrite").parquet(f"{out_dir}/checked_replies")
        checked = replies.sparkSession.read.parquet(f"{out_dir}/checked_replies")
    return resolve_requests(checked).select(*RESOLUTION_COLUMNS)


def failure_report(replies: DataFrame) -> DataFrame:
    """Share of replies per model and attempt by outcome: valid or the first error."""
    outcome = F.when(F.col("valid"), F.lit("valid")).otherwise(F.element_at("errors", 1))
    outcomes = check_replies(replies).select("reply_id", "model", "attempt", outcome.alias("outcome"))
    counts = (
        distinct_replies(outcomes)
        .groupBy("model", "attempt", "outcome")
        .agg(F.count("*").alias("replies"))
    )
    per_call = Window.partitionBy("model", "attempt")
    return counts.withColumn("share", F.col("replies") / F.sum("replies").over(per_call))


def latency_stats(replies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily reply count, approximate median and 95th percentile latency, and maximum, per model.

    ``percentile_approx`` keeps a bounded sketch per group, so a busy day
    costs no more memory than a quiet one; its rank error is at most
    count / ``accuracy``.
    """
    latency = millis_between("requested_at", "replied_at")
    return (
        distinct_replies(replies.select("reply_id", "model", "requested_at", "replied_at"))
        .select("model", utc_day("replied_at").alias("reply_day"), latency.alias("ms"))
        .groupBy("model", "reply_day")
        .agg(
            F.count("*").alias("replies"),
            F.percentile_approx("ms", [0.5, 0.95], accuracy).alias("_p"),
            F.max("ms").alias("max_ms"),
        )
        .select(
            "model",
            "reply_day",
            "replies",
            F.col("_p")[0].alias("p50_ms"),
            F.col("_p")[1].alias("p95_ms"),
            "max_ms",
        )
    )


def _deliveries(raw: DataFrame) -> DataFrame:
    """Cleaned deliveries with their profile JSON."""
    return intake.clean_intake(raw).withColumn("profile_json", profile_json())


def scored_deliveries(
    requests: DataFrame,
    raw: DataFrame,
    delivery_cols: tuple[str, ...] = ("feed", "profile_json", *VERSION_KEY[1:]),
) -> DataFrame:
    """Attach to each request the delivery it scored, by an as-of match on the sheet row.

    ``requests`` needs row_number and requested_at.  The match adds the
    delivery's time and ``delivery_cols`` with the ``match_`` prefix; all null
    when the row had no delivery before the request.  The match stores and
    sorts what it is given, so pass only columns that are needed later.
    """
    deliveries = _deliveries(raw)
    return latest_at_or_before(
        requests,
        deliveries,
        key="row_number",
        event_time="requested_at",
        candidate_time="delivered_at",
        candidate_cols=list(delivery_cols),
        prefer=[intake.feed_rank(), F.col("profile_json")],
    )


def evidence_log(raw: DataFrame, replies: DataFrame, logged: DataFrame | None = None) -> DataFrame:
    """Per reply: the profile it scored, the raw answer and whether it met the contract.

    Replies whose ``reply_id`` is in ``logged`` are left out before anything is
    checked or matched; they still count for when their request was first made.
    Profiles are matched for (sheet row, time of first request) alone.
    """
    first_request = replies.groupBy("request_id").agg(F.min("requested_at").alias("_request_at"))
    if logged is not None:
        replies = replies.join(logged.select("reply_id"), "reply_id", "left_anti")
    fresh = distinct_replies(replies).join(first_request, "request_id")
    calls = (
        replies.select("request_id", "row_number")
        .join(first_request, "request_id")
        .select(F.col("row_number").alias("_row"), F.col("_request_at").alias("_at"))
        .distinct()
    )
    scored = latest_at_or_before(
        calls,
        _deliveries(raw).withColumnRenamed("row_number", "_row"),
        key="_row",
        event_time="_at",
        candidate_time="delivered_at",
        candidate_cols=["profile_json"],
        prefer=[intake.feed_rank(), F.col("profile_json")],
    )
    same_call = (F.col("row_number") == F.col("_row")) & (F.col("_request_at") == F.col("_at"))
    return with_contract_check(fresh, "raw_response").join(scored, same_call, "left").select(
        "reply_id",
        "request_id",
        "row_number",
        "attempt",
        "model",
        "requested_at",
        F.col("match_delivered_at").alias("delivered_at"),
        F.col("match_profile_json").alias("profile_json"),
        "raw_response",
        (F.size("errors") == 0).alias("contract_ok"),
    )


EVIDENCE_COLUMNS = [
    "reply_id",
    "request_id",
    "row_number",
    "attempt",
    "model",
    "requested_at",
    "delivered_at",
    "profile_json",
    "raw_response",
    "contract_ok",
]


def append_evidence(raw: DataFrame, replies: DataFrame, log_path: str) -> DataFrame:
    """Append replies not yet in the log at ``log_path``; earlier files are never rewritten."""
    spark = replies.sparkSession
    evidence_log(raw, replies, read_existing(spark, log_path)).write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path).select(*EVIDENCE_COLUMNS)


def _accepted_with_delivery(
    raw: DataFrame, replies: DataFrame, answer_fields: list[str], delivery_cols: tuple[str, ...]
) -> DataFrame:
    resolved = (
        resolve_requests(check_replies(replies), answer_fields)
        .where(F.col("status") == STATUS_OK)
        .select("row_number", "model", "requested_at", "accepted_replied_at", *answer_fields)
    )
    return scored_deliveries(resolved, raw, delivery_cols).where(F.col("match_delivered_at").isNotNull())


# What the comparison with the rules needs of an answer.
RULED_FIELDS = ["client_name", "recommended_instruments", "urgency_flag"]


def _ruled_answers(raw: DataFrame, replies: DataFrame) -> DataFrame:
    """Accepted answers beside the rule triage of the profile each one scored."""
    matched = _accepted_with_delivery(raw, replies, RULED_FIELDS, tuple(VERSION_KEY[1:]))
    return intake.triage(
        matched.select(
            "model",
            F.col("urgency_flag").alias("model_urgency"),
            F.col("recommended_instruments").alias("model_instruments"),
            F.col("client_name").alias("model_client_name"),
            "accepted_replied_at",
            *[F.col(f"match_{c}").alias(c) for c in VERSION_KEY[1:]],
        )
    )


def agreement(raw: DataFrame, replies: DataFrame) -> DataFrame:
    """Accepted model answers against the rule triage of the same profile."""
    ruled = _ruled_answers(raw, replies)

    def as_set(c: str):
        return F.array_sort(F.array_distinct(F.col(c)))

    same_set = F.coalesce(as_set("model_instruments") == as_set("recommended_instruments"), F.lit(False))
    same_name = F.coalesce(F.col("model_client_name") == trim_space("name"), F.lit(False))
    return ruled.groupBy(
        "model", F.col("urgency_flag").alias("rule_urgency"), "model_urgency"
    ).agg(
        F.count("*").alias("requests"),
        F.count_if(same_set).alias("instruments_match"),
        F.count_if(same_name).alias("name_match"),
    )


def turnaround(raw: DataFrame, replies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily time from a profile's delivery to its accepted answer, per model."""
    matched = _accepted_with_delivery(raw, replies, [], ())
    ms = millis_between("match_delivered_at", "accepted_replied_at")
    return (
        matched.select("model", utc_day("match_delivered_at").alias("day"), ms.alias("ms"))
        .groupBy("model", "day")
        .agg(
            F.count("*").alias("requests"),
            F.percentile_approx("ms", [0.5, 0.95], accuracy).alias("_p"),
            F.max("ms").alias("max_ms"),
        )
        .select(
            "model",
            "day",
            "requests",
            F.col("_p")[0].alias("p50_ms"),
            F.col("_p")[1].alias("p95_ms"),
            "max_ms",
        )
    )


def _scored_versions(raw: DataFrame, replies: DataFrame) -> DataFrame:
    """Per request, the version it scored (row_number, profile_json), when there is one."""
    per_request = (
        distinct_replies(replies.select("reply_id", "request_id", "row_number", "requested_at"))
        .groupBy("request_id")
        .agg(
            F.min(F.struct("requested_at", "reply_id", "row_number")).alias("_h"),
            F.count("*").alias("replies"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
        )
        .select(
            "request_id",
            "_h.row_number",
            "_h.requested_at",
            "replies",
            "first_requested_at",
            "last_requested_at",
        )
    )
    return scored_deliveries(per_request, raw, ("profile_json",)).where(F.col("match_profile_json").isNotNull())


def unscored_versions(raw: DataFrame, replies: DataFrame) -> DataFrame:
    """Profile versions no request scored, with first delivery and delivery count."""
    versions = (
        _deliveries(raw)
        .groupBy("row_number", "profile_json")
        .agg(F.min("delivered_at").alias("first_delivered_at"), F.count("*").alias("deliveries"))
    )
    scored = _scored_versions(raw, replies).select(
        "row_number", F.col("match_profile_json").alias("profile_json")
    )
    return versions.join(scored, ["row_number", "profile_json"], "left_anti")


def repeat_scoring(raw: DataFrame, replies: DataFrame) -> DataFrame:
    """Profile versions scored by two or more requests: wasted calls from re-deliveries."""
    return (
        _scored_versions(raw, replies)
        .groupBy("row_number", F.col("match_profile_json").alias("profile_json"))
        .agg(
            F.count("*").alias("requests"),
            F.sum("replies").cast("long").alias("replies"),
            F.min("first_requested_at").alias("first_requested_at"),
            F.max("last_requested_at").alias("last_requested_at"),
        )
        .where(F.col("requests") >= 2)
    )


def repeat_scoring_cost(raw: DataFrame, replies: DataFrame, usage: DataFrame) -> DataFrame:
    """Requests that scored a version which already had an accepted answer, with what each one wasted.

    Tokens and costs are those billed for the request's replies; ``unbilled``
    counts its replies without a known cost.
    """
    requests = resolve_requests(check_replies(replies), []).select(
        "request_id", "row_number", "model", "requested_at", "status"
    )
    scored = scored_deliveries(requests, raw, ("profile_json",)).where(F.col("match_profile_json").isNotNull())
    # The first accepted request of each version is a small aggregate, whatever the number of repeats.
    version = ["row_number", "match_profile_json"]
    place = F.struct("requested_at", "request_id")
    first = scored.where(F.col("status") == STATUS_OK).groupBy(*version).agg(F.min(place).alias("_first"))
    wasted = scored.join(first, version).where(place > F.col("_first"))

    calls = replies.select("request_id", "reply_id").distinct()
    billed = calls.join(usage.distinct().withColumn("_billed", F.col("cost").isNotNull()), "reply_id", "left")
    costs = billed.groupBy("request_id").agg(
        F.count_distinct("reply_id").alias("replies"),
        F.sum("prompt_tokens").alias("prompt_tokens"),
        F.sum("completion_tokens").alias("completion_tokens"),
        F.sum("cost").cast("decimal(28,8)").alias("cost"),
        F.count_if(~F.coalesce("_billed", F.lit(False))).alias("unbilled"),
    )
    return wasted.select("request_id", "row_number", "model", "requested_at").join(costs, "request_id")


def urgency_drift(raw: DataFrame, replies: DataFrame) -> DataFrame:
    """Per model and week (Monday, UTC) of the accepted answer: answers whose urgency
    differs from the rule triage of the same profile, and their share."""
    ruled = _ruled_answers(raw, replies)
    day = utc_day("accepted_replied_at")
    week = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
    return (
        ruled.groupBy("model", week.alias("week_start"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("model_urgency") != F.col("urgency_flag")).alias("disagreements"),
        )
        .withColumn("share", F.col("disagreements") / F.col("requests"))
    )
