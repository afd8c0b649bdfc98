"""Triage with a model the caller supplies.

A scorer factory is called once per partition and returns a function from a
pandas frame of (system_message, user_message) to a Series of reply texts, so
clients and sessions are created per task and prompts cross to Python in Arrow
batches.  Replies are written before they are checked: Spark may evaluate a
plan more than once, and a written table guarantees that the repair pass sees
exactly the answers already paid for.  Failing replies get one repair attempt;
requests that still fail are kept with status ``failed``.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.json import fields_of, with_contract_check
from ledgerline.plans import intake
from ledgerline.schemas import INSTRUMENTS, REPLY_FIELDS
from ledgerline.sources.tables import read_existing

Scorer = Callable[[pd.DataFrame], pd.Series]
ScorerFactory = Callable[[], Scorer]

# The batch function below and the offline scorer travel to Python workers by
# value, so workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPAIR_NOTE = (
    "\n\nYour previous answer did not meet the required format ({errors}):\n{reply}\n"
    "Answer again with one JSON object only."
)


def score_prompts(
    prompts: DataFrame, scorer_factory: ScorerFactory, attempt: int, batch_size: int | None = None
) -> DataFrame:
    """Add ``raw_response`` and ``attempt`` by calling the scorer on Arrow batches.

    The factory runs once per task.  ``batch_size`` caps the prompts per
    scorer call (a model service's request limit); by default each Arrow
    batch is one call.
    """
    schema = T.StructType(
        [
            *prompts.schema.fields,
            T.StructField("raw_response", T.StringType()),
            T.StructField("attempt", T.IntegerType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = scorer_factory()
        for batch in batches:
            step = batch_size or max(len(batch), 1)
            for start in range(0, len(batch), step):
                # The scorer's frame is the only copy: all columns go on as they came.
                chunk = batch.slice(start, step)
                replies = scorer(chunk.select(["system_message", "user_message"]).to_pandas())
                added = [pa.array(list(replies), pa.string(), from_pandas=True), pa.array([attempt] * len(chunk), pa.int32())]
                yield pa.RecordBatch.from_arrays([*chunk.columns, *added], schema.names)

    return prompts.mapInArrow(run, schema)


def repair_prompts(failed: DataFrame) -> DataFrame:
    """Prompts asking the model to fix a reply, naming what was wrong with it."""
    note = F.format_string(
        REPAIR_NOTE.replace("{errors}", "%1$s").replace("{reply}", "%2$s"),
        F.array_join("errors", ", "),
        F.coalesce(F.col("raw_response"), F.lit("")),
    )
    return failed.select(
        "row_number",
        "profile_json",
        "system_message",
        F.concat(F.col("user_message"), note).alias("user_message"),
    )


REPLIES = T.StructType(
    [
        T.StructField("row_number", T.LongType()),
        T.StructField("profile_json", T.StringType()),
        T.StructField("system_message", T.StringType()),
        T.StructField("user_message", T.StringType()),
        T.StructField("raw_response", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
    ]
)


def _answered(
    prompts: DataFrame, scorer_factory: ScorerFactory, attempt: int, out_dir: str, batch_size: int | None
) -> DataFrame:
    """All replies of one attempt, after asking for those that ``out_dir`` does not hold yet."""
    spark = prompts.sparkSession
    path = f"{out_dir.rstrip('/')}/attempt={attempt}"
    known = read_existing(spark, path, REPLIES)
    if known is not None:
        prompts = prompts.join(known.select("profile_json"), "profile_json", "left_anti")
    score_prompts(prompts, scorer_factory, attempt, batch_size).write.mode("append").parquet(path)
    return spark.read.schema(REPLIES).parquet(path)


def triage_with_model(
    raw: DataFrame, scorer_factory: ScorerFactory, out_dir: str, batch_size: int | None = None
) -> DataFrame:
    """:func:`score_versions` of every profile version among raw deliveries."""
    return score_versions(intake.profile_versions_json(raw), scorer_factory, out_dir, batch_size)


def score_versions(
    versions: DataFrame, scorer_factory: ScorerFactory, out_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Score profile versions, repair failing replies once and check vocabulary.

    ``versions`` has row_number and profile_json.  The prompts and raw replies
    of each attempt are appended to ``out_dir`` as the evidence of what the
    model was asked and answered.  Every reply is paid for, so a version that
    was answered there is not sent again, neither by a later run over the same
    folder nor by the repetition of a failed one.

    Returns one row per version that ``out_dir`` holds: row_number,
    profile_json, status, attempts, the accepted fields, and
    ``unknown_terms`` (names outside the ten allowed).
    """
    first = _answered(intake.prompts(versions), scorer_factory, 1, out_dir, batch_size)
    checked_first = with_contract_check(first, "raw_response")
    failed = checked_first.where(F.size("errors") > 0)
    second = _answered(repair_prompts(failed), scorer_factory, 2, out_dir, batch_size)
    checked = checked_first.unionByName(with_contract_check(second, "raw_response"))

    valid = F.size("errors") == 0
    accepted = F.min(
        F.when(valid, F.struct(F.col("attempt"), fields_of("_reply").alias("r")))
    )
    resolved = checked.groupBy("row_number", "profile_json").agg(
        accepted.alias("_acc"), F.max("attempt").alias("attempts")
    )
    allowed = F.array(*[F.lit(n) for n in INSTRUMENTS])
    instruments = F.col("_acc.r.recommended_instruments")
    return resolved.select(
        "row_number",
        "profile_json",
        F.when(F.col("_acc").isNotNull(), "ok").otherwise("failed").alias("status"),
        F.col("attempts").cast("int").alias("attempts"),
        *[F.col(f"_acc.r.{f}").alias(f) for f in REPLY_FIELDS],
        F.array_distinct(F.filter(instruments, lambda x: ~F.array_contains(allowed, x))).alias(
            "unknown_terms"
        ),
    )


def offline_scorer() -> Scorer:
    """A stand-in model for dry runs: answers each prompt by the triage rules.

    It reads the profile JSON in the user message and returns a
    reply in the output format, so the whole scoring path can run without a
    model service.
    """

    def answer(profile: dict) -> str:
        age = profile.get("age")
        business = bool(profile.get("has_business"))
        trust = bool(profile.get("owns_property")) or business
        old = age is not None and age >= 65
        if old or business:
            level = "High"
        elif (age is not None and 45 <= age <= 64) or (
            profile.get("marital_status") == "Married" and profile.get("owns_property")
        ):
            level = "Medium"
        else:
            level = "Low"
        wanted = [not trust or old, trust, False, trust, True, True, True, True, business,
                  bool(profile.get("has_children")) and age is not None and age < 55]
        return json.dumps(
            {
                "client_name": profile.get("name") or "",
                "recommended_instruments": [n for n, w in zip(INSTRUMENTS, wanted) if w],
                "rationale": f"Urgency is {level} under the standard triage rules.",
                "urgency_flag": level,
            }
        )

    decoder = json.JSONDecoder()

    def score(prompts: pd.DataFrame) -> pd.Series:
        profiles = prompts["user_message"].map(lambda m: decoder.raw_decode(m, m.index("{"))[0])
        return profiles.map(answer)

    return score
