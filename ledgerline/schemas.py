"""Declared schemas and fixed vocabularies shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

DEALS = T.StructType(
    [
        T.StructField("opportunity_id", T.StringType()),
        T.StructField("sales_agent", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("deal_stage", T.StringType()),
        T.StructField("engage_date", T.DateType()),
        T.StructField("close_date", T.DateType()),
        T.StructField("close_value", T.DecimalType(18, 2)),
    ]
)

SALES_TEAMS = T.StructType(
    [
        T.StructField("sales_agent", T.StringType()),
        T.StructField("manager", T.StringType()),
        T.StructField("regional_office", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("series", T.StringType()),
        T.StructField("sales_price", T.DecimalType(18, 2)),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("year_established", T.IntegerType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("employees", T.IntegerType()),
        T.StructField("office_location", T.StringType()),
        T.StructField("subsidiary_of", T.StringType()),
    ]
)

# The intake sheet is read as text: flags and ages are typed by the cleaning step.
INTAKE_RAW = T.StructType(
    [
        T.StructField("row_number", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("has_children", T.StringType()),
        T.StructField("owns_property", T.StringType()),
        T.StructField("has_business", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

MODEL_REPLIES = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("row_number", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("replied_at", T.TimestampType()),
        T.StructField("model", T.StringType()),
        T.StructField("raw_response", T.StringType()),
    ]
)

REPLY_USAGE = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("prompt_tokens", T.LongType()),
        T.StructField("completion_tokens", T.LongType()),
        T.StructField("cost", T.DecimalType(18, 8)),
    ]
)

TABLES = {
    "deals": DEALS,
    "sales_teams": SALES_TEAMS,
    "products": PRODUCTS,
    "accounts": ACCOUNTS,
    "intake_raw": INTAKE_RAW,
    "model_replies": MODEL_REPLIES,
    "reply_usage": REPLY_USAGE,
}

# Deal stages in dashboard order; stage_order is the 1-based position.
STAGES = ["Prospecting", "Engaging", "Won", "Lost"]
WON = "Won"
LOST = "Lost"

# Urgency levels of a triage result, most urgent first.
URGENCY_LEVELS = ["High", "Medium", "Low"]

# The ten estate-planning instruments a triage may recommend, in vocabulary order.
INSTRUMENTS = [
    "Last Will and Testament",
    "Revocable Living Trust",
    "Irrevocable Trust",
    "Pour-Over Will",
    "Healthcare Directive (Living Will)",
    "Durable Power of Attorney (Financial)",
    "Healthcare Power of Attorney",
    "Beneficiary Designations Review",
    "Business Succession Plan",
    "Guardianship Designation",
]

# Cleaned profile fields in serialisation order; with row_number they identify a version.
PROFILE_FIELDS = [
    "name",
    "age",
    "marital_status",
    "has_children",
    "owns_property",
    "has_business",
]
VERSION_KEY = ["row_number", *PROFILE_FIELDS]

TRIAGE_RESULT = T.StructType(
    [
        T.StructField("client_name", T.StringType()),
        T.StructField("recommended_instruments", T.ArrayType(T.StringType())),
        T.StructField("rationale", T.StringType()),
        T.StructField("urgency_flag", T.StringType()),
    ]
)
REPLY_FIELDS = [f.name for f in TRIAGE_RESULT.fields]
