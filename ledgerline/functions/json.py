"""JSON in and out: the profile a model receives and the contract its answer must meet.

Replies are checked with Spark's VARIANT functions, so types are those of the
JSON text (the number 5 is not a string) and the check stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import PROFILE_FIELDS, REPLY_FIELDS, URGENCY_LEVELS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def profile_json() -> Column:
    """Compact JSON of a cleaned profile: row_number then the profile fields, nulls kept."""
    return F.to_json(
        F.struct("row_number", *PROFILE_FIELDS), {"ignoreNullFields": "false"}
    )


def parse_object(text: Column | str) -> Column:
    """The JSON object in ``text`` as a VARIANT, or null when the text is not exactly one object.

    Null for empty or cut-off text, a code fence, a duplicate key, any other
    JSON value, or anything after the object.  The parser reads one value and
    ignores what follows it, so the text is wrapped as ``[text,mark]``: only a
    single value followed by nothing but white space yields a two-element
    array ending in the mark.  The mark is a hash of the text, so no text can
    close the array with it itself.
    """
    return _object_of(_wrapped(_col(text)), _col(text))


def _wrapped(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def _object_of(wrapped: Column, text: Column) -> Column:
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    mark = F.try_variant_get(wrapped, "$[1]", "variant")
    whole = (
        (F.size(items) == 2)
        & (F.schema_of_variant(mark) == "BIGINT")
        & (F.try_variant_get(mark, "$", "bigint") == F.xxhash64(text))
        & F.schema_of_variant(first).startswith("OBJECT")
    )
    return F.when(F.coalesce(whole, F.lit(False)), first)


def _with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _field(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", "variant")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _missing(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def _string_array(v: Column) -> Column:
    elems = F.try_variant_get(v, "$", "array<variant>")
    return _kind(v).startswith("ARRAY") & F.forall(elems, lambda x: _kind(x) == "STRING")


def _errors_of(obj: Column, fields: dict[str, Column]) -> Column:
    def string_field(name: str) -> Column:
        v = fields[name]
        return F.when(_missing(v), F.lit(f"missing:{name}")).when(
            _kind(v) != "STRING", F.lit(f"type:{name}")
        )

    instruments = fields["recommended_instruments"]
    urgency = fields["urgency_flag"]
    checks = [
        string_field("client_name"),
        F.when(_missing(instruments), F.lit("missing:recommended_instruments")).when(
            ~F.coalesce(_string_array(instruments), F.lit(False)),
            F.lit("type:recommended_instruments"),
        ),
        string_field("rationale"),
        F.when(_missing(urgency), F.lit("missing:urgency_flag"))
        .when(_kind(urgency) != "STRING", F.lit("type:urgency_flag"))
        .when(
            ~F.try_variant_get(urgency, "$", "string").isin(*URGENCY_LEVELS),
            F.lit("urgency_value"),
        ),
    ]
    return F.when(obj.isNull(), F.array(F.lit("malformed"))).otherwise(
        F.array_compact(F.array(*checks))
    )


def contract_errors(text: Column | str) -> Column:
    """Reasons a reply breaks the output contract; empty when it meets it.

    ``['malformed']`` alone when the text is not one JSON object.  Otherwise,
    in field order: ``missing:FIELD`` for an absent or null field,
    ``type:FIELD`` for a wrong JSON type, ``urgency_value`` for an urgency
    string other than High, Medium or Low.  Extra keys are allowed.

    As a single expression the parse is repeated per reference; prefer
    :func:`with_contract_check`, which parses each reply once.
    """
    obj = parse_object(text)
    return _errors_of(obj, {f: _field(obj, f) for f in REPLY_FIELDS})


def with_contract_check(df: DataFrame, text: str, errors: str = "errors") -> DataFrame:
    """Add ``errors`` (see :func:`contract_errors`) and the parsed ``_reply`` object.

    The text is parsed once for each use of the result, also in a filter,
    which Spark moves below the projection together with all it refers to.
    """

    def check(reply: Column) -> Column:
        found = _errors_of(reply, {f: _field(reply, f) for f in REPLY_FIELDS})
        return F.struct(found.alias("errors"), reply.alias("reply"))

    reply = _with_value(_wrapped(F.col(text)), lambda wrapped: _object_of(wrapped, F.col(text)))
    checked = df.withColumn("_check", _with_value(reply, check))
    return checked.withColumns({"_reply": F.col("_check.reply"), errors: F.col("_check.errors")}).drop("_check")


def fields_of(obj: Column | str) -> Column:
    """The four reply fields of a parsed reply object as a typed struct."""
    o = _col(obj)
    return F.struct(
        F.try_variant_get(o, "$.client_name", "string").alias("client_name"),
        F.try_variant_get(o, "$.recommended_instruments", "array<string>").alias(
            "recommended_instruments"
        ),
        F.try_variant_get(o, "$.rationale", "string").alias("rationale"),
        F.try_variant_get(o, "$.urgency_flag", "string").alias("urgency_flag"),
    )


def reply_fields(text: Column | str) -> Column:
    """The four reply fields as a typed struct; meaningful only for replies meeting the contract."""
    return fields_of(parse_object(text))
