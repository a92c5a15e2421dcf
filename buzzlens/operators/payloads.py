"""Decoding raw stream payloads into typed messages.

Each payload is one JSON document.  It is parsed once into a VARIANT value,
which keeps the JSON types, so "text is a string" and "user is an object" are
real type checks rather than coercions.  Rows that fail get the first
rejection reason that applies; the others become typed message rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rejection reasons, in the order they are tested.
REASONS = ["invalid_json", "notice", "missing_text", "missing_user", "missing_user_name"]


def allow_repeated_fields(rows: DataFrame) -> None:
    """Let JSON objects that repeat a field name be parsed, with its last value, as JSON readers do."""
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def whole_json(name: str) -> F.Column:
    """The JSON value that a text column holds, or null if it holds anything else besides.

    The parser ignores what follows a first value.  So the text is parsed twice, as the only item of
    an array and as the only field of an object: whatever else it holds is an error in one of them.
    """
    return F.expr(f"if(try_parse_json(concat('{{\"v\":', {name}, '}}')) is null, null, "
                  f"variant_get(try_parse_json(concat('[', {name}, ']')), '$[0]', 'variant'))")


def _type_of(path: str) -> F.Column:
    return F.expr(f"schema_of_variant(variant_get(_doc, '{path}', 'variant'))")


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``reason`` (null when accepted) and the decoded message fields."""
    allow_repeated_fields(payloads)
    doc = payloads.withColumn("_doc", whole_json("value"))
    is_object = F.expr("schema_of_variant(_doc)").startswith("OBJECT")
    text_type = _type_of("$.text")
    user_type = _type_of("$.user")
    name_type = _type_of("$.user.name")
    has_notice = (F.expr("variant_get(_doc, '$.limit', 'variant')").isNotNull()
                  | F.expr("variant_get(_doc, '$.delete', 'variant')").isNotNull())
    # A JSON null still counts as a present field ('VOID'); a missing one is NULL.
    has_text_field = text_type.isNotNull()
    reason = (F.when(F.col("_doc").isNull() | ~is_object, F.lit("invalid_json"))
              .when(has_notice & ~has_text_field, F.lit("notice"))
              .when(F.coalesce(text_type, F.lit("")) != "STRING", F.lit("missing_text"))
              .when(~F.coalesce(user_type, F.lit("")).startswith("OBJECT"), F.lit("missing_user"))
              .when(F.coalesce(name_type, F.lit("")) != "STRING", F.lit("missing_user_name")))
    return doc.withColumn("reason", reason)


def _message_fields() -> list[tuple[str, F.Column]]:
    """The typed message fields of an accepted payload's document.

    message_id is the document's integer id (else null); ts is created_at
    read as a UTC instant (else null); text keeps every character, escapes
    resolved.
    """
    created = F.expr("try_variant_get(_doc, '$.created_at', 'string')")
    id_is_int = F.expr("schema_of_variant(variant_get(_doc, '$.id', 'variant'))").isin(
        "BIGINT", "INT", "SMALLINT", "TINYINT")
    return [("message_id", F.when(id_is_int, F.expr("try_variant_get(_doc, '$.id', 'bigint')"))),
            ("ts", F.try_to_timestamp(created, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))),
            ("lang", F.expr("try_variant_get(_doc, '$.lang', 'string')")),
            ("user_name", F.expr("variant_get(_doc, '$.user.name', 'string')")),
            ("text", F.expr("variant_get(_doc, '$.text', 'string')"))]


def decode_messages(classified: DataFrame) -> DataFrame:
    """Typed message rows of accepted payloads."""
    return (classified.where(F.col("reason").isNull())
            .select("payload_id", "received_at", *[c.alias(n) for n, c in _message_fields()]))


def decoded_payloads(classified: DataFrame) -> DataFrame:
    """Every payload once, from one parse: accepted rows carry their typed
    message fields, rejected rows their raw value and reason."""
    accepted = F.col("reason").isNull()
    fields = [F.when(accepted, c).alias(n) for n, c in _message_fields()]
    return classified.select("payload_id", "received_at", "reason",
                             F.when(~accepted, F.col("value")).alias("value"), *fields)


def rejected_payloads(classified: DataFrame) -> DataFrame:
    """Rejected rows with their reason, for the quarantine table."""
    return classified.where(F.col("reason").isNotNull()).select("payload_id", "received_at", "value", "reason")


def rejection_counts(payloads: DataFrame) -> DataFrame:
    """Rejected payloads counted per reason (redeliveries count again)."""
    return (rejected_payloads(classify_payloads(payloads))
            .groupBy("reason").agg(F.count("*").alias("cnt")))
