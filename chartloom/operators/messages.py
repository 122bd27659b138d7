"""The wire format of the track topic: one UTF-8 JSON object per chart row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions import json
from chartloom.schemas import MESSAGE, to_ddl

_MESSAGE_VARIANT_DDL = to_ddl(dict.fromkeys(MESSAGE, "variant"))


def encode_feed(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON ``payload``. All five fields are written, even when null."""
    message = F.to_json(F.struct(*MESSAGE), {"ignoreNullFields": "false"})
    return df.select(message.cast("binary").alias("payload"))


def decode_feed(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` of a batch or streaming DataFrame and add its five typed fields.

    Invalid messages get null fields and an ``error``: ``malformed``, ``missing_key``,
    ``wrong_type`` or ``too_long``. Extra keys are ignored.
    """
    json.allow_duplicate_keys(messages.sparkSession)
    text_sql = "try_validate_utf8(CAST(payload AS STRING))"
    error_sql = f"IF(variants IS NULL, 'malformed', {json.field_error('variants', 'typed', MESSAGE)})"
    field_exprs = (
        f"IF(error IS NULL, typed.{name}, NULL) AS {name}" for name in MESSAGE
    )
    return (
        messages.selectExpr(
            "*", f"{json.parse_document(text_sql, _MESSAGE_VARIANT_DDL)} AS parsed"
        )
        .selectExpr("*", f"{json.unwrap_document('parsed', text_sql)} AS variants")
        .selectExpr("*", f"{json.cast_variant_struct('variants', MESSAGE)} AS typed")
        .selectExpr("*", f"{json.pushdown_barrier(error_sql)} AS error")
        .selectExpr(*(f"`{name}`" for name in messages.columns), *field_exprs, "error")
    )


def decode_valid_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and drop the invalid ones."""
    return decode_feed(messages).filter(F.isnull("error")).drop("payload", "error")


def preview_messages(messages: DataFrame) -> DataFrame:
    """Return the five fields and key count of each message. Assumes well-formed payloads."""
    text = F.col("payload").cast("string")
    return messages.select(
        F.from_json(text, to_ddl(MESSAGE)).alias("message"),
        F.size(F.json_object_keys(text)).alias("n_keys"),
    ).select("message.*", "n_keys")
