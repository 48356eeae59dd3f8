"""Strict JSON parsing, evaluated once per payload."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    get_json_object,
    json_array_length,
    lit,
    regexp_replace,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from feedloom.functions.arrays import let
from feedloom.operators.frames import with_column_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_UNLIMITED_SIZE_OPTIONS = dict.fromkeys(
    ["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)
)

# An unterminated or invalid string consumes the rest of the payload, including the closing brace.
_STRING_PATTERN = (
    r"""(?s)"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+(?:"|.*+)"""
)
_EXTRA_DIGITS_PATTERN = r"(?<=\d\d)\d++"
_OBJECT_TOKENS_PATTERN = r"""^[ \t\r\n]*+\{[ \t\r\n{}\[\]:,"0-9a-zE.+-]*+\z"""


def parse_json_object(payload: Column, schema: StructType) -> Column:
    """Parse a payload with ``schema``, returning null unless it is exactly one valid JSON object.

    A field with a type mismatch becomes null without affecting the others. Strings and numbers may have any length,
    and fields outside the schema any depth. Two hard limits in Spark's parser still produce null: a field name over
    50,000 characters, and 1,000 nesting levels in or alongside a schema field with a type mismatch.
    """
    # from_json alone cannot distinguish a malformed payload from an empty object, and it ignores trailing text.
    # Require the payload to be the only array element between two sentinels that contain its hash.
    payload_hash = xxhash64(payload)
    sentinel = concat(lit('{"_seal":'), payload_hash.cast("string"), lit("}"))
    envelope_json = concat(
        lit('{"items":['), sentinel, lit(","), payload, lit(","), sentinel, lit("]}")
    )
    item_schema = StructType([*schema, StructField("_seal", LongType())])
    envelope_schema = StructType(
        [
            StructField("items", ArrayType(item_schema)),
            StructField("fault", StringType()),
        ]
    )

    def extract_record(parsed: Column) -> Column:
        before, record, after = (get(parsed["items"], index) for index in range(3))
        is_single_value = (
            (size(parsed["items"]) == 3)
            & (before["_seal"] == payload_hash)
            & (after["_seal"] == payload_hash)
        )
        # The parser recovers from type mismatches, but also from some syntax errors.
        return when(
            is_single_value & (parsed["fault"].isNull() | is_json_object(payload)),
            record.dropFields("_seal"),
        )

    return let(
        from_json(
            envelope_json,
            envelope_schema,
            _STRICT_JSON_OPTIONS | _UNLIMITED_SIZE_OPTIONS,
        ),
        extract_record,
    )


def is_json_object(payload: Column) -> Column:
    """Check for exactly one JSON object under 1,000 levels deep, allowing strings and numbers of any length."""

    def is_single_object(simplified_json: Column) -> Column:
        # The parser only reaches the trailing sentinel if nothing closes the array early.
        array_json = concat(lit("["), simplified_json, lit(',"end"]'))
        is_single_value = (json_array_length(array_json) == 2) & (
            get_json_object(array_json, "$[1]") == "end"
        )
        return coalesce(
            simplified_json.rlike(_OBJECT_TOKENS_PATTERN) & is_single_value, lit(False)
        )

    return let(
        regexp_replace(
            regexp_replace(payload, _STRING_PATTERN, '""'), _EXTRA_DIGITS_PATTERN, ""
        ),
        is_single_object,
    )


def parse_payloads(
    messages_df: DataFrame, schema: StructType, output_column: str
) -> DataFrame:
    """Parse ``payload`` into the struct ``output_column``, which is null if the payload is not a JSON object."""
    return with_column_once(
        messages_df, output_column, parse_json_object(col("payload"), schema)
    )


def to_payload(*columns: str) -> Column:
    """Serialize the columns as single-line JSON, omitting null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "true"})
