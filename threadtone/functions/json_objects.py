"""Validation and inspection of JSON objects whose schema is not known in advance."""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.functions.json_text import decode, quote_deep_members


def _parse_in_jvm(text: Column) -> Column:
    # Spark stops parsing after the first JSON value. To detect trailing content, wrap the text in an array
    # and append a sentinel that the text cannot contain (its own hash).
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def extract_members(values: Column) -> Column:
        is_single_value = F.try_variant_get(values, "$[1]", "bigint") == sentinel
        return F.when(
            is_single_value, F.try_variant_get(values, "$[0]", "map<string, variant>")
        )

    return F.get(F.transform(F.array(wrapped), extract_members), 0)


def _simplify_json(text: str | None) -> tuple[str, str] | None:
    value = decode(text) if text else None
    if not isinstance(value, dict):
        return None
    outline = {
        key: (
            [None] * len(member)
            if isinstance(member, list)
            else {} if isinstance(member, dict) else member
        )
        for key, member in value.items()
    }
    return json.dumps(outline), quote_deep_members(text)


def _simplify_json_batch(texts: pa.Array) -> pa.Array:
    result_type = pa.struct({"outline": pa.string(), "readable": pa.string()})
    return pa.array([_simplify_json(text) for text in texts.to_pylist()], result_type)


def with_json_members(df: DataFrame, json_col: str) -> DataFrame:
    """Add ``members``, a map of top-level keys to variants, and ``readable``, the text to pass to ``from_json``.

    ``members`` is null unless the text is exactly one JSON object. Spark's parser also rejects valid objects
    with duplicate keys or very deep nesting, such as long reply chains, so rejected rows alone fall back to a
    Python UDF. For those rows, ``members`` keeps container types and array lengths but not their contents.
    """
    simplify_udf = F.arrow_udf(_simplify_json_batch, "outline STRING, readable STRING")
    return (
        df.withColumn("members", _parse_in_jvm(F.col(json_col)))
        .withColumn(
            "_simplified", simplify_udf(F.when(F.isnull("members"), F.col(json_col)))
        )
        .withColumn(
            "members",
            F.coalesce("members", _parse_in_jvm(F.col("_simplified.outline"))),
        )
        .withColumn("readable", F.coalesce("_simplified.readable", json_col))
        .drop("_simplified")
    )


def element_count(value: Column) -> Column:
    """Return the length of a variant array, or null if the variant is not an array."""
    return F.array_size(value.try_cast("array<variant>"))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type ('null', 'boolean', 'number', 'string', 'array' or 'object'); null if missing."""
    scalar_type = F.schema_of_variant(value)
    return (
        F.when(element_count(value).isNotNull(), "array")
        .when(value.try_cast("map<string, variant>").isNotNull(), "object")
        .when(F.is_variant_null(value), "null")
        .when(scalar_type == "STRING", "string")
        .when(scalar_type == "BOOLEAN", "boolean")
        .when(value.isNotNull(), "number")
    )


def cast_if_type_matches(value: Column, spark_type: str) -> Column:
    """Cast a variant to 'BIGINT' or 'STRING' if it already has that type. Return null rather than coerce it."""
    return F.when(F.schema_of_variant(value) == spark_type, value.try_cast(spark_type))
