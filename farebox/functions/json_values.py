"""Strict parsing of JSON that may be truncated or contain strings in numeric fields."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# By default Spark rejects any object with a duplicate key. With this setting it uses the last value.
PARSER_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Generated randomly per process so that stored input cannot contain the sentinel.
_END_SENTINEL = uuid.uuid4().hex


def parse_document(text: Column) -> Column:
    """Parse JSON text into a variant for `extract_json_object`.

    Spark's parser stops after the first value and ignores trailing content. Wrapping the text in
    an array, followed by a sentinel, makes it possible to check that it is exactly one value.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')))


def extract_json_object(document: Column, schema: str) -> Column:
    """Return the parsed document as a struct, or null unless it was one complete JSON object.

    A field that does not match the schema becomes null without affecting the others. Declare
    numeric fields as `variant` and read them with `number` or `extract_bigint`.
    """
    is_complete = F.try_variant_get(document, "$[1]", "string") == _END_SENTINEL
    return F.when(is_complete, F.try_variant_get(document, "$[0]", schema))


def number(value: Column) -> Column:
    """Cast a JSON number to double. Return null for anything else, including numeric strings."""
    return F.to_json(value).try_cast("double")


def extract_bigint(value: Column) -> Column:
    """Cast a JSON number to bigint. Return null for anything else."""
    return F.when(number(value).isNotNull(), value.try_cast("bigint"))
