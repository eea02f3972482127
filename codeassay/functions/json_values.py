"""Strict JSON parsing.

``from_json`` coerces types and ignores trailing text, so it would accept malformed files.
Here values stay variants until their type has been checked, and anything unexpected becomes null.
"""

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from codeassay.functions.arrays import group_by_key, let, record

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def _deduplicate_keys(entries: Column) -> Column:
    key_positions = F.transform(
        entries, lambda entry, i: record(key=entry["key"], place=i)
    )
    return F.transform(
        group_by_key(key_positions, "key"),
        lambda group: entries[F.array_max(group["place"])],
    )


def parse_object_entries(spark: SparkSession, json_text: Column) -> Column:
    """Parse text into (key, value) entries, or return null unless it is exactly one JSON object.

    Sets the session to allow duplicate keys, and keeps the last entry for each key at any depth.
    The text is parsed as the first of two array elements, forcing the parser to consume all of it.
    The second is a sentinel containing the hash of the text, so the input can't forge it.
    """
    spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    sentinel = F.sha2(json_text, 256)

    def get_entries_if_valid(parsed: Column) -> Column:
        return F.when(
            F.map_contains_key(F.get(parsed, 1), sentinel), F.map_entries(parsed[0])
        )

    wrapped_json = F.format_string('[%s, {"%s": 0}]', json_text, sentinel)
    parsed = F.from_json(
        wrapped_json, "array<map<string, variant>>", _STRICT_JSON_OPTIONS
    )
    return let(let(parsed, get_entries_if_valid), _deduplicate_keys)


def get_field(entries: Column, key: str) -> Column:
    """Return the value for a key, or null if the key is missing."""
    return F.get(F.filter(entries, lambda entry: entry["key"] == key), 0)["value"]


def _cast_if_type_matches(value: Column, type_pattern: str, data_type: str) -> Column:
    return F.when(
        F.schema_of_variant(value).rlike(f"^({type_pattern})"),
        value.try_cast(data_type),
    )


def as_string(value: Column) -> Column:
    """Cast a JSON string to a string, or return null for any other type."""
    return _cast_if_type_matches(value, "STRING", "string")


def as_integer(value: Column) -> Column:
    """Cast a JSON integer to a bigint, or return null for any other type."""
    return _cast_if_type_matches(value, "BIGINT", "bigint")


def as_number(value: Column) -> Column:
    """Cast a JSON number to a double, or return null for any other type."""
    return _cast_if_type_matches(value, "BIGINT|DECIMAL|DOUBLE", "double")


def as_list(value: Column, as_item: Callable[[Column], Column]) -> Column:
    """Convert a JSON array with ``as_item``; return null for a non-array or any invalid element."""
    converted = F.transform(
        _cast_if_type_matches(value, "ARRAY", "array<variant>"), as_item
    )
    return let(converted, lambda items: F.when(F.forall(items, F.isnotnull), items))
