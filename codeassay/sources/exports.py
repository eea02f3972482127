"""Parse CSV exports of labelled files, which may have differing headers and malformed records.

Spark's CSV source assumes one header for all files and can't distinguish missing fields from empty
ones. Instead, each export is loaded as one row and split into records and fields with regexes.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeassay.functions.arrays import let, record
from codeassay.functions.literals import string_array
from codeassay.functions.text import decode_replacing, replace_each
from codeassay.operators.partitioning import spread
from codeassay.schemas import LABELED_COLUMNS

ERROR_STATUSES = ("wrong_field_count", "bad_number", "incomplete")

# RFC 4180. Possessive quantifiers avoid JVM recursion, so large fields can't overflow the stack.
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n)|")++'
_FIELD_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'

_NUMBER_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]+\z",
    "double": r"\A[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\z",
}


def _unquote_field(field: Column) -> Column:
    unquoted = replace_each(F.substring(field, 2, F.length(field) - 2), {'""': '"'})
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _fields(line: Column) -> Column:
    """Split a record into unquoted field values. Empty fields become null."""
    return F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN)),
        _unquote_field,
    )


def _parse_header(names: Column) -> Column:
    """Return the header's field count and the index of each labelled column (-1 if missing)."""
    indices = F.transform(
        string_array(LABELED_COLUMNS), lambda name: F.array_position(names, name) - 1
    )
    return record(width=F.array_size(names), places=indices.cast("array<int>"))


@cache
def _extract_text_columns() -> dict[str, Column]:
    indices = F.col("header.places")
    return {name: F.get("fields", indices[i]) for i, name in enumerate(LABELED_COLUMNS)}


@cache
def _parse_numeric_columns() -> dict[str, Column]:
    """Cast each numeric column from string to its declared type. Invalid values become null."""
    return {
        name: F.when(
            F.col(name).rlike(_NUMBER_PATTERNS[dtype]), F.col(name).try_cast(dtype)
        )
        for name, dtype in LABELED_COLUMNS.items()
        if dtype in _NUMBER_PATTERNS
    }


def _validation_status() -> Column:
    cast_failures = (
        F.isnotnull(name) & parsed.isNull()
        for name, parsed in _parse_numeric_columns().items()
    )
    return (
        F.when(F.array_size("fields") != F.col("header.width"), "wrong_field_count")
        .when(F.greatest(*cast_failures), "bad_number")
        .when(F.isnull("code") | F.isnull("quality_label"), "incomplete")
        .otherwise("ok")
    )


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Load each CSV file as one (export_id, body) row, where the ID is a hash of its path."""
    files = spark.read.format("binaryFile").load(path)
    body = decode_replacing(F.col("content"))
    return files.select(F.xxhash64("path").alias("export_id"), body.alias("body"))


def parse_exports(exports: DataFrame) -> DataFrame:
    """Parse exports into one typed row per record, with a ``status`` and the raw ``record``.

    Columns are matched by header name; missing columns and empty fields are null. The status is the
    first match among wrong_field_count, bad_number, incomplete (missing code or label) and ok.
    For the first two, the parsed values are unreliable and are all set to null.
    """
    validated_values = F.when(
        F.col("status").isin("ok", "incomplete"), F.struct(*LABELED_COLUMNS)
    )
    return (
        spread(exports)
        .withColumn("records", F.regexp_extract_all("body", F.lit(_RECORD_PATTERN), 0))
        .withColumn("header", let(_fields(F.get("records", 0)), _parse_header))
        .withColumn("record", F.explode(F.slice("records", 2, F.array_size("records"))))
        .withColumn("fields", _fields(F.col("record")))
        .withColumns(_extract_text_columns())
        .withColumns({"status": _validation_status(), **_parse_numeric_columns()})
        .withColumn("trusted", validated_values)
        .select("export_id", "status", "trusted.*", "record")
    )
