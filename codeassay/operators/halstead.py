"""Operator and operand counts and program volume (Halstead, 1977)."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeassay.functions.arrays import let, record
from codeassay.operators.syntax import parse
from codeassay.parsing.nodes import OPERANDS, OPERATORS

PARTS = {"operators": OPERATORS, "operands": OPERANDS}


def _operand_key(operand: Column, number: Column) -> Column:
    """Build a key that deduplicates names and constants per function name; others stay unique."""
    return F.coalesce(
        F.concat(operand["function"], F.lit(" name "), operand["name"]),
        F.concat(operand["function"], F.lit(" constant "), operand["constant"]),
        number.cast("string"),
    )


def _count_items(items: Column) -> Column:
    return F.array_size(items).cast("bigint")


def _with_volume(counts: Column) -> Column:
    length = counts["operators"] + counts["operands"]
    vocabulary = counts["distinct_operators"] + counts["distinct_operands"]
    return counts.withField("volume", length * F.log2(F.greatest(vocabulary, F.lit(1))))


@cache
def figures() -> Column:
    """Return a struct of Halstead counts and volume for a row successfully parsed with ``PARTS``."""
    operators = F.col("syntax.operators")
    operands = F.col("syntax.operands")
    counts = record(
        operators=_count_items(operators),
        operands=_count_items(operands),
        distinct_operators=_count_items(F.array_distinct(operators)),
        distinct_operands=_count_items(
            F.array_distinct(F.transform(operands, _operand_key))
        ),
    )
    return let(counts, _with_volume)


def halstead_volume(files: DataFrame) -> DataFrame:
    """Compute total and distinct operator and operand counts, and volume, per parseable file.

    Only arithmetic, unary and boolean operations, comparisons and augmented assignments count.
    """
    parsed = parse(files, **PARTS).where("parse_ok")
    return parsed.withColumn("halstead", figures()).select("file_id", "halstead.*")
