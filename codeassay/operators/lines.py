"""Physical, logical, source, comment and blank line counts."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeassay.functions.arrays import count_where, let, record, total
from codeassay.functions.numbers import safe_ratio, round_exact
from codeassay.functions.text import replace_each
from codeassay.operators.syntax import parse
from codeassay.parsing.tokens import MARKS

PARTS = {"marks": MARKS}


def _count_non_blank_lines(lines: Column) -> Column:
    return count_where(lines, lambda line: line.rlike(r"\P{IsWhite_Space}"))


def _ends_logical_line(token: Column, code_token_count: Column | int) -> Column:
    """Return whether ``token`` ends a logical line with the given number of code tokens."""
    return (token["kind"] == "NEWLINE") & (token["code_before"] == code_token_count)


def _standalone_strings(tokens: Column) -> Column:
    """Return string literals alone on a logical line with no comment (mostly docstrings)."""
    return F.filter(
        tokens,
        lambda token, i: (token["kind"] == "STRING")
        & _ends_logical_line(F.get(tokens, i + 1), 1),
    )


def _comment_lines(tokens: Column) -> Column:
    """Count comment-only lines outside brackets; those inside have code both before and after."""

    def is_standalone_comment(token: Column, i: Column) -> Column:
        code_before = token["code_before"]
        is_outside_brackets = (code_before == 0) | _ends_logical_line(
            F.get(tokens, i + 1), code_before
        )
        return (token["kind"] == "COMMENT_LINE") & is_outside_brackets

    return count_where(tokens, is_standalone_comment)


def _count_statements(cuts: Column) -> Column:
    """Count statements from the delimiters in ``cuts``: colons, semicolons and logical line ends.

    Semicolons split a logical line into segments. A segment counts once if it has a colon, and
    once more if it has code after its last colon (or anywhere, if it has no colon).
    """

    def count_segment_statements(delimiter: Column, i: Column) -> Column:
        previous = F.get(cuts, i - 1)
        start_offset = F.when(
            previous["kind"] != "NEWLINE", previous["code_before"] + 1
        ).otherwise(0)
        has_colon = previous["kind"].eqNullSafe(":").cast("int")
        ends_in_code = (delimiter["code_before"] > start_offset).cast("int")
        return F.when(delimiter["kind"] == ":", 0).otherwise(has_colon + ends_in_code)

    return total(F.transform(cuts, count_segment_statements))


def _raw_line_counts(
    lines: Column, standalone_strings: Column, tokens: Column
) -> Column:
    def count_multiline_string_lines(string: Column) -> Column:
        start = string["start_line"]
        end = string["end_line"]
        return F.when(
            end > start, _count_non_blank_lines(F.slice(lines, start, end - start + 1))
        ).otherwise(0)

    delimiters = F.filter(tokens, lambda token: token["kind"].isin("NEWLINE", ":", ";"))
    return record(
        loc=F.array_size(lines) - (F.element_at(lines, -1) == "").cast("bigint"),
        lloc=let(delimiters, _count_statements),
        filled=_count_non_blank_lines(lines),
        multi=total(F.transform(standalone_strings, count_multiline_string_lines)),
        short_strings=count_where(
            standalone_strings,
            lambda string: string["start_line"] == string["end_line"],
        ),
        comment_lines=_comment_lines(tokens),
        comments=count_where(tokens, lambda token: token["kind"].startswith("COMMENT")),
    )


def _derive_line_metrics(tally: Column) -> Column:
    return record(
        loc=tally["loc"],
        lloc=tally["lloc"],
        sloc=tally["filled"]
        - tally["multi"]
        - tally["short_strings"]
        - tally["comment_lines"],
        comments=tally["comments"],
        blank=tally["loc"] - tally["filled"],
        multi=tally["multi"],
        comment_ratio=round_exact(safe_ratio(tally["comments"], tally["lloc"]), 3),
    )


@cache
def figures() -> Column:
    """Return a struct of line counts for a row successfully parsed with ``PARTS``."""
    tokens = F.col("syntax.marks")
    lines = F.split(replace_each(F.col("code"), {"\r\n": "\n", "\r": "\n"}), "\n")
    inputs = record(lines=lines, bare=_standalone_strings(tokens))
    return let(
        let(inputs, lambda file: _raw_line_counts(file["lines"], file["bare"], tokens)),
        _derive_line_metrics,
    )


def line_counts(files: DataFrame) -> DataFrame:
    """Compute line counts for each parseable file.

    ``loc`` counts all lines and ``lloc`` counts statements. ``multi`` counts the non-blank lines of
    standalone multi-line strings. ``sloc`` excludes blank lines, standalone strings and
    comment-only lines. ``comments`` includes inline comments.
    """
    parsed = parse(files, **PARTS).where("parse_ok")
    return parsed.withColumn("counts", figures()).select("file_id", "counts.*")
