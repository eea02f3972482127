"""Test that the scalar column functions match their Python equivalents."""

import math
import random
import re
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from codeassay.functions import literals, numbers, terms, text
from codeassay.sources.tables import create_local_df
from tests.support import physical_plan, records


def evaluate(spark, schema, values, expression):
    """Evaluate the expression on each value or tuple and return the results in input order."""
    rows = [(i, *(v if isinstance(v, tuple) else (v,))) for i, v in enumerate(values)]
    result_df = create_local_df(spark, rows, f"i int, {schema}").select(
        "i", expression.alias("y")
    )
    return [row["y"] for row in sorted(records(result_df), key=lambda row: row["i"])]


def test_rounding_uses_exact_binary_value(spark):
    values = [
        a / b for a in range(120) for b in (*range(1, 60), 200, 2000, 20_000, 80_000)
    ]
    values += [
        2.675,
        0.125,
        64.995,
        -2.675,
        math.nextafter(0.125, 1),
        math.nextafter(0.375, 0),
    ]
    for places in (2, 3, 4):
        rounded = evaluate(
            spark, "x double", values, numbers.round_exact(F.col("x"), places)
        )
        assert rounded == [round(value, places) for value in values]


def test_quotients_round_half_to_even(spark):
    pairs = [
        (a, b)
        for a in (*range(50), 9 * 10**17)
        for b in (7, 80, 2000, 4000, 8 * 10**17)
    ]
    pairs = [(a, b) for a, b in pairs if a < 10**12 * b]
    rounded = evaluate(
        spark,
        "a bigint, b bigint",
        [*pairs, (1, 0)],
        numbers.round_quotient(F.col("a"), F.col("b"), 3),
    )
    assert rounded == [*(float(round(Fraction(a, b), 3)) for a, b in pairs), None]


def test_decoding_matches_python_on_invalid_utf8(spark):
    # Synthetic bytes: truncated sequences, surrogates, a literal U+FFFD and the escape character.
    fragments = [
        bytes([b])
        for b in b"a01~\0\x80\x8f\x90\xa0\xbd\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xff"
    ]
    fragments += ["\ufffd".encode(), "\ufeff".encode(), "😀".encode()]
    rng = random.Random(1)
    byte_strings = [
        b"".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(20_000)
    ]
    for decode, errors in (
        (text.decode_dropping, "ignore"),
        (text.decode_replacing, "replace"),
    ):
        decoded = evaluate(spark, "b binary", byte_strings, decode(F.col("b")))
        assert decoded == [value.decode(errors=errors) for value in byte_strings]


def test_whitespace_detection_matches_python_strip(spark):
    characters = [chr(code_point) for code_point in range(0x3100)] + ["", "\ufeff"]
    actual = evaluate(spark, "s string", characters, text.has_content(F.col("s")))
    assert actual == [bool(character.strip()) for character in characters]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text("a\n\r\x0b\x0c\x1c\x1f\x85\u2028 ", max_size=6),
        min_size=100,
        max_size=100,
    )
)
def test_line_count_matches_splitlines(spark, texts):
    counts = evaluate(
        spark, "s string", texts, text.line_count(F.col("s"), text.ANY_LINE_END)
    )
    assert counts == [len(value.splitlines()) for value in texts]


def test_only_ascii_letters_are_lowercased(spark):
    actual = evaluate(spark, "s string", ["PyThon", "ÉK"], text.ascii_lower(F.col("s")))
    assert actual == ["python", "ÉK"]


def test_array_literals_preserve_exact_values(spark):
    strings = ["it's", "back\\slash", '"q"', "a\nb", ""]
    doubles = [0.1, -1e-320, 1 / 3, math.inf]
    row = (
        spark.range(1)
        .select(literals.string_array(strings), literals.double_array(doubles))
        .first()
    )
    assert tuple(row) == (strings, doubles)


def test_normalize_code_is_correct_and_idempotent(spark):
    cases = {
        "HTTPServer getURL a_b": "httpserver get url a b",
        'def rankUser(user_id):\n    """Doc."""\n    return "x" + 100  # note': (
            "def rank user user id return 100"
        ),
        "a # it's\nswallowed 'b\nc": "a c",
        "a # comment\rstill comment\nb": "a b",
        'größe = "unclosed': "gr e unclosed",
        "": "",
    }
    normalized = terms.normalize_code(F.col("s"))
    assert evaluate(spark, "s string", cases, normalized) == list(cases.values())
    assert evaluate(spark, "s string", cases.values(), normalized) == list(
        cases.values()
    )


def test_splits_camel_case_identifiers_of_any_length(spark):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices("abAB1_ \u212a", k=rng.randrange(9))) for _ in range(5_000)
    ]
    texts.append("a1B" * 500_000)
    spaced = (re.sub("(?<=[a-z])(?=[A-Z])|[^a-zA-Z0-9]", " ", value) for value in texts)
    expected = [" ".join(value.lower().split()) for value in spaced]
    assert (
        evaluate(spark, "s string", texts, terms.normalize_code(F.col("s"))) == expected
    )


def test_bigrams_are_built_after_dropping_short_tokens(spark):
    actual = evaluate(
        spark, "s string", ["for i in xs", "9lives ab", "x"], terms.terms(F.col("s"))
    )
    assert actual == [["for", "in", "xs", "for in", "in xs"], ["ab"], []]


def test_standard_line_endings_are_counted_without_regex(spark):
    values = ["", "a", "\n", "a\r", "a\r\nb", "\r\r\n\n", "é\n\ré", "a\x0cb", None]
    count_expr = text.line_count(F.col("x"))
    assert evaluate(spark, "x string", values, count_expr) == [
        0,
        1,
        1,
        1,
        2,
        3,
        3,
        1,
        None,
    ]
    assert "regexp" not in physical_plan(
        spark.range(1).selectExpr("string(id) AS x").select(count_expr)
    )
