"""Test syntax tables, metrics, lint and reviews against brute force on edge-case and real code."""

import gc
import json
from collections import defaultdict

import pyarrow as pa
import pytest

from codeassay.operators import (
    complexity,
    halstead,
    lines,
    lint,
    metrics,
    reports,
    review,
    structure,
    syntax,
)
from codeassay.parsing.parts import Part
from codeassay.queries import analysis
from codeassay.schemas import METRIC_COLUMNS
from tests import brute_force, odd_code
from tests.support import (
    assert_rows_equal,
    create_code_df,
    records,
    read_parquet_records,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def texts(data_dir):
    return [
        *odd_code.ALL_SAMPLES,
        None,
        *(row["code"] for row in read_parquet_records(data_dir, "raw_code")),
    ]


@pytest.fixture(scope="module")
def files(spark, texts):
    return create_code_df(spark, texts)


def describe_files(texts, reference_fn, predicate=brute_force.tree_of):
    """Build expected rows by applying ``reference_fn`` to non-null texts matching ``predicate``.

    ``reference_fn`` may return a single record or a list of records.
    """
    rows = []
    for file_id, code in enumerate(texts):
        if code is not None and predicate(code):
            result = reference_fn(code)
            rows += [
                {"file_id": file_id, **row}
                for row in ([result] if type(result) is dict else result)
            ]
    return rows


def any_text(code):
    return True


def test_samples_have_expected_parse_status():
    assert not any(map(brute_force.tree_of, odd_code.UNPARSEABLE))
    assert all(map(brute_force.tree_of, odd_code.PARSEABLE))


def test_parse_failures_are_reported_as_rows(files, texts):
    status_df = syntax.parse_status(files).selectExpr(
        "file_id",
        "parse_ok",
        "error_message IS NULL AS silent",
        "parse_ok AND error_line > 0 AS odd",
    )

    def build_expected(code):
        parse_ok = brute_force.tree_of(code) is not None
        return {
            "parse_ok": parse_ok,
            "silent": parse_ok,
            "odd": None if parse_ok else False,
        }

    assert_rows_equal(status_df, describe_files(texts, build_expected, any_text))


def test_analyzed_code_is_never_executed(spark, tmp_path):
    marker_path = tmp_path / "ran"
    metrics.with_metrics(
        create_code_df(spark, [f"open({str(marker_path)!r}, 'w')"])
    ).collect()
    assert not marker_path.exists()


def test_invalid_utf8_in_a_string_column_is_a_parse_failure(spark):
    files = spark.range(1).selectExpr("id AS file_id", "string(X'78203D20FF') AS code")
    assert to_sorted_tuples(syntax.parse_status(files), "parse_ok") == [(False,)]


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (syntax.syntax_nodes, brute_force.syntax_nodes),
        (syntax.source_tokens, brute_force.source_tokens),
        (lines.line_counts, brute_force.line_counts),
        (complexity.block_complexity, lambda code: brute_force.complexity(code)[0]),
        (complexity.file_complexity, brute_force.file_complexity),
        (halstead.halstead_volume, brute_force.halstead),
    ],
    ids=["nodes", "tokens", "lines", "blocks", "complexity", "halstead"],
)
def test_operators_match_brute_force_on_parseable_files(
    files, texts, operator, expected
):
    assert_rows_equal(operator(files), describe_files(texts, expected))


def test_metrics_are_null_where_parsing_fails(files, texts):
    def build_expected(code):
        return brute_force.metrics(code) or dict.fromkeys(METRIC_COLUMNS)

    metrics_df = metrics.with_metrics(files).select("file_id", *METRIC_COLUMNS)
    assert_rows_equal(metrics_df, describe_files(texts, build_expected, any_text))


def test_structure_features_match_brute_force(files, texts):
    assert_rows_equal(
        structure.structure_features(files),
        describe_files(texts, brute_force.structure, any_text),
    )


def test_lint_findings_match_brute_force(files, texts):
    findings = records(lint.lint_findings(files))
    assert all(finding.pop("message") for finding in findings)
    assert_rows_equal(
        findings, describe_files(texts, brute_force.lint_findings, any_text)
    )


def test_lint_counts_match_brute_force(files, texts):
    assert_rows_equal(
        lint.lint_counts(files),
        describe_files(texts, brute_force.lint_counts, any_text),
    )


@pytest.fixture(scope="module")
def reviews(files):
    return review.review(files).checkpoint()


def test_reviews_match_brute_force(reviews, texts):
    verdicts_df = reviews.selectExpr(
        *("file_id", "verdict", "confidence", "quality_score", "parse_error"),
        "explanation.reason AS reasons",
    )
    assert_rows_equal(verdicts_df, describe_files(texts, brute_force.review, str.strip))


def test_review_signals_match_brute_force(reviews, texts):
    def build_expected(code):
        values = brute_force.signals(code)
        return [
            {
                "signal_name": name,
                "signal_no": signal_no,
                "signal_value": float(values[name]),
            }
            for signal_no, name in enumerate(review.SIGNALS, 1)
        ]

    assert len(review.SIGNALS) == 18
    assert_rows_equal(
        review.signal_rows(reviews), describe_files(texts, build_expected, str.strip)
    )


def test_unparseable_file_gets_bad_verdict_with_four_reasons(reviews, texts):
    unparseable_df = reviews.where(f"file_id = {texts.index('def (')}")
    assert to_sorted_tuples(
        review.reason_rows(unparseable_df), "reason_no", "reason", "figure", "message"
    ) == [
        (1, "parse_error", None, "The file is not valid Python."),
        (2, "lint_errors", 1.0, "Lint errors to fix: 1."),
        (3, "mi_low", 0.0, "Hard to maintain, at 0.00 of 100."),
        (4, "complexity_low", 0.0, "Few branches: 0.00 paths per block."),
    ]
    document = json.loads(review.review_documents(unparseable_df).toJSON().first())
    assert (document["verdict"], document["quality_score"]) == ("bad", 0)
    assert document["confidence"] == pytest.approx(0.8733, abs=1e-4)
    assert (document["metrics"]["loc"], document["lint"]["lint_total"]) == (1, 1)


def test_metrics_match_hand_computed_values(spark):
    class_code = "class A:\n def one(s): pass\n def three(s):\n  if s or s: pass\n"
    branching_code = "def pick(items):\n    if len(items) > 0:\n        return items[0] + spare\n    return 0\n"
    files = create_code_df(spark, [class_code, "x = 1\n", branching_code])
    assert to_sorted_tuples(complexity.file_complexity(files)) == [
        (0, 3, 2.33, 3, 5),
        (1, 0, 1.0, 1, 1),
        (2, 1, 2.0, 2, 2),
    ]
    review_row = review.review(files).where("file_id = 2").first()
    assert (review_row.mi_score, review_row.ast_max_depth, review_row.lint_errors) == (
        78.26,
        7,
        1,
    )
    assert review_row.verdict == "good"
    assert (review_row.confidence, review_row.quality_score) == pytest.approx(
        (0.892, 31.63), abs=1e-3
    )


def test_lint_findings_match_known_cases(spark):
    cases = {
        "class A:\n    n = 1\n    def f(self): return n\n": [
            ("undefined_name", "n", "error")
        ],
        "import undefined_x\n": [("unused_import", "undefined_x", "error")],
        "import os\ndef f(os): return os\n": [("unused_import", "os", "warning")],
        "def f():\n    a = 1\n    a = 2\n": [("unused_local", "a", "warning")],
        "def f(): pass\ndef f(): pass\n": [("redefinition", "f", "warning")],
        "def f(): pass\nf = print(f)\n": [],
        "__all__ = ['a', 'a@1']\ndef f(): a = 1\n": [("unused_local", "a", "warning")],
        "def f():\n    global g\n    g = 1\nprint(g)\n": [],
    }
    findings_df = lint.lint_findings(create_code_df(spark, cases))
    assert to_sorted_tuples(
        findings_df, "file_id", "lint_rule", "name", "severity"
    ) == [
        (file_id, *finding)
        for file_id, expected in enumerate(cases.values())
        for finding in expected
    ]


def test_rule_summary_counts_findings_files_and_repositories(files, texts):
    file_ids_by_rule = defaultdict(list)
    for finding in describe_files(texts, brute_force.lint_findings, any_text):
        file_ids_by_rule[finding["lint_rule"], finding["severity"]].append(
            finding["file_id"]
        )
    summary_df = reports.lint_rule_summary(
        files.selectExpr("*", "string(file_id % 40) AS repo")
    )
    assert to_sorted_tuples(summary_df) == sorted(
        (*rule, len(ids), len(set(ids)), len({i % 40 for i in ids}))
        for rule, ids in file_ids_by_rule.items()
    )


def test_line_and_lint_counts_match_brute_force_on_fuzzed_code(spark):
    texts = list(filter(brute_force.tree_of, odd_code.scrambled(100_000)))
    assert len(texts) > 3_000
    files = create_code_df(spark, texts)
    assert_rows_equal(
        lines.line_counts(files), describe_files(texts, brute_force.line_counts)
    )
    assert_rows_equal(
        lint.lint_counts(files), describe_files(texts, brute_force.lint_counts)
    )


@pytest.mark.parametrize(
    ("query", "rule"),
    [
        (analysis.lint_undefined_names, "undefined_name"),
        (analysis.lint_unused_imports, "unused_import"),
        (analysis.lint_unused_locals, "unused_local"),
        (analysis.lint_redefinitions, "redefinition"),
    ],
)
def test_single_rule_query_returns_only_matching_findings(spark, data_dir, query, rule):
    expected = sorted(
        (row["file_id"], finding["line"], finding["col"], finding["name"])
        for row in read_parquet_records(data_dir, "raw_code")
        if row["code"] is not None
        for finding in brute_force.lint_findings(row["code"])
        if finding["lint_rule"] == rule
    )
    assert to_sorted_tuples(query(spark, data_dir)) == expected != []


def test_gc_stays_disabled_during_arrow_conversion(spark):
    class GcStateProbe:
        def __index__(self):
            return int(gc.isenabled())

    probe = Part(pa.int64(), lambda file: GcStateProbe())
    assert to_sorted_tuples(
        syntax.parse(create_code_df(spark, ["x = 1"]), probe=probe), "syntax.probe"
    ) == [(0,)]
