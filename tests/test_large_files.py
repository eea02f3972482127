"""Test that generated files with tens of thousands of names are fully analyzed in bounded time."""

import time

import pytest

from codeassay.operators.lint import lint_findings
from codeassay.operators.lint_catalogue import catalogue_findings
from codeassay.sources.artifacts import state_entries, parse_state_files
from tests.support import create_code_df, table, to_sorted_tuples

NUM_NAMES = 60_000

# A linear pass takes a few seconds; a quadratic comparison of all name pairs takes minutes.
MAX_SECONDS = 60


def lines(template, step=1):
    return "".join(template.format(n) for n in range(0, NUM_NAMES, step))


def count_findings_by_rule(findings_df):
    return to_sorted_tuples(findings_df.groupBy("file_id", "lint_rule").count())


@pytest.fixture(autouse=True)
def within_the_time_limit(spark):
    start = time.monotonic()
    yield
    assert time.monotonic() - start < MAX_SECONDS


def test_core_rules_scale_to_large_files(spark):
    texts = [
        lines("c{0} = u{0}\n"),
        "def f():\n" + lines(" v{} = 1\n") + lines(" v{}\n", step=2),
        lines("import m{}\n") + "__all__ = [" + lines("'m{}',\n", step=3) + "]\n",
        lines("import m\nm\nimport m\n", step=2),
    ]
    assert count_findings_by_rule(lint_findings(create_code_df(spark, texts))) == [
        (0, "undefined_name", NUM_NAMES),
        (1, "unused_local", NUM_NAMES // 2),
        (2, "unused_import", NUM_NAMES * 2 // 3),
        (3, "redefinition", NUM_NAMES // 2 - 1),
    ]


def test_catalogue_rules_scale_to_large_files(spark):
    texts = [
        lines("def f{0}():\n global g\n g = 1\ndef h{0}():\n global g\n", step=4),
        "def f():\n" + lines(" v{0} = v{0}\n"),
    ]
    assert count_findings_by_rule(catalogue_findings(create_code_df(spark, texts))) == [
        (0, "needless_declaration", NUM_NAMES // 4),
        (1, "use_before_assignment", NUM_NAMES),
    ]


def test_parses_large_vocabulary_with_duplicate_terms(spark):
    body = "{" + lines('"t{0}": {0}, ') + '"t0": -1}'
    artifact = {"run_id": 1, "file_name": "tfidf_vocab.json", "body": body}
    entries_df = state_entries(
        parse_state_files(table(spark, "run_artifacts", [artifact]))
    )
    assert to_sorted_tuples(entries_df, "entry_index") == [
        (index or -1,) for index in range(NUM_NAMES)
    ]
