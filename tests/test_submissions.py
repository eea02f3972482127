"""Tests for resolving and assessing submissions."""

from codeassay.operators.review import SIGNALS
from codeassay.operators.submissions import ASSESSMENT_COLUMNS, resolve
from codeassay.queries.reviews import assess_submissions, explain_submissions
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    records,
    read_parquet_records,
    table,
    to_sorted_tuples,
)


def test_resolve_uses_only_the_field_selected_by_input_mode(spark):
    samples_df = table(
        spark, "sample_snippets", [{"sample_name": "Clean", "code": "sample"}]
    )
    default_fields = {
        "file_name": "a.py",
        "upload_bytes": b"upload",
        "pasted_text": " paste ",
        "sample_name": "Clean",
    }
    cases = [
        ("upload", {}, ("a.py", "ok", "upload")),
        ("paste", {}, ("Pasted code", "ok", " paste ")),
        ("sample", {}, ("Pasted code", "ok", "sample")),
        ("Paste", {}, ("Pasted code", "missing", None)),
        ("sample", {"sample_name": "clean"}, ("Pasted code", "missing", None)),
        ("paste", {"pasted_text": None}, ("Pasted code", "missing", None)),
        ("paste", {"pasted_text": "\u00a0\x1f\n"}, ("Pasted code", "blank", None)),
        (
            "upload",
            {"upload_bytes": b"", "file_name": ""},
            ("Pasted code", "blank", None),
        ),
        # Synthetic malformed input: a byte order mark followed by a truncated UTF-8 sequence.
        (
            "upload",
            {"upload_bytes": b"\xef\xbb\xbf\xf0\x9f\x98"},
            ("a.py", "ok", "\ufeff\ufffd"),
        ),
    ]
    rows = [
        {"submission_id": i, "input_mode": mode, **default_fields, **overrides}
        for i, (mode, overrides, _) in enumerate(cases)
    ]
    resolved_df = resolve(table(spark, "submissions", rows * 2), samples_df)
    assert to_sorted_tuples(
        resolved_df, "submission_id", "display_name", "status", "code"
    ) == [(i, *expected) for i, (*_, expected) in enumerate(cases)]


def submitted_texts(data_dir):
    """Map each submission ID to its submitted text, or None if the text is missing."""
    code_by_sample_name = {
        row["sample_name"]: row["code"]
        for row in read_parquet_records(data_dir, "sample_snippets")
    }
    return {
        row["submission_id"]: {
            "upload": (
                None
                if row["upload_bytes"] is None
                else row["upload_bytes"].decode(errors="replace")
            ),
            "paste": row["pasted_text"],
            "sample": code_by_sample_name.get(row["sample_name"]),
        }.get(row["input_mode"])
        for row in read_parquet_records(data_dir, "submissions")
    }


def assessments(data_dir):
    rows = []
    for submission_id, text in submitted_texts(data_dir).items():
        status = "missing" if text is None else "ok" if text.strip() else "blank"
        assessment = (
            brute_force.review(text) | brute_force.signals(text)
            if status == "ok"
            else {}
        )
        rows.append(
            {"submission_id": submission_id, "status": status}
            | {column: assessment.get(column) for column in ASSESSMENT_COLUMNS}
        )
    return rows


def test_assess_submissions_matches_reference(spark, data_dir):
    assert_rows_equal(
        assess_submissions(spark, data_dir).drop("display_name"), assessments(data_dir)
    )


def test_explain_submissions_matches_reference(spark, data_dir):
    texts = submitted_texts(data_dir)
    valid_texts = {
        submission_id: text
        for submission_id, text in texts.items()
        if text and text.strip()
    }
    explanations = records(explain_submissions(spark, data_dir))
    assert sorted(row["submission_id"] for row in explanations) == sorted(valid_texts)
    for row in explanations:
        code = valid_texts[row["submission_id"]]
        signals, review = brute_force.signals(code), brute_force.review(code)
        assert (row["verdict"], row["reasons"]) == (
            review["verdict"],
            review["reasons"],
        )
        assert [tuple(signal.values()) for signal in row["signals"]] == [
            (name, signals[name]) for name in SIGNALS
        ]
        message_by_reason = dict(zip(row["reasons"], row["messages"], strict=True))
        assert (
            "mi_strong" not in message_by_reason
            or f"{signals['mi_score']:.2f}" in message_by_reason["mi_strong"]
        )
