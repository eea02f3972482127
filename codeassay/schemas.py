"""Input table schemas and column lists shared across jobs."""

from collections.abc import Mapping

QUALITY_LABELS = ("bad", "good", "medium")

PATH_KEY = ["repo", "file_path"]

ORIGIN_COLUMNS = {
    "repo": "string",
    "repo_url": "string",
    "stars": "bigint",
    "file_path": "string",
    "file_size": "bigint",
}

METRIC_COLUMNS = {
    "mi_score": "double",
    "avg_cc": "double",
    "max_cc": "bigint",
    "loc": "bigint",
    "lloc": "bigint",
    "sloc": "bigint",
    "comments": "bigint",
    "blank": "bigint",
    "comment_ratio": "double",
}

STRUCTURE_COLUMNS = {
    "ast_functions": "bigint",
    "ast_classes": "bigint",
    "ast_imports": "bigint",
    "ast_max_depth": "bigint",
    "ast_avg_args": "double",
    "ast_lambdas": "bigint",
    "ast_comprehensions": "bigint",
    "ast_try_blocks": "bigint",
    "ast_returns": "bigint",
    "ast_global_vars": "bigint",
    "ast_docstring_ratio": "double",
    "ast_assert_count": "bigint",
    "ast_parse_error": "bigint",
}

LINT_COLUMNS = {
    "lint_errors": "bigint",
    "lint_warnings": "bigint",
    "lint_total": "bigint",
    "lint_per_loc": "double",
}

NAMED_FEATURES = (*METRIC_COLUMNS, *STRUCTURE_COLUMNS, *LINT_COLUMNS)

RAW_COLUMNS = {**ORIGIN_COLUMNS, "code": "string"}

LABELED_COLUMNS = {
    **ORIGIN_COLUMNS,
    **METRIC_COLUMNS,
    "quality_label": "string",
    "code": "string",
}

TABLES = {
    "repo_listings": {
        "listing_id": "bigint",
        "repo": "string",
        "repo_url": "string",
        "stars": "bigint",
        "main_language": "string",
        "size_kb": "bigint",
        "topics": "array<string>",
    },
    "repo_searches": {
        "search_no": "bigint",
        "main_language": "string",
        "stars_above": "bigint",
        "size_below_kb": "bigint",
        "topic": "string",
    },
    "tree_entries": {
        "repo": "string",
        "file_path": "string",
        "entry_type": "string",
        "file_size": "bigint",
        "file_bytes": "binary",
    },
    "raw_code": {"file_id": "bigint", **RAW_COLUMNS, "fetched_at": "timestamp"},
    "draft_code": {
        "file_id": "bigint",
        "repo": "string",
        "file_path": "string",
        "code": "string",
    },
    "labeled_files": {"file_id": "bigint", **LABELED_COLUMNS},
    "labeled_exports": {"export_id": "bigint", "body": "string"},
    "submissions": {
        "submission_id": "bigint",
        "submitted_at": "timestamp",
        "input_mode": "string",
        "file_name": "string",
        "upload_bytes": "binary",
        "pasted_text": "string",
        "sample_name": "string",
    },
    "sample_snippets": {"sample_name": "string", "code": "string"},
    "run_artifacts": {
        "run_id": "bigint",
        "file_name": "string",
        "size_bytes": "bigint",
        "body": "string",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
