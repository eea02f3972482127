"""Static analysis of every raw file: syntax tables, metrics and lint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeassay.operators import (
    complexity,
    halstead,
    lines,
    lint,
    lint_catalogue,
    metrics,
    structure,
    syntax,
)
from codeassay.schemas import METRIC_COLUMNS
from codeassay.sources.tables import read_table


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_code").select("file_id", "code")


def parse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each file is valid Python, with the error location and message if not."""
    return syntax.parse_status(_files(spark, data_dir)).drop("code")


def syntax_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per AST node in the corpus."""
    return syntax.syntax_nodes(_files(spark, data_dir))


def source_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per lexical token in the corpus."""
    return syntax.source_tokens(_files(spark, data_dir))


def line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's line counts by type and its ratio of comments to logical lines."""
    return lines.line_counts(_files(spark, data_dir))


def block_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cyclomatic complexity of each function, class and method."""
    return complexity.block_complexity(_files(spark, data_dir))


def file_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's mean, maximum and total cyclomatic complexity."""
    return complexity.file_complexity(_files(spark, data_dir))


def halstead_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's operator counts, operand counts and Halstead volume."""
    return halstead.halstead_volume(_files(spark, data_dir))


def file_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine metrics per file. Unparseable files get nulls and are flagged as failed."""
    metrics_df = metrics.with_metrics(_files(spark, data_dir))
    return metrics_df.select(
        "file_id", (~F.col("parse_ok")).alias("failed"), *METRIC_COLUMNS
    )


def structure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract thirteen structural features from each file's AST."""
    return structure.structure_features(_files(spark, data_dir))


def _findings_for_rule(rule: str, spark: SparkSession, data_dir: str) -> DataFrame:
    findings = lint.lint_findings(_files(spark, data_dir), rule)
    return findings.select("file_id", "line", "col", "name")


def lint_undefined_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references to names that aren't defined in any visible scope."""
    return _findings_for_rule("undefined_name", spark, data_dir)


def lint_unused_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find imported names that are never used or exported."""
    return _findings_for_rule("unused_import", spark, data_dir)


def lint_unused_locals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find local variables that are assigned but never used."""
    return _findings_for_rule("unused_local", spark, data_dir)


def lint_redefinitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statements that redefine an unused import or definition."""
    return _findings_for_rule("redefinition", spark, data_dir)


def lint_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings of all core lint rules, each classified as an error or a warning."""
    return lint.lint_findings(_files(spark, data_dir))


def lint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the core lint findings into four features per file."""
    return lint.lint_counts(_files(spark, data_dir))


def lint_full_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-core lint findings, such as use before assignment and invalid format strings."""
    return lint_catalogue.catalogue_findings(_files(spark, data_dir))


def _draft_findings(
    rules: tuple[str, ...], spark: SparkSession, data_dir: str
) -> DataFrame:
    drafts = read_table(spark, data_dir, "draft_code").select("file_id", "code")
    return lint_catalogue.catalogue_findings(drafts, *rules).drop("severity", "message")


def lint_unbound_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names in draft code that are referenced before assignment or after deletion."""
    return _draft_findings(lint_catalogue.UNBOUND_READ_RULES, spark, data_dir)


def lint_format_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find draft format strings with invalid syntax, mismatched arguments or no placeholders."""
    return _draft_findings(lint_catalogue.FORMAT_STRING_RULES, spark, data_dir).drop(
        "name"
    )


def lint_misplaced_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find draft statements that parse but don't compile, such as a return outside a function."""
    return _draft_findings(lint_catalogue.MISPLACED_STATEMENT_RULES, spark, data_dir)


def lint_suspect_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expressions in draft code that are likely bugs, such as duplicate dictionary keys."""
    return _draft_findings(
        lint_catalogue.SUSPICIOUS_EXPRESSION_RULES, spark, data_dir
    ).drop("name")
