"""Shared types and helpers for defining lint rules and converting their hits to findings."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeassay.functions.arrays import record, filter_with_previous
from codeassay.functions.literals import constant, string_array
from codeassay.parsing.parts import COLUMN_BITS

# A finding whose name contains one of these words is an error, regardless of its rule.
ERROR_WORDS = ("undefined", "SyntaxError")


class Rule(NamedTuple):
    """A lint rule's match expression and message template; ``{name}`` is the offending name."""

    finds: Column
    message: str
    is_error: bool = False


class LintCheck(NamedTuple):
    """A file's array of (lint_rule, name, position) hits, and the rules applied, keyed by title."""

    hits: Column
    rules: Mapping[str, Rule]


def is_error(rules: Mapping[str, Rule], title: Column, name: Column) -> Column:
    """Return whether a hit of the rule with the given title is an error rather than a warning."""
    error_titles = string_array(title for title, rule in rules.items() if rule.is_error)
    return F.array_contains(error_titles, title) | name.rlike("|".join(ERROR_WORDS))


def hits_to_findings(hits_df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Derive the line, column, severity and message for (..., lint_rule, name, position) rows."""
    title = F.col("lint_rule")
    name = F.col("name")
    position = F.col("position")
    messages = constant(
        {key: rule.message for key, rule in rules.items()}, "map<string, string>"
    )
    return hits_df.select(
        *(
            column
            for column in hits_df.columns
            if column not in ("lint_rule", "name", "position")
        ),
        title,
        F.shiftright(position, COLUMN_BITS).alias("line"),
        (position % 2**COLUMN_BITS).alias("col"),
        name,
        F.when(is_error(rules, title, name), "error")
        .otherwise("warning")
        .alias("severity"),
        F.replace(messages[title], F.lit("{name}"), name).alias("message"),
    )


def tag_with_rule(hit: Column, title: Column) -> Column:
    """Build a (lint_rule, name, position) struct from a hit and its rule's title."""
    return record(lint_rule=title, name=hit["name"], position=hit["position"])


def build_item_check(
    items: Column, build_rules: Callable[[Column], Mapping[str, Rule]]
) -> LintCheck:
    """Build a check that evaluates per-item rule predicates in a single pass over ``items``."""
    rules = {}

    def get_item_hits(item: Column) -> Column:
        rules.update(build_rules(item))
        violated_titles = F.array(
            *(F.when(rule.finds, title) for title, rule in rules.items())
        )
        return F.transform(
            F.array_compact(violated_titles), lambda title: tag_with_rule(item, title)
        )

    return LintCheck(F.flatten(F.transform(items, get_item_hits)), rules)


def build_file_check(rules: Mapping[str, Rule]) -> LintCheck:
    """Build a check from rules that return arrays of structs with ``name`` and ``position``."""

    def get_rule_hits(title: str) -> Column:
        hits = F.transform(
            rules[title].finds, lambda hit: tag_with_rule(hit, F.lit(title))
        )
        return F.coalesce(hits, F.array())

    return LintCheck(F.concat(*map(get_rule_hits, rules)), rules)


def combine_checks(*checks: LintCheck) -> LintCheck:
    """Merge checks and deduplicate their hits, e.g. from two targets at the same position."""
    hits = F.concat(*(F.coalesce(check.hits, F.array()) for check in checks))
    distinct_hits = filter_with_previous(
        hits, lambda previous, hit: ~previous.eqNullSafe(hit)
    )
    rules = {title: rule for check in checks for title, rule in check.rules.items()}
    return LintCheck(
        F.transform(distinct_hits, lambda hit: hit.dropFields("previous")), rules
    )
