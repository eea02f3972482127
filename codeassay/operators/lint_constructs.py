"""Lint rules for individual constructs: misplaced statements and suspicious expressions.

Each rule is either a predicate on one AST node or a selector of a node's offending children.
"""

import __future__

import ast
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from codeassay.functions.arrays import (
    count_where,
    group_by_key,
    let,
    record,
    filter_with_previous,
)
from codeassay.operators.excerpts import first_child, children, count_starred
from codeassay.operators.findings import (
    LintCheck,
    Rule,
    build_item_check,
    build_file_check,
    combine_checks,
)
from codeassay.operators.lint_formats import format_rules, parse_format_usage
from codeassay.parsing.nodes import QUOTED_ANNOTATIONS, build_excerpt_part

_PARAMETER_FIELDS = ["posonlyargs", "args", "vararg", "kwonlyargs", "kwarg"]

# Node types that the rules check (Module first), mapped to the fields they inspect.
_CHECKED_NODE_FIELDS = {
    ast.Module: ["body"],
    **dict.fromkeys(
        (ast.Return, ast.Yield, ast.YieldFrom, ast.Await, ast.Break, ast.Continue), []
    ),
    **dict.fromkeys((ast.Assert, ast.If, ast.IfExp), ["test"]),
    **dict.fromkeys((ast.Tuple, ast.List), ["elts", "ctx"]),
    ast.ImportFrom: ["names"],
    ast.Try: ["handlers"],
    ast.Raise: ["exc"],
    ast.Compare: ["left", "ops", "comparators"],
    ast.BinOp: ["left", "op", "right"],
    ast.Call: ["func", "args", "keywords"],
    ast.JoinedStr: ["values"],
    ast.Dict: ["keys", "values"],
    ast.arguments: _PARAMETER_FIELDS,
}
_TRAVERSED_NODE_FIELDS = {
    **_CHECKED_NODE_FIELDS,
    ast.Expr: ["value"],
    ast.Attribute: ["value"],
    ast.ExceptHandler: ["type"],
}


def _has_duplicates(values: list) -> bool:
    return len(set(values)) < len(values)


def _parameter_names(node: ast.arguments) -> list[str]:
    parameters = (
        *node.posonlyargs,
        *node.args,
        node.vararg,
        *node.kwonlyargs,
        node.kwarg,
    )
    return [parameter.arg for parameter in parameters if parameter]


def _approximate_key(key: ast.expr | None) -> object:
    """Return a dict key's constant value, name or node type, so that equal keys always match."""
    return key.value if type(key) is ast.Constant else getattr(key, "id", type(key))


def _may_compare_literal_by_identity(node: ast.Compare) -> bool:
    return not {ast.Is, ast.IsNot}.isdisjoint(map(type, node.ops)) and any(
        type(operand) is ast.Tuple
        or (type(operand) is ast.Constant and operand.value is not None)
        for operand in (node.left, *node.comparators)
    )


def _raised_name(node: ast.Raise) -> str | None:
    return getattr(getattr(node.exc, "func", node.exc), "id", None)


def _leading_statements(body: list[ast.stmt]) -> list[ast.stmt]:
    """Return module statements through the first that can't be a docstring or future import."""
    for count, statement in enumerate(body, 1):
        if (
            type(statement) is not ast.Expr
            and getattr(statement, "module", None) != "__future__"
        ):
            return body[:count]
    return body


# Extracting a node costs more than testing it, so common node types are prefiltered to those that
# could match a rule. A new rule for one of these types may require relaxing its prefilter.
_NODE_PREFILTERS = {
    **dict.fromkeys(
        (ast.Return, ast.Yield, ast.YieldFrom, ast.Await),
        lambda _, context: context.scope.kind != "function",
    ),
    **dict.fromkeys((ast.Break, ast.Continue), lambda _, context: not context.in_loop),
    **dict.fromkeys(
        (ast.Assert, ast.If, ast.IfExp), lambda node, _: type(node.test) is ast.Tuple
    ),
    **dict.fromkeys(
        (ast.Tuple, ast.List), lambda node, _: ast.Starred in map(type, node.elts)
    ),
    ast.ImportFrom: lambda node, _: node.module == "__future__",
    ast.Try: lambda node, _: len(node.handlers) > 1,
    ast.Raise: lambda node, _: _raised_name(node) == "NotImplemented",
    ast.Compare: lambda node, _: _may_compare_literal_by_identity(node),
    ast.BinOp: lambda node, _: (type(node.left), type(node.op))
    in ((ast.Constant, ast.Mod), (ast.Name, ast.RShift)),
    ast.Call: lambda node, _: getattr(node.func, "attr", None) == "format",
    ast.JoinedStr: lambda node, _: ast.FormattedValue not in map(type, node.values),
    ast.Dict: lambda node, _: _has_duplicates(
        [_approximate_key(key) for key in node.keys]
    ),
    ast.arguments: lambda node, _: _has_duplicates(_parameter_names(node)),
}

PARTS = {
    "nodes": build_excerpt_part(
        list(_CHECKED_NODE_FIELDS),
        _TRAVERSED_NODE_FIELDS,
        [ast.Compare, ast.Dict],
        only_if=_NODE_PREFILTERS,
        trimmed={ast.Module: _leading_statements},
    ),
    "quoted_annotations": QUOTED_ANNOTATIONS,
}


def _is_future_import(node: Column) -> Column:
    return (node["kind"] == "ImportFrom") & node["name"].eqNullSafe("__future__")


def _is_name(node: Column, name: str) -> Column:
    return (node["kind"] == "Name") & (node["name"] == name)


def _contains_only_kinds(node: Column, kind_pattern: str) -> Column:
    """Return whether a node and all of its nested tuple elements match ``kind_pattern``."""
    return F.forall(
        node["outline"], lambda entry: entry.rlike(rf"\A(?:{kind_pattern}) ")
    )


def _start_of_code(module: Column) -> Column:
    """Return the position of the first statement that is not the docstring or a future import."""

    def is_code(statement: Column, i: Column) -> Column:
        is_docstring = (i == 0) & first_child(statement, "value")["text"].isNotNull()
        return ~is_docstring & ~_is_future_import(statement)

    return F.get(F.filter(children(module, "body"), is_code), 0)["position"]


def _compares_literal_by_identity(node: Column) -> Column:
    def is_literal(operand: Column) -> Column:
        is_singleton = operand["constant"].isin("None", "True", "False", "Ellipsis")
        return _contains_only_kinds(
            operand, "Constant|Tuple"
        ) & ~is_singleton.eqNullSafe(True)

    def count_violations(operands: Column) -> Column:
        def is_violation(operator: Column, i: Column) -> Column:
            has_literal = is_literal(operands[i]) | is_literal(operands[i + 1])
            return operator["kind"].isin("Is", "IsNot") & has_literal

        return count_where(children(node, "ops"), is_violation)

    return (
        let(
            F.concat(children(node, "left"), children(node, "comparators")),
            count_violations,
        )
        > 0
    )


def _node_rules(node: Column) -> dict[str, Rule]:
    kind = node["kind"]
    exception = first_child(node, "exc")
    outside_function = node["scope_kind"].isin("module", "class")
    return {
        "return_outside_function": Rule(
            (kind == "Return") & outside_function,
            "return stands outside any function",
        ),
        "yield_outside_function": Rule(
            kind.isin("Yield", "YieldFrom", "Await") & outside_function,
            "yield or await stands outside any function",
        ),
        "break_outside_loop": Rule(
            (kind == "Break") & ~node["in_loop"], "break has no loop"
        ),
        "continue_outside_loop": Rule(
            (kind == "Continue") & ~node["in_loop"],
            "continue has no loop",
        ),
        "late_future_import": Rule(
            node["is_late_future_import"],
            "a __future__ import must come before all other code",
        ),
        "several_starred_targets": Rule(
            (first_child(node, "ctx")["kind"] == "Store")
            & (count_starred(children(node, "elts")) > 1),
            "only one target can be starred",
        ),
        "is_literal": Rule(
            (kind == "Compare") & _compares_literal_by_identity(node),
            "compare literals with ==, not is",
        ),
        "raise_not_implemented": Rule(
            _is_name(exception, "NotImplemented")
            | _is_name(first_child(exception, "func"), "NotImplemented"),
            "NotImplemented is no exception; raise NotImplementedError",
        ),
        **format_rules(node),
    }


def _nodes_to_hits(nodes: Column, named: bool = False) -> Column:
    def to_hit(node: Column) -> Column:
        return record(
            name=node["name"] if named else F.lit(""), position=node["position"]
        )

    return F.transform(nodes, to_hit)


def _misplaced_bare_excepts(node: Column) -> Column:
    handlers = children(node, "handlers")

    def is_misplaced_bare_except(handler: Column, i: Column) -> Column:
        return first_child(handler, "type").isNull() & (i < F.array_size(handlers) - 1)

    return _nodes_to_hits(F.filter(handlers, is_misplaced_bare_except))


def _unknown_future_features(node: Column) -> Column:
    imported_features = F.when(_is_future_import(node), children(node, "names"))
    known_features = __future__.all_feature_names
    return _nodes_to_hits(
        F.filter(
            imported_features, lambda feature: ~feature["name"].isin(known_features)
        ),
        named=True,
    )


def _duplicate_parameters(node: Column) -> Column:
    parameters = F.concat(*(children(node, field) for field in _PARAMETER_FIELDS))
    duplicates = filter_with_previous(
        _nodes_to_hits(parameters, named=True), lambda a, b: a["name"] == b["name"]
    )
    return _nodes_to_hits(duplicates, named=True)


def _duplicate_keys(node: Column) -> Column:
    """Find each occurrence of a duplicate key in a dict literal, unless all its values are equal."""

    def comparison_key(expr: Column) -> Column:
        unique_key = F.array(expr["position"].cast("string"))
        is_comparable = _contains_only_kinds(expr, "Constant|Name|Tuple")
        return F.when(is_comparable, expr["outline"]).otherwise(unique_key)

    def build_entry(key: Column, value: Column) -> Column:
        name = F.coalesce(key["name"], key["constant"], F.lit("(...)"))
        entry = record(
            key=comparison_key(key),
            value=comparison_key(value),
            name=name,
            position=key.position,
        )
        return F.when(key["position"].isNotNull(), entry)

    entries = F.array_compact(
        F.zip_with(children(node, "keys"), children(node, "values"), build_entry)
    )
    conflicting_groups = F.filter(
        group_by_key(entries, "key"),
        lambda group: group[0]["value"] != F.element_at(group, -1)["value"],
    )
    return _nodes_to_hits(F.flatten(conflicting_groups), named=True)


def _tuple_conditions(node: Column) -> Column:
    def is_non_empty_tuple(condition: Column) -> Column:
        return (condition["kind"] == "Tuple") & (
            F.array_size(children(condition, "elts")) > 0
        )

    return _nodes_to_hits(F.filter(children(node, "test"), is_non_empty_tuple))


def _redirected_prints(node: Column) -> Column:
    left_operands = F.when(
        first_child(node, "op")["kind"] == "RShift", children(node, "left")
    )
    return _nodes_to_hits(
        F.filter(left_operands, lambda operand: _is_name(operand, "print"))
    )


def _find_in_nodes(find_hits: Callable[[Column], Column], *kinds: str) -> Column:
    """Apply ``find_hits`` to the file's nodes of the given kinds and flatten the results."""
    nodes = F.filter("syntax.nodes", lambda node: node["kind"].isin(*kinds))
    return F.flatten(F.array_compact(F.transform(nodes, find_hits)))


def _child_rules() -> dict[str, Rule]:
    return {
        "bare_except_not_last": Rule(
            _find_in_nodes(_misplaced_bare_excepts, "Try"),
            "a bare except makes the handlers after it unreachable",
        ),
        "unknown_future_feature": Rule(
            _find_in_nodes(_unknown_future_features, "ImportFrom"),
            "__future__ has no feature '{name}'",
        ),
        "duplicate_argument": Rule(
            _find_in_nodes(_duplicate_parameters, "arguments"),
            "parameter '{name}' is named twice",
        ),
        "repeated_key": Rule(
            _find_in_nodes(_duplicate_keys, "Dict"),
            "key {name} is given different values",
        ),
        "tuple_condition": Rule(
            _find_in_nodes(_tuple_conditions, "Assert", "If", "IfExp"),
            "a tuple as a condition is always true",
        ),
        "print_redirect": Rule(
            _find_in_nodes(_redirected_prints, "BinOp"),
            "print >> is old syntax; pass file= instead",
        ),
        "bad_annotation": Rule(
            _nodes_to_hits(
                F.filter(
                    "syntax.quoted_annotations",
                    lambda annotation: ~annotation["parses"],
                )
            ),
            "this quoted annotation is no expression",
        ),
    }


@cache
def check() -> LintCheck:
    """Build the check that applies these rules to a row parsed with ``PARTS``."""
    nodes = F.col("syntax.nodes")

    def enrich_nodes(start_of_code: Column) -> Column:
        def enrich_node(node: Column) -> Column:
            is_late = _is_future_import(node) & (node["position"] > start_of_code)
            return (
                node.withField("is_late_future_import", is_late)
                .withField("format", parse_format_usage(node))
                .withField("name", F.lit(""))
            )

        return F.transform(nodes, enrich_node)

    node_check = build_item_check(
        let(_start_of_code(nodes[0]), enrich_nodes), _node_rules
    )
    return combine_checks(node_check, build_file_check(_child_rules()))
