"""Lint rules for the order and scope in which variables are bound, read and deleted.

Mentions (occurrences) of a file's candidate names are grouped by variable. Each rule is a predicate
on one mention and the summary of its group.
"""

from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeassay.functions.arrays import (
    count_below,
    first_at_least,
    group_by_key,
    holds,
    let,
    record,
)
from codeassay.functions.literals import string_array
from codeassay.operators import scopes
from codeassay.operators.findings import LintCheck, Rule, build_item_check
from codeassay.operators.predefined import PREDEFINED_NAMES
from codeassay.parsing.names import EXCEPTION_GUARDS, TYPE_STATEMENTS

PARTS = {**scopes.PARTS, "guards": EXCEPTION_GUARDS, "type_statements": TYPE_STATEMENTS}

# Maps each mention list used by the rules to whether its mentions take effect over a source span.
ROLES = {"reads": False, "bindings": True, "deletions": True, "declarations": False}

# Above this many bindings in a scope, a linear search per read costs more than grouping all names.
_MAX_SEARCHED_BINDINGS = 256


def _names_with_usage(bindings: Column, *usages: str) -> Column:
    return F.filter(bindings, lambda binding: binding["usage"].isin(*usages))["name"]


def _names_read_before_binding(scope: Column) -> Column:
    """Return the names that a scope reads before their first listed binding takes effect."""
    bindings = scope["bindings"]

    def find_early_reads(bound_names: Column) -> Column:
        def precedes_binding(read: Column) -> Column:
            binding = F.get(
                bindings, F.array_position(bound_names, read["name"]).cast("int") - 1
            )
            return binding["takes_effect"] > read["position"]

        early_reads = F.filter(scope["reads"], precedes_binding)["name"]
        return F.when(
            F.array_size(bound_names) <= _MAX_SEARCHED_BINDINGS, early_reads
        ).otherwise(bound_names)

    def exclude_parameters(names: Column) -> Column:
        non_parameters = F.array_except(names, _names_with_usage(bindings, "parameter"))
        return F.when(F.array_size(names) > 0, non_parameters).otherwise(names)

    return let(let(bindings["name"], find_early_reads), exclude_parameters)


def _candidate_names() -> Column:
    """Return the few names in a file that could violate a rule. New rules may need a wider set."""

    def find_binding_candidates(bindings: Column) -> Column:
        imported = F.filter(
            bindings, lambda binding: binding["usage"].endswith("import")
        )["name"]
        return F.concat(
            _names_with_usage(bindings, "handler", "annotate", "star_import"),
            F.array_intersect(imported, _names_with_usage(bindings, "loop")),
        )

    return F.concat(
        F.flatten(F.transform("syntax.scopes", _names_read_before_binding)),
        let(F.flatten("syntax.scopes.bindings"), find_binding_candidates),
        F.flatten("syntax.scopes.deletions")["name"],
        F.flatten("syntax.scopes.declarations")["name"],
        # An export of the form name@scope is grouped with the variable that has that key.
        F.transform(
            "syntax.exports.name", lambda name: F.substring_index(name, "@", 1)
        ),
    )


@cache
def _candidate_scopes() -> Column:
    """Return the scopes filtered to candidate names, or an empty array if the file has none."""

    def filter_scopes(names: Column) -> Column:
        def is_candidate(mention: Column) -> Column:
            return holds(names, mention["name"])

        def filter_mentions(scope: Column) -> Column:
            mentions_by_role = {
                role: F.filter(scope[role], is_candidate) for role in ROLES
            }
            return record(
                kind=scope["kind"], visible=scope["visible"], **mentions_by_role
            )

        filtered_scopes = F.transform("syntax.scopes", filter_mentions)
        return F.when(F.array_size(names) > 0, filtered_scopes).otherwise(F.array())

    return let(F.sort_array(F.array_distinct(_candidate_names())), filter_scopes)


def resolve_candidate_names(parsed_df: DataFrame) -> DataFrame:
    """Filter ``syntax.scopes`` to the candidate names and resolve them for all ``ROLES``.

    Names resolve independently of each other, so filtering doesn't change the findings.
    """
    syntax = F.col("syntax").withField("scopes", _candidate_scopes())
    return scopes.resolve_names(parsed_df.withColumn("syntax", syntax), *ROLES)


def _mentions() -> Column:
    """Return all mentions and exports, each with its effective span (``moment`` to ``ends``)."""

    def build_mention(
        variable: Column, scope: Column, mention: Column, has_span: bool
    ) -> Column:
        return record(
            variable=variable,
            scope=scope,
            **{field: mention[field] for field in ("position", "name", "usage")},
            moment=mention["takes_effect" if has_span else "position"],
            ends=mention["ends"] if has_span else F.lit(None).cast("bigint"),
            at_home=variable == scopes.variable_key(mention["name"], scope),
        )

    def build_role_mentions(role: str, has_span: bool) -> Column:
        resolved = F.col("names")[role]
        return F.transform(
            resolved,
            lambda r: build_mention(r["variable"], r["scope"], r["mention"], has_span),
        )

    module_scope = F.lit(scopes.MODULE_SCOPE)
    return F.concat(
        *(build_role_mentions(role, has_span) for role, has_span in ROLES.items()),
        F.transform(
            "syntax.exports",
            lambda export: build_mention(export["name"], module_scope, export, False),
        ),
    )


def _file_context() -> Column:
    """Build the file-level context for the rules.

    Reads are exempt where a NameError is caught, and in type statements, which evaluate lazily.
    """
    guards = F.filter(
        "syntax.guards", lambda guard: guard.is_bare | (guard.caught == "NameError")
    )
    type_statements = F.col("syntax.type_statements")
    return record(
        has_star_import=F.array_contains("names.bindings.variable", "*"),
        declared=F.sort_array("names.declarations.mention.name"),
        safe_starts=F.sort_array(F.concat(guards["start"], type_statements["start"])),
        safe_ends=F.sort_array(F.concat(guards["end"], type_statements["end"])),
    )


def _is_read(mention: Column) -> Column:
    return mention["usage"].isin("read", "annotation")


def _is_binding(mention: Column) -> Column:
    return ~mention["usage"].isin(
        "read", "annotation", "delete", "global", "nonlocal", "export"
    )


def _bound_at_position(mention: Column) -> Column:
    """Return the position where a mention binds a persistent value, or null if it binds none."""
    usage = mention["usage"]
    return (
        F.when(~_is_binding(mention) | usage.isin("annotate", "handler"), None)
        .when(usage == "parameter", 0)
        .otherwise(mention["moment"])
    )


def _may_violate_rule(group: Column) -> Column:
    """Return false for the common case: a variable bound normally and read only after assignment.

    This prefilter must be true whenever a rule matches, as other variables are not checked. A bound
    variable that never gets a value comes from a handler or an annotation, which always qualify.
    """

    def has_candidate(first_bound_at: Column) -> Column:
        def is_candidate(mention: Column) -> Column:
            usage = mention["usage"]
            precedes_binding = (mention["moment"] < first_bound_at).eqNullSafe(True)
            return (
                F.when(usage == "read", mention["at_home"] & precedes_binding)
                .when(
                    usage.isin("parameter", "assign", "definition", "import", "update"),
                    False,
                )
                .otherwise(~usage.isin("annotation", "store", "dotted_import"))
            )

        return F.exists(group, is_candidate)

    return let(F.array_min(F.transform(group, _bound_at_position)), has_candidate)


def _summarize_variable(group: Column) -> Column:
    """Aggregate the mentions of one variable into a summary struct."""

    def filter_by_usage(usage: str) -> Column:
        return F.filter(group, lambda mention: mention["usage"].endswith(usage))

    return record(
        is_bound=F.exists(group, _is_binding),
        is_used=F.exists(group, _is_read),
        valued_at=F.sort_array(F.array_compact(F.transform(group, _bound_at_position))),
        imported_at=F.array_min(filter_by_usage("import")["moment"]),
        handlers=filter_by_usage("handler"),
        deletions=filter_by_usage("delete"),
        assigning_scopes=F.filter(group, lambda m: ~m["at_home"] & _is_binding(m))[
            "scope"
        ],
    )


def _unbound_read_rules(
    read: Column, summary: Column, file_context: Column
) -> dict[str, Rule]:
    """Build the rules for reads of unbound variables, by source order and ignoring control flow."""
    position = read["moment"]
    scope_kind = scopes.kind_of_scope(read["scope"])

    def contains_read(span: Column) -> Column:
        return (span["moment"] <= position) & (position < span["ends"])

    def is_bound_since(start: Column) -> Column:
        in_handler = F.exists(
            summary["handlers"],
            lambda handler: (handler["moment"] >= start) & contains_read(handler),
        )
        return (first_at_least(summary["valued_at"], start) <= position).eqNullSafe(
            True
        ) | in_handler

    def is_unbound_by(deletion: Column) -> Column:
        return contains_read(deletion) & ~is_bound_since(deletion["moment"])

    is_local_read = (read["usage"] == "read") & read["at_home"] & summary["is_bound"]
    follows_first_binding = (F.get(summary["valued_at"], 0) <= position).eqNullSafe(
        True
    )
    was_assigned = follows_first_binding | F.exists(summary["handlers"], contains_read)
    is_predefined = F.array_contains(string_array(PREDEFINED_NAMES), read["name"])
    spans_opened, spans_closed = (
        count_below(file_context[field], position + 1)
        for field in ("safe_starts", "safe_ends")
    )
    is_reportable = (
        ((scope_kind == "function") | ((scope_kind == "module") & ~is_predefined))
        & ~holds(file_context["declared"], read["name"])
        & (spans_opened == spans_closed)
    )
    return {
        "use_before_assignment": Rule(
            is_local_read & ~was_assigned & is_reportable,
            "'{name}' is read before it has a value",
            is_error=True,
        ),
        "use_after_delete": Rule(
            is_local_read
            & was_assigned
            & F.exists(summary["deletions"], is_unbound_by)
            & is_reportable,
            "'{name}' is read after it was deleted",
            is_error=True,
        ),
    }


def _variable_rules(
    mention: Column, summary: Column, file_context: Column
) -> dict[str, Rule]:
    usage = mention["usage"]
    scope_kind = scopes.kind_of_scope(mention["scope"])
    is_assigned_in_scope = holds(summary["assigning_scopes"], mention["scope"])
    in_module = scope_kind == "module"
    in_function = scope_kind == "function"
    is_unused = ~summary["is_used"]
    is_never_assigned = F.array_size(summary["valued_at"]) == 0
    return {
        **_unbound_read_rules(mention, summary, file_context),
        "undefined_export": Rule(
            (usage == "export")
            & ~summary["is_bound"]
            & ~file_context["has_star_import"],
            "__all__ lists '{name}', which the module doesn't define",
            is_error=True,
        ),
        "nested_star_import": Rule(
            (usage == "star_import") & ~in_module,
            "a star import is allowed only at module level",
            is_error=True,
        ),
        "import_shadowed_by_loop": Rule(
            (usage == "loop") & (summary["imported_at"] < mention["moment"]),
            "loop variable '{name}' overwrites an import",
        ),
        "unused_exception": Rule(
            (usage == "handler") & is_unused,
            "exception '{name}' is named and never read",
        ),
        "unused_annotation": Rule(
            (usage == "annotate") & in_function & is_unused & is_never_assigned,
            "local '{name}' is annotated and never used",
        ),
        "needless_declaration": Rule(
            usage.isin("global", "nonlocal") & ~in_module & ~is_assigned_in_scope,
            "'{name}' is declared global or nonlocal where nothing assigns it",
        ),
    }


@cache
def check() -> LintCheck:
    """Build the lint check for rows parsed with ``PARTS`` and resolved for all ``ROLES``."""
    rules = {}

    def apply_rules(group: Column, file_context: Column, summary: Column) -> Column:
        variable_check = build_item_check(
            group, lambda mention: _variable_rules(mention, summary, file_context)
        )
        rules.update(variable_check.rules)
        return variable_check.hits

    def find_file_hits(file_context: Column) -> Column:
        def find_group_hits(group: Column) -> Column:
            return let(
                _summarize_variable(group), partial(apply_rules, group, file_context)
            )

        candidate_groups = F.filter(
            group_by_key(_mentions(), "variable"), _may_violate_rule
        )
        return F.flatten(F.transform(candidate_groups, find_group_hits))

    return LintCheck(let(_file_context(), find_file_hits), rules)
