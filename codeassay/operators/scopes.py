"""Resolve each occurrence of a name to the variable it refers to.

A variable is identified by its name and defining scope: the innermost visible scope that binds the
name anywhere, falling back to the module. Its key is the bare name at module level and
``name@scope`` elsewhere, so that lint rules can compare sets of variables.

Names never resolve across files, and there is about one occurrence per twenty bytes of source, so
resolution runs within each file's row to avoid a shuffle.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeassay.functions.arrays import holds, let, record, filter_by_field
from codeassay.operators.predefined import PREDEFINED_NAMES
from codeassay.parsing.names import EXPORTS, SCOPES

PARTS = {"scopes": SCOPES, "exports": EXPORTS}

MODULE_SCOPE = 0


def variable_key(name: Column, scope: Column) -> Column:
    """Build the variable key for a name defined in the given scope."""
    return F.when(scope == MODULE_SCOPE, name).otherwise(F.concat_ws("@", name, scope))


def exported_variables() -> Column:
    """Return the module variables in ``__all__``, ignoring entries that look like scoped keys."""
    return F.filter("syntax.exports.name", lambda name: ~name.contains("@"))


def _declared_names(scope: Column) -> Column:
    """Build a scope's symbol table: sorted arrays of its local and ``global``-declared names."""
    declarations = scope["declarations"]
    local_names = F.array_except(scope["bindings"]["name"], declarations["name"])
    global_names = F.filter(declarations, lambda decl: decl["usage"] == "global")[
        "name"
    ]
    return record(own=F.sort_array(local_names), shared=F.sort_array(global_names))


def _resolve_variable(name: Column, visible_scopes: Column, symbols: Column) -> Column:
    """Resolve a name to its key. Scopes are ordered outermost first; the innermost match wins."""

    def resolve_in_scope(outer_key: Column, scope: Column) -> Column:
        return (
            F.when(holds(symbols[scope]["own"], name), variable_key(name, scope))
            .when(holds(symbols[scope]["shared"], name), name)
            .otherwise(outer_key)
        )

    return F.aggregate(visible_scopes, name, resolve_in_scope)


def _with_variables(
    occurrences: Column, scope: Column, scope_id: Column, symbols: Column
) -> Column:
    def resolve(occurrence: Column) -> Column:
        variable = _resolve_variable(occurrence["name"], scope["visible"], symbols)
        return record(variable=variable, scope=scope_id, mention=occurrence)

    return F.transform(occurrences, resolve)


def _flat_map_scopes(func: Callable[[Column, Column], Column]) -> Column:
    return F.flatten(F.transform("syntax.scopes", func))


def _resolve_mentions(role: str, symbols: Column) -> Column:
    """Resolve the reads, bindings or declarations of all scopes into a single array."""
    return _flat_map_scopes(
        lambda scope, scope_id: _with_variables(scope[role], scope, scope_id, symbols)
    )


def _cross_scope_variables(role: str, symbols: Column) -> Column:
    """Return the variable keys for a role, excluding each non-module scope's own locals."""

    def resolve_scope(scope: Column, scope_id: Column) -> Column:
        names = scope[role]["name"]
        free_names = F.array_except(names, symbols[scope_id]["own"])
        resolved = F.transform(
            free_names, lambda name: _resolve_variable(name, scope["visible"], symbols)
        )
        return F.when(scope_id == MODULE_SCOPE, names).otherwise(resolved)

    return _flat_map_scopes(resolve_scope)


def _has_declarations() -> Column:
    """Check for ``global`` or ``nonlocal``, the only ways to bind another scope's variable."""
    return F.exists(
        "syntax.scopes", lambda scope: F.array_size(scope["declarations"]) > 0
    )


def _undefined_reads(read_variables: Column, symbols: Column) -> Column:
    """Find reads of undefined module variables. Variables in other scopes are always bound."""
    bound = F.when(_has_declarations(), _cross_scope_variables("bindings", symbols))
    unbound = F.array_except(
        read_variables, bound.otherwise(symbols[MODULE_SCOPE]["own"])
    )
    undefined = F.filter(
        unbound, lambda name: ~name.contains("@") & ~name.isin(PREDEFINED_NAMES)
    )

    def find_reads(variables: Column) -> Column:
        reads = filter_by_field(
            _resolve_mentions("reads", symbols), "variable", variables
        )
        return F.when(F.array_size(variables) > 0, reads).otherwise(F.array())

    return let(undefined, find_reads)


def _unread_bindings(read_variables: Column, symbols: Column) -> Column:
    """Find unused bindings. Names read in the same scope are used, so they skip resolution."""

    def find_unread_in_scope(scope: Column, scope_id: Column) -> Column:
        names = F.array_except(scope["bindings"]["name"], scope["reads"]["name"])
        return _with_variables(
            filter_by_field(scope["bindings"], "name", names), scope, scope_id, symbols
        )

    def filter_unread_in_file(bindings: Column) -> Column:
        reads = F.when(
            _has_declarations(), _resolve_mentions("reads", symbols)["variable"]
        ).otherwise(read_variables)
        unread = F.array_except(
            bindings["variable"], F.concat(reads, exported_variables())
        )
        return filter_by_field(bindings, "variable", unread)

    return let(_flat_map_scopes(find_unread_in_scope), filter_unread_in_file)


def _unmatched_mentions(symbols: Column) -> Column:
    return let(
        _cross_scope_variables("reads", symbols),
        lambda read_variables: record(
            reads=_undefined_reads(read_variables, symbols),
            bindings=_unread_bindings(read_variables, symbols),
        ),
    )


@cache
def _build_names_struct(roles: tuple[str, ...]) -> Column:
    def build_field(role: str, symbols: Column) -> Column:
        return (
            _unmatched_mentions(symbols)
            if role == "unmatched"
            else _resolve_mentions(role, symbols)
        )

    return let(
        F.transform("syntax.scopes", _declared_names),
        lambda symbols: record(**{role: build_field(role, symbols) for role in roles}),
    )


def resolve_names(parsed: DataFrame, *roles: str) -> DataFrame:
    """Add a ``names`` struct column to rows parsed with ``PARTS``.

    The struct has one field per requested role: ``reads``, ``bindings``, ``deletions`` or
    ``declarations``. Each is an array of structs holding the resolved ``variable``, the ID of the
    ``scope`` where the name occurs, and the occurrence itself (``mention``).

    The ``unmatched`` role is much cheaper because it resolves few occurrences. It holds two such
    arrays: the ``reads`` of variables that are neither bound nor predefined, and the ``bindings``
    of variables that are neither read nor exported.
    """
    return parsed.withColumn("names", _build_names_struct(roles))


def kind_of_scope(scope_id: Column) -> Column:
    """Return the scope's kind: module, class, function, lambda or comprehension."""
    return F.col("syntax.scopes")[scope_id]["kind"]
