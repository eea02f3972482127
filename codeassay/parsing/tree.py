"""Index a file's AST nodes by type, together with their enclosing context."""

import ast
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

FUNCTIONS = (ast.FunctionDef, ast.AsyncFunctionDef)
DEFINITIONS = (*FUNCTIONS, ast.ClassDef)
COMPREHENSIONS = (ast.ListComp, ast.SetComp, ast.DictComp, ast.GeneratorExp)
LOOPS = (ast.For, ast.AsyncFor, ast.While)

_CONTEXT_CHANGING_KINDS = frozenset(
    {*DEFINITIONS, *COMPREHENSIONS, *LOOPS}
    | {
        ast.Lambda,
        ast.TypeAlias,
        ast.NamedExpr,
        ast.Assert,
        ast.AnnAssign,
        ast.FormattedValue,
    }
)


def _subtree_fields(kind: type) -> tuple[str, ...]:
    """Return the child node fields, skipping ``ctx`` and operator leaves (a third of all nodes)."""
    return tuple(
        field
        for field, field_type in getattr(kind, "_field_types", {}).items()
        if "ast." in repr(field_type) and field not in ("ctx", "op", "ops")
    )


_SUBTREE_FIELDS = {
    kind: fields for kind in vars(ast).values() if (fields := _subtree_fields(kind))
}


class Scope(NamedTuple):
    """A lexical scope. The module scope is number 0 and is the only one without a parent."""

    number: int
    kind: str
    parent: "Scope | None"


class Place(NamedTuple):
    """The enclosing context of a node.

    ``owner`` is the module or definition whose own body contains the node, or None in a
    definition's header. ``function`` names the innermost function whose body contains it.
    """

    scope: Scope
    owner: ast.AST | None
    function: str = ""
    in_loop: bool = False
    in_assert: bool = False
    in_annotation: bool = False
    in_fstring: bool = False


def _parameters(arguments: ast.arguments) -> list[ast.arg]:
    variadic = filter(None, (arguments.vararg, arguments.kwarg))
    return [*arguments.posonlyargs, *arguments.args, *arguments.kwonlyargs, *variadic]


class TreeIndex:
    """An index of AST nodes by type, along with the tree's ``scopes`` and ``depth``.

    The tree is traversed breadth-first, since it can be too deep for recursion.
    """

    def __init__(self, tree: ast.Module):
        self.scopes = [Scope(0, "module", None)]
        self.depth = 0
        self._by_kind: dict[type, list[tuple[ast.AST, Place]]] = defaultdict(list)
        self._moved: dict[ast.AST, Place] = {}
        level = [(tree, Place(self.scopes[0], tree))]
        while next_level := self._visit(level):
            level = next_level
            self.depth += 1
        self.depth += any(hasattr(node, "ctx") for node, _ in level)

    def find(self, *kinds: type) -> Iterator[tuple[ast.AST, Place]]:
        """Iterate over (node, context) pairs for the given node types."""
        return chain.from_iterable(filter(None, map(self._by_kind.get, kinds)))

    def kind_counts(self) -> list[tuple[str, int]]:
        """Return the number of indexed nodes of each type."""
        return [
            (kind.__name__, len(entries)) for kind, entries in self._by_kind.items()
        ]

    def _visit(self, level: list[tuple[ast.AST, Place]]) -> list[tuple[ast.AST, Place]]:
        """Index the nodes of one level and return their children."""
        next_level = []
        by_kind = self._by_kind
        overrides = self._moved
        fields_by_kind = _SUBTREE_FIELDS
        for entry in level:
            node, context = entry
            kind = type(node)
            by_kind[kind].append(entry)
            if kind not in fields_by_kind:
                continue
            if kind in _CONTEXT_CHANGING_KINDS:
                for nodes, new_context in self._moves(node, context):
                    for child in nodes:
                        overrides[child] = new_context
            for field in fields_by_kind[kind]:
                value = getattr(node, field)
                if type(value) is list:
                    for child in value:
                        next_level.append(
                            (child, overrides[child] if child in overrides else context)
                        )
                elif value is not None:
                    next_level.append(
                        (value, overrides[value] if value in overrides else context)
                    )
        return next_level

    def _moves(
        self, node: ast.AST, context: Place
    ) -> Iterator[tuple[Iterable[ast.AST], Place]]:
        """Yield context overrides for descendants that don't inherit their parent's context."""
        if isinstance(node, DEFINITIONS):
            yield from self._definition_moves(node, context)
        elif isinstance(node, LOOPS):
            yield node.body, context._replace(in_loop=True)
        elif isinstance(node, COMPREHENSIONS):
            yield ast.iter_child_nodes(node), self._enter("comprehension", context)
            yield [node.generators[0].iter], context
        elif isinstance(node, ast.Lambda):
            yield [*_parameters(node.args), node.body], self._enter("lambda", context)
        elif isinstance(node, ast.TypeAlias):
            yield [*node.type_params, node.value], self._enter(
                "type_parameters", context
            )
        elif isinstance(node, ast.NamedExpr):
            binding_scope = context.scope
            while binding_scope.kind == "comprehension":
                binding_scope = binding_scope.parent
            yield [node.target], context._replace(scope=binding_scope)
        elif isinstance(node, ast.Assert):
            yield [node.test, node.msg], context._replace(in_assert=True)
        elif isinstance(node, ast.AnnAssign):
            yield [node.annotation], context._replace(in_annotation=True)
        else:
            yield [node.value, node.format_spec], context._replace(in_fstring=True)

    def _definition_moves(
        self, node: ast.AST, context: Place
    ) -> Iterator[tuple[Iterable[ast.AST], Place]]:
        header_context = context._replace(owner=None)
        type_context = (
            self._enter("type_parameters", header_context)
            if node.type_params
            else header_context
        )
        if isinstance(node, ast.ClassDef):
            yield node.decorator_list, header_context
            yield [*node.type_params, *node.bases, *node.keywords], type_context
            yield node.body, self._enter("class", type_context, owner=node)
        else:
            parameters = _parameters(node.args)
            hints = [
                *node.type_params,
                node.returns,
                *(p.annotation for p in parameters),
            ]
            body_context = self._enter(
                "function", type_context, owner=node, function=node.name
            )
            yield [*node.decorator_list, node.args], header_context
            yield hints, type_context._replace(in_annotation=True)
            yield [*parameters, *node.body], body_context

    def _enter(self, kind: str, context: Place, **changes: object) -> Place:
        """Register a new child scope and return the context inside it."""
        scope = Scope(len(self.scopes), kind, context.scope)
        self.scopes.append(scope)
        return context._replace(scope=scope, in_loop=False, **changes)
