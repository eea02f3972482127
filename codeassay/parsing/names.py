"""Parts that describe where names are read, bound and declared."""

import ast
from collections.abc import Iterator

import pyarrow as pa

from codeassay.parsing.parts import (
    ParsedFile,
    Part,
    end_position,
    list_of_structs,
    start_position,
    get_string_literal,
)
from codeassay.parsing.tree import DEFINITIONS, LOOPS, Place, Scope, TreeIndex

_MENTION_FIELDS = {"name": pa.string(), "usage": pa.string(), "position": pa.int64()}

# Node types other than ``Name`` that bind a single name, mapped to (name field, usage).
_BINDING_NODE_FIELDS = {
    ast.arg: ("arg", "parameter"),
    ast.ExceptHandler: ("name", "handler"),
    ast.MatchMapping: ("rest", "store"),
    **dict.fromkeys((ast.MatchAs, ast.MatchStar), ("name", "store")),
    **dict.fromkeys(
        (ast.TypeVar, ast.TypeVarTuple, ast.ParamSpec), ("name", "parameter")
    ),
}

_BINDING_STATEMENTS = frozenset({ast.Assign, ast.Import, ast.ImportFrom, *DEFINITIONS})

_KINDS_WITH_BLOCKS = (
    *(ast.Module, *DEFINITIONS, *LOOPS, ast.If, ast.With, ast.AsyncWith),
    *(ast.Try, ast.TryStar, ast.ExceptHandler, ast.match_case),
)


def _visible_scopes(scope: Scope) -> list[int]:
    """Return the IDs of scopes visible from ``scope``, outermost first, excluding the module."""
    scope_ids, is_class_visible = [], True
    while scope.parent:
        if is_class_visible or scope.kind != "class":
            scope_ids.append(scope.number)
        is_class_visible = is_class_visible and scope.kind == "type_parameters"
        scope = scope.parent
    return scope_ids[::-1]


def _iter_statement_blocks(index: TreeIndex) -> Iterator[list[ast.stmt]]:
    for node, _ in index.find(*_KINDS_WITH_BLOCKS):
        yield node.body
        yield getattr(node, "orelse", [])
        yield getattr(node, "finalbody", [])


def _iter_top_level_targets(
    index: TreeIndex,
) -> Iterator[tuple[ast.AST, tuple[str, int]]]:
    """Yield each assignment or loop target, its usage and the position where it takes effect."""
    for node, _ in index.find(ast.Assign):
        for target in node.targets:
            yield target, ("assign", end_position(node))
    for node, _ in index.find(ast.AnnAssign):
        yield node.target, ("assign" if node.value else "annotate", end_position(node))
    for node, _ in index.find(ast.AugAssign):
        yield node.target, ("update", end_position(node))
    for node, _ in index.find(ast.For, ast.AsyncFor):
        yield node.target, ("loop", end_position(node.iter))
    for node, _ in index.find(ast.TypeAlias):
        yield node.name, ("store", end_position(node))


def _assignment_targets(index: TreeIndex) -> dict[ast.AST, tuple[str, int]]:
    """Map top-level, unpacked and ``:=`` targets to their usage and effective position.

    A ``:=`` binding is treated as taking effect at the start of its statement.
    """
    targets = {}
    for target, (usage, effective_pos) in _iter_top_level_targets(index):
        if type(target) is ast.Tuple or type(target) is ast.List:
            for item in target.elts:
                unpacked = [item] if type(item) is ast.Name else ast.walk(item)
                targets.update(dict.fromkeys(unpacked, ("store", effective_pos)))
        targets[target] = usage, effective_pos
    stack = [
        (node, 0)
        for node, _ in index.find(ast.Module)
        if any(index.find(ast.NamedExpr))
    ]
    while stack:
        node, start = stack.pop()
        start = start_position(node) if isinstance(node, ast.stmt) else start
        if type(node) is ast.NamedExpr:
            targets[node.target] = "store", min(start, start_position(node))
        stack.extend((child, start) for child in ast.iter_child_nodes(node))
    return targets


def _iter_imported_names(
    statement: ast.Import | ast.ImportFrom,
) -> Iterator[tuple[str, str, int]]:
    """Yield (name, usage, position) for each name in an import statement."""
    is_future = (
        getattr(statement, "module", None) == "__future__" and not statement.level
    )
    for alias in statement.names:
        if alias.name == "*":
            yield "*", "star_import", start_position(statement)
        elif "." in alias.name and not alias.asname:
            yield alias.name.partition(".")[0], "dotted_import", start_position(alias)
        else:
            usage = "future_import" if is_future else "import"
            yield alias.asname or alias.name, usage, start_position(alias)


def _other_bindings(index: TreeIndex) -> Iterator[tuple[Place, tuple]]:
    """Yield (context, row) for each binding that isn't a ``Name`` node."""
    for node, context in index.find(*_BINDING_NODE_FIELDS):
        field, usage = _BINDING_NODE_FIELDS[type(node)]
        if name := getattr(node, field):
            if usage == "handler":
                yield context, (
                    name,
                    usage,
                    start_position(node),
                    end_position(node.type),
                    end_position(node),
                )
            else:
                yield context, (
                    name,
                    usage,
                    start_position(node),
                    end_position(node),
                    None,
                )
    for node, context in index.find(*DEFINITIONS):
        yield context, (
            node.name,
            "definition",
            start_position(node),
            end_position(node),
            None,
        )
    for node, context in index.find(ast.Import, ast.ImportFrom):
        for item in _iter_imported_names(node):
            yield context, (*item, end_position(node), None)


def _deletions(index: TreeIndex) -> Iterator[tuple[Place, tuple]]:
    """Yield each deleted name with the span from the end of the ``del`` to the end of its block."""
    contexts = dict(index.find(ast.Delete))
    for block in _iter_statement_blocks(index) if contexts else ():
        for statement in filter(contexts.__contains__, block):
            for node in ast.walk(statement):
                if type(node) is ast.Name and type(node.ctx) is ast.Del:
                    span = end_position(statement), end_position(block[-1])
                    yield contexts[statement], (
                        node.id,
                        "delete",
                        start_position(node),
                        *span,
                    )


def _read_scopes(file: ParsedFile) -> list[tuple]:
    index = file.index
    targets = _assignment_targets(file.index)
    reads, bindings, deletions, declarations = (
        [[] for _ in index.scopes] for _ in range(4)
    )
    for node, context in index.find(ast.Name):
        start = start_position(node)
        scope_id = context.scope.number
        if type(node.ctx) is ast.Store:
            usage, effective_pos = targets.get(node) or ("store", start)
            bindings[scope_id].append((node.id, usage, start, effective_pos, None))
            if usage != "update":
                continue
        reads[scope_id].append(
            (node.id, "annotation" if context.in_annotation else "read", start)
        )
    for context, row in _other_bindings(index):
        bindings[context.scope.number].append(row)
    for context, row in _deletions(index):
        deletions[context.scope.number].append(row)
    for node, context in index.find(ast.Global, ast.Nonlocal):
        usage = type(node).__name__.lower()
        declarations[context.scope.number] += [
            (name, usage, start_position(node)) for name in node.names
        ]
    kinds = [scope.kind for scope in index.scopes]
    visible = map(_visible_scopes, index.scopes)
    return list(zip(kinds, visible, reads, bindings, deletions, declarations))


# One entry per scope, module first, with the name occurrences directly in that scope.
# ``visible`` holds indices into this list. Deleting or updating a name also counts as a read.
# Among bindings, ``ends`` is only set for a caught exception, which is unbound after its handler.
SCOPES = Part(
    list_of_structs(
        kind=pa.string(),
        visible=pa.list_(pa.int32()),
        reads=list_of_structs(**_MENTION_FIELDS),
        bindings=list_of_structs(
            **_MENTION_FIELDS, takes_effect=pa.int64(), ends=pa.int64()
        ),
        deletions=list_of_structs(
            **_MENTION_FIELDS, takes_effect=pa.int64(), ends=pa.int64()
        ),
        declarations=list_of_structs(**_MENTION_FIELDS),
    ),
    _read_scopes,
)


def _read_exports(file: ParsedFile) -> list[tuple]:
    return [
        (name, "export", start_position(item))
        for node, context in file.index.find(ast.Assign, ast.AnnAssign, ast.AugAssign)
        if context.scope.kind == "module"
        and isinstance(node.value, (ast.List, ast.Tuple))
        if type(node) is not ast.AugAssign or type(node.op) is ast.Add
        for target in (node.targets if type(node) is ast.Assign else [node.target])
        if getattr(target, "id", None) == "__all__"
        for item in node.value.elts
        if (name := get_string_literal(item)) is not None
    ]


# The string literals in each list or tuple assigned or added to ``__all__`` at module level.
EXPORTS = Part(list_of_structs(**_MENTION_FIELDS), _read_exports)


def _read_exception_guards(file: ParsedFile) -> list[tuple]:
    return [
        (
            start_position(node),
            end_position(node.body[-1]),
            exc_type is None,
            getattr(exc_type, "id", None),
        )
        for node, _ in file.index.find(ast.Try, ast.TryStar)
        for handler in node.handlers
        for exc_type in getattr(handler.type, "elts", [handler.type])
    ]


# The span of each ``try`` body, with one entry per caught exception type or bare ``except``.
EXCEPTION_GUARDS = Part(
    list_of_structs(
        start=pa.int64(), end=pa.int64(), is_bare=pa.bool_(), caught=pa.string()
    ),
    _read_exception_guards,
)

TYPE_STATEMENTS = Part(
    list_of_structs(start=pa.int64(), end=pa.int64()),
    lambda file: [
        (start_position(node), end_position(node))
        for node, _ in file.index.find(ast.TypeAlias)
    ],
)


def _names_bound_by(statement: ast.stmt) -> list[str]:
    kind = type(statement)
    if kind is ast.Assign:
        return [target.id for target in statement.targets if type(target) is ast.Name]
    if kind is ast.Import or kind is ast.ImportFrom:
        names = (alias.asname or alias.name for alias in statement.names)
        return [name for name in names if name != "*" and "." not in name]
    return [statement.name]


def _read_sibling_bindings(file: ParsedFile) -> list[tuple]:
    blocks = [block for block in _iter_statement_blocks(file.index) if len(block) > 1]
    return [
        (
            block_id,
            name,
            start_position(statement),
            end_position(statement),
            type(statement) is ast.Assign,
        )
        for block_id, block in enumerate(blocks)
        for statement in block
        if type(statement) in _BINDING_STATEMENTS
        for name in _names_bound_by(statement)
    ]


# Names bound by imports, definitions and simple assignments in each multi-statement block,
# with the span of the binding statement.
SIBLING_BINDINGS = Part(
    list_of_structs(
        block=pa.int32(),
        name=pa.string(),
        position=pa.int64(),
        end=pa.int64(),
        is_assignment=pa.bool_(),
    ),
    _read_sibling_bindings,
)
