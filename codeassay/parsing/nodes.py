"""Parts that describe AST nodes."""

import ast
from collections.abc import Callable, Iterator, Mapping, Sequence
from operator import attrgetter

import pyarrow as pa

from codeassay.parsing.parts import (
    ParsedFile,
    Part,
    list_of_structs,
    start_position,
    get_string_literal,
)
from codeassay.parsing.tree import DEFINITIONS, FUNCTIONS, LOOPS, Place

_NAME_FIELDS = {
    ast.Name: "id",
    ast.Attribute: "attr",
    ast.arg: "arg",
    ast.alias: "name",
    **dict.fromkeys(DEFINITIONS, "name"),
}


def _node_name(
    node: ast.AST, name_fields: Mapping[type, str] = _NAME_FIELDS
) -> str | None:
    field = name_fields.get(type(node))
    return field and getattr(node, field)


def _typed_constant_key(node: ast.AST) -> str | None:
    """Return a string key that identifies a constant by type and value, or None for other nodes.

    Very large integers use hex to avoid Python's limit on decimal string conversion.
    """
    if type(node) is not ast.Constant:
        return None
    is_large_int = type(node.value) is int and node.value.bit_length() > 1024
    return hex(node.value) if is_large_int else ascii(node.value)


def _read_nodes(file: ParsedFile) -> list[tuple]:
    rows, stack = [], [(file.tree, None, None, 0)]
    while stack:
        node, parent_no, parent_field, depth = stack.pop()
        for field in reversed(node._fields):
            value = getattr(node, field)
            for child in reversed(value) if type(value) is list else (value,):
                if isinstance(child, ast.AST):
                    stack.append((child, len(rows), field, depth + 1))
        line = getattr(node, "lineno", None)
        rows.append(
            (
                parent_no,
                parent_field,
                type(node).__name__,
                depth,
                line,
                _node_name(node),
            )
        )
    return rows


# Every node in pre-order; ``parent_no`` is an index into this list.
NODES = Part(
    list_of_structs(
        parent_no=pa.int64(),
        parent_field=pa.string(),
        kind=pa.string(),
        depth=pa.int64(),
        line=pa.int64(),
        name=pa.string(),
    ),
    _read_nodes,
)

KIND_COUNTS = Part(
    pa.map_(pa.string(), pa.int64()), lambda file: file.index.kind_counts()
)

DEPTH = Part(pa.int64(), lambda file: file.index.depth)

# Each non-async function definition, with its number of positional-or-keyword parameters.
SIGNATURES = Part(
    list_of_structs(parameters=pa.int32(), has_docstring=pa.bool_()),
    lambda file: [
        (len(node.args.args), ast.get_docstring(node, clean=False) is not None)
        for node, _ in file.index.find(ast.FunctionDef)
    ],
)

# Node types that branch control flow, mapped to the field that lists their arms, if any.
_BRANCH_ARMS = {
    **dict.fromkeys((ast.If, ast.IfExp, ast.Assert, *LOOPS), ""),
    ast.Try: "handlers",
    ast.BoolOp: "values",
    ast.comprehension: "ifs",
    ast.Match: "cases",
}


def _has_default(node: ast.AST) -> bool:
    """Return whether a node has an ``else`` branch or a catch-all ``case``."""
    if type(node) is ast.Match:
        return any(
            type(c.pattern) is ast.MatchAs and not c.pattern.pattern for c in node.cases
        )
    return bool(getattr(node, "orelse", None))


def _read_bodies(file: ParsedFile) -> list[dict]:
    definitions = list(file.index.find(*DEFINITIONS))
    bodies = {file.tree: {"inner": [], "branches": []}}
    for node, _ in definitions:
        header = {
            "is_class": type(node) is ast.ClassDef,
            "name": node.name,
            "line": node.lineno,
        }
        bodies[node] = {**header, "inner": [], "branches": []}
    for body_index, (_, context) in enumerate(definitions, 1):
        bodies[context.owner]["inner"].append(body_index)
    for node, context in file.index.find(*_BRANCH_ARMS):
        if context.owner:
            arm_count = len(getattr(node, _BRANCH_ARMS[type(node)], ()))
            branch = (
                type(node).__name__,
                arm_count,
                _has_default(node),
                context.in_assert,
            )
            bodies[context.owner]["branches"].append(branch)
    return list(bodies.values())


# The module followed by each definition, with the branch nodes in its own body. ``inner`` holds
# the indices in this list of its directly nested definitions.
BODIES = Part(
    list_of_structs(
        is_class=pa.bool_(),
        name=pa.string(),
        line=pa.int64(),
        inner=pa.list_(pa.int32()),
        branches=list_of_structs(
            kind=pa.string(),
            arms=pa.int32(),
            has_default=pa.bool_(),
            in_assert=pa.bool_(),
        ),
    ),
    _read_bodies,
)

_OPERAND_GETTERS = {
    ast.BinOp: attrgetter("left", "right"),
    ast.UnaryOp: lambda node: [node.operand],
    ast.BoolOp: attrgetter("values"),
    ast.AugAssign: attrgetter("target", "value"),
    ast.Compare: lambda node: [node.left, *node.comparators],
}

OPERATORS = Part(
    pa.list_(pa.string()),
    lambda file: [
        type(operator).__name__
        for node, _ in file.index.find(*_OPERAND_GETTERS)
        for operator in (node.ops if type(node) is ast.Compare else (node.op,))
    ],
)

OPERANDS = Part(
    list_of_structs(function=pa.string(), name=pa.string(), constant=pa.string()),
    lambda file: [
        (context.function, _node_name(operand), _typed_constant_key(operand))
        for node, context in file.index.find(*_OPERAND_GETTERS)
        for operand in _OPERAND_GETTERS[type(node)](node)
    ],
)


def _is_expression(text: str) -> bool:
    try:
        ast.parse(text, mode="eval")
    except (SyntaxError, ValueError, RecursionError, MemoryError):
        return False
    return True


# Each string annotation, and whether it parses as an expression.
QUOTED_ANNOTATIONS = Part(
    list_of_structs(position=pa.int64(), parses=pa.bool_()),
    lambda file: [
        (start_position(hint), _is_expression(hint.value))
        for node, _ in file.index.find(ast.arg, ast.AnnAssign, *FUNCTIONS)
        if get_string_literal(
            hint := node.returns if type(node) in FUNCTIONS else node.annotation
        )
        is not None
    ],
)


def _constant_equality_key(value: object) -> str:
    """Return a string key shared by constants that compare equal, such as 1, 1.0 and True."""
    if isinstance(value, complex):
        return _constant_equality_key(value.real) + (
            f" {value.imag}j" if value.imag else ""
        )
    is_integral = isinstance(value, (int, float)) and value.is_integer()
    return hex(int(value)) if is_integral else ascii(value)


def _outline(node: ast.AST) -> Iterator[str]:
    """Flatten a node and nested tuples in pre-order, yielding each type and value, name or size."""
    if type(node) is ast.Tuple:
        yield f"Tuple {len(node.elts)}"
        for element in node.elts:
            yield from _outline(element)
    else:
        detail = (
            _constant_equality_key(node.value)
            if type(node) is ast.Constant
            else _node_name(node)
        )
        yield f"{type(node).__name__} {detail}"


_EXCERPT_NAME_FIELDS = {**_NAME_FIELDS, ast.keyword: "arg", ast.ImportFrom: "module"}
_EXCERPT_COLUMNS = {
    "kind": pa.string(),
    "name": pa.string(),
    "constant": pa.string(),
    "text": pa.string(),
    "position": pa.int64(),
}


def build_excerpt_part(
    kinds: Sequence[type],
    child_fields: Mapping[type, Sequence[str]],
    outline_kinds: Sequence[type],
    only_if: Mapping[type, Callable[[ast.AST, Place], bool]],
    trimmed: Mapping[type, Callable[[list[ast.AST]], list[ast.AST]]],
) -> Part:
    """Build a part that extracts nodes of the given types, following ``child_fields`` two levels.

    A node's ``children`` maps each such field to its list of child nodes. Children of the types in
    ``outline_kinds`` also have an ``outline``. A relative import has no ``name``. ``only_if`` maps
    a node type to a predicate that selects which nodes to extract, and ``trimmed`` maps a node type
    to a function that filters its children.
    """

    def build_excerpt(node: ast.AST, levels: int, has_outline: bool = False) -> tuple:
        position = start_position(node) if hasattr(node, "lineno") else None
        name = (
            None
            if getattr(node, "level", 0)
            else _node_name(node, _EXCERPT_NAME_FIELDS)
        )
        row = (
            type(node).__name__,
            name,
            _typed_constant_key(node),
            get_string_literal(node),
            position,
        )
        if not levels:
            return row
        children = []
        child_args = (levels - 1, type(node) in outline_kinds)
        for field in child_fields.get(type(node), ()):
            value = getattr(node, field) or []
            child_nodes = value if type(value) is list else [value]
            if type(node) in trimmed:
                child_nodes = trimmed[type(node)](child_nodes)
            children.append(
                (field, [build_excerpt(child, *child_args) for child in child_nodes])
            )
        return *row, children, list(_outline(node)) if has_outline else None

    def read_excerpts(file: ParsedFile) -> list[tuple]:
        return [
            (
                *build_excerpt(node, levels=2),
                context.scope.kind,
                context.in_loop,
                context.in_fstring,
            )
            for node, context in file.index.find(*kinds)
            if type(node) not in only_if or only_if[type(node)](node, context)
        ]

    grandchildren_type = pa.map_(pa.string(), list_of_structs(**_EXCERPT_COLUMNS))
    outline_field = {"outline": pa.list_(pa.string())}
    children_type = pa.map_(
        pa.string(),
        list_of_structs(
            **_EXCERPT_COLUMNS, children=grandchildren_type, **outline_field
        ),
    )
    context_fields = {
        "scope_kind": pa.string(),
        "in_loop": pa.bool_(),
        "in_fstring": pa.bool_(),
    }
    return Part(
        list_of_structs(
            **_EXCERPT_COLUMNS,
            children=children_type,
            **outline_field,
            **context_fields,
        ),
        read_excerpts,
    )
