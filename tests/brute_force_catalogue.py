"""Reference implementations of the extended lint rules. Python itself validates format strings."""

import __future__

import ast
import string
from collections import defaultdict
from itertools import starmap

from tests.brute_force import BUILT_INS, FUNCTIONS, _NameCollector, tree_of


def _is_string_literal(node):
    return isinstance(node, ast.Constant) and isinstance(node.value, str)


def _start_position(node):
    return node.lineno, node.col_offset


def _end_position(node):
    return node.end_lineno, node.end_col_offset


class _FormatArgStub(int):
    """Stub argument that supports any conversion, attribute, index and format spec."""

    def __getattr__(self, name):
        return self

    def __getitem__(self, key):
        return self

    def __format__(self, format_spec):
        return ""


def _raises(func, exc_types):
    try:
        func()
    except exc_types:
        return True
    return False


def _required_percent_args(template):
    """Return the indices or keys a template needs, found by trial formatting; None if invalid."""
    for count in range(2 * len(template) + 1):
        if not _raises(lambda: template % ((1,) * count), (TypeError, ValueError)):
            return set(range(count))
    probe = defaultdict(int)
    if _raises(lambda: template % probe, (TypeError, ValueError)):
        return None
    # A mapping also satisfies one leading positional field, unless a named field precedes it.
    return (
        None
        if _raises(lambda: ("%(a)s" + template) % probe.copy(), TypeError)
        else set(probe)
    )


def _required_format_args(template):
    def iter_field_names(text):
        for _, name, format_spec, _ in string.Formatter().parse(text):
            if name is not None:
                yield name.partition(".")[0].partition("[")[0]
                yield from iter_field_names(format_spec)

    try:
        fields = list(iter_field_names(template))
        template.format(
            *[_FormatArgStub()] * 200, **dict.fromkeys(fields, _FormatArgStub())
        )
    except ValueError:
        return None
    return {
        *range(fields.count("")),
        *(int(n) if n.isdigit() else n for n in fields if n),
    }


def _required_and_supplied_args(node):
    """Return a node's required and supplied format arguments, either of which may be None."""
    match node:
        case ast.BinOp(ast.Constant(str(template)), ast.Mod(), right):
            supplied = None
            if isinstance(right, ast.Tuple) and ast.Starred not in map(
                type, right.elts
            ):
                supplied = set(range(len(right.elts)))
            if isinstance(right, ast.Dict) and all(map(_is_string_literal, right.keys)):
                supplied = {key.value for key in right.keys}
            required = _required_percent_args(template)
            return required, (
                None if required == {0} and isinstance(right, ast.Dict) else supplied
            )
        case ast.Call(
            ast.Attribute(ast.Constant(str(template)), "format"), args, keywords
        ):
            supplied = {*range(len(args)), *(keyword.arg for keyword in keywords)}
            has_unpacking = None in supplied or ast.Starred in map(type, args)
            return _required_format_args(template), None if has_unpacking else supplied
    return set(), None


def format_strings(tree):
    fstrings = [node for node in ast.walk(tree) if isinstance(node, ast.JoinedStr)]
    nested_nodes = {
        node for outer in fstrings for part in outer.values for node in ast.walk(part)
    }
    for node in fstrings:
        if node not in nested_nodes and ast.FormattedValue not in map(
            type, node.values
        ):
            yield "fstring_without_fields", node, ""
    for node in ast.walk(tree):
        required, supplied = _required_and_supplied_args(node)
        if required is None:
            yield "format_invalid", node, ""
        elif supplied is not None:
            if required - supplied:
                yield "format_missing_argument", node, ""
            if supplied - required:
                yield "format_unused_argument", node, ""


def _literal_value(node):
    match node:
        case ast.Constant(value):
            return "constant", value
        case ast.Name(name):
            return "name", name
        case ast.Tuple(elements):
            return "tuple", tuple(map(_literal_value, elements))
    return object()


def _is_literal(node, nested=False):
    if isinstance(node, ast.Tuple):
        return all(_is_literal(element, nested=True) for element in node.elts)
    literal_types = (str, bytes, int, float, complex)
    return isinstance(node, ast.Constant) and (
        nested or type(node.value) in literal_types
    )


def suspect_expressions(tree):
    for node in ast.walk(tree):
        for hint in (getattr(node, "annotation", None), getattr(node, "returns", None)):
            if _is_string_literal(hint) and _raises(
                lambda: ast.parse(hint.value, mode="eval"), SyntaxError
            ):
                yield "bad_annotation", hint, ""
        match node:
            case ast.Dict(keys, values):
                entries_by_key = defaultdict(list)
                for key, value in zip(keys, values):
                    entries_by_key[_literal_value(key)].append(
                        (key, _literal_value(value))
                    )
                for entries in entries_by_key.values():
                    if len({value for _, value in entries}) > 1:
                        yield from (("repeated_key", key, "") for key, _ in entries)
            case ast.Compare(left, ops, comparators):
                pairs = zip(ops, [left, *comparators], comparators)
                sides = [
                    s
                    for op, *pair in pairs
                    if type(op) in (ast.Is, ast.IsNot)
                    for s in pair
                ]
                if any(map(_is_literal, sides)):
                    yield "is_literal", node, ""
            case ast.Assert(test) | ast.If(test) | ast.IfExp(test):
                if isinstance(test, ast.Tuple) and test.elts:
                    yield "tuple_condition", test, ""
            case ast.Raise(
                ast.Name("NotImplemented") | ast.Call(ast.Name("NotImplemented"))
            ):
                yield "raise_not_implemented", node, ""
            case ast.BinOp(ast.Name("print") as name, ast.RShift()):
                yield "print_redirect", name, ""


class _Context(_NameCollector):
    """Name collector that also tracks each node's scope and ancestors, and each binding's node."""

    def __init__(self, tree):
        self.scope_of = {}
        self.binders = defaultdict(list)
        self.visiting = []
        self.parents = {
            c: node for node in ast.walk(tree) for c in ast.iter_child_nodes(node)
        }
        super().__init__(tree)

    def visit(self, node, scope):
        self.scope_of[node] = scope
        self.visiting.append(node)
        super().visit(node, scope)
        self.visiting.pop()

    def bind(self, name, scope):
        super().bind(name, scope)
        node = self.visiting[-1]
        is_parameter = isinstance(node, FUNCTIONS) and scope is not self.scope_of[node]
        self.binders[name, scope].append(node.args if is_parameter else node)

    def way_up(self, node):
        """Yield (ancestor, child) pairs on the path from ``node`` to the root, innermost first."""
        while node in self.parents:
            yield self.parents[node], node
            node = self.parents[node]

    def statement_of(self, node):
        return next(
            child for _, child in self.way_up(node) if isinstance(child, ast.stmt)
        )


def _is_future_import(node):
    return isinstance(node, ast.ImportFrom) and (node.module, node.level) == (
        "__future__",
        0,
    )


def misplaced_statements(tree):
    context = _Context(tree)
    body = tree.body[ast.get_docstring(tree) is not None :]
    for node in ast.walk(tree):
        scope = context.scope_of.get(node)
        match node:
            case ast.Return() | ast.Yield() | ast.YieldFrom() | ast.Await():
                if scope.kind in ("module", "class"):
                    keyword = "return" if isinstance(node, ast.Return) else "yield"
                    yield f"{keyword}_outside_function", node, ""
            case ast.Break() | ast.Continue():
                loops = (ast.For, ast.AsyncFor, ast.While)
                if not any(
                    isinstance(parent, loops)
                    and child in parent.body
                    and context.scope_of[parent] is scope
                    for parent, child in context.way_up(node)
                ):
                    yield f"{type(node).__name__.lower()}_outside_loop", node, ""
            case ast.Try(handlers=handlers):
                yield from (
                    ("bare_except_not_last", h, "") for h in handlers[:-1] if not h.type
                )
            case ast.ImportFrom(names=aliases) if _is_future_import(node):
                if node not in body or not all(
                    map(_is_future_import, body[: body.index(node)])
                ):
                    yield "late_future_import", node, ""
                unknown = (
                    a for a in aliases if a.name not in __future__.all_feature_names
                )
                yield from (
                    ("unknown_future_feature", alias, alias.name) for alias in unknown
                )
            case ast.arguments():
                params = [
                    n for n in ast.iter_child_nodes(node) if isinstance(n, ast.arg)
                ]
                for param in params:
                    if any(
                        p.arg == param.arg
                        and _start_position(p) < _start_position(param)
                        for p in params
                    ):
                        yield "duplicate_argument", param, param.arg
            case ast.Tuple(elements, ast.Store()) | ast.List(elements, ast.Store()):
                if [*map(type, elements)].count(ast.Starred) > 1:
                    yield "several_starred_targets", node, ""


def _binding_position(context, binding, read):
    """Return the position where a binding takes effect for ``read``, or None if it doesn't."""
    if isinstance(binding, ast.arguments):
        return 0, 0
    statement = context.statement_of(binding)
    if isinstance(binding, ast.NamedExpr):
        return _start_position(statement)
    if isinstance(binding, ast.ExceptHandler):
        in_handler = any(child in binding.body for _, child in context.way_up(read))
        return _start_position(binding) if in_handler else None
    match statement:
        case ast.For(iter=iterable) | ast.AsyncFor(iter=iterable):
            return _end_position(iterable)
        case ast.With() | ast.AsyncWith() | ast.Match():
            return _end_position(binding)
        case ast.AnnAssign(value=None):
            return None
    return _end_position(statement)


def _is_exempt(up, inner):
    if isinstance(up, (ast.Try, ast.TryStar)) and inner in up.body:
        caught_types = [
            c for h in up.handlers for c in getattr(h.type, "elts", [h.type])
        ]
        return any(
            c is None or getattr(c, "id", "") == "NameError" for c in caught_types
        )
    hints = getattr(up, "annotation", None), getattr(up, "returns", None)
    return inner in hints or isinstance(up, ast.TypeAlias)


def unbound_reads(tree):
    context = _Context(tree)
    declared = {name for scope in context.scope_of.values() for name in scope.declared}
    deletions = [(n, s) for n, s in context.reads if isinstance(n.ctx, ast.Del)]
    lambda_scopes = {
        context.scope_of[n.body] for n in ast.walk(tree) if isinstance(n, ast.Lambda)
    }
    for read, scope in context.reads:
        is_predefined = scope.kind == "module" and read.id in {*BUILT_INS, "__file__"}
        if (
            scope.kind not in ("module", "function")
            or read.id not in scope.bound - declared
        ):
            continue
        if (
            is_predefined
            or scope in lambda_scopes
            or any(starmap(_is_exempt, context.way_up(read)))
        ):
            continue
        positions = (
            _binding_position(context, binding, read)
            for binding in context.binders[read.id, scope]
        )
        if not (
            prior_positions := [
                p for p in positions if p and p <= _start_position(read)
            ]
        ):
            yield "use_before_assignment", read, read.id
            continue
        del_stmts = {
            context.statement_of(n)
            for n, s in deletions
            if (n.id, s) == (read.id, scope)
        }
        if any(
            statement in del_stmts and max(prior_positions) < _end_position(statement)
            for parent, child in context.way_up(read)
            for _, block in ast.iter_fields(parent)
            if isinstance(block, list) and child in block
            for statement in block[: block.index(child)]
        ):
            yield "use_after_delete", read, read.id


def findings(checker, code):
    """Return the distinct (lint_rule, line, col, name) tuples from one of the four checkers."""
    tree = None if code is None else tree_of(code)
    return (
        {(rule, *_start_position(node), name) for rule, node, name in checker(tree)}
        if tree
        else set()
    )
