"""Pure-Python reference implementations of the per-file metrics, independent of the library."""

import ast
import io
import math
import re
import subprocess
import sys
import tokenize
import warnings
from functools import cache

sys.setrecursionlimit(20_000)

FUNCTIONS = (ast.FunctionDef, ast.AsyncFunctionDef)
DEFINITIONS = (*FUNCTIONS, ast.ClassDef)
COMPREHENSIONS = (ast.ListComp, ast.SetComp, ast.DictComp, ast.GeneratorExp)

# Read the builtins from a fresh interpreter, since the test runner may inject its own.
BUILT_INS = set(
    subprocess.check_output(
        [sys.executable, "-c", "print(*dir(__builtins__))"], text=True
    ).split()
)


@cache
def tree_of(code):
    try:
        with warnings.catch_warnings(action="ignore"):
            return ast.parse(code)
    except (SyntaxError, ValueError, RecursionError, MemoryError):
        return None


def syntax_nodes(code):
    rows = []

    def visit(node, parent_no, parent_field, depth):
        node_no = len(rows)
        name = None
        if isinstance(
            node, (*DEFINITIONS, ast.alias, ast.Name, ast.Attribute, ast.arg)
        ):
            name = next(
                getattr(node, f)
                for f in ("name", "id", "attr", "arg")
                if f in node._fields
            )
        rows.append(
            {
                "node_no": node_no,
                "parent_no": parent_no,
                "parent_field": parent_field,
                "kind": type(node).__name__,
                "depth": depth,
                "line": getattr(node, "lineno", None),
                "name": name,
            }
        )
        for field, value in ast.iter_fields(node):
            for child in value if isinstance(value, list) else [value]:
                if isinstance(child, ast.AST):
                    visit(child, node_no, field, depth + 1)

    visit(tree_of(code), None, None, 0)
    return rows


def _split_lines(code):
    lines = re.split(r"\r\n|\r|\n", code)
    return lines if lines[-1] else lines[:-1]


def _logical_lines(code):
    """Group tokens by logical line. Standalone comments belong to the next logical line."""
    logical_lines = [[]]
    with warnings.catch_warnings(action="ignore"):
        for token in tokenize.generate_tokens(
            io.StringIO(re.sub(r"\r\n?", "\n", code)).readline
        ):
            kind = tokenize.tok_name[token.type]
            if kind == "NEWLINE":
                logical_lines.append([])
            elif token.string and kind not in ("NL", "INDENT", "DEDENT"):
                logical_lines[-1].append(token)
    return logical_lines


def source_tokens(code):
    numbered = [
        (n, token) for n, line in enumerate(_logical_lines(code), 1) for token in line
    ]
    return [
        {
            "token_no": token_no,
            "statement_no": statement_no,
            "token_type": tokenize.tok_name[token.type],
            "token_text": token.string,
            "start_line": token.start[0],
            "end_line": token.end[0],
        }
        for token_no, (statement_no, token) in enumerate(numbered, 1)
    ]


def line_counts(code):
    lines = _split_lines(code)
    blank = sum(not line.strip() for line in lines)
    lloc = comments = multi = non_source = 0
    for logical_line in _logical_lines(code):
        depth, last_line, statements, has_trailing_comment = 0, 0, [[]], False
        for token in logical_line:
            operator = token.string if token.type == tokenize.OP else None
            if token.type == tokenize.COMMENT:
                comments += 1
                non_source += depth == 0 and token.start[0] > last_line
                has_trailing_comment = bool(last_line)
                continue
            depth += (operator in ("(", "[", "{")) - (operator in (")", "]", "}"))
            last_line = token.end[0]
            (
                statements.append([])
                if operator == ";"
                else statements[-1].append(operator)
            )
        lloc += sum(
            2 if ":" in stmt and stmt[-1] != ":" else 1 for stmt in statements if stmt
        )
        code_tokens = [
            token for token in logical_line if token.type != tokenize.COMMENT
        ]
        if [token.type for token in code_tokens] == [
            tokenize.STRING
        ] and not has_trailing_comment:
            string_lines = lines[code_tokens[0].start[0] - 1 : code_tokens[0].end[0]]
            if len(string_lines) == 1:
                non_source += 1
            else:
                multi += sum(bool(line.strip()) for line in string_lines)
    return {
        "loc": len(lines),
        "lloc": lloc,
        "sloc": len(lines) - blank - multi - non_source,
        "comments": comments,
        "blank": blank,
        "multi": multi,
        "comment_ratio": round(comments / lloc, 3) if lloc else 0.0,
    }


def _count_decisions(nodes, definitions):
    """Count decision points, appending functions and classes to ``definitions`` unvisited."""
    total = 0
    for node in nodes:
        if isinstance(node, DEFINITIONS):
            definitions.append(node)
            continue
        match node:
            case ast.Assert():
                total += 1
                continue
            case ast.If() | ast.IfExp():
                total += 1
            case ast.For() | ast.AsyncFor() | ast.While():
                total += 1 + bool(node.orelse)
            case ast.Try():
                total += len(node.handlers) + bool(node.orelse)
            case ast.BoolOp():
                total += len(node.values) - 1
            case ast.comprehension():
                total += 1 + len(node.ifs)
            case ast.Match():
                patterns = [case.pattern for case in node.cases]
                total += len(patterns)
                total -= any(
                    isinstance(p, ast.MatchAs) and p.pattern is None for p in patterns
                )
        total += _count_decisions(ast.iter_child_nodes(node), definitions)
    return total


def complexity(code):
    """Return the cyclomatic complexity of each block and the total for the file."""

    def make_block(node, kind, score):
        return {
            "line": node.lineno,
            "kind": kind,
            "name": node.name,
            "complexity": score,
        }

    blocks, top_level_defs = [], []
    total_cc = 1 + _count_decisions(tree_of(code).body, top_level_defs)
    for node in top_level_defs:
        nested_defs = []
        total = 1 + _count_decisions(node.body, nested_defs)
        if isinstance(node, ast.ClassDef):
            methods = [
                make_block(method, "method", 1 + _count_decisions(method.body, []))
                for method in nested_defs
                if isinstance(method, FUNCTIONS)
            ]
            total += sum(method["complexity"] for method in methods)
            score = total if len(methods) < 2 else total // len(methods) + 1
            blocks += [make_block(node, "class", score), *methods]
        else:
            blocks.append(make_block(node, "function", total))
        total_cc += total - 1
    return blocks, total_cc


def file_complexity(code):
    blocks, total_cc = complexity(code)
    scores = [block["complexity"] for block in blocks] or [1]
    mean = round(sum(scores) / len(scores), 2)
    return {
        "blocks": len(blocks),
        "avg_cc": mean,
        "max_cc": max(scores),
        "total_cc": total_cc,
    }


def halstead(code):
    operators, operands = [], []

    def get_operand_key(node):
        if isinstance(node, ast.Constant):
            return type(node.value), node.value
        return getattr(node, "id", None) or getattr(node, "attr", None) or node

    def visit(node, function_name):
        match node:
            case ast.BinOp(left, op, right) | ast.AugAssign(left, op, right):
                terms = [op], [left, right]
            case ast.UnaryOp(op, operand):
                terms = [op], [operand]
            case ast.BoolOp(op, values):
                terms = [op], values
            case ast.Compare(left, ops, comparators):
                terms = ops, [left, *comparators]
            case _:
                terms = [], []
        operators.extend(map(type, terms[0]))
        operands.extend(
            (function_name, get_operand_key(operand)) for operand in terms[1]
        )
        for child in ast.iter_child_nodes(node):
            in_body = isinstance(node, FUNCTIONS) and child in node.body
            visit(child, node.name if in_body else function_name)

    visit(tree_of(code), None)
    vocabulary = len(set(operators)) + len(set(operands))
    return {
        "operators": len(operators),
        "operands": len(operands),
        "distinct_operators": len(set(operators)),
        "distinct_operands": len(set(operands)),
        "volume": (len(operators) + len(operands)) * math.log2(vocabulary or 1),
    }


@cache
def metrics(code):
    """Return the nine file metrics, or None if the code doesn't parse."""
    if tree_of(code) is None:
        return None
    lines = line_counts(code)
    scores = file_complexity(code)
    volume = halstead(code)["volume"]
    multi = lines.pop("multi")
    mi_score = 100.0
    if volume and lines["lloc"]:
        comment_pct = (
            100 * (lines["comments"] + multi) / lines["sloc"] if lines["sloc"] else 0
        )
        mi_score = 171 - 5.2 * math.log(volume) - 0.23 * scores["total_cc"]
        mi_score += -16.2 * math.log(lines["lloc"]) + 50 * math.sin(
            (2.46 * math.radians(comment_pct)) ** 0.5
        )
        mi_score = round(min(max(mi_score * 100 / 171, 0.0), 100.0), 2)
    return {
        "mi_score": mi_score,
        "avg_cc": scores["avg_cc"],
        "max_cc": scores["max_cc"],
        **lines,
    }


def label(code):
    file_metrics = metrics(code)
    if file_metrics is None:
        return "error"
    if file_metrics["mi_score"] >= 65 and file_metrics["avg_cc"] <= 5:
        return "good"
    return (
        "bad"
        if file_metrics["mi_score"] < 40 or file_metrics["avg_cc"] > 10
        else "medium"
    )


@cache
def structure(code):
    tree = tree_of(code)
    nodes = list(ast.walk(tree)) if tree else []
    functions = [node for node in nodes if type(node) is ast.FunctionDef]

    def count(*kinds):
        return sum(type(node) in kinds for node in nodes)

    def mean(values):
        return sum(values) / len(functions) if functions else 0.0

    return {
        "ast_functions": len(functions),
        "ast_classes": count(ast.ClassDef),
        "ast_imports": count(ast.Import, ast.ImportFrom),
        "ast_max_depth": max(row["depth"] for row in syntax_nodes(code)) if tree else 0,
        "ast_avg_args": mean(len(f.args.args) for f in functions),
        "ast_lambdas": count(ast.Lambda),
        "ast_comprehensions": count(*COMPREHENSIONS),
        "ast_try_blocks": count(ast.Try),
        "ast_returns": count(ast.Return),
        "ast_global_vars": count(ast.Assign, ast.AnnAssign, ast.AugAssign),
        "ast_docstring_ratio": mean(
            ast.get_docstring(f) is not None for f in functions
        ),
        "ast_assert_count": count(ast.Assert),
        "ast_parse_error": int(tree is None),
    }


class _Scope:
    def __init__(self, kind, parent):
        self.kind, self.parent = kind, parent
        self.module = parent.module if parent else self
        self.bound, self.declared = set(), {}

    def home(self, name):
        scope, class_scope_visible = self, True
        while scope.parent:
            if class_scope_visible or scope.kind != "class":
                if scope.declared.get(name) is ast.Global:
                    break
                if name in scope.bound and name not in scope.declared:
                    return scope
            class_scope_visible = class_scope_visible and scope.kind == "types"
            scope = scope.parent
        return self.module


class _NameCollector:
    """Collect a module's name reads, bindings, imports, simple assignments and exports."""

    def __init__(self, tree):
        self.reads = []
        self.bindings = []
        self.imports = []
        self.assigned = []
        self.exports = set()
        self.visit(tree, _Scope("module", None))

    def bind(self, name, scope):
        scope.bound.add(name)
        self.bindings.append((name, scope))

    def each(self, nodes, scope):
        for node in nodes:
            if node is not None:
                self.visit(node, scope)

    def visit(self, node, scope):
        if isinstance(node, (*DEFINITIONS, ast.Lambda, ast.TypeAlias)):
            return self.definition(node, scope)
        if isinstance(node, COMPREHENSIONS):
            first_gen = node.generators[0]
            inner_scope = _Scope("comprehension", scope)
            self.visit(first_gen.iter, scope)
            siblings = [
                child for child in ast.iter_child_nodes(node) if child is not first_gen
            ]
            return self.each([first_gen.target, *first_gen.ifs, *siblings], inner_scope)
        if isinstance(node, ast.NamedExpr):
            target_scope = scope
            while target_scope.kind == "comprehension":
                target_scope = target_scope.parent
            self.bind(node.target.id, target_scope)
            return self.visit(node.value, scope)
        self.note(node, scope)
        return self.each(ast.iter_child_nodes(node), scope)

    def definition(self, node, scope):
        type_scope = (
            _Scope("types", scope) if getattr(node, "type_params", None) else scope
        )
        self.each(getattr(node, "type_params", []), type_scope)
        if isinstance(node, ast.TypeAlias):
            self.visit(node.name, scope)
            return self.visit(node.value, type_scope)
        if isinstance(node, DEFINITIONS):
            self.bind(node.name, scope)
            self.each(node.decorator_list, scope)
        if isinstance(node, ast.ClassDef):
            self.each([*node.bases, *node.keywords], type_scope)
            return self.each(node.body, _Scope("class", type_scope))
        inner_scope = _Scope("function", type_scope)
        self.each([*node.args.defaults, *node.args.kw_defaults], scope)
        for parameter in ast.iter_child_nodes(node.args):
            if isinstance(parameter, ast.arg):
                self.bind(parameter.arg, inner_scope)
                self.each([parameter.annotation], type_scope)
        self.each([getattr(node, "returns", None)], type_scope)
        return self.each(
            node.body if isinstance(node.body, list) else [node.body], inner_scope
        )

    def note(self, node, scope):
        match node:
            case ast.Name(name, ast.Store()):
                self.bind(name, scope)
            case ast.Name():
                self.reads.append((node, scope))
            case ast.Global(names) | ast.Nonlocal(names):
                scope.declared.update(dict.fromkeys(names, type(node)))
            case ast.Import() | ast.ImportFrom():
                for alias in node.names:
                    name = alias.asname or alias.name.split(".")[0]
                    self.bind(name, scope)
                    if name != "*" and getattr(node, "module", None) != "__future__":
                        self.imports.append((name, alias, scope))
            case ast.Assign() | ast.AnnAssign() | ast.AugAssign() if node.value:
                for target in getattr(node, "targets", None) or [node.target]:
                    if isinstance(target, ast.Name):
                        is_aug_assign = isinstance(node, ast.AugAssign)
                        (self.reads if is_aug_assign else self.assigned).append(
                            (target, scope)
                        )
                        if target.id == "__all__" and scope.kind == "module":
                            items = getattr(node.value, "elts", [])
                            self.exports |= {
                                i.value for i in items if isinstance(i, ast.Constant)
                            }
            case _:
                for field in ("name", "rest"):
                    if not isinstance(node, ast.alias) and getattr(node, field, None):
                        self.bind(getattr(node, field), scope)


def _get_bound_names(statement):
    if isinstance(statement, DEFINITIONS):
        return {statement.name}
    if isinstance(statement, (ast.Import, ast.ImportFrom)):
        names = {alias.asname or alias.name for alias in statement.names}
        return {name for name in names if name.isidentifier()}
    targets = statement.targets if isinstance(statement, ast.Assign) else []
    return {target.id for target in targets if isinstance(target, ast.Name)}


def _find_redefinitions(tree, reads):
    def end_pos(statement):
        return statement.end_lineno, statement.end_col_offset

    blocks = [
        v for n in ast.walk(tree) for _, v in ast.iter_fields(n) if isinstance(v, list)
    ]
    for block in blocks:
        last_binding = {}
        for statement in block:
            for name in _get_bound_names(statement):
                previous, last_binding[name] = last_binding.get(name), statement
                if previous is None or isinstance(previous, ast.Assign):
                    continue
                positions = [
                    (read.lineno, read.col_offset)
                    for read, _ in reads
                    if read.id == name
                ]
                if not any(
                    end_pos(previous) <= pos < end_pos(statement) for pos in positions
                ):
                    yield statement, name


@cache
def lint_findings(code):
    tree = tree_of(code)
    if tree is None:
        return [
            {
                "lint_rule": "syntax_error",
                "line": 0,
                "col": 0,
                "name": "",
                "severity": "error",
            }
        ]
    collector = _NameCollector(tree)
    bound = {(name, scope.home(name)) for name, scope in collector.bindings}
    used = {(read.id, scope.home(read.id)) for read, scope in collector.reads}
    findings = [
        ("redefinition", *redef) for redef in _find_redefinitions(tree, collector.reads)
    ]
    for node in ast.walk(tree):
        if isinstance(node, ast.ImportFrom) and node.names[0].name == "*":
            findings.append(("star_import", node, "*"))
    for read, scope in collector.reads:
        is_predefined = read.id == "__file__" or read.id in BUILT_INS
        if (read.id, scope.home(read.id)) not in bound and not is_predefined:
            findings.append(("undefined_name", read, read.id))
    for name, alias, scope in collector.imports:
        is_exported = name in collector.exports and scope.home(name) is scope.module
        if (name, scope.home(name)) not in used and not is_exported:
            findings.append(("unused_import", alias, name))
    for target, scope in collector.assigned:
        is_local = scope.kind == "function" and target.id not in scope.declared
        if is_local and (target.id, scope) not in used:
            used.add((target.id, scope))
            findings.append(("unused_local", target, target.id))

    def get_severity(rule, name):
        is_error = rule in ("undefined_name", "star_import") or re.search(
            "undefined|SyntaxError", name
        )
        return "error" if is_error else "warning"

    return [
        {
            "lint_rule": rule,
            "line": node.lineno,
            "col": node.col_offset,
            "name": name,
            "severity": get_severity(rule, name),
        }
        for rule, node, name in findings
    ]


def lint_counts(code, loc=None):
    findings = lint_findings(code)
    errors = sum(finding["severity"] == "error" for finding in findings)
    if loc is None:
        loc = len(_split_lines(code) if tree_of(code) else code.splitlines())
    return {
        "lint_errors": errors,
        "lint_warnings": len(findings) - errors,
        "lint_total": len(findings),
        "lint_per_loc": round(len(findings) / max(loc, 1), 4),
    }


def signals(code):
    fallback_metrics = dict.fromkeys(metrics(""), 0) | {"loc": len(code.splitlines())}
    all_signals = {
        **(metrics(code) or fallback_metrics),
        **structure(code),
        **lint_counts(code),
    }
    return all_signals | {
        "ast_docstring_ratio": round(all_signals["ast_docstring_ratio"], 3)
    }


def verdict(s):
    fails = (
        s["lint_errors"] >= 3,
        s["mi_score"] < 40,
        s["avg_cc"] > 10,
        s["max_cc"] > 15,
    )
    passes = (
        s["mi_score"] >= 65,
        s["avg_cc"] <= 5,
        s["lint_total"] <= 1,
        s["ast_max_depth"] <= 10,
    )
    return (
        "bad"
        if s["ast_parse_error"] or any(fails)
        else "good" if all(passes) else "medium"
    )


def review(code, **other_signals):
    s = signals(code) | other_signals
    mi = s["mi_score"]
    cc = s["avg_cc"]
    n_lint = s["lint_total"]
    depth = s["ast_max_depth"]
    confidence = {
        "bad": 0.72
        + min(max(10 - mi, 0) / 40, 0.12)
        + min((s["lint_errors"] + n_lint) / 60, 0.1),
        "good": 0.68 + min((mi - 60) / 120, 0.2) + min(max(5 - cc, 0) / 50, 0.08),
        "medium": 0.6 + min(abs(mi - 55) / 120, 0.1),
    }
    bonus = 10 * s["ast_docstring_ratio"] + 2 * s["ast_functions"]
    score = (mi - 5 * cc - depth) / 2 - n_lint + bonus
    reason_flags = {
        "parse_error": s["ast_parse_error"],
        "lint_errors": s["lint_errors"],
        "lint_clean": not n_lint,
        "mi_strong": mi >= 65,
        "mi_low": mi < 40,
        "complexity_low": cc <= 5,
        "complexity_high": cc > 10,
        "docstrings": s["ast_docstring_ratio"],
        "deep_nesting": depth > 10,
    }
    return {
        "verdict": verdict(s),
        "confidence": min(max(confidence[verdict(s)], 0.55), 0.98),
        "quality_score": min(max(score, 0.0), 100.0),
        "parse_error": bool(s["ast_parse_error"]),
        "reasons": [reason for reason, value in reason_flags.items() if value]
        or ["general"],
    }
