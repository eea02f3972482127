"""Each rule in the extended lint catalogue flags its violation without false positives."""

import builtins
import importlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from codeassay.operators import lint_constructs, lint_variables, predefined, scopes
from codeassay.operators.lint import lint_findings
from codeassay.operators.lint_catalogue import (
    FORMAT_STRING_RULES,
    catalogue_findings,
    catalogue_rules,
)
from codeassay.operators.syntax import parse
from codeassay.queries import analysis
from codeassay.queries.reviews import full_lint_review
from codeassay.sources.tables import read_table
from tests import brute_force, brute_force_catalogue, odd_code
from tests.support import (
    assert_rows_equal,
    create_code_df,
    read_parquet_records,
    table,
    to_sorted_tuples,
)

RULE_FAMILIES = {
    analysis.lint_unbound_reads: brute_force_catalogue.unbound_reads,
    analysis.lint_format_strings: brute_force_catalogue.format_strings,
    analysis.lint_misplaced_statements: brute_force_catalogue.misplaced_statements,
    analysis.lint_suspect_expressions: brute_force_catalogue.suspect_expressions,
}

# Synthetic violations, each mapped to the rule that must report it exactly once.
SINGLE_FINDING_CASES = {
    "print(x)\nx = 1\n": "use_before_assignment",
    "n = 0\ndef f():\n    n = n + 1\n": "use_before_assignment",
    "def f():\n    n += 1\n": "use_before_assignment",
    "__all__ = ['gone', 'f']\ndef f(): pass\n": "undefined_export",
    "def f():\n    from m import *\n": "nested_star_import",
    "def f(a, b, a): pass\n": "duplicate_argument",
    "import os\nfor os in []: pass\n": "import_shadowed_by_loop",
    "try: pass\nexcept Exception as error: pass\n": "unused_exception",
    "def f():\n    x: int\n": "unused_annotation",
    "x = 1\ndef f():\n    global x\n    return x\n": "needless_declaration",
    "class A:\n    return 1\n": "return_outside_function",
    "yield 1\n": "yield_outside_function",
    "for i in []:\n    def f(): break\n": "break_outside_loop",
    "while 1: pass\nelse: continue\n": "continue_outside_loop",
    "try: pass\nexcept: pass\nexcept A: pass\n": "bare_except_not_last",
    "import os\nfrom __future__ import annotations\n": "late_future_import",
    "if 1:\n    from __future__ import annotations\n": "late_future_import",
    "from __future__ import braces\n": "unknown_future_feature",
    "assert (x, 'why')\n": "tuple_condition",
    "0 < x is 'a'\n": "is_literal",
    "raise NotImplemented('no')\n": "raise_not_implemented",
    "print >> log, 'a'\n": "print_redirect",
    "*a, *b = c\n": "several_starred_targets",
    "f'plain'\n": "fstring_without_fields",
    "'%y' % x\n": "format_invalid",
    "'%s %(a)s' % x\n": "format_invalid",
    "'%s and %*d' % (a, b)\n": "format_missing_argument",
    "'{} {1}'.format(a, b)\n": "format_invalid",
    "'{} {name}'.format(a)\n": "format_missing_argument",
    "'{0} {{1}}'.format(a, b)\n": "format_unused_argument",
    "'a}'.format()\n": "format_invalid",
    "x is ()\n": "is_literal",
    "x is not (1, (None, 'a'))\n": "is_literal",
    "x = 1\ndel x\nprint(x)\n": "use_after_delete",
    "def f(x):\n    del x\n    if 1: return x\n": "use_after_delete",
    "a, b = b, 1\n": "use_before_assignment",
    "for a, b in b: pass\n": "use_before_assignment",
    "try: pass\nexcept A as e: pass\nprint(e)\n": "use_before_assignment",
    "from m import *\nprint(early)\nearly = 1\n": "use_before_assignment",
    "[*a, *b], *c, *d = e\n": "several_starred_targets",
    "def f(a: 'list of int'): pass\n": "bad_annotation",
}

# Synthetic violations with multiple findings, mapped to the expected (rule, column) pairs.
MULTIPLE_FINDING_CASES = {
    "{'a': 1, **b, 'c': 2, 'a': 3}": [("repeated_key", 1), ("repeated_key", 22)],
    "{'a':1,'a':2,'b':1,'b':2}": [("repeated_key", col) for col in (1, 7, 13, 19)],
    "{1:'a', 1.0:'b'}": [("repeated_key", 1), ("repeated_key", 8)],
    "{(k, 0j): f(), (k, False): f()}": [("repeated_key", 1), ("repeated_key", 15)],
    "'%(a)s' % {'b': 1}": [
        ("format_missing_argument", 0),
        ("format_unused_argument", 0),
    ],
    "from __future__ import a, b": [
        ("unknown_future_feature", col) for col in (23, 26)
    ],
}

NO_FINDING_CASES = [
    "",
    "def f():\n    return later\nlater = 1\n",
    "def f(x: Later) -> Later: pass\nclass Later: pass\n",
    "open = open\nprint([i for i in []], y if (y := 1) else 0)\n",
    "def f():\n    global g\n    g = 1\nf()\nprint(g)\n",
    "def f():\n    n = 0\n    def g():\n        nonlocal n\n        n += 1\n",
    '"""Doc."""\nfrom __future__ import annotations\nfrom __future__ import division\nimport os\n',
    "for i in []:\n    if i: break\nlambda: (yield)\n",
    "try: pass\nexcept (A, B) as e: print(e)\nexcept: pass\n",
    "try: pass\nfinally: pass\nassert ()\nx is None, x is not True, x == 1\n",
    "{'a': 1, 'a': 1, b: 2, 'b': 3}\nraise NotImplementedError\n",
    "f'{x:>10}'\n'%s%% %-5.2f' % (a, b)\n'%(a)s' % d\n'%s %s' % (*a,)\nn % 2\n",
    "'{0.x} {0[1]} {k!r:>{w}}'.format(a, k=1, w=2)\n'{} {}'.format(*a)\nformat(a)\ns.format(a)\n",
    "from m import *\n__all__ = ['given']\n",
    "try: unicode\nexcept NameError: unicode = str\n",
    "z = (y\n     if (y := g()) else 0)\n",
    "x = 1\nif x: del x\nprint(x)\ndel x\nx = 2\nprint(x)\n",
    "e = 1\ndel e\ntry: pass\nexcept A as e: print(e)\n",
    "type Tree = list[Tree | Leaf]\nclass Leaf: pass\n",
    "import os\nfrom .__future__ import mine\nraise errors.NotImplemented\n",
    "{-1: 1, -1: 2, 'a': 1, b'a': 2, **x, **y}\nx is (y,)\nz: 'list[int]'\n",
    "f'{f\"inner\"}'\n'%s' % {'a': 1}\n'%(a(b))s' % {'a(b)': 1}\n'{a[}]}'.format(a=1)\n",
    "def (",
]


def test_every_rule_has_a_case(spark):
    multi_finding_rules = (
        rule for findings in MULTIPLE_FINDING_CASES.values() for rule, _ in findings
    )
    assert {*SINGLE_FINDING_CASES.values(), *multi_finding_rules} == set(
        catalogue_rules()
    )


def test_reports_violations_without_false_positives(spark):
    sources = [*SINGLE_FINDING_CASES, *NO_FINDING_CASES]
    findings = to_sorted_tuples(
        catalogue_findings(create_code_df(spark, sources)), "file_id", "lint_rule"
    )
    assert [(sources[file_id], rule) for file_id, rule in findings] == list(
        SINGLE_FINDING_CASES.items()
    )


def test_handles_edge_cases_and_reports_no_errors_in_real_modules(spark):
    findings = to_sorted_tuples(
        catalogue_findings(create_code_df(spark, odd_code.ALL_SAMPLES)),
        "file_id",
        "severity",
    )
    first_real_module_id = len(odd_code.ALL_SAMPLES) - len(odd_code.REAL_MODULES)
    assert not [
        file_id
        for file_id, severity in findings
        if file_id >= first_real_module_id and severity == "error"
    ]


def test_reports_one_row_per_violation_in_a_construct(spark):
    actual = to_sorted_tuples(
        catalogue_findings(create_code_df(spark, MULTIPLE_FINDING_CASES)),
        "file_id",
        "lint_rule",
        "col",
    )
    assert actual == [
        (i, *finding)
        for i, findings in enumerate(MULTIPLE_FINDING_CASES.values())
        for finding in findings
    ]


@pytest.fixture(scope="module")
def drafts(spark, data_root, tmp_path_factory):
    """Write the sf0.1 drafts and synthetic cases to Parquet; return the directory and sources."""
    drafts_dir = tmp_path_factory.mktemp("drafts")
    sources = [
        row["code"] for row in read_parquet_records(f"{data_root}/sf0.1", "draft_code")
    ]
    sources += [*SINGLE_FINDING_CASES, *MULTIPLE_FINDING_CASES, *NO_FINDING_CASES]
    rows = [{"file_id": file_id, "code": code} for file_id, code in enumerate(sources)]
    table(spark, "draft_code", rows).write.parquet(f"{drafts_dir}/draft_code.parquet")
    return str(drafts_dir), sources


@pytest.mark.parametrize("query", RULE_FAMILIES, ids=lambda query: query.__name__)
def test_draft_findings_match_reference_implementation(spark, drafts, query):
    drafts_dir, sources = drafts
    findings_df = query(spark, drafts_dir)
    assert to_sorted_tuples(findings_df) == sorted(
        (file_id, *finding)[: len(findings_df.columns)]
        for file_id, code in enumerate(sources)
        for finding in brute_force_catalogue.findings(RULE_FAMILIES[query], code)
    )


def test_random_format_string_findings_match_reference_implementation(spark):
    rng, sources = random.Random(1), []
    for fragments, format_suffixes in (
        ([*"%%%()a.*1sdly ", "%(a)"], [" % (1, 2)", " % {'a': 1}", " % (1,)"]),
        ([*"{{{}}}:!r[].a0", "{}", "{a:"], [".format(1)", ".format(a=1)"]),
    ):
        for _ in range(4_000):
            template = "".join(rng.choices(fragments, k=rng.randint(1, 7)))
            sources.append(repr(template) + rng.choice(format_suffixes))
    findings_df = catalogue_findings(
        create_code_df(spark, sources), *FORMAT_STRING_RULES
    )
    assert {
        (sources[i], rule)
        for i, rule in to_sorted_tuples(findings_df, "file_id", "lint_rule")
    } == {
        (code, rule)
        for code in sources
        for rule, *_ in brute_force_catalogue.findings(
            brute_force_catalogue.format_strings, code
        )
    }


def test_injected_builtins_do_not_affect_findings(spark, monkeypatch):
    monkeypatch.setattr(builtins, "display", print, raising=False)
    assert {*importlib.reload(predefined).PREDEFINED_NAMES} == {
        *brute_force.BUILT_INS,
        "__file__",
    }
    assert to_sorted_tuples(
        lint_findings(create_code_df(spark, ["display(1)"])), "name"
    ) == [("display",)]


def test_counts_and_verdicts_include_catalogue_findings(spark, data_dir):
    expected = []
    for table_name in ("raw_code", "draft_code"):
        findings_df = catalogue_findings(read_table(spark, data_dir, table_name))
        catalogue_counts = Counter(to_sorted_tuples(findings_df, "file_id", "severity"))
        for row in read_parquet_records(data_dir, table_name):
            if not (code := row["code"]) or not code.strip():
                continue
            core_counts = brute_force.lint_counts(code)
            errors = (
                core_counts["lint_errors"] + catalogue_counts[row["file_id"], "error"]
            )
            warnings = (
                core_counts["lint_warnings"]
                + catalogue_counts[row["file_id"], "warning"]
            )
            counts = dict(
                lint_errors=errors, lint_warnings=warnings, lint_total=errors + warnings
            )
            lint_per_loc = round(
                (errors + warnings) / max(brute_force.signals(code)["loc"], 1), 4
            )
            review = brute_force.review(code, **counts)
            del review["parse_error"]
            expected.append(
                {
                    "source_table": table_name,
                    "file_id": row["file_id"],
                    "lint_per_loc": lint_per_loc,
                }
                | {
                    "core_verdict": brute_force.review(code)["verdict"],
                    **counts,
                    **review,
                }
            )
    assert any(row["verdict"] != row["core_verdict"] for row in expected)
    assert_rows_equal(full_lint_review(spark, data_dir), expected)


def test_parse_prunes_nodes_that_no_rule_checks(spark):
    clean_code = "if f(a + 1) < 2:\n    b = [a, (a, a)]\n"
    suspect_code = "a is 1\n'{}'.format()\n"
    parsed_df = parse(
        create_code_df(spark, [clean_code, clean_code + suspect_code]),
        **lint_constructs.PARTS,
    )
    assert to_sorted_tuples(parsed_df, "file_id", "syntax.nodes.kind") == [
        (0, ["Module"]),
        (1, ["Module", "Compare", "Call"]),
    ]


def test_parse_prunes_valid_constructs_and_trailing_statements(spark):
    code = (
        '"""Doc."""\nimport os\nimport re\n'
        "def f(a, *b):\n for c in b:\n  try: yield {'k': a, c: f'{a}'}\n"
        "  except E: raise ValueError(a)\n  if c is None: break\n"
    )
    parsed_df = parse(create_code_df(spark, [code]), **lint_constructs.PARTS)
    node_kinds_df = parsed_df.selectExpr(
        "syntax.nodes.kind", "syntax.nodes[0].children.body.kind AS body"
    )
    assert to_sorted_tuples(node_kinds_df) == [(["Module"], ["Expr", "Import"])]


def test_only_candidate_names_are_resolved(spark):
    clean_code = "import os\ndef f(a):\n a = b = os.x(a)\n for c in b: print(a, c)\n"
    parsed_df = parse(
        create_code_df(spark, [clean_code, clean_code + "late = late\n"]),
        **lint_variables.PARTS,
    )
    resolved_df = lint_variables.resolve_candidate_names(parsed_df).select(
        "file_id", F.concat("names.reads.variable", "names.bindings.variable")
    )
    assert to_sorted_tuples(resolved_df) == [(0, []), (1, ["late", "late"])]


def test_candidate_and_full_name_resolution_yield_same_findings(spark):
    # Synthetic code: random statements that reuse a few names across nested scopes.
    statement_templates = (
        "{} = {}|{} += {}|{}: {}|{}: int = {}|print({}, {})|del {}|global {}|nonlocal {}|import {}|"
        "import {}.m|from m import *|for {} in {}: pass|[({} := 1) for i in {}]|lambda {}: {}|"
        "__all__ = ['{}', '{}@1']|with {} as {}: pass|try: {}\nexcept E as {}: pass|type {} = {}"
    ).split("|")
    rng = random.Random(1)

    def generate_block(depth):
        templates = rng.choices(statement_templates, k=rng.randint(1, 3))
        lines = "\n".join(
            template.format(*rng.choices("abcd", k=2)) for template in templates
        ).split("\n")
        return "".join(" " * depth + line + "\n" for line in lines)

    sources = [None, "", *SINGLE_FINDING_CASES, *NO_FINDING_CASES] + [
        f"{generate_block(0)}def f(a):\n{generate_block(1)} {inner_scope}:\n{generate_block(2)}{generate_block(1)}{generate_block(0)}"
        for inner_scope in ["def g(b)", "class C"] * 400
    ]
    files_df = create_code_df(spark, sources)
    parsed_df = parse(
        files_df.union(files_df.where("file_id < 5")), **lint_variables.PARTS
    )
    hits_col = F.to_json(lint_variables.check().hits).alias("hits")
    expected = to_sorted_tuples(
        scopes.resolve_names(parsed_df, *lint_variables.ROLES).select(
            "file_id", hits_col
        )
    )
    assert [file_id for file_id, _ in expected] == sorted(
        [*range(1, len(sources)), 1, 2, 3, 4]
    )
    assert (
        to_sorted_tuples(
            lint_variables.resolve_candidate_names(parsed_df).select(
                "file_id", hits_col
            )
        )
        == expected
    )
