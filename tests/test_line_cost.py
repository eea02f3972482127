"""Test that line counting skips tokenizing simple lines and matches full tokenization."""

import random

from codeassay.operators import lines
from codeassay.parsing import tokens
from codeassay.parsing.parts import ParsedFile
from tests import brute_force
from tests.support import assert_rows_equal, create_code_df

# Synthetic inputs: simple lines, and edge cases that could be mistaken for simple lines.
SIMPLE_CODE = (
    "# c\ndef f(a: int,\n      b='#'):  # d\n\n    return g(a[1:], {\"k\": (b,)})\n"
)
MISLEADING_SNIPPETS = [
    *(
        "a = ':'",
        "a = '#'; b",
        "(a := 1)",
        "a = f'{b:>3}'",
        "a = Fr'{b[\"#\"]}'",
        "a = ''",
    ),
    *(
        "a = '''(\n'''",
        "a = '\\'' # c",
        "a = [\n# c\n1]",
        "a = \\\n1",
        "a \\\n# c",
        "\\\n",
    ),
    *(
        "rb'doc'",
        "'''doc\n\n é'''",
        "'doc' # c",
        "'a' 'b'",
        "('doc')",
        "'doc';",
        "a; 'doc'",
    ),
    *(
        "if a: b",
        "if a :\t\f\n\t\tb",
        "a((((((b[:]))))))",
        "a = f'{1 # c\n}'",
        "# c",
        "\f",
        " ",
    ),
]


def test_simple_lines_skip_tokenization(monkeypatch):
    tokenized_lines = set()
    original_tokenizer = tokens._tokens

    def tokenizer_spy(source):
        for token in original_tokenizer(source):
            tokenized_lines.add(token.line)
            yield token

    monkeypatch.setattr(tokens, "_tokens", tokenizer_spy)
    tokens.MARKS.read(ParsedFile(SIMPLE_CODE + "a; b\n" + SIMPLE_CODE))
    assert tokenized_lines == {"a; b\n"}


def test_line_counts_match_full_tokenization(spark):
    rng = random.Random(1)
    texts = [None, "", "def (", SIMPLE_CODE, *MISLEADING_SNIPPETS]
    for _ in range(2_000):
        body = "".join(f"\n\t{line}" for line in rng.choices(MISLEADING_SNIPPETS, k=4))
        code = SIMPLE_CODE + "class A:" + body + rng.choice(["", "\n", "\n\n", "\nb"])
        texts.append(code.replace("\n", rng.choice(["\n", "\r\n", "\r"])))
    expected = [
        {"file_id": file_id, **brute_force.line_counts(code)}
        for file_id, code in enumerate(texts)
        if code is not None and brute_force.tree_of(code)
    ]
    assert len(expected) > 1_500
    files_df = create_code_df(spark, texts)
    assert_rows_equal(lines.line_counts(files_df.union(files_df)), expected * 2)
