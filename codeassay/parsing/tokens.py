"""Parts that describe lexical tokens."""

import io
import re
import tokenize
from collections.abc import Iterator
from functools import reduce
from token import (
    COMMENT,
    DEDENT,
    ENDMARKER,
    INDENT,
    NAME,
    NEWLINE,
    NL,
    OP,
    STRING,
    tok_name,
)

import pyarrow as pa

from codeassay.parsing.parts import ParsedFile, Part, list_of_structs

_LAYOUT_TOKENS = frozenset({NL, INDENT, DEDENT, ENDMARKER})

# "Plain" code has no semicolons, f-strings, triple quotes, backslashes or ``:=``, no colons inside
# strings, and no comments inside brackets. Brackets may nest up to four levels deep.
_PLAIN_STRING = r"""(?<![fF])(?<![fF][rR])(?:'[^'\\:\n]*+'(?!')|"[^"\\:\n]*+"(?!"))"""
_UNBRACKETED = rf"""[^'"\\#:;()\[\]{{}}\n]++|:(?!=)|{_PLAIN_STRING}"""
_PLAIN = reduce(
    lambda inner, _: rf"[(\[{{](?:{inner}|\n)*+[)\]}}]|{_UNBRACKETED}",
    range(4),
    _UNBRACKETED,
)
# Matches blank lines, then a plain logical line that doesn't start with a string, and any comment.
_PLAIN_LINE = re.compile(rf"""[ \t\f\n]*+(?![bruBRU]*+['"])((?:{_PLAIN})*+)(#.*+)?\n""")


def _open_source(file: ParsedFile) -> io.StringIO:
    """Open the source code as a text stream, normalizing CRLF and CR to LF."""
    return io.StringIO(file.code, newline=None)


def _tokens(source: io.StringIO) -> Iterator[tokenize.TokenInfo]:
    """Tokenize from the current stream position, which counts as line 1."""
    return tokenize.generate_tokens(source.readline)


def _read_tokens(file: ParsedFile) -> list[tuple]:
    rows, statement_no, has_code = [], 1, False
    for kind, text, start, end, _ in _tokens(_open_source(file)):
        if kind == NEWLINE:
            statement_no = statement_no + has_code
            has_code = False
        elif text and kind not in _LAYOUT_TOKENS:
            has_code = has_code or kind != COMMENT
            rows.append((statement_no, tok_name[kind], text, start[0], end[0]))
    return rows


# Every token except newlines and indentation, with its logical line number.
TOKENS = Part(
    list_of_structs(
        statement_no=pa.int64(),
        token_type=pa.string(),
        token_text=pa.string(),
        start_line=pa.int64(),
        end_line=pa.int64(),
    ),
    _read_tokens,
)


def _tokenize_logical_line(source: io.StringIO, line_offset: int) -> Iterator[tuple]:
    """Yield the ``MARKS`` rows for the next logical line, leaving the stream at the end of it."""
    code_token_count = 0
    for kind, text, start, end, line in _tokens(source):
        if kind == NAME or (kind == OP and text not in {":", ";"}):
            code_token_count += 1
            continue
        if kind == OP:
            yield text, code_token_count, None, None
        elif kind == STRING:
            yield "STRING", code_token_count, line_offset + start[0], line_offset + end[
                0
            ]
        elif kind == NEWLINE:
            yield "NEWLINE", code_token_count, None, None
            return
        elif kind == COMMENT:
            preceding_code = line[: start[1]].strip()
            yield (
                "COMMENT" if preceding_code else "COMMENT_LINE"
            ), code_token_count, None, None
            continue
        if kind not in _LAYOUT_TOKENS:
            code_token_count += 1


def _read_marks(file: ParsedFile) -> list[tuple]:
    """Extract ``MARKS`` rows, using a regex fast path for plain lines since tokenizing is slow."""
    source = _open_source(file)
    text = source.getvalue()
    rows = []
    position = 0
    line_offset = 0
    while position < len(text):
        if plain_match := _PLAIN_LINE.match(text, position):
            (code, comment), end = plain_match.groups(), plain_match.end()
            code_token_count = 1 if code else 0
            if ":" in code:
                rows.append((":", code_token_count, None, None))
                code_token_count += 1 if code.rstrip().endswith(":") else 2
            if comment:
                rows.append(
                    (
                        "COMMENT" if code else "COMMENT_LINE",
                        code_token_count,
                        None,
                        None,
                    )
                )
            if code:
                rows.append(("NEWLINE", code_token_count, None, None))
        else:
            source.seek(position)
            rows += _tokenize_logical_line(source, line_offset)
            end = source.tell()
        position, line_offset = end, line_offset + text.count("\n", position, end)
    return rows


# Tokens that determine line structure: logical newlines, colons, semicolons, comments and strings,
# each with the number of preceding code tokens in its logical line. Strings also have a line range.
# In a plain line, the code on each side of the last colon counts as a single token.
MARKS = Part(
    list_of_structs(
        kind=pa.string(),
        code_before=pa.int32(),
        start_line=pa.int32(),
        end_line=pa.int32(),
    ),
    _read_marks,
)
