"""Parsed files and parts. A part extracts one aspect of a file's syntax as a column."""

import ast
from collections.abc import Callable
from functools import cached_property
from typing import Any, NamedTuple

import pyarrow as pa

from codeassay.parsing.tree import TreeIndex

# A position packs a line number and a column offset into one integer that sorts in source order.
COLUMN_BITS = 32


class ParsedFile:
    """Source code and its AST. The constructor propagates any exception from ``ast.parse``."""

    def __init__(self, code: str):
        self.code = code
        self.tree = ast.parse(code)

    @cached_property
    def index(self) -> TreeIndex:
        """The node index, built in a single traversal and shared by all parts."""
        return TreeIndex(self.tree)


class Part(NamedTuple):
    """A selectable syntax column: its Arrow type and the function that extracts it from a file."""

    type: pa.DataType
    read: Callable[[ParsedFile], Any]


def list_of_structs(**fields: pa.DataType) -> pa.DataType:
    """Return the Arrow type for a list of structs with the given fields."""
    return pa.list_(pa.struct(fields.items()))


def start_position(node: ast.AST) -> int:
    """Return the packed start position of a node."""
    return node.lineno << COLUMN_BITS | node.col_offset


def end_position(node: ast.AST) -> int:
    """Return the packed end position of a node (exclusive)."""
    return node.end_lineno << COLUMN_BITS | node.end_col_offset


def replace_surrogates(text: str) -> str:
    """Replace lone surrogates, which escapes such as ``\\ud800`` produce and UTF-8 can't encode."""
    return text.encode("utf-8", "replace").decode()


def get_string_literal(node: ast.AST) -> str | None:
    """Return the value of a string constant, or None for any other node."""
    is_string = type(node) is ast.Constant and type(node.value) is str
    return replace_surrogates(node.value) if is_string else None
