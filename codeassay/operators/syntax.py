"""Parse a corpus once and expose its syntax as columns and tables.

``parse`` adds the requested syntax parts to each file's row as arrays. Syntax data is many times
larger than its source, so per-file metrics aggregate these arrays within the row, and only the
aggregates are shuffled.
"""

import gc
import tokenize
import warnings
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from codeassay.operators.partitioning import spread
from codeassay.parsing.nodes import NODES
from codeassay.parsing.parts import ParsedFile, Part, replace_surrogates
from codeassay.parsing.tokens import TOKENS
from codeassay.session import ship_module_to_executors

ship_module_to_executors(__name__)

_CHUNK_BYTES = 256 * 1024
_PARSE_FAILURES = (
    SyntaxError,
    ValueError,
    RecursionError,
    MemoryError,
    tokenize.TokenError,
)


def chunk_by_size(texts: pa.Array, chunk_bytes: int) -> Iterator[list[bytes]]:
    """Split a batch into chunks of roughly ``chunk_bytes`` to limit peak memory usage."""
    chunk, size = [], 0
    for text in texts.to_pylist():
        chunk.append(text)
        size += len(text)
        if size >= chunk_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


@contextmanager
def _parser_settings() -> Iterator[None]:
    """Suppress warnings about the parsed code, and pause GC since ASTs have no reference cycles."""
    gc.disable()
    try:
        with warnings.catch_warnings(action="ignore"):
            yield
    finally:
        gc.enable()


def _parse_file(text: bytes, parts: Mapping[str, Part]) -> tuple:
    """Parse a file into (error line, error message, *parts). Failures are returned, not raised."""
    try:
        parsed_file = ParsedFile(text.decode())
        return None, None, *[part.read(parsed_file) for part in parts.values()]
    except _PARSE_FAILURES as error:
        message = f"{type(error).__name__}: {getattr(error, 'msg', error)}"
        return (
            getattr(error, "lineno", None),
            replace_surrogates(message),
            *[None] * len(parts),
        )


def _parse_batch(
    texts: list[bytes], parts: Mapping[str, Part], row_type: pa.DataType
) -> pa.Array:
    """Parse each distinct text once and return an Arrow array with one row per input.

    The intermediate Python rows are freed on return, so the garbage collector never scans them.
    """
    rows_by_text = {text: _parse_file(text, parts) for text in set(texts)}
    return pa.array([rows_by_text[text] for text in texts], row_type)


def filter_non_null_code(files: DataFrame) -> DataFrame:
    """Return the rows where ``code`` is not null."""
    return files.where(F.col("code").isNotNull())


def parse(files: DataFrame, **parts: Part) -> DataFrame:
    """Drop rows with null ``code``, then add ``parse_ok`` and a ``syntax`` struct column.

    ``syntax`` holds ``error_line``, ``error_message`` and one field per requested part, which is
    null if parsing fails. Catalyst can't prune fields inside a Python UDF, so request only the
    parts you need. The grammar depends on the executors' Python version. Rows are not grouped by
    content, so heavily duplicated files can't cause data skew.
    """
    error_fields = [("error_line", pa.int64()), ("error_message", pa.string())]
    row_type = pa.struct(
        error_fields + [(name, part.type) for name, part in parts.items()]
    )

    @F.arrow_udf(from_arrow_type(row_type))
    def read_syntax(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_by_size(batch, _CHUNK_BYTES):
                with _parser_settings():
                    parsed_chunk = _parse_batch(chunk, parts, row_type)
                yield parsed_chunk

    # Marked non-deterministic only to stop Catalyst from duplicating the UDF in downstream filters.
    syntax = read_syntax.asNondeterministic()(F.col("code").cast("binary"))
    parsed_df = spread(filter_non_null_code(files)).withColumn("syntax", syntax)
    return parsed_df.withColumn("parse_ok", F.col("syntax.error_message").isNull())


def parse_status(files: DataFrame) -> DataFrame:
    """Add ``parse_ok``, plus ``error_line`` and ``error_message`` for files that fail to parse."""
    return parse(files).select("*", "syntax.*").drop("syntax")


def syntax_nodes(files: DataFrame) -> DataFrame:
    """Return one row per AST node, numbered in pre-order and linked to its parent."""
    nodes_df = parse(files, nodes=NODES).select("file_id", F.posexplode("syntax.nodes"))
    return nodes_df.select(
        "file_id", F.col("pos").cast("bigint").alias("node_no"), "col.*"
    )


def source_tokens(files: DataFrame) -> DataFrame:
    """Return one row per lexical token, including comments, with its position and logical line."""
    tokens_df = parse(files, tokens=TOKENS).select(
        "file_id", F.posexplode("syntax.tokens")
    )
    return tokens_df.select(
        "file_id", (F.col("pos") + 1).cast("bigint").alias("token_no"), "col.*"
    )
