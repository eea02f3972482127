"""Synthetic documents and reference helpers shared by the LLM tests."""

import random
import re
import zlib
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeassay.llm.tables import TEXT_TABLE_SCHEMAS
from codeassay.sources.tables import create_local_df

# Output and intermediate column names used by the operators, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "key row rank holder positions bucket salt root copies label fold item items lift rare row_no "
    "found score n_words fingerprint component_id kept token_ids contaminated is_toxic odd.name"
).split()


def prose(seed: object, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate deterministic synthetic text with a long-tailed word frequency distribution."""
    rng = random.Random(str(seed))
    hex_words = (f"{int(5_000 ** rng.random()) * 37:x}" for _ in range(n_words))
    return " ".join(
        "".join(alphabet[int(d, 16) % len(alphabet)] for d in word)
        for word in hex_words
    )


LONG_TEXT = prose("long", 300_000)

# Synthetic (doc_id, text) rows: nulls, blanks, duplicates, special characters and texts larger than a chunk.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "One"),
    (5, "Two joined WORDS\x00 É é 😀 ▁x y"),
    (6, prose(6, 60)),
    (6, prose(6, 60)),
    (6, prose(7, 60)),
    (None, prose(6, 60)),
    (None, None),
    (-8, f"\n {prose(7, 30)}  \n"),
    (9, "again " * 5_000),
    (10, "x" * 20_000),
    (11, LONG_TEXT),
    (2**63 - 2, f"{prose(12, 5)} {LONG_TEXT[-400:]}"),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, list(rows), "doc_id bigint, text string")


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in COLLIDING_COLUMNS))


def assert_extra_columns_preserved(rows: list[dict], *output_columns: str) -> None:
    assert {
        row[name]
        for row in rows
        for name in COLLIDING_COLUMNS
        if name not in output_columns
    } == {"mine"}
    assert not [name for name in rows[0] if re.search("_[0-9a-f]{12}$", name)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def query_duckdb(data_dir: str, query: str) -> list[dict]:
    """Query the text tables and return rows as dicts. Registers a CRC-32 UDF, which DuckDB lacks."""
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for name in TEXT_TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        rows = conn.execute(query).fetchall()
        return [
            dict(zip((column[0] for column in conn.description), row)) for row in rows
        ]
