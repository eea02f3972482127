"""Read the text tables in a data directory and split them into training and held-out rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeassay.sources.tables import table_path

TEXT_TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_HELD_OUT_REMAINDER = 2


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table using its schema from ``TEXT_TABLE_SCHEMAS``."""
    return spark.read.schema(TEXT_TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def is_held_out(n_splits: int) -> Column:
    """Flag one in ``n_splits`` documents by the CRC32 of ``doc_id``. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_splits).eqNullSafe(
        _HELD_OUT_REMAINDER
    )
