"""Helpers for building document keys, joining labels and materializing intermediate results."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeassay.llm.batches import repartition_small_input, temp_column_name
from codeassay.operators.partitioning import bounded_sample
from codeassay.session import temporarily
from codeassay.sources.storage import materialize, write_table

_MAX_DOC_ID = 2**63 - 1
_NUM_SALTS = 256
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_rank() -> Column:
    """Return ``doc_id`` as a sort key that orders nulls last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID))


def document_key() -> Column:
    """Return a non-null key that distinguishes different texts with the same ``doc_id``.

    The key sorts by ``document_rank`` first. It depends only on the row, so it is deterministic
    across task retries.
    """
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    return F.struct(document_rank().alias("rank"), text_hash.alias("text_hash"))


def left_join_values(
    docs: DataFrame, lookup: DataFrame, key: Column
) -> tuple[DataFrame, Column]:
    """Left-join a (key, value) ``lookup`` table, which must have one row per key.

    Returns the joined DataFrame and the value column, which has a unique temporary name.
    """
    left_key, right_key, value_name = (
        temp_column_name(name) for name in ("key", "found", "value")
    )
    joined = docs.withColumn(left_key, key).join(
        lookup.toDF(right_key, value_name), F.col(left_key) == F.col(right_key), "left"
    )
    return joined.drop(left_key, right_key), F.col(value_name)


def filter_by_computed(
    docs: DataFrame, add_columns: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter by ``condition`` on the output of ``add_columns``, returning the original rows."""
    metadata = F.struct("*").withField("text", F.lit(None).cast("string"))
    filtered = add_columns(docs.select("doc_id", "text", metadata.alias("row"))).where(
        condition
    )
    return filtered.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def salt_column(column_name: str) -> Column:
    """Return a hash-based salt that spreads the rows of a skewed key evenly across tasks."""
    return F.pmod(F.xxhash64(column_name), F.lit(_NUM_SALTS))


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return (text, label) for a deterministic sample of at most ``max_rows`` rows of ``labels``.

    ``labels`` has ``doc_id`` and a 0/1 column named by ``label_col``; the output label is boolean.
    Rows with a null in either column are ignored, and conflicting labels resolve to 1. The row
    limit makes the sample safe to broadcast, so no text is shuffled for the join.
    """
    valid_labels = labels.select(
        "doc_id", (F.col(label_col).cast("int") != 0).alias("label")
    ).dropna()
    sample = bounded_sample(valid_labels, F.col("doc_id"), max_rows)
    sample = sample.groupBy("doc_id").agg(F.max("label").alias("label"))
    texts = repartition_small_input(docs.select("doc_id", "text"))
    return texts.join(F.broadcast(sample), "doc_id").select("text", "label")


def materialize_step(
    df: DataFrame, step_name: str, folder: str | None = None
) -> DataFrame:
    """Materialize ``df`` in the shared folder and clean up its shuffle files to free disk space.

    Pass ``folder`` if the result needs a shorter or longer lifetime than the application.
    """
    with temporarily(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        return (
            write_table(df, f"{folder}/{step_name}")
            if folder
            else materialize(df, step_name)
        )
