"""Exact deduplication and duplicate statistics.

Texts are compared exactly, without normalization. Every grouping uses map-side aggregation, so a
template duplicated a billion times shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codeassay.functions.text import content_key
from codeassay.operators.syntax import filter_non_null_code

_NUM_SALT_BUCKETS = 256
_HLL_LG_CONFIG_K = 14


def with_content_key(files: DataFrame) -> DataFrame:
    """Drop rows with null code and add a ``content_key`` column."""
    return filter_non_null_code(files).withColumn(
        "content_key", content_key(F.col("code"))
    )


def deduplicate_by_content(
    keyed_df: DataFrame, order_by: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Keep the first row per ``content_key``, ordered by ``order_by``, and count its ``copies``."""
    row = F.struct(*(column for column in keyed_df.columns if column != "content_key"))
    return (
        keyed_df.groupBy("content_key")
        .agg(
            F.min_by(row, F.struct(*order_by)).alias("earliest"),
            F.count("*").alias("copies"),
        )
        .select("content_key", "earliest.*", "copies")
    )


def drop_copies(files: DataFrame, order_by: Sequence[str] = ("file_id",)) -> DataFrame:
    """Deduplicate by code, keeping the first row and adding its occurrence count as ``copies``.

    Rows with null code are dropped. Every column is shuffled, so select the needed ones first.
    """
    return deduplicate_by_content(with_content_key(files), order_by).drop("content_key")


def count_duplicates(files: DataFrame) -> DataFrame:
    """Return each distinct text's first file, MD5 and occurrence count, without shuffling code."""
    fingerprints_df = with_content_key(files).select(
        "content_key",
        "file_id",
        "repo",
        "file_path",
        F.md5("code").alias("content_hash"),
    )
    return deduplicate_by_content(fingerprints_df).drop("content_key")


def count_cross_repo_duplicates(files: DataFrame) -> DataFrame:
    """Count the files removed as duplicates for each (original_repo, copy_repo) pair.

    A text can appear in millions of repositories, so the join key is salted to avoid skew. The
    earliest file is found per salt bucket, then across buckets to identify the original, which is
    joined back on the content key and salt.
    """
    # Both sides of the join below must share an identical subplan so that Spark computes it once.
    # Both therefore use every column, and the join keys are non-nullable, since nullable keys would
    # add a null filter to only one side.
    repo_counts_df = (
        filter_non_null_code(files)
        .withColumn("content_key", F.coalesce(content_key(F.col("code")), F.lit(b"")))
        .groupBy("content_key", "repo")
        .agg(
            F.min("file_id").alias("first_id"),
            F.count("*").alias("files"),
            F.max(F.octet_length("code")).alias("text_bytes"),
        )
        .withColumn("salt", F.xxhash64("repo").bitwiseAND(_NUM_SALT_BUCKETS - 1))
    )
    original = F.min("earliest").over(Window.partitionBy("content_key"))
    originals_df = (
        repo_counts_df.groupBy("content_key", "salt")
        .agg(
            F.min(F.struct("first_id", "repo", "files", "text_bytes")).alias("earliest")
        )
        .select("content_key", "salt", original.alias("original"))
    )
    has_original = F.col("first_id") == F.col("original.first_id")
    return (
        repo_counts_df.join(originals_df, ["content_key", "salt"])
        .withColumn("removed", F.col("files") - has_original.cast("int"))
        .where(F.col("removed") > 0)
        .groupBy(
            F.col("original.repo").alias("original_repo"),
            F.col("repo").alias("copy_repo"),
        )
        .agg(
            F.sum("removed").alias("removed_files"),
            F.count("*").alias("distinct_texts"),
            F.sum(F.col("removed") * F.col("text_bytes")).alias("removed_bytes"),
        )
    )


def estimate_distinct_texts(files: DataFrame) -> DataFrame:
    """Estimate distinct text counts per repository and for the corpus, with about 1% error.

    Only one HyperLogLog sketch per repository and task is shuffled. The corpus estimate merges
    the per-repository sketches.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("code"), _HLL_LG_CONFIG_K)
    per_repo_df = (
        filter_non_null_code(files)
        .groupBy(F.lit("repo").alias("grain"), "repo")
        .agg(F.count("*").alias("files"), sketch.alias("sketch"))
    )
    corpus_df = per_repo_df.select(
        F.lit("corpus").alias("grain"),
        F.lit("").alias("repo"),
        F.zeroifnull(F.sum("files")).alias("files"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    estimate = F.least(F.greatest(F.hll_sketch_estimate("sketch"), F.lit(1)), "files")
    return (
        corpus_df.unionByName(per_repo_df)
        .withColumn("distinct_estimate", estimate)
        .drop("sketch")
    )
