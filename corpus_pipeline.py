"""Convert raw documents into token IDs for training, in five stages.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. All but the last preserve their input columns. Null and
blank texts pass the toxicity and contamination filters; they count as duplicates of each other, so
one is retained and produces no tokens. Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeassay.llm.decontamination import drop_contaminated
from codeassay.llm.documents import materialize_step
from codeassay.llm.queries import tokens_with_round_trip, train_toxicity_model
from codeassay.llm.simhash import drop_near_duplicates
from codeassay.llm.substrings import remove_repeated_passages
from codeassay.llm.tables import read_text_table
from codeassay.llm.toxicity import drop_toxic
from codeassay.session import get_spark, tune_shuffle_partitions
from codeassay.sources.storage import exists, get_size_bytes
from codeassay.sources.tables import table_path


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labeled documents in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def dedupe_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster and deduplicate identical rows."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def dedupe_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that lose every word.

    ``n_chars`` is recomputed when the text is modified.
    """
    metadata = F.struct("*").withField("text", F.lit(None).cast("string"))
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", metadata.alias("row"))
    )
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    filtered_df = deduped_df.where(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_df.select(updated_row.alias("row")).select("row.*")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and check that its token IDs decode to the original text."""
    return tokens_with_round_trip(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", dedupe_near_copies),
    ("substring_dedup", dedupe_passages),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage as Parquet for the next to read.

    Outputs are written by stage name under ``output_dir``, which must not exist yet. If it is
    omitted, they go to the shared directory and are kept for the lifetime of the application.
    """
    if output_dir and exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} already exists")
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_step(stage(spark, docs, sf_dir), name, output_dir)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    parser.add_argument(
        "--data", required=True, help="a folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a folder that doesn't exist yet"
    )
    args = parser.parse_args(argv)
    spark = get_spark(args.master)
    tune_shuffle_partitions(
        spark, get_size_bytes(spark, table_path(args.data, "documents"))
    )
    run(spark, args.data, args.output)
    for name, _ in STAGES:
        stage_df = spark.read.parquet(f"{args.output}/{name}")
        print(f"{name:28}{stage_df.count()}")


if __name__ == "__main__":
    main()
