"""Term statistics, vocabulary fitting and TF-IDF vectors.

Fitting is the only step that shuffles, and it only shuffles counts. A fitted vocabulary has a few
hundred terms, so each file can be vectorized independently.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codeassay.functions.arrays import let, total
from codeassay.functions.literals import double_array, string_array
from codeassay.functions.numbers import safe_ratio
from codeassay.functions.terms import normalize_code, terms
from codeassay.operators.partitioning import cached, spread, top_k_per_group
from codeassay.operators.syntax import filter_non_null_code
from codeassay.operators.term_batches import (
    ALL_FILES_TERM,
    count_terms,
    term_frequencies,
)
from codeassay.settings import VocabularySettings
from codeassay.sources.tables import create_local_df

# A frequent-items sketch of this size has a count error below 1/35,000 of all occurrences.
_SKETCH_ITEMS = 98_000
_SKETCH_GROUPS = 64


@dataclass(frozen=True)
class Vocabulary:
    """Feature terms in index order, with their inverse document frequencies."""

    terms: tuple[str, ...] = ()
    idf: tuple[float, ...] = ()

    @classmethod
    def of(cls, table: DataFrame) -> Self:
        """Collect the output of ``vocabulary_table``, which has at most ``max_terms`` rows."""
        rows = sorted(table.select("term_index", "term", "idf").collect())
        return cls(tuple(row.term for row in rows), tuple(row.idf for row in rows))

    @classmethod
    def fit(
        cls, files: DataFrame, settings: VocabularySettings = VocabularySettings()
    ) -> Self:
        """Fit the same vocabulary as ``vocabulary_table``, counting terms and files in one scan."""
        is_file_total = F.col("term") == ALL_FILES_TERM
        is_needed = is_file_total | (F.col("file_count") >= settings.min_files)
        with cached(count_terms(_prepare_texts(files)).where(is_needed)) as counts:
            file_count = sum(
                row.file_count for row in counts.where(is_file_total).collect()
            )
            return cls.of(
                _select_top_terms(counts.where(~is_file_total), settings, file_count)
            )

    def term_at(self, index: Column) -> Column:
        """Return the term at the given index."""
        return string_array(self.terms)[index]


def _prepare_texts(files: DataFrame, *columns: str) -> DataFrame:
    return spread(filter_non_null_code(files).select(*columns, "code"))


def normalize(files: DataFrame) -> DataFrame:
    """Normalize each file's code to lowercase words, removing strings and comments."""
    text = normalize_code(F.col("code"))
    return _prepare_texts(files, "file_id").select(
        "file_id", text.alias("normalized_text")
    )


def term_counts(files: DataFrame) -> DataFrame:
    """Compute the total count and document frequency of each unigram and bigram.

    Each file emits its terms twice, once as is and once deduplicated, so a single aggregation
    by term yields both counts and (file, term) pairs are never shuffled.
    """
    term_lists = let(
        terms(F.col("code")), lambda arr: F.array(arr, F.array_distinct(arr))
    )
    word_count = F.col("term").contains(" ").cast("bigint") + 1
    return (
        _prepare_texts(files)
        .select(F.posexplode(term_lists).alias("once_per_file", "terms"))
        .select("once_per_file", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            F.sum(1 - F.col("once_per_file")).alias("total_count"),
            F.sum("once_per_file").alias("file_count"),
        )
        .select("term", word_count.alias("words"), "total_count", "file_count")
    )


def vocabulary_table(
    files: DataFrame,
    settings: VocabularySettings = VocabularySettings(),
    file_count: int | None = None,
) -> DataFrame:
    """Select the most frequent terms within the document frequency bounds, indexed alphabetically.

    Pass ``file_count``, the number of rows with non-null code, if it is known to avoid a scan.
    """
    if file_count is None:
        file_count = filter_non_null_code(files).count()
    return _select_top_terms(term_counts(files), settings, file_count)


def _select_top_terms(
    counts: DataFrame, settings: VocabularySettings, file_count: int
) -> DataFrame:
    max_files = math.floor(settings.max_file_share * file_count)
    index = F.row_number().over(Window.orderBy("term")).cast("bigint") - 1
    idf = F.ln((1 + file_count) / (1 + F.col("file_count"))) + 1
    return (
        counts.where(F.col("file_count").between(settings.min_files, max_files))
        .orderBy(F.desc("total_count"), "term")
        .limit(settings.max_terms)
        .select(
            "term",
            index.alias("term_index"),
            "total_count",
            "file_count",
            idf.alias("idf"),
        )
    )


def _with_tf(
    files: DataFrame, vocabulary: Vocabulary, in_batches: bool = False
) -> DataFrame:
    """Add a ``tf`` array column with the frequency of each vocabulary term in the code."""
    if not vocabulary.terms:
        return files.withColumn("tf", double_array([]))
    if in_batches:
        return files.withColumn("tf", term_frequencies(F.col("code"), vocabulary.terms))
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(vocabulary.terms), "found_terms", "tf"
    )
    tf_df = vectorizer.transform(files.withColumn("found_terms", terms(F.col("code"))))
    return tf_df.select(*files.columns, vector_to_array("tf").alias("tf"))


def _l2_normalize(vector: Column) -> Column:
    norm = F.sqrt(total(F.transform(vector, lambda x: x * x), "double"))
    return let(
        norm, lambda divisor: F.transform(vector, lambda x: safe_ratio(x, divisor))
    )


def _tfidf_weights(vocabulary: Vocabulary) -> Column:
    def compute_weight(tf: Column, idf: Column) -> Column:
        return F.when(tf > 0, (1 + F.ln(tf)) * idf).otherwise(0.0)

    return let(
        F.zip_with("tf", double_array(vocabulary.idf), compute_weight), _l2_normalize
    )


def with_tfidf(
    files: DataFrame,
    vocabulary: Vocabulary,
    output_col: str = "tfidf",
    in_batches: bool = False,
) -> DataFrame:
    """Add an L2-normalized array with one weight, (1 + ln tf) * idf, per vocabulary term.

    A file with no vocabulary terms gets a zero vector. ``in_batches`` gives the same weights but
    counts terms in Python workers, which adds a step to the plan and is faster for many files.
    """
    tf_df = _with_tf(files, vocabulary, in_batches)
    return tf_df.withColumn(output_col, _tfidf_weights(vocabulary)).drop("tf")


def weight_vectors(files: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each file's TF-IDF vector and its number of distinct vocabulary terms."""
    known_terms = F.array_size(F.array_remove("weights", 0.0)).cast("bigint")
    vectors = with_tfidf(_prepare_texts(files, "file_id"), vocabulary, "weights")
    return vectors.select("file_id", known_terms.alias("known_terms"), "weights")


def weight_rows(files: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per non-zero entry of each file's TF-IDF vector."""
    entries = F.arrays_zip("tf", _tfidf_weights(vocabulary).alias("weight"))
    return (
        _with_tf(_prepare_texts(files, "file_id"), vocabulary)
        .select("file_id", F.posexplode(entries).alias("term_index", "entry"))
        .where(F.col("entry.tf") > 0)
        .select(
            "file_id",
            vocabulary.term_at(F.col("term_index")).alias("term"),
            F.col("term_index").cast("bigint"),
            F.col("entry.tf").cast("bigint").alias("tf"),
            "entry.weight",
        )
    )


def top_terms_per_label(
    labeled_files: DataFrame, vocabulary: Vocabulary, k: int = 8
) -> DataFrame:
    """Return the top ``k`` terms by mean weight per label; a file without the term counts as 0."""
    # A non-outer explode makes Catalyst add a filter on the array, which would compute TF-IDF twice.
    mean_weights = (
        with_tfidf(_prepare_texts(labeled_files, "quality_label"), vocabulary)
        .select(
            "quality_label", F.posexplode_outer("tfidf").alias("term_index", "weight")
        )
        .where(F.col("term_index").isNotNull())
        .groupBy("quality_label", "term_index")
        .agg(F.avg("weight").alias("mean_weight"))
        .withColumn("term", vocabulary.term_at(F.col("term_index")))
    )
    # Round so that terms that always co-occur tie, regardless of floating-point summation order.
    sort_keys = [F.desc(F.round("mean_weight", 12)), "term"]
    ranked = top_k_per_group(mean_weights, ["quality_label"], sort_keys, k, "term_rank")
    return ranked.select("quality_label", "term_rank", "term", "mean_weight")


def estimate_top_terms(files: DataFrame, k: int = 200) -> DataFrame:
    """Estimate the ``k`` most frequent terms in fixed memory, without counting every term.

    Each task builds a frequent-items sketch, and the sketches are merged in two stages. A sketch
    only reports terms whose count exceeds its error bound. If fewer than ``k`` do, the remaining
    terms are counted exactly and the most frequent of them complete the result.
    """
    occurrences = _prepare_texts(files).select(
        (F.spark_partition_id() % _SKETCH_GROUPS).alias("task_group"),
        F.explode(terms(F.col("code"))).alias("term"),
    )
    # Spark can't merge zero sketches, so group by a constant: a corpus without terms yields no row.
    estimates_df = (
        occurrences.groupBy("task_group")
        .agg(F.expr(f"approx_top_k_accumulate(term, {_SKETCH_ITEMS}) AS sketch"))
        .groupBy(F.lit("corpus"))
        .agg(F.expr(f"approx_top_k_combine(sketch, {_SKETCH_ITEMS}) AS sketch"))
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {k}))")
    )
    estimates = dict(estimates_df.collect())
    if len(estimates) < k:
        exact_counts = (
            occurrences.where(~F.col("term").isin(list(estimates)))
            .groupBy("term")
            .count()
        )
        estimates |= (
            exact_counts.orderBy(F.desc("count"), "term")
            .limit(k - len(estimates))
            .collect()
        )
    ranked = sorted(estimates.items(), key=lambda entry: (-entry[1], entry[0]))
    return create_local_df(
        files.sparkSession,
        [(term, rank, count) for rank, (term, count) in enumerate(ranked, 1)],
        "term string, term_rank bigint, count_estimate bigint",
    )
