"""Queries for the term counts, vocabulary and TF-IDF weights of the training corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeassay.operators import tfidf
from codeassay.operators.features import filter_trainable
from codeassay.operators.tfidf import Vocabulary
from codeassay.sources.fitted_state import load_vocabulary, save_vocabulary
from codeassay.sources.storage import new_temp_path, write_table
from codeassay.sources.tables import read_table, table_path


def _read_training_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_trainable(read_table(spark, data_dir, "labeled_files"))


def _fit_vocabulary(corpus: DataFrame) -> Vocabulary:
    return Vocabulary.of(tfidf.vocabulary_table(corpus))


def normalize_code_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each training file's code to lowercase tokens."""
    return tfidf.normalize(_read_training_corpus(spark, data_dir))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total count and document frequency of each training unigram and bigram."""
    return tfidf.term_counts(_read_training_corpus(spark, data_dir))


def fit_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the terms to use as features, and save them with their IDF values."""
    output_dir = output_dir or new_temp_path(spark, "vocabulary")
    vocabulary_df = write_table(
        tfidf.vocabulary_table(_read_training_corpus(spark, data_dir)),
        table_path(output_dir, "vocabulary"),
    )
    save_vocabulary(spark, output_dir, Vocabulary.of(vocabulary_df))
    return vocabulary_df


def preview_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 vocabulary terms, as a sanity check before building features."""
    vocabulary_df = tfidf.vocabulary_table(_read_training_corpus(spark, data_dir))
    return vocabulary_df.where(F.col("term_index") < 20).select(
        "term_index", "term", "file_count"
    )


def term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero TF-IDF weights of each training file."""
    corpus = _read_training_corpus(spark, data_dir)
    return tfidf.weight_rows(corpus, _fit_vocabulary(corpus))


def weigh_new_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute TF-IDF vectors for the raw files using the saved training vocabulary."""
    output_dir = output_dir or new_temp_path(spark, "vocabulary")
    save_vocabulary(
        spark, output_dir, _fit_vocabulary(_read_training_corpus(spark, data_dir))
    )
    files = read_table(spark, data_dir, "raw_code")
    return tfidf.weight_vectors(files, load_vocabulary(spark, output_dir))


def top_terms_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight terms per class by mean TF-IDF weight."""
    corpus = _read_training_corpus(spark, data_dir)
    return tfidf.top_terms_per_label(corpus, _fit_vocabulary(corpus))


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 200 most frequent terms in the raw corpus using bounded memory."""
    return tfidf.estimate_top_terms(read_table(spark, data_dir, "raw_code"))


_TERM_CTES = r"""
WITH corpus AS (SELECT * FROM labeled_files WHERE code IS NOT NULL AND quality_label IS NOT NULL),
stripped AS (
    SELECT file_id, code
        .regexp_replace('(?s)"{3}.*?"{3}', ' ', 'g')
        .regexp_replace('(?s)''{3}.*?''{3}', ' ', 'g')
        .regexp_replace('"[^"]*"', ' ', 'g')
        .regexp_replace('''[^'']*''', ' ', 'g')
        .regexp_replace('#[^\n]*', ' ', 'g') AS text
    FROM corpus
),
normalized AS (
    SELECT file_id, text
        .regexp_replace('([a-z])([A-Z])', '\1 \2', 'g')
        .regexp_replace('[^a-zA-Z0-9]+', ' ', 'g').trim().lower() AS normalized_text
    FROM stripped
),
worded AS (
    SELECT file_id,
        [w FOR w IN string_split(normalized_text, ' ') IF regexp_matches(w, '^[a-z].')] AS words
    FROM normalized
),
occurrences AS (
    SELECT file_id, unnest(words) AS term FROM worded
    UNION ALL
    SELECT file_id, unnest([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])
    FROM worded
),
counts AS (
    SELECT term, len(string_split(term, ' ')) AS words,
        count(*) AS total_count, count(DISTINCT file_id) AS file_count
    FROM occurrences GROUP BY term
),
vocabulary AS (
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, total_count, file_count,
        ln((1 + (SELECT count(*) FROM corpus)) / (1 + file_count)) + 1 AS idf
    FROM (
        SELECT * FROM counts
        WHERE file_count >= 2 AND 100 * file_count <= 95 * (SELECT count(*) FROM corpus)
        ORDER BY total_count DESC, term LIMIT 200
    )
),
weights AS (
    SELECT file_id, term, term_index, tf,
        raw / sqrt(sum(raw * raw) OVER (PARTITION BY file_id)) AS weight
    FROM (
        SELECT file_id, term, term_index, count(*) AS tf, (1 + ln(count(*))) * idf AS raw
        FROM occurrences JOIN vocabulary USING (term) GROUP BY file_id, term, term_index, idf
    )
)
"""

NORMALIZED_TEXT_SQL = _TERM_CTES + "SELECT * FROM normalized"

TERM_COUNTS_SQL = _TERM_CTES + "SELECT * FROM counts"

VOCABULARY_SQL = _TERM_CTES + "SELECT * FROM vocabulary"

FIRST_TERMS_SQL = (
    _TERM_CTES
    + "SELECT term_index, term, file_count FROM vocabulary ORDER BY term LIMIT 20"
)

TERM_WEIGHTS_SQL = _TERM_CTES + "SELECT * FROM weights"

TOP_TERMS_PER_LABEL_SQL = _TERM_CTES + """
SELECT quality_label,
    row_number() OVER (
        PARTITION BY quality_label ORDER BY round(mean_weight, 12) DESC, term) AS term_rank,
    term, mean_weight
FROM (
    SELECT quality_label, term, avg(coalesce(weight, 0)) AS mean_weight
    FROM corpus JOIN vocabulary ON true LEFT JOIN weights USING (file_id, term)
    GROUP BY ALL
)
QUALIFY term_rank <= 8
"""
