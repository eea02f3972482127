"""Queries that run each text operator with default settings on a full table in a data directory.

Each query takes (spark, data_dir) and returns one row per input row. Large outputs are reduced to
counts and digests, which are cheap to store and compare across runs. Where a query or some of its
columns can be expressed in SQL, an adjacent constant holds the DuckDB equivalent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeassay.llm.chat import (
    TURNS_PER_PART,
    ChatTemplate,
    format_conversations,
    extract_masked_texts,
    split_conversations_by_length,
)
from codeassay.llm.decontamination import find_contamination
from codeassay.llm.language import fit_languages, identify_languages
from codeassay.llm.main_text import extract_main_text, learn_token_weights
from codeassay.llm.pieces import encode_texts, load_piece_model
from codeassay.llm.quality import apply_quality_rules, learn_quality_rules
from codeassay.llm.simhash import near_duplicate_groups
from codeassay.llm.substrings import remove_repeated_passages
from codeassay.llm.suffix_tree import fit_suffix_tree, score_texts
from codeassay.llm.tables import is_held_out, read_text_table
from codeassay.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest doc_id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_texts(spark, data_dir))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def chat_digests(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Format conversations, then hash the recovered turns and the text in the loss spans.

    Conversations with more than ``turns_per_part`` turns are formatted and parsed in parts across
    tasks, with identical results. Only the two strings to be hashed are assembled in a single task.
    """
    regular_df, long_df = split_conversations_by_length(turns, turns_per_part)
    parsed_df = _parse_examples(format_conversations(regular_df))
    if long_df is not None:
        parts = _parse_examples(
            format_conversations(long_df, turns_per_part=turns_per_part)
        )
        parsed_df = parsed_df.unionByName(_join_parts(parts))
    return parsed_df.select(
        "conv_id",
        "n_turns",
        _sha256(F.col("lines")).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        _sha256(F.col("trained")).alias("loss_sha256"),
        "formatted_chars",
        "n_escaped",
        "round_trip",
    )


def _parse_examples(examples: DataFrame) -> DataFrame:
    lines = F.transform(
        "recovered", lambda t: F.concat_ws("\n", t.role, t.text, F.lit(""))
    )
    return examples.withColumns(
        {
            "n_turns": F.array_size("recovered").cast("bigint"),
            "lines": F.array_join(lines, ""),
            "trained": F.array_join(
                extract_masked_texts(F.col("text"), F.col("loss_spans")), ""
            ),
            "formatted_chars": F.length("text").cast("bigint"),
        }
    ).drop("text", "loss_spans", "recovered")


def _join_parts(parts: DataFrame) -> DataFrame:
    """Merge each conversation's parts, counting the begin marker they all start with only once."""
    ordered_concat_sql = "listagg({0}) WITHIN GROUP (ORDER BY part NULLS LAST) AS {0}"
    extra_marker_chars = (F.count("*") - 1) * len(ChatTemplate().begin)
    return parts.groupBy("conv_id").agg(
        *(F.expr(ordered_concat_sql.format(name)) for name in ("lines", "trained")),
        *(F.sum(name).alias(name) for name in ("n_turns", "n_escaped")),
        (F.sum("formatted_chars") - extra_marker_chars).alias("formatted_chars"),
        F.bool_and("round_trip").alias("round_trip"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages repeated from earlier ones, and hash the rest."""
    deduped_df = remove_repeated_passages(_read_texts(spark, data_dir))
    text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}+|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _sha256(text).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using weights learned from pages with article markup."""
    pages = read_text_table(spark, data_dir, "pages")
    return extract_main_text(pages, learn_token_weights(pages)).drop("html")


def piece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return tokens_with_round_trip(_read_texts(spark, data_dir), model_path)


def tokens_with_round_trip(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and return (doc_id, token_ids, n_tokens, round_trip)."""
    return encode_texts(
        docs.select("doc_id", "text"), load_piece_model(model_path)
    ).drop("text")


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic statistics, filter decision and failed learned rule, if any."""
    docs = _read_texts(spark, data_dir)
    rules = learn_quality_rules(docs, read_text_table(spark, data_dir, "labels"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated_df = apply_quality_rules(docs, rules)
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rule"
    )


BASIC_STATISTICS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrases AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM words WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeated AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeats) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
"""


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", is_held_out(7))
    tree = fit_suffix_tree(docs.where("not held_out"))
    train_size = F.lit(tree.train_tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, tree).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_size,
        "base_score",
        "score",
        "perplexity",
    )


UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out, unnest(list_append(
        regexp_extract_all(translate(coalesce(text, ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'),
        ' end')) AS token
    FROM documents
), vocabulary AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
    (SELECT sum(n) FROM vocabulary)::BIGINT AS train_tokens,
    sum(log10((coalesce(n, 0) + 1) / (SELECT sum(n) + count(*) + 1 FROM vocabulary))) AS base_score
FROM tokens LEFT JOIN vocabulary USING (token)
GROUP BY doc_id, held_out
"""


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels in ``data_dir``, excluding the 25% holdout set."""
    labels = read_text_table(spark, data_dir, "labels").where(~is_held_out(4))
    return fit_toxicity(_read_texts(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages."""
    scored = score_toxicity(
        _read_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = F.col("is_toxic").cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out(4).alias("held_out"), "score", predicted, "passages"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus."""
    docs = read_text_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out(4)
    )
    predictions = identify_languages(docs, fit_languages(docs.where("not held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    benchmark = read_text_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("bigint").alias("n_items"),
        _sha256(item_ids_csv).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + size - 1], ' ')
            FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM split WHERE is_item AND len(words) > 0
), words AS (
    SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split WHERE NOT is_item
), runs AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM words
), windows AS (
    SELECT doc_id, place, array_to_string(ahead[1:size], ' ') AS passage
    FROM runs JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(ahead)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
        FROM windows JOIN item_windows USING (passage))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.doc_id IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON id = hits.doc_id
WHERE NOT is_item
"""


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "documents").select("doc_id", "text")


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)
