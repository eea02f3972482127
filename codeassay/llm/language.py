"""Identify languages by multinomial naive Bayes over hashed character n-grams.

Spark counts the n-grams of all training texts. The log-probability matrix is bounded in size, so
it is broadcast, and each batch of texts is scored by multiplying its sparse count matrix by it.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeassay.llm.batches import (
    combine_batches,
    map_chunks,
    broadcast_model,
    repartition_small_input,
    with_computed_columns,
)
from codeassay.llm.documents import materialize_step
from codeassay.llm.ragged import from_binary, parent_indices, sums

UNDETERMINED = "und"

_SPACE = ord(" ")
# An odd number near 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Each character expands to several 8-byte keys, so use small chunks to limit memory.
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageSettings:
    """N-grams of 1 to ``longest_gram`` characters are hashed to ``bucket_bits`` bits.

    ``smoothing`` is added to each count. With many languages, the hash width is reduced so that
    the matrix never exceeds ``max_cells`` 4-byte entries.
    """

    longest_gram: int = 4
    bucket_bits: int = 18
    smoothing: float = 0.1
    max_cells: int = 1 << 24


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: ``log_likelihoods[language, bucket]``, ``log_priors[language]``."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest_gram: int
    bucket_bits: int

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return the posterior probability of each language for each text."""
        row_indices = np.arange(len(texts))
        bits = self.bucket_bits
        cells, counts = count_ngrams(texts, row_indices, self.longest_gram, bits)
        row_offsets = np.searchsorted(cells, np.arange(len(texts) + 1) << bits)
        buckets = cells & ((1 << bits) - 1)
        dot_products = [
            sums(row[buckets] * counts, row_offsets, float)
            for row in self.log_likelihoods
        ]
        log_joint = self.log_priors + np.column_stack(dot_products)
        unnormalized = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        return unnormalized / unnormalized.sum(axis=1, keepdims=True)


def fit_languages(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row with non-null ``text`` and ``lang``."""
    examples = repartition_small_input(docs.select("text", "lang")).dropna()
    bits = settings.bucket_bits
    max_n = settings.longest_gram

    def count_partition(chunks: Iterator[tuple]) -> Iterator[dict]:
        language_ids: dict[str, int] = {}
        doc_counts: Counter[str] = Counter()

        def count_chunk(texts: pa.Array, languages: pa.Array) -> tuple:
            doc_counts.update(labels := languages.to_pylist())
            row_indices = np.array(
                [language_ids.setdefault(label, len(language_ids)) for label in labels]
            )
            return count_ngrams(texts, row_indices, max_n, bits)

        for cells, counts in combine_batches(count_chunk(*chunk) for chunk in chunks):
            cells, inverse = np.unique(cells, return_inverse=True)
            yield {
                "lang": pa.array(list(language_ids)).take(cells >> bits),
                "bucket": cells & ((1 << bits) - 1),
                "n": np.bincount(inverse, counts),
            }
        yield {
            "lang": list(doc_counts),
            "bucket": [None] * len(doc_counts),
            "n": [*doc_counts.values()],
        }

    # Rows with a null bucket hold the document count for their language.
    counts = map_chunks(
        examples, count_partition, "lang string, bucket int, n bigint", _CHUNK_BYTES
    )
    counts = materialize_step(
        counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")), "grams"
    )
    return _collect_model(counts, settings)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, using only the text.

    Null texts and texts without letters get ``und`` and a score of 0, as do all texts if the model
    has no languages. Ties go to the language that sorts first.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def predict(texts: pa.Array) -> dict:
        if not model_broadcast.value.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        posteriors = model_broadcast.value.posteriors(texts)
        predictions = pa.array(model_broadcast.value.languages).take(
            posteriors.argmax(axis=1)
        )
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return {
            "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
            "score": pc.if_else(has_letter, posteriors.max(axis=1), 0.0),
        }

    schema = "lang_pred string, score double"
    return with_computed_columns(
        repartition_small_input(docs), predict, schema, chunk_bytes=_CHUNK_BYTES
    )


def count_ngrams(
    texts: pa.Array, row_indices: np.ndarray, max_n: int, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse n-gram count matrix as sorted cells (``row << bits | bucket``) and counts.

    Text ``t`` is counted in row ``row_indices[t]``. Each text is lowercased and padded with spaces,
    and each run of non-letter ASCII characters is collapsed to one space.
    """
    space, empty = (pa.scalar(text, texts.type) for text in (" ", ""))
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    codepoints = np.frombuffer(
        str(from_binary(padded)[0].data, "utf-8").encode("utf-32-le"), "<u4"
    )
    text_indices = parent_indices(pc.utf8_length(padded).to_numpy())
    is_separator = (codepoints < 128) & (codepoints - np.uint32(ord("a")) >= 26)
    keep_mask = np.concatenate(
        [
            [True],
            ~(
                is_separator[1:]
                & is_separator[:-1]
                & (text_indices[1:] == text_indices[:-1])
            ),
        ]
    )
    codepoints = np.where(is_separator, np.uint32(_SPACE), codepoints)[keep_mask]
    text_indices = text_indices[keep_mask]

    cell_dtype = np.min_scalar_type((int(row_indices.max()) + 1) << max(bits, 16))
    row_prefixes = (row_indices << bits).astype(cell_dtype)[text_indices]
    hashes = np.zeros(len(codepoints) + 1, np.uint32)
    cells = []
    for offset in range(min(max_n, len(codepoints))):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> np.uint32(15)) ^ codepoints[offset:]
        ) * _HASH_MULTIPLIER
        within_text = text_indices[: len(hashes)] == text_indices[offset:]
        cells.append(
            (row_prefixes[offset:] | (hashes >> np.uint32(32 - bits)))[within_text]
        )
    cells, counts = np.unique(np.concatenate(cells), return_counts=True)
    return cells.astype(np.int64), counts


def _collect_model(counts: DataFrame, settings: LanguageSettings) -> LanguageModel:
    doc_counts = counts.where("bucket is null").select("lang", "n")
    max_buckets = settings.max_cells // max(doc_counts.count(), 1)
    if max_buckets < 2:
        raise ValueError(
            f"a matrix of {settings.max_cells} cells can't hold so many languages"
        )
    bits = min(settings.bucket_bits, max_buckets.bit_length() - 1)
    doc_counts = doc_counts.toArrow().sort_by("lang")
    # Merging adjacent buckets is equivalent to hashing to fewer bits.
    bucket = F.shiftright("bucket", settings.bucket_bits - bits).alias("bucket")
    cells = counts.dropna().groupBy("lang", bucket).agg(F.sum("n").alias("n")).toArrow()

    matrix = np.zeros((len(doc_counts), 1 << bits))
    row_indices = pc.index_in(cells["lang"], doc_counts["lang"]).to_numpy()
    matrix[row_indices, cells["bucket"].to_numpy()] = cells["n"].to_numpy()
    # Buckets never observed in training carry no evidence for any language.
    is_observed = matrix.any(axis=0)
    smoothed = matrix[:, is_observed] + settings.smoothing
    matrix[:, is_observed] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    class_counts = doc_counts["n"].to_numpy()
    return LanguageModel(
        doc_counts["lang"].to_pylist(),
        np.log(class_counts / max(class_counts.sum(), 1)),
        matrix.astype(np.float32),
        settings.longest_gram,
        bits,
    )
