"""Encode texts as SentencePiece ids using unigram Viterbi (Kudo, 2018), and decode them.

The round trip is lossless. Texts aren't normalized, and both out-of-vocabulary characters and
literal whitespace markers in the input fall back to their UTF-8 bytes.
"""

import math
import os
from collections.abc import Container, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeassay.llm.batches import (
    broadcast_model,
    repartition_small_input,
    with_computed_columns,
)
from codeassay.llm.double_array import STOP, DoubleArrayTrie
from codeassay.llm.ragged import (
    as_binary,
    as_lists,
    from_binary,
    from_lists,
    lengths_to_offsets,
    ranges,
    chunk_ranges,
)

MARKER = "▁"
DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# An out-of-vocabulary character scores this much below the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0
_FALLBACK = -1
# Each distinct word in a chunk is segmented once, so large chunks save work.
_CHUNK_BYTES = 1 << 22
_LATTICE_BYTES = 1 << 17


class PieceModel:
    """A vocabulary of pieces and their log scores, indexed by id.

    ``special_ids``, such as those of ``<s>`` and ``<unk>``, are never emitted and are skipped when
    decoding. The 256 byte pieces ``<0x00>`` to ``<0xFF>`` must be present.
    """

    def __init__(
        self,
        pieces: Sequence[str],
        scores: Sequence[float],
        special_ids: Container = (),
    ):
        piece_to_id = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_id not in special_ids
        }
        if any(_byte_piece(byte) not in piece_to_id for byte in range(256)):
            raise ValueError("the model lacks the byte pieces that byte fallback needs")
        self.byte_ids = np.array(
            [piece_to_id.pop(_byte_piece(byte)) for byte in range(256)]
        )
        surface_to_id = {
            piece.replace(MARKER, " ").encode(): piece_id
            for piece, piece_id in piece_to_id.items()
        }
        self.trie = DoubleArrayTrie.build(surface_to_id)
        min_score = min(
            (scores[piece_id] for piece_id in piece_to_id.values()), default=0.0
        )
        self.scores = np.array([*scores, min_score - _FALLBACK_PENALTY])

        id_to_surface = {
            piece_id: surface for surface, piece_id in surface_to_id.items()
        }
        id_to_surface |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        self.surfaces = pa.array(
            [id_to_surface.get(i, b"") for i in range(len(pieces))], pa.binary()
        )
        # A text can be split between two bytes that are never adjacent within a piece or character.
        self.separable = np.ones((256, 256), bool)
        self.separable[:, 0x80:0xC0] = False
        for pair in {
            pair for surface in surface_to_id for pair in zip(surface, surface[1:])
        }:
            self.separable[pair] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        """Prepend a space to each non-empty text and return its highest-scoring id sequence."""
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        data, offsets = from_binary(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.separable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        spans = as_binary(data, boundaries).dictionary_encode()
        batch_ranges = chunk_ranges(
            pc.binary_length(spans.dictionary).to_numpy(), _LATTICE_BYTES
        )
        segmented = [
            self._segment(spans.dictionary[start:end]) for start, end in batch_ranges
        ]
        distinct_encodings = pa.chunked_array(
            segmented, pa.list_(pa.int32())
        ).combine_chunks()
        ids, id_offsets = from_lists(distinct_encodings.take(spans.indices))
        return as_lists(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to bytes and strip the leading space. Unknown ids are skipped."""
        ids, id_offsets = from_lists(id_lists)
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.surfaces)))
        data, offsets = from_binary(
            self.surfaces.take(pc.if_else(in_vocab, ids, None)).fill_null(b"")
        )
        texts = as_binary(data, offsets[id_offsets])
        unprefixed = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), unprefixed, texts)

    def _segment(self, spans: pa.Array) -> pa.Array:
        """Return the ids along the best path through each span's lattice."""
        data, offsets = from_binary(spans)
        symbols = np.insert(data.astype(np.int16), offsets[1:], STOP)
        span_lengths = np.diff(offsets) + 1
        span_offsets = lengths_to_offsets(span_lengths)
        depths = ranges(0, span_lengths)
        starts, ends, piece_ids = self._lattice(symbols)
        backpointers = _viterbi_forward(starts, ends, self.scores[piece_ids], depths)

        ids = np.full(len(symbols), -1, np.int32)
        positions = span_offsets[1:] - 1
        path = []
        while len(positions):
            path.append(edges := backpointers[positions])
            positions = starts[edges][depths[starts[edges]] > 0]
        path = np.concatenate(path)
        ids[starts[path]] = piece_ids[path]
        fallback_edges = path[piece_ids[path] == _FALLBACK]
        byte_positions = ranges(
            starts[fallback_edges], ends[fallback_edges] - starts[fallback_edges]
        )
        ids[byte_positions] = self.byte_ids[symbols[byte_positions]]
        token_positions = np.flatnonzero(ids >= 0)
        return as_lists(
            ids[token_positions], np.searchsorted(token_positions, span_offsets)
        )

    def _lattice(self, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """Build (start, end, id) edges for matched pieces and out-of-vocabulary characters."""
        boundaries = np.flatnonzero(symbols & 0xC0 != 0x80)
        char_ends = np.zeros(len(symbols), np.int64)
        char_ends[boundaries[:-1]] = boundaries[1:]
        char_starts = boundaries[symbols[boundaries] != STOP]
        edges, is_piece = [], np.zeros(len(symbols), bool)
        for length, starts, piece_ids in self.trie.matches(symbols, char_starts):
            edges.append((starts, starts + length, piece_ids))
            is_piece[starts[char_ends[starts] == starts + length]] = True
        oov_starts = char_starts[~is_piece[char_starts]]
        fallback_edges = (
            oov_starts,
            char_ends[oov_starts],
            np.full(len(oov_starts), _FALLBACK),
        )
        return tuple(map(np.concatenate, zip(fallback_edges, *edges)))


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a local SentencePiece model file, by default from ``TOKENIZER_DIR``.

    A unigram model's log scores are used unchanged. A BPE model stores merge ranks instead, which
    follow frequency, so they are converted to log-probabilities using Zipf's law. Its ids stay
    valid, but Viterbi may segment a word differently than the BPE merges would.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(processor.get_piece_size())
    special_predicates = processor.is_control, processor.is_unknown, processor.is_unused
    special_ids = {
        piece_id
        for predicate in special_predicates
        for piece_id in filter(predicate, ids)
    }
    scores = [processor.get_score(piece_id) for piece_id in ids]
    if all(score.is_integer() for score in scores):
        ranked_ids = [
            piece_id
            for piece_id in ids
            if piece_id not in special_ids and not processor.is_byte(piece_id)
        ]
        harmonic_sum = sum(1 / rank for rank in range(1, len(ranked_ids) + 1))
        for rank, piece_id in enumerate(ranked_ids, 1):
            scores[piece_id] = -math.log(rank * harmonic_sum)
    return PieceModel(
        [processor.id_to_piece(piece_id) for piece_id in ids], scores, special_ids
    )


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, and ``round_trip`` (whether the ids decode to the text).

    A null or empty text has no tokens.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def encode(texts: pa.Array) -> dict:
        ids = model_broadcast.value.encode(texts)
        is_lossless = pc.equal(
            model_broadcast.value.decode(ids), texts.cast(pa.large_binary())
        )
        return {
            "token_ids": ids,
            "n_tokens": ids.value_lengths(),
            "round_trip": is_lossless,
        }

    schema = "token_ids array<int>, n_tokens bigint, round_trip boolean"
    return with_computed_columns(
        repartition_small_input(docs), encode, schema, chunk_bytes=_CHUNK_BYTES
    )


def decode_tokens(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text decoded from ``token_ids``.

    A null list decodes to an empty string. Null, special and unknown ids are skipped, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    model_broadcast = broadcast_model(df.sparkSession, model)

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return model_broadcast.value.decode(id_lists).cast(pa.binary())

    return df.withColumn(
        "decoded", F.make_valid_utf8(decode("token_ids").cast("string"))
    )


def _byte_piece(byte: int) -> str:
    return f"<0x{byte:02X}>"


def _viterbi_forward(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    """Run the Viterbi forward pass over all spans at once and return the backpointers.

    A backpointer is the last edge of the best path to a position. ``depths`` is each position's
    offset from the start of its span. Ties go to the later edge, which is the longer piece.
    """
    end_depths = depths[ends].astype(np.min_scalar_type(depths.max()))
    order = np.argsort(end_depths, kind="stable")
    starts = starts[order]
    ends = ends[order]
    scores = scores[order]
    best_scores = np.where(depths == 0, 0.0, -np.inf)
    depth_offsets = np.unique(lengths_to_offsets(np.bincount(end_depths))).tolist()
    for low, high in zip(depth_offsets, depth_offsets[1:]):
        np.maximum.at(
            best_scores,
            ends[low:high],
            best_scores[starts[low:high]] + scores[low:high],
        )
    best_edges = np.flatnonzero(best_scores[starts] + scores == best_scores[ends])
    backpointers = np.zeros(len(depths), np.int64)
    np.maximum.at(backpointers, ends[best_edges], order[best_edges])
    return backpointers
