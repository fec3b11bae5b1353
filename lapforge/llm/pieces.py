"""SentencePiece subword sampling and lossless decoding.

The possible segmentations of a text into vocabulary pieces form a lattice. Forward filtering sums the weights of the
paths that reach each character, and backward sampling draws a path from the end, exactly in proportion to its weight
(Kudo, 2018). Each random draw is a hash of the row's key and a position in its text, so a row's segmentation is
deterministic across partitions, batches and task retries.
"""

import math
import os
from collections import deque
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64
from sentencepiece import SentencePieceProcessor

from lapforge.llm.frames import column, to_list_array, read_texts, with_fields
from lapforge.llm.texts import Texts, lengths_to_bounds, code_points, mix64

MODEL_FILE = "piece_bpe_32k.model"
SMOOTHING = 0.5

_SPACE_MARK = "▁"
_CHUNK_SIZE = 384 * 1024
_SEGMENTS_PER_PASS = 100_000
_BLOCK_CHARS = 4096
_PAIR_BITS = 22
# Rank offset of the Zipf-Mandelbrot distribution that models BPE merge frequencies.
_RANK_OFFSET = 10


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary, with ``surfaces`` (as bytes) and ``log_probabilities`` indexed by piece id.

    ``text_ids`` are the normal pieces. ``byte_ids`` are the 256 byte-fallback pieces, which encode any other character.
    """

    surfaces: list[bytes]
    log_probabilities: np.ndarray
    text_ids: list[int]
    byte_ids: np.ndarray
    adds_space: bool

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a model with byte fallback. ``path`` defaults to ``MODEL_FILE`` in ``$TOKENIZER_DIR``.

        A unigram model's scores are log probabilities. A BPE model only has merge ranks, which are converted to
        probabilities with Zipf's law. The model's normalization is skipped because it is lossy. The file is read
        only on the driver.
        """
        model = SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
        )
        ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError("Lossless encoding needs a model with byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        text_ids = [
            piece
            for piece in ids
            if not any(is_special(piece) for is_special in special_checks)
        ]
        surfaces = {
            piece: model.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
            for piece in text_ids
        }
        surfaces |= {piece: bytes([byte]) for byte, piece in enumerate(byte_ids)} | {
            model.unk_id(): "�".encode()
        }
        scores = np.array([model.get_score(piece) for piece in ids])
        if np.array_equal(scores, np.round(scores)):
            frequencies = 1 / (np.arange(len(text_ids)) + _RANK_OFFSET)
            scores[text_ids] = np.log(frequencies / frequencies.sum())
        adds_space = model.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
        return cls(
            [surfaces.get(piece, b"") for piece in ids],
            scores,
            text_ids,
            np.array(byte_ids),
            adds_space,
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    smoothing: float = SMOOTHING,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace the ``piece_ids`` column with a sampled segmentation of the full text.

    A segmentation is sampled in proportion to its probability raised to ``smoothing``: 0 samples uniformly, and a
    large value gives the most likely one. Change ``seed`` to resample, e.g. per epoch. A null text gives null and an
    empty text gives an empty array. Rows with the same key and text get the same pieces, even if the key is null.
    Long words are never forcibly split. Empty input returns no rows.
    """
    lattice = _Lattice(vocabulary, smoothing)

    def encode_batch(texts: pa.Array, keys: pa.Array) -> tuple:
        return (lattice.sample(read_texts(texts), keys.to_numpy().view(np.uint64)),)

    inputs = column(text_col).cast("string"), xxhash64(lit(seed), column(key_col))
    return with_fields(
        docs, encode_batch, "piece_ids array<int>", *inputs, chunk_size=_CHUNK_SIZE
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "piece_ids"
) -> DataFrame:
    """Add or replace the ``decoded`` text column. This is the exact inverse of ``encode``, including for nulls.

    Control pieces produce no text. Null ids, unknown ids and invalid UTF-8 decode to replacement characters.
    """
    vocab_size = len(vocabulary.surfaces)
    adds_space = vocabulary.adds_space
    surfaces = pa.array([*vocabulary.surfaces, "�".encode()], pa.large_binary())

    def decode_batch(id_lists: pa.Array) -> tuple:
        ids = id_lists.flatten().fill_null(vocab_size).to_numpy()
        bounds = lengths_to_bounds(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        parts = surfaces.take(np.where((ids < 0) | (ids > vocab_size), vocab_size, ids))
        is_null = id_lists.is_null().to_numpy(zero_copy_only=False)
        texts = read_texts(
            pc.binary_join(
                to_list_array(bounds, parts), pa.scalar(b"", pa.large_binary())
            )
        ).strings
        return (
            [
                None if null else text.removeprefix(" " * adds_space)
                for text, null in zip(texts, is_null)
            ],
        )

    return with_fields(
        df, decode_batch, "decoded string", column(ids_col), chunk_size=_CHUNK_SIZE
    )


class _Lattice:
    """Vectorized segmentation sampler for a batch of texts.

    Texts are split between adjacent characters that no piece contains, since every path has a boundary there. This
    yields roughly word-length segments. Forward filtering runs once per distinct segment, and sampling once per
    occurrence. Segments are processed in lockstep, one character at a time. A segment longer than ``_BLOCK_CHARS``
    would stall the batch, so it is processed separately with the same result.
    """

    def __init__(self, vocabulary: Vocabulary, smoothing: float):
        self._byte_ids = vocabulary.byte_ids
        self._adds_space = vocabulary.adds_space
        # Two sentinel ids: one for a byte-fallback character and one for no piece.
        self._spelled = len(vocabulary.surfaces)
        self._no_piece = len(vocabulary.surfaces) + 1
        self._weights = np.append(
            smoothing * vocabulary.log_probabilities, [0, -np.inf]
        )
        self._joinable = np.zeros(1 << _PAIR_BITS, bool)
        # Build a trie. The edge (parent, character) at index i leads to node i + 1, and the root is node 0.
        edge_to_node: dict[int, int] = {}
        edge_to_piece: dict[int, int] = {}
        bigrams = set()
        for piece in vocabulary.text_ids:
            node, surface = 0, vocabulary.surfaces[piece].decode()
            for character in surface:
                node = edge_to_node.setdefault(
                    node << 21 | ord(character), len(edge_to_node) + 1
                )
            edge_to_piece[node - 1] = piece
            bigrams.update(surface[pos : pos + 2] for pos in range(len(surface) - 1))
        self._edge_keys = np.fromiter(edge_to_node, np.int64)
        self._piece_of_edge = np.full(len(edge_to_node), self._no_piece, np.int32)
        self._piece_of_edge[list(edge_to_piece)] = list(edge_to_piece.values())
        self._joinable[
            _hash_char_pairs(*code_points("".join(bigrams)).reshape(-1, 2).T)
        ] = True

    @cached_property
    def _edges(self) -> pd.Index:
        return pd.Index(self._edge_keys)

    def sample(self, texts: Texts, keys: np.ndarray) -> pa.Array:
        """Return the sampled piece ids for each text."""
        padded = [
            " " * self._adds_space + text if text else "" for text in texts.strings
        ]
        codes = code_points("".join(padded))
        bounds = lengths_to_bounds([len(text) for text in padded])
        splits = self._cuts(codes, bounds)
        # The RNG counter is the hash of the row's key plus the position within that row's text.
        streams = np.repeat(
            mix64(keys) - bounds[:-1].astype(np.uint64),
            np.diff(np.searchsorted(splits, bounds)),
        )
        sampled = np.full(len(codes), self._no_piece, np.int32)
        for start in range(0, len(streams), _SEGMENTS_PER_PASS):
            end = start + _SEGMENTS_PER_PASS
            self._sample_segments(
                codes, splits[start : end + 1], streams[start:end], sampled
            )
        return self._listed(sampled, codes, bounds, texts.is_null)

    def _cuts(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        is_split = np.ones(len(codes) + 1, bool)
        is_split[1:-1] = ~self._joinable[_hash_char_pairs(codes[:-1], codes[1:])]
        is_split[bounds] = True
        return np.flatnonzero(is_split)

    def _sample_segments(
        self,
        codes: np.ndarray,
        splits: np.ndarray,
        streams: np.ndarray,
        sampled: np.ndarray,
    ) -> None:
        """Backward-sample a path through each segment, writing each piece id to ``sampled`` at its last character."""
        inverse, distinct_codes, distinct_splits = _deduplicate_segments(codes, splits)
        pieces = self._pieces_ending(distinct_codes, distinct_splits)
        cdf = self._filter_forward(pieces, distinct_splits)
        is_long = np.diff(splits) > _BLOCK_CHARS
        for idx in np.flatnonzero(is_long):
            pos = np.arange(*splits[idx : idx + 2])
            state = np.arange(*distinct_splits[inverse[idx] : inverse[idx] + 2])
            lookback = _sample_inverse_cdf(cdf, state, _draw_uniform(streams[idx], pos))
            ends = _backtrack_path(lookback.tolist())
            sampled[pos[ends]] = pieces[lookback[ends], state[ends]]
        short_idx = np.flatnonzero(~is_long)
        start = splits[short_idx]
        pos = splits[short_idx + 1] - 1
        streams = streams[short_idx]
        state = distinct_splits[inverse[short_idx] + 1] - 1
        while len(pos):
            lookback = _sample_inverse_cdf(cdf, state, _draw_uniform(streams, pos))
            sampled[pos] = pieces[lookback, state]
            pos = pos - lookback - 1
            state = state - lookback - 1
            active = np.flatnonzero(pos >= start)
            start = start[active]
            pos = pos[active]
            state = state[active]
            streams = streams[active]

    def _pieces_ending(self, codes: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """Return a table where ``[lookback, pos]`` is the piece of length ``lookback + 1`` that ends at ``pos``."""
        is_split = np.zeros(len(codes) + 1, bool)
        is_split[splits] = True
        rows = []
        pos = np.arange(len(codes))
        node = np.zeros(len(codes), np.int64)
        while len(pos):
            edge = self._edges.get_indexer(node << 21 | codes[pos])
            pos, edge = pos[edge >= 0], edge[edge >= 0]
            rows.append(np.full(len(codes), self._no_piece, np.int32))
            rows[-1][pos] = self._piece_of_edge[edge]
            has_next = ~is_split[pos + 1]
            pos, node = pos[has_next] + 1, edge[has_next] + 1
        rows[0][rows[0] == self._no_piece] = self._spelled
        return np.array(rows)

    def _filter_forward(self, pieces: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """Return piece-length CDFs: ``[lookback, pos]`` is P(length <= lookback + 1) for a piece ending at ``pos``."""
        cdf = np.empty(pieces.shape, np.float32)
        forward_log_weights = np.zeros(pieces.shape[1])

        def fill_cdf(pos: np.ndarray, depth: int) -> np.ndarray:
            """Fill in the CDF at the given positions and return the log total weight of the paths ending at each."""
            scores = (
                forward_log_weights[pos - np.arange(depth)[:, None]]
                + self._weights[pieces[:depth, pos]]
            )
            max_score = scores.max(axis=0)
            cumulative = np.exp(scores - max_score, dtype=np.float32)
            for lookback in range(1, depth):
                cumulative[lookback] += cumulative[lookback - 1]
            cdf[:depth, pos] = cumulative / cumulative[-1]
            return max_score + np.log(cumulative[-1])

        is_long = np.diff(splits) > _BLOCK_CHARS
        for start, end in zip(splits[:-1][is_long], splits[1:][is_long]):
            window = deque([0.0], len(pieces))
            for block in np.split(
                np.arange(start, end), range(_BLOCK_CHARS, end - start, _BLOCK_CHARS)
            ):
                forward_log_weights[block] = _compute_forward_weights(
                    window, self._weights[pieces[:, block]].T.tolist()
                )
                fill_cdf(block, len(pieces))
        pos, end, depth = splits[:-1][~is_long], splits[1:][~is_long], 0
        while len(pos):
            depth = min(depth + 1, len(pieces))
            log_totals = fill_cdf(pos, depth)
            has_next = pos + 1 < end
            pos, end = pos[has_next] + 1, end[has_next]
            forward_log_weights[pos] = log_totals[has_next]
        return cdf

    def _listed(
        self,
        sampled: np.ndarray,
        codes: np.ndarray,
        bounds: np.ndarray,
        is_null: np.ndarray,
    ) -> pa.Array:
        """Collect the sampled piece ids into one list per text, using byte fallback for characters without a piece."""
        positions = np.flatnonzero(sampled != self._no_piece)
        ids = sampled[positions]
        offsets = np.searchsorted(positions, bounds)
        is_fallback = ids == self._spelled
        fallback = codes[positions[is_fallback]]
        repeats = np.ones(len(ids), np.int64)
        repeats[is_fallback] += np.searchsorted(
            [0x80, 0x800, 0x10000], fallback, "right"
        )
        ids = np.repeat(ids, repeats)
        ids[ids == self._spelled] = self._byte_ids[
            np.frombuffer(fallback.tobytes().decode("utf-32-le").encode(), "u1")
        ]
        return to_list_array(lengths_to_bounds(repeats)[offsets], ids, is_null)


def _compute_forward_weights(
    window: deque[float], weights: list[list[float]]
) -> list[float]:
    """Return the forward log weight before each character of a block.

    ``window`` holds the most recent log weights and is updated in place for the next block.
    """
    forward_log_weights = []
    for piece_weights in weights:
        forward_log_weights.append(window[0])
        scores = [
            previous + weight
            for previous, weight in zip(window, piece_weights)
            if weight > -math.inf
        ]
        max_score = max(scores)
        window.appendleft(
            max_score + math.log(sum([math.exp(score - max_score) for score in scores]))
        )
    return forward_log_weights


def _backtrack_path(lookbacks: list[int]) -> list[int]:
    """Return the end positions of the path's pieces, given the lookback (length - 1) sampled at each position."""
    ends, pos = [], len(lookbacks) - 1
    while pos >= 0:
        ends.append(pos)
        pos -= lookbacks[pos] + 1
    return ends


def _draw_uniform(streams: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (mix64(streams + positions.view(np.uint64)) >> np.uint64(40)).astype(
        np.float32
    ) / (1 << 24)


def _hash_char_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash character bigrams. A collision only skips a split, which does not affect path probabilities."""
    return (
        (left * np.uint32(0x9E3779B1) + right) * np.uint32(0x85EBCA6B)
    ) >> np.uint32(32 - _PAIR_BITS)


def _deduplicate_segments(
    codes: np.ndarray, splits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode the segments, returning their indices and the distinct segments' code points and offsets."""
    buffers = [
        None,
        pa.py_buffer(splits.astype(np.int64) * codes.itemsize),
        pa.py_buffer(codes),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(splits) - 1, buffers
    ).dictionary_encode()
    _, offsets, data = encoded.dictionary.buffers()
    distinct_splits = (
        np.frombuffer(offsets, np.int64, len(encoded.dictionary) + 1) // codes.itemsize
    )
    return (
        encoded.indices.to_numpy(),
        np.frombuffer(data, np.uint32, distinct_splits[-1]),
        distinct_splits,
    )


def _sample_inverse_cdf(
    cdf: np.ndarray, columns: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """For each draw in [0, 1), return the first row where its column of ``cdf`` exceeds the draw."""
    rows = np.zeros(len(draws), np.int64)
    active = np.flatnonzero(cdf[0][columns] <= draws)
    row = 0
    while len(active):
        row += 1
        rows[active] = row
        active = active[cdf[row][columns[active]] <= draws[active]]
    return rows
