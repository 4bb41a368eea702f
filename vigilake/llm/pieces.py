"""Cached piecewise tokenization that produces the same token ids as encoding the full text.

Tokenizers split text into pre-tokens before applying merges. A pre-token never spans a non-whitespace character
and the whitespace after it, or a letter and a following period or comma. Splitting at these boundaries yields
pieces that can be encoded independently. Most pieces repeat, so each worker caches their token ids.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from vigilake.llm.batches import lengths_to_offsets

TEXT_BYTES_AT_ONCE = 2**22
CACHE_BYTES = 2**26
CACHE_BUCKETS = 2**23
PIECES_PER_CALL = 256
PLAIN_WORD_PATTERN = r"^[ \n]\pL+$"
# Synthetic text covering the boundary cases where a tokenizer could depend on context across a split.
PROBE_TEXT = " It's  12 345,\n\n'll end.\r\n\tΟΔΟΣ e ́x   of the (a) -- e.g.,b.com!\n"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _hash_pieces(pieces: pa.Array) -> np.ndarray:
    """Hash each piece to a cache bucket by summing random values indexed by byte position and byte value."""
    data, offsets = _get_bytes_and_offsets(pieces)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    random_table = np.random.default_rng(0).integers(0, CACHE_BUCKETS, 32 << 8)
    return (
        np.add.reduceat(random_table[(positions & 31) << 8 | data], offsets[:-1])
        % CACHE_BUCKETS
    )


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts without copying them. Return the pieces in order and each text's piece offsets."""
    data, offsets = _get_bytes_and_offsets(texts)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] & ~is_whitespace[:-1]
    # Non-ASCII whitespace starts with byte C2, E1, E2 or E3. Skipping a split is always safe.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    lowered = data[:-1] | 0x20
    is_boundary[1:-1] |= (
        (lowered >= ord("a"))
        & (lowered <= ord("z"))
        & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(boundaries, offsets)


class PieceEncoder:
    """A tokenizer with a bounded cache of encoded pieces.

    Each hash bucket points to one cached piece. On a hash collision, the incoming piece is re-encoded.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._pieces = pa.array([""], pa.large_string())
        self._ids = pa.array([[]], pa.list_(pa.uint32()))
        self._slots = np.zeros(CACHE_BUCKETS, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offsets into it."""
        pieces, piece_offsets = split_pieces(texts)
        cached_ids, indices = self._look_up(pieces)
        ids = cached_ids.take(indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[piece_offsets]

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a two-row array of code point and token offsets per piece, and each text's piece offsets."""
        pieces, piece_offsets = split_pieces(texts)
        cached_ids, indices = self._look_up(pieces)
        lengths = (
            pc.utf8_length(pieces).to_numpy(),
            cached_ids.value_lengths().to_numpy()[indices],
        )
        return (
            np.stack([lengths_to_offsets(length) for length in lengths]),
            piece_offsets,
        )

    def _look_up(self, pieces: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return the token ids of the distinct pieces, and each input piece's index into them."""
        if self._pieces.nbytes + self._ids.nbytes > CACHE_BYTES:
            num_retained = (
                len(self._pieces) // 2 + 1
            )  # Evict the newer half, since frequent pieces are cached early.
            self._pieces, self._ids = (
                self._pieces[:num_retained],
                self._ids[:num_retained],
            )
            self._slots[self._slots >= num_retained] = 0
        dict_encoded = pieces.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary
        buckets = _hash_pieces(dict_encoded.dictionary)
        slots = self._slots[buckets]
        misses = np.flatnonzero(pc.not_equal(self._pieces.take(slots), distinct_pieces))
        if len(misses):
            is_empty_bucket = slots[misses] == 0
            slots[misses] = self._learn(distinct_pieces.take(misses))
            self._slots[buckets[misses[is_empty_bucket]]] = slots[
                misses[is_empty_bucket]
            ]
        return self._ids.take(slots), dict_encoded.indices.to_numpy()

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Encode and cache the pieces, and return their cache slots."""
        is_joinable = (
            np.asarray(pc.match_substring_regex(pieces, PLAIN_WORD_PATTERN))
            & self._ends_word.any()
        )
        piece_chunks = [self._pieces]
        id_chunks = [self._ids]
        slots = np.empty(len(pieces), np.int32)
        for mask, encode in (
            (is_joinable, self._encode_joined),
            (~is_joinable, self._encode_each),
        ):
            slots[mask] = sum(map(len, piece_chunks)) + np.arange(mask.sum())
            piece_chunks.append(pieces.filter(mask))
            texts = np.asarray(piece_chunks[-1]).tolist()
            id_chunks += (
                encode(texts[start : start + PIECES_PER_CALL])
                for start in range(0, len(texts), PIECES_PER_CALL)
            )
        self._pieces, self._ids = pa.concat_arrays(piece_chunks), pa.concat_arrays(
            id_chunks
        )
        return slots

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)

    def _encode_joined(self, words: list[str]) -> pa.ListArray:
        """Encode the words as one string, which halves the cost, then split the ids at end-of-word tokens."""
        ids = self._encode_each(["".join(words)]).flatten()
        word_ends = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        if len(word_ends) != len(words):
            return self._encode_each(words)
        return pa.ListArray.from_arrays(
            np.concatenate(([0], word_ends), dtype=np.int32), ids
        )


class BroadcastTokenizer:
    """A `tokenizers` file, validated for piecewise encoding and broadcast so executors need no local copy."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        encoder = PieceEncoder(definition)
        probe = " ".join(
            [
                PROBE_TEXT,
                *(
                    token.content
                    for token in encoder.tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        expected_ids = encoder.tokenizer.encode(probe, add_special_tokens=False).ids
        if encoder.encode(pa.array([probe]))[0].tolist() != expected_ids:
            raise ValueError(
                f"The tokenizer in {path} forms tokens across the end of a word"
            )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encoder(self) -> PieceEncoder:
        """Return this worker's encoder, cached in the broadcast value, which outlives a task but not the job."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            os.environ.setdefault(
                "TOKENIZERS_PARALLELISM", "false"
            )  # Each task has only one core.
            worker_state["encoder"] = PieceEncoder(worker_state["definition"])
        return worker_state["encoder"]
