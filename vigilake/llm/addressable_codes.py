"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Level 0 stores the lowest bits of every value. A continuation bitmap flags the values that have more bits, and the
next level stores the next chunk of only those values. A value's index in the next level is its rank (the number of
set flags before it), computed from one rank directory entry and a short bitmap scan. Random access therefore takes
a few small reads per level.

Layout, in little-endian 64-bit words: the number of levels; each level's chunk width and count; then for each level
its packed chunks and, except for the last level, its bitmap and rank directory.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from vigilake.llm.batches import lengths_to_offsets

WORD_DTYPE = np.dtype("<u8")
WORDS_PER_RANK_BLOCK = 8
BITS_PER_RANK_BLOCK = 64 * WORDS_PER_RANK_BLOCK
BITS_PER_CONTINUATION_FLAG = 1 + 1 / WORDS_PER_RANK_BLOCK


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size of the values."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best = {max_bits: (0.0, [])}
    for start in reversed(range(max_bits)):
        num_chunks = np.count_nonzero(values >= 2**start) if start else len(values)
        candidates = []
        for end in range(start + 1, max_bits + 1):
            cost = num_chunks * (
                64 / (64 // (end - start))
                + BITS_PER_CONTINUATION_FLAG * (end < max_bits)
            )
            candidates.append((cost + best[end][0], [end - start, *best[end][1]]))
        best[start] = min(candidates)
    return best[0][1]


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack chunks into 64-bit words without splitting a chunk across words."""
    per_word = 64 // width
    words = np.zeros(_ceil_div(len(chunks), per_word), WORD_DTYPE)
    for lane in range(per_word):
        lane_chunks = chunks[lane::per_word].astype(WORD_DTYPE)
        words[: len(lane_chunks)] |= lane_chunks << (lane * width)
    return words


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    shifts = np.arange(64 // width, dtype=WORD_DTYPE) * width
    return (words[:, None] >> shifts).astype(np.uint32).ravel() & (2**width - 1)


def _unpack_flags(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)


def encode(values: np.ndarray, widths: list[int] | None = None) -> np.ndarray:
    """Encode values as 64-bit words. `widths` (optimal by default) must cover the largest value's bit length."""
    widths = widths or find_optimal_widths(values)
    if int(values.max(initial=0)) >> sum(widths):
        raise ValueError(f"Chunks of {widths} bits cannot hold {values.max()}")
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack(values & (2**width - 1), width))
        if level < len(widths):
            has_more = values >= 2**width
            bitmap = np.packbits(
                np.pad(has_more, (0, -len(values) % 64)), bitorder="little"
            ).view(WORD_DTYPE)
            sections += [
                bitmap,
                lengths_to_offsets(np.bitwise_count(bitmap))[
                    :-1:WORDS_PER_RANK_BLOCK
                ].astype(WORD_DTYPE),
            ]
            values = np.compress(has_more, values) >> width
    return np.concatenate([np.array(header, WORD_DTYPE), *sections])


class Level(NamedTuple):
    """A level's chunk width, chunk count, and the word offsets of its chunks, bitmap and rank directory."""

    width: int
    size: int
    chunks: int
    bitmap: int
    directory: int


class AddressableCode:
    """Random-access decoder that fetches only the words it needs through `read_words(start, stop)`."""

    def __init__(self, read_words: Callable[[int, int], np.ndarray]) -> None:
        self._words = read_words
        self.levels = []
        start = 1 + 2 * int(read_words(0, 1)[0])
        for width, size in read_words(1, start).reshape(-1, 2).tolist():
            bitmap_start = start + _ceil_div(size, 64 // width)
            directory_start = bitmap_start + _ceil_div(size, 64)
            self.levels.append(Level(width, size, start, bitmap_start, directory_start))
            start = directory_start + _ceil_div(size, BITS_PER_RANK_BLOCK)

    def __len__(self) -> int:
        return self.levels[0].size

    def __getitem__(self, place: int) -> int:
        return int(self.read(place, place + 1)[0])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in the index range [start, stop)."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(
                f"Places {start} to {stop} are not within {len(self)} numbers"
            )
        return self._read(0, start, stop)

    def _read(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self.levels[depth]
        per_word = 64 // level.width
        words = self._words(
            level.chunks + start // per_word, level.chunks + _ceil_div(stop, per_word)
        )
        values = _unpack(words, level.width)[start % per_word :][: stop - start]
        if depth + 1 == len(self.levels):
            return values
        block, bit_offset = divmod(start, BITS_PER_RANK_BLOCK)
        flags = _unpack_flags(
            self._words(
                level.bitmap + block * WORDS_PER_RANK_BLOCK,
                level.bitmap + _ceil_div(stop, 64),
            )
        )
        continued_indices = np.flatnonzero(flags[bit_offset:][: stop - start])
        if len(continued_indices):
            block_rank = self._words(
                level.directory + block, level.directory + block + 1
            )[0]
            rank = int(block_rank) + int(np.count_nonzero(flags[:bit_offset]))
            values[continued_indices] |= (
                self._read(depth + 1, rank, rank + len(continued_indices))
                << level.width
            )
        return values
