"""Exact incremental token counts that avoid re-encoding a whole document after an edit.

Each document has a segment tree. A leaf covers a short run of complete pre-tokens, and every node stores the code
point and token counts of its subtree. An edit is located by descending the tree. The affected leaves are re-encoded
with one character of context on each side, since that character determines whether a leaf still ends at a
pre-token boundary. The delta is then propagated to the root, which holds the document's total.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.llm.batches import sliced
from vigilake.llm.columns import sanitize_text
from vigilake.llm.pieces import TEXT_BYTES_AT_ONCE, BroadcastTokenizer

PIECES_PER_LEAF = 16
TREE_SCHEMA = "doc_id long, text string, tree binary, n_tokens long"
EDITS_SCHEMA = "array<struct<start: long, length: long, replacement: string>>"


class SegmentTree:
    """Code point and token sums stored in heap order: node 1 is the root, and node n has children 2n and 2n + 1."""

    def __init__(self, sums: np.ndarray) -> None:
        self.sums = sums
        self.chars, self.tokens = map(memoryview, sums)
        self.capacity = sums.shape[1] // 2

    @classmethod
    def from_leaves(cls, leaves: np.ndarray) -> SegmentTree:
        """Build a tree from a two-row array of per-leaf code point and token counts."""
        width = 1 << max(leaves.shape[1] - 1, 0).bit_length()
        sums = np.zeros((2, 2 * width), np.int32)
        sums[:, width : width + leaves.shape[1]] = leaves
        while width > 1:
            sums[:, width // 2 : width] = (
                sums[:, width : 2 * width : 2] + sums[:, width + 1 : 2 * width : 2]
            )
            width //= 2
        return cls(sums)

    @classmethod
    def from_bytes(cls, serialized: bytes) -> SegmentTree:
        return cls(np.frombuffer(serialized, "<i4").astype(np.int32).reshape(2, -1))

    def to_bytes(self) -> bytes:
        return self.sums.astype("<i4", copy=False).tobytes()

    def locate(self, offset: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing `offset`, which is clamped to the text bounds."""
        offset = max(min(offset, self.chars[1] - 1), 0)
        node = 1
        start = 0
        while node < self.capacity:
            node *= 2
            if offset >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.capacity, start, start + self.chars[node]

    def set_leaf(self, leaf: int, n_chars: int, n_tokens: int) -> None:
        node = self.capacity + leaf
        char_delta = n_chars - self.chars[node]
        token_delta = n_tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2


@dataclass
class _EditRegion:
    """A contiguous range of edited leaves, its span in the original text, and its (start, stop, replacement) edits."""

    first_leaf: int
    last_leaf: int
    start: int
    stop: int
    edits: list[tuple[int, int, str]] = field(default_factory=list)


def _apply_text_edits(
    text: str, start: int, stop: int, edits: Sequence[tuple[int, int, str]]
) -> str:
    parts = []
    for edit_start, edit_stop, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_stop
    return "".join([*parts, text[start:stop]])


def _find_edit_regions(
    tree: SegmentTree, edits: Sequence[dict | None] | None
) -> list[_EditRegion]:
    regions = []
    cursor = 0
    text_length = tree.chars[1]
    valid_edits = [edit for edit in edits or () if edit and edit["start"] is not None]
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], cursor), text_length)
        cursor = min(max(edit["start"] + (edit["length"] or 0), start), text_length)
        (first_leaf, region_start, _), (last_leaf, _, region_stop) = tree.locate(
            start - 1
        ), tree.locate(cursor)
        if not regions or first_leaf > regions[-1].last_leaf:
            regions.append(
                _EditRegion(first_leaf, last_leaf, region_start, region_stop)
            )
        regions[-1].last_leaf, regions[-1].stop = last_leaf, region_stop
        regions[-1].edits.append((start, cursor, edit["replacement"] or ""))
    return regions


def _build_leaves(prefix_sums: np.ndarray, n_slots: int = 0) -> np.ndarray:
    """Distribute pre-tokens, given as prefix sums, across `n_slots` leaves, adding leaves if they would overflow."""
    n_pieces = prefix_sums.shape[1] - 1
    n_leaves = (
        max(n_slots, 1)
        if n_pieces <= 2 * PIECES_PER_LEAF * n_slots
        else -(-n_pieces // PIECES_PER_LEAF)
    )
    bounds = prefix_sums[:, np.arange(n_leaves + 1) * n_pieces // n_leaves]
    return bounds[:, 1:] - bounds[:, :-1]


def _update_tree(
    tree: SegmentTree, regions: Sequence[_EditRegion], region_sums: Sequence[np.ndarray]
) -> SegmentTree:
    """Replace the leaves of each edited region, rebuilding the tree from its leaf sums if any region overflows."""
    overflows = []
    for region, prefix_sums in zip(regions, region_sums):
        n_slots = region.last_leaf - region.first_leaf + 1
        leaves = _build_leaves(prefix_sums, n_slots)
        if leaves.shape[1] > n_slots:
            overflows.append((region, leaves))
            continue
        for leaf, (n_chars, n_tokens) in enumerate(
            leaves.T.tolist(), region.first_leaf
        ):
            tree.set_leaf(leaf, n_chars, n_tokens)
    if not overflows:
        return tree
    old_leaves = tree.sums[:, tree.capacity :]
    parts = []
    cursor = 0
    for region, leaves in overflows:
        parts += [old_leaves[:, cursor : region.first_leaf], leaves]
        cursor = region.last_leaf + 1
    leaves = np.hstack([*parts, old_leaves[:, cursor:]])
    return SegmentTree.from_leaves(leaves[:, leaves[0] > 0])


def _tree_columns(trees: Sequence[SegmentTree]) -> dict[str, pa.Array]:
    return {
        "tree": pa.array([tree.to_bytes() for tree in trees], pa.binary()),
        "n_tokens": pa.array([tree.tokens[1] for tree in trees], pa.int64()),
    }


def _compute_prefix_sums(
    tokenizer: BroadcastTokenizer, texts: pa.Array
) -> Iterator[np.ndarray]:
    prefix_sums, offsets = tokenizer.encoder().measure(texts)
    return (
        prefix_sums[:, start : stop + 1] for start, stop in pairwise(offsets.tolist())
    )


def _build_tree_batches(
    tokenizer: BroadcastTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text", TEXT_BYTES_AT_ONCE):
        trees = [
            SegmentTree.from_leaves(_build_leaves(prefix_sums))
            for prefix_sums in _compute_prefix_sums(tokenizer, batch["text"])
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": batch["text"]} | _tree_columns(trees)
        )


def _apply_edit_batches(
    tokenizer: BroadcastTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text", TEXT_BYTES_AT_ONCE):
        trees = [
            SegmentTree.from_bytes(serialized)
            for serialized in batch["tree"].to_pylist()
        ]
        regions_by_doc = [
            _find_edit_regions(tree, edits)
            for tree, edits in zip(trees, batch["edits"].to_pylist())
        ]
        texts, passages = [], []
        for text, regions in zip(batch["text"].to_pylist(), regions_by_doc):
            texts.append(
                _apply_text_edits(
                    text,
                    0,
                    len(text),
                    [edit for region in regions for edit in region.edits],
                )
            )
            passages.append(
                [
                    _apply_text_edits(text, region.start, region.stop, region.edits)
                    for region in regions
                ]
            )
        region_sums = _compute_prefix_sums(
            tokenizer, pa.array(passages, pa.list_(pa.large_string())).flatten()
        )
        trees = [
            _update_tree(tree, regions, list(islice(region_sums, len(regions))))
            for tree, regions in zip(trees, regions_by_doc)
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())}
            | _tree_columns(trees)
            | {
                "tokens_before": batch["n_tokens"],
                "reencoded_chars": [
                    sum(map(len, doc_passages)) for doc_passages in passages
                ],
            }
        )


def build_token_trees(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's `doc_id`, `text`, `tree` and `n_tokens`. Save the result for later use with `apply_edits`.

    Null text becomes an empty string with no tokens, and long texts are not truncated. Rows are processed
    independently, so null and duplicate ids pass through. Other columns are ignored, and empty input returns an
    empty result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(
        partial(
            _build_tree_batches, BroadcastTokenizer(docs.sparkSession, tokenizer_path)
        ),
        TREE_SCHEMA,
    )


def apply_edits(trees: DataFrame, edits: Column, tokenizer_path: str) -> DataFrame:
    """Apply edits to each text and its tree, adding `tokens_before` and `reencoded_chars`.

    `edits` is an array of (start, length, replacement), measured in zero-based code points of the stored text.
    Edits are applied in order of start, with ties in array order. Each range is clamped to the text bounds and
    trimmed where it overlaps earlier edits. A null array, edit or start is a no-op; a null length is treated as 0
    and a null replacement as empty. The tokenizer must be the one used to build the trees.
    """
    trees_with_edits = trees.select(
        "doc_id", "text", "tree", "n_tokens", edits.cast(EDITS_SCHEMA).alias("edits")
    )
    edit_partition = partial(
        _apply_edit_batches, BroadcastTokenizer(trees.sparkSession, tokenizer_path)
    )
    return trees_with_edits.mapInArrow(
        edit_partition, f"{TREE_SCHEMA}, tokens_before long, reencoded_chars long"
    )
