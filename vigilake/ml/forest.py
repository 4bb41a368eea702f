"""Decision trees stored as flat arrays, for vectorized traversal of all trees over a batch of rows.

Each row's `inputs` array holds its numeric values and category codes. Inputs are never one-hot encoded, so
traversal cost is independent of the number of categories.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vigilake.ml.features import NUMERIC_INPUTS
from vigilake.session import register_module_by_value

register_module_by_value(__name__)

TRAVERSAL_BATCH_SIZE = 64
SCAN_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as arrays with one entry per node.

    A row goes to the right child if its input at index `place` is in (`above`, `up_to`]. Leaves point to themselves.
    The size depends on the number and depth of the trees, not on the data volume.
    """

    depth: int
    roots: np.ndarray
    children: np.ndarray
    feature: np.ndarray
    place: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    value: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, depth: int) -> Forest:
        """Build a forest from a table with columns tree, node, left, right, feature, place, threshold and value.

        Nodes are numbered from 0 within each tree, and leaves have a negative feature index. A categorical split
        sends a row to the right child if its category code equals the split's feature index.
        """
        nodes = nodes.sort_values(["tree", "node"])
        node_index = np.arange(len(nodes))
        feature = nodes["feature"].to_numpy()
        root_index = node_index - nodes["node"].to_numpy()
        is_leaf = feature < 0
        is_categorical = feature >= len(NUMERIC_INPUTS)
        return cls(
            depth=depth,
            roots=node_index[node_index == root_index],
            children=np.column_stack(
                [
                    np.where(is_leaf, node_index, root_index + nodes[side])
                    for side in ("left", "right")
                ]
            ),
            feature=np.where(is_leaf, 0, feature),
            place=np.where(is_leaf, 0, nodes["place"]).astype(np.intp),
            above=np.where(is_categorical, feature - 1, nodes["threshold"]),
            up_to=np.where(is_categorical, feature, np.inf),
            value=nodes["value"].to_numpy(),
        )

    def levels(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's current node index in each tree, level by level from the roots to the leaves."""
        current_nodes = np.tile(self.roots, (len(inputs), 1))
        row_offsets = np.arange(len(inputs))[:, None] * inputs.shape[1]
        yield current_nodes
        for _ in range(self.depth):
            values = inputs.take(row_offsets + self.place.take(current_nodes))
            current_nodes = self.children.take(
                2 * current_nodes
                + (
                    (values > self.above.take(current_nodes))
                    & (values <= self.up_to.take(current_nodes))
                )
            )
            yield current_nodes

    def leaves(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's leaf index in each tree, equivalent to the last result of `levels`.

        Each split is evaluated on a whole column at once, which is faster for about 1,000 rows or more.
        """
        columns = np.ascontiguousarray(inputs.T)
        nodes = list(
            zip(
                *(
                    values.tolist()
                    for values in (*self.children.T, self.place, self.above, self.up_to)
                )
            )
        )
        node_id_type = np.min_scalar_type(
            np.diff(self.roots, append=len(nodes)).max()
        ).type

        def find_leaves(node: int, root: int) -> np.ndarray:
            left, right, input_index, lower_bound, upper_bound = nodes[node]
            if left == node:
                return node_id_type(node - root)
            goes_right = columns[input_index] > lower_bound
            if upper_bound < np.inf:
                goes_right &= columns[input_index] <= upper_bound
            left_leaves = find_leaves(left, root)
            # Branchless equivalent of `np.where` to select the left or right result.
            return left_leaves ^ (
                goes_right.view(np.uint8) * (left_leaves ^ find_leaves(right, root))
            )

        leaf_ids = np.empty((len(self.roots), len(inputs)), node_id_type)
        for tree, root in enumerate(self.roots.tolist()):
            leaf_ids[tree] = find_leaves(root, root)
        return np.ascontiguousarray(leaf_ids.T) + self.roots


def apply_to_inputs(
    function: Callable[[np.ndarray], np.ndarray], batch_size: int = TRAVERSAL_BATCH_SIZE
) -> Column:
    """Apply a matrix-to-matrix function to the `inputs` column in batches, using an Arrow UDF."""

    @F.arrow_udf("array<double>")
    def apply(inputs: pa.Array) -> pa.Array:
        matrix = inputs.flatten().to_numpy().reshape(len(inputs), -1)
        batches = np.split(matrix, range(batch_size, len(matrix), batch_size))
        results = np.concatenate([function(batch) for batch in batches])
        offsets = np.arange(0, results.size + 1, results.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, results.ravel())

    return apply("inputs")
