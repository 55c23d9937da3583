"""Array-based decision trees shared by the isolation forest and the boosted classifier."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from flowguard.functions.vectors import to_matrix, to_vectors
from flowguard.sources.artifacts import read_artifact
from flowguard.sources.store import TableStore

NODE_SCHEMA = "tree bigint, node bigint, feature bigint, threshold double, left bigint, value array<double>"

# A model is sent to every task, so its settings must not allow more nodes than this.
MAX_NODES = 2_000_000


class Tree(NamedTuple):
    """A binary tree rooted at node 0. Rows go to ``left + 1`` if the feature exceeds the threshold, else to ``left``.

    A leaf points to itself and has an infinite threshold. ``value`` has one row per node.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def leaves(self) -> np.ndarray:
        return np.flatnonzero(self.left == np.arange(len(self.left)))

    def depth(self) -> int:
        """Return the depth. Nodes are numbered breadth-first, so a level ends at the last child of earlier levels."""
        last_child = np.maximum.accumulate(self.left + (self.threshold < np.inf))
        depth, level_end = 0, 0
        while last_child[level_end] > level_end:
            depth = depth + 1
            level_end = last_child[level_end]
        return depth

    def walk(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row, given a contiguous matrix of shape (features, rows)."""
        row_count = columns.shape[1]
        flat_values = columns.ravel()
        row_indices = np.arange(row_count)
        offsets = self.feature * row_count
        node = self.left[0] + (columns[self.feature[0]] > self.threshold[0])
        # Indices are always in range; "wrap" just skips a NumPy bounds check that costs more than the lookup.
        for _ in range(self.depth() - 1):
            values = flat_values.take(
                offsets.take(node, mode="wrap") + row_indices, mode="wrap"
            )
            node = self.left.take(node, mode="wrap") + (
                values > self.threshold.take(node, mode="wrap")
            )
        return node

    def predict(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        return self.value.take(self.walk(columns), axis=0)


def check_model_size(num_trees: int, depth: int) -> None:
    if num_trees * 2 ** (depth + 1) > MAX_NODES:
        raise ValueError(
            f"{num_trees} trees of depth {depth} may have more than {MAX_NODES:,} nodes."
        )


def tree_to_table(tree_id: int, tree: Tree) -> pa.Table:
    """Convert a tree to an Arrow table with :data:`NODE_SCHEMA`."""
    node_ids = np.arange(len(tree.left))
    columns = {**tree._asdict(), "value": to_vectors(tree.value.astype(float))}
    return pa.table(
        {"tree": np.full_like(node_ids, tree_id), "node": node_ids, **columns}
    )


def trees_from_table(nodes: pa.Table) -> tuple[Tree, ...]:
    """Reconstruct trees from an Arrow table with :data:`NODE_SCHEMA`. Rows may be in any order."""
    nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
    tree_offsets = np.flatnonzero(nodes["node"].to_numpy() == 0)[1:]
    arrays = [
        *(nodes[name].to_numpy() for name in ("feature", "threshold", "left")),
        to_matrix(nodes["value"]),
    ]
    return tuple(
        Tree(*fields)
        for fields in zip(*(np.split(array, tree_offsets) for array in arrays))
    )


def save_trees(store: TableStore, name: str, trees: Sequence[Tree]) -> None:
    nodes = pa.concat_tables(
        tree_to_table(tree_id, tree) for tree_id, tree in enumerate(trees)
    ).combine_chunks()
    store.write(name, store.spark.createDataFrame(nodes).coalesce(1))


def load_trees(store: TableStore, name: str) -> tuple[Tree, ...]:
    return trees_from_table(read_artifact(store, name).toArrow())


def make_batch_scorer(
    score_fn: Callable[[np.ndarray], np.ndarray],
) -> Callable[[Column], Column]:
    """Build an Arrow UDF from ``score_fn``, which maps a feature-major matrix to one output row per flow.

    Null inputs are skipped and return null, so callers can score a subset of the rows.
    """

    @F.arrow_udf("array<double>")
    def score_batch(inputs: pa.Array) -> pa.Array:
        is_valid = inputs.is_valid().to_numpy(zero_copy_only=False)
        if not is_valid.any():
            return pa.nulls(len(inputs), pa.list_(pa.float64()))
        outputs = score_fn(np.ascontiguousarray(to_matrix(inputs.drop_null()).T))
        return to_vectors(outputs).take(
            pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        )

    return score_batch
