"""Export a random forest as a node table that other tools can audit or score with.

The minimum split size is applied exactly: smaller nodes are never split, but a child needs only one
sample. Each task expands its own trees into rows, so the nodes are written without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from catalytics.models.forest import Forest, ForestSettings
from catalytics.models.trees import BINS, NODE_DTYPE
from catalytics.schema import MODEL_FEATURES, to_ddl
from catalytics.sources.tables import Table

NODE_FIELDS = {
    "tree": "int",
    "node": "int",
    "depth": "int",
    "feature": "string",
    "threshold": "double",
    "draws": "bigint",
    "hits": "bigint",
}


def publish_nodes(
    train_df: DataFrame, path: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit the forest and overwrite the table at ``path`` with one row per tree and node.

    Tree ids start at 1, and node 1 is the root. Node k routes rows whose ``feature`` is at most its
    ``threshold`` to node 2k and the rest to 2k + 1; both columns are null for leaves. ``draws`` is
    the number of bootstrap sample rows that reach a node, and ``hits`` is how many are hits.
    """
    spark = train_df.sparkSession
    forest = Forest.fit(train_df, replace(settings, min_leaf_rows=1))
    return Table(spark, path).replace(forest_to_node_rows(spark, forest))


def forest_to_node_rows(spark: SparkSession, forest: Forest) -> DataFrame:
    """Convert any fitted forest to the node rows that ``publish_nodes`` writes."""
    thresholds = np.array(
        [np.pad(edges, (0, BINS - len(edges))) for edges in forest.edges]
    )

    def tree_to_batch(tree_id: int, tree: np.ndarray) -> pa.RecordBatch:
        is_leaf = tree["left"] == 0
        ids_by_level = [np.ones(1, np.int32)]
        offset = 0
        while level_size := len(ids_by_level[-1]):
            parent_ids = ids_by_level[-1][~is_leaf[offset : offset + level_size]]
            ids_by_level.append(np.c_[2 * parent_ids, 2 * parent_ids + 1].ravel())
            offset += level_size
        return pa.record_batch(
            {
                "tree": np.full(len(tree), tree_id, np.int32),
                "node": np.concatenate(ids_by_level),
                "depth": np.arange(len(ids_by_level), dtype=np.int32).repeat(
                    list(map(len, ids_by_level))
                ),
                "feature": pa.array(MODEL_FEATURES).take(
                    pa.array(tree["feature"], mask=is_leaf)
                ),
                "threshold": pa.array(
                    thresholds[tree["feature"], tree["bin"]], mask=is_leaf
                ),
                "draws": tree["draws"].copy(),
                "hits": tree["hits"].copy(),
            }
        )

    def deserialise_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_id, node_bytes in zip(*batch.columns):
                yield tree_to_batch(
                    tree_id.as_py(), np.frombuffer(node_bytes.as_buffer(), NODE_DTYPE)
                )

    return forest.packed(spark).mapInArrow(deserialise_trees, to_ddl(NODE_FIELDS))
