"""The main model: a random forest that splits on Gini impurity and averages leaf hit rates.

The trees are independent, so they are trained in concurrent groups. While one group selects its
splits, the executors compute histograms for the others.

MLlib's forest stores a sample weight and a node id per row and tree, and several objects per node.
It is too slow to fit, save and score with deep trees on millions of rows, so this implementation
stores trees as flat arrays.
"""

import math
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalytics.functions.sql import to_column_map
from catalytics.models.evaluation import with_prediction
from catalytics.models.features import HAS_FEATURES, SEED
from catalytics.models.groves import (
    TreeGroupEstimator,
    compute_bin_edges,
    build_binned_blocks,
)
from catalytics.models.trees import (
    NODE_DTYPE,
    cut_back,
    traverse_tree,
    compute_feature_importances,
    get_level_end_offsets,
    build_traversal_plan,
    pack_nodes,
    build_split_bitmaps,
    bin_features,
)
from catalytics.operators.grids import create_local_df
from catalytics.operators.ranking import top_n
from catalytics.operators.sampling import stratified_split_expr
from catalytics.schema import MODEL_FEATURES
from catalytics.session import run_concurrently
from catalytics.sources.tables import TableSet

_VOTE_COLUMN = "_vote"


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    A node needs at least ``min_split_rows`` samples to be split. Each child needs at least
    ``min_leaf_rows``, which defaults to half as many.

    Training uses all rows unless ``max_training_rows`` is set. Larger inputs are then downsampled
    by a hash of the id, stratified by class.
    """

    trees: int = 200
    max_depth: int = 15
    min_split_rows: int = 10
    seed: int = SEED
    groves: int = 8
    max_training_rows: int | None = None
    min_leaf_rows: int | None = None

    def estimators(self) -> list[TreeGroupEstimator]:
        """Divide the trees into groups and return an independently seeded estimator for each."""
        rng = random.Random(self.seed)
        return [
            TreeGroupEstimator(
                numTrees=len(range(group_index, self.trees, self.groves)),
                maxDepth=self.max_depth,
                minInstancesToSplit=self.min_split_rows,
                minInstancesPerNode=self.min_leaf_rows
                or math.ceil(self.min_split_rows / 2),
                featureSubsetStrategy=str(math.isqrt(len(MODEL_FEATURES))),
                bootstrap=True,
                seed=rng.getrandbits(62),
            )
            for group_index in range(min(self.groves, self.trees))
        ]


class Forest:
    """A fitted random forest. Its settings bound its size, regardless of the training set size."""

    def __init__(self, trees: Sequence[np.ndarray], edges: Sequence[np.ndarray]):
        self.trees, self.edges = list(trees), list(edges)

    @classmethod
    def fit(
        cls, train_df: DataFrame, settings: ForestSettings = ForestSettings()
    ) -> "Forest":
        """Fit each tree on its own bootstrap sample. Empty input gives a forest with no trees."""
        return cls.grow(select_training_examples(train_df, settings), settings)

    @classmethod
    def grow(cls, examples: DataFrame, settings: ForestSettings) -> "Forest":
        """Fit on the output of ``select_training_examples``, which can be reused across forests."""
        spark = examples.sparkSession
        row_count = examples.count()
        edges = compute_bin_edges(examples, settings.seed)
        estimators = settings.estimators()
        if not (row_count and estimators):
            return cls([], edges)
        target_partitions = math.ceil(
            2 * spark.sparkContext.defaultParallelism / len(estimators)
        )
        blocks = build_binned_blocks(examples, row_count, edges, target_partitions)
        tree_groups = run_concurrently(
            spark, (partial(estimator.fit, blocks) for estimator in estimators)
        )
        return cls([tree for group in tree_groups for tree in group], edges)

    def cut_back(self, max_depth: int) -> "Forest":
        """Prune to ``max_depth``. Equivalent to refitting, as no split depends on deeper ones."""
        return Forest([cut_back(tree, max_depth) for tree in self.trees], self.edges)

    def score(self, tracks: DataFrame) -> DataFrame:
        """Add ``probability`` and ``predicted`` columns, both null if any feature is missing."""
        # Skip trees with an empty bootstrap sample, which can occur on very small training sets.
        predictors = [
            (
                build_traversal_plan(
                    pack_nodes(tree), len(get_level_end_offsets(tree)) - 1
                ),
                tree["hits"] / tree["draws"],
            )
            for tree in self.trees
            if tree["draws"][0]
        ]
        if not predictors:
            return with_prediction(tracks, f"if({HAS_FEATURES}, 0D, NULL)")
        predictors_bc = tracks.sparkSession.sparkContext.broadcast(predictors)
        edges = self.edges

        @F.arrow_udf("double")
        def predict_probability(*features: pa.Array) -> pa.Array:
            binned = bin_features(features, edges)
            row_indices = np.arange(len(binned))
            batch = (
                binned.ravel(),
                build_split_bitmaps(binned),
                row_indices,
                row_indices * len(features),
            )
            probabilities = (
                hit_rates.take(traverse_tree(plan, *batch))
                for plan, hit_rates in predictors_bc.value
            )
            return pa.array(sum(probabilities) / len(predictors_bc.value))

        scored_df = tracks.withColumn(
            _VOTE_COLUMN, predict_probability(*MODEL_FEATURES)
        )
        return with_prediction(
            scored_df, f"if({HAS_FEATURES}, {_VOTE_COLUMN}, NULL)"
        ).drop(_VOTE_COLUMN)

    def importances(self, spark: SparkSession) -> DataFrame:
        """Rank the features by normalised impurity decrease and flag the top five."""
        num_features = len(MODEL_FEATURES)
        totals = sum(
            (compute_feature_importances(tree, num_features) for tree in self.trees),
            np.zeros(num_features),
        )
        rows = list(zip(MODEL_FEATURES, (totals / (totals.sum() or 1)).tolist()))
        importances_df = create_local_df(
            spark, rows, {"feature": "string", "importance": "double"}
        )
        return (
            top_n(importances_df, [F.desc("importance"), "feature"], len(rows))
            .select("feature", "importance", "position")
            .withColumns(to_column_map(in_top_5="position <= 5"))
        )

    def packed(self, spark: SparkSession) -> DataFrame:
        """Serialise each tree to a row with a 1-based ``tree`` id and its ``nodes`` as bytes."""
        trees_bc = spark.sparkContext.broadcast(self.trees)

        def serialise_trees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tree_index in batch["id"].to_pylist():
                    node_bytes = trees_bc.value[tree_index].tobytes()
                    yield pa.record_batch(
                        {"tree": [tree_index + 1], "nodes": [node_bytes]}
                    )

        return spark.range(len(self.trees)).mapInArrow(
            serialise_trees, "tree long, nodes binary"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest to ``path``, overwriting any existing model."""
        edges = pa.array(
            [feature_edges.tolist() for feature_edges in self.edges],
            pa.list_(pa.float64()),
        )
        bins_df = spark.createDataFrame(
            pa.table({"feature": MODEL_FEATURES, "edges": edges})
        )
        TableSet(spark, path).replace({"trees": self.packed(spark), "bins": bins_df})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load the forest most recently saved to ``path``."""
        tables = TableSet(spark, path).read(["trees", "bins"])
        edges = dict(tables["bins"].collect())
        return cls(
            [
                np.frombuffer(node_bytes, NODE_DTYPE)
                for _, node_bytes in sorted(tables["trees"].toLocalIterator())
            ],
            [np.array(edges[name], float) for name in MODEL_FEATURES],
        )


def select_training_examples(
    train_df: DataFrame, settings: ForestSettings
) -> DataFrame:
    """Select ids, features and labels, downsampling to ``max_training_rows`` if it is set."""
    max_rows = settings.max_training_rows
    if max_rows is not None and (row_count := train_df.count()) > max_rows:
        # Use a new seed: under the train/test split's seed, training row hashes are not uniform.
        fraction = Fraction(max_rows, row_count)
        split_index = stratified_split_expr(
            train_df, "track_id", "is_hit", [fraction], settings.seed + 1
        )
        train_df = train_df.filter(f"{split_index} = 0")
    return train_df.select("track_id", *MODEL_FEATURES, "is_hit").fillna(
        0, list(MODEL_FEATURES)
    )
