"""Tests for forest splits against exhaustive search, and for training, storage and scoring cost."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest

from catalytics.models import experiments, groves, trees
from catalytics.models.forest import Forest, ForestSettings
from catalytics.models.forest_nodes import forest_to_node_rows, publish_nodes
from catalytics.schema import MODEL_FEATURES
from catalytics.session import run_concurrently
from catalytics.sources import files
from catalytics.sources.scratch import get_checkpoint_dir

SMALL_FOREST = ForestSettings(trees=3, max_depth=4, groves=2)


def make_synthetic_rows(spark, num_rows):
    """Build training rows with 20 values per feature and a noisy label from energy and valence."""
    feature_exprs = (
        f"pmod(xxhash64('{name}', id), 20) / 20 AS {name}" for name in MODEL_FEATURES
    )
    label_expr = "int(pmod(xxhash64(id), 100) < 100 * energy * valence) AS is_hit"
    features_df = spark.range(num_rows).selectExpr(
        "id", "string(id) AS track_id", *feature_exprs
    )
    return features_df.selectExpr("*", label_expr).drop("id")


def impurity(labels):
    return labels.sum() * (1 - labels.mean())


def test_splits_scores_and_importances_match_exhaustive_search(spark, monkeypatch):
    for name, size in {
        "ROWS_PER_BLOCK": 100,
        "MIN_TASK_ROWS": 100,
        "NODES_PER_GROUP": 3,
    }.items():
        monkeypatch.setattr(groves, name, size)
    train_df = make_synthetic_rows(spark, 900)
    bin_edges = groves.compute_bin_edges(train_df, 1)
    (estimator,) = ForestSettings(trees=1, max_depth=5).estimators()
    no_sampling_params = {
        estimator.bootstrap: False,
        estimator.featureSubsetStrategy: "14",
    }
    forest = Forest(
        estimator.fit(
            groves.build_binned_blocks(train_df, 900, bin_edges, 3), no_sampling_params
        ),
        bin_edges,
    )
    nodes = {row.node: row for row in forest_to_node_rows(spark, forest).collect()}
    impurity_decrease = dict.fromkeys(MODEL_FEATURES, 0)

    def check_subtree(node, samples):
        labels = samples.is_hit.to_numpy()
        assert (node.draws, node.hits) == (len(samples), labels.sum())
        candidate_masks = (
            samples[name].to_numpy() <= n / 20
            for name in MODEL_FEATURES
            for n in range(20)
        )
        valid_masks = (
            mask for mask in candidate_masks if 5 <= mask.sum() <= len(samples) - 5
        )
        split_impurities = [
            impurity(labels[mask]) + impurity(labels[~mask]) for mask in valid_masks
        ]
        best_impurity = min(split_impurities, default=impurity(labels))
        if node.feature is None:
            assert node.depth == 5 or best_impurity == pytest.approx(impurity(labels))
            np.testing.assert_allclose(samples.probability, labels.mean())
            return
        left_mask = samples[node.feature].to_numpy() <= node.threshold
        assert impurity(labels[left_mask]) + impurity(
            labels[~left_mask]
        ) == pytest.approx(best_impurity)
        impurity_decrease[node.feature] += impurity(labels) - best_impurity
        check_subtree(nodes[2 * node.node], samples[left_mask])
        check_subtree(nodes[2 * node.node + 1], samples[~left_mask])

    check_subtree(nodes[1], forest.score(train_df).toPandas())
    expected_importances = {
        name: gain / sum(impurity_decrease.values())
        for name, gain in impurity_decrease.items()
    }
    assert dict(
        row[:2] for row in forest.importances(spark).collect()
    ) == pytest.approx(expected_importances)


def test_trees_are_independent_of_task_count(spark, monkeypatch):
    monkeypatch.setattr(groves, "ROWS_PER_BLOCK", 200)
    single_task_forest = Forest.fit(make_synthetic_rows(spark, 2000), SMALL_FOREST)
    monkeypatch.setattr(groves, "MIN_TASK_ROWS", 700)
    monkeypatch.setattr(groves, "MAX_TASK_ROWS", 700)
    multi_task_forest = Forest.fit(make_synthetic_rows(spark, 2000), SMALL_FOREST)
    assert [tree.tobytes() for tree in multi_task_forest.trees] == [
        tree.tobytes() for tree in single_task_forest.trees
    ]
    assert len({tree.tobytes() for tree in multi_task_forest.trees}) == 3


def test_fit_checkpoints_about_one_byte_per_value(spark):
    bytes_before = files.count_bytes(spark, get_checkpoint_dir(spark))
    Forest.fit(make_synthetic_rows(spark, 30_000), SMALL_FOREST)
    assert (
        files.count_bytes(spark, get_checkpoint_dir(spark)) - bytes_before < 30_000 * 16
    )


def test_bootstrap_uses_full_dataset_above_one_million_rows(spark, tmp_path):
    num_rows = 1_050_000
    nodes_df = publish_nodes(
        make_synthetic_rows(spark, num_rows),
        str(tmp_path),
        ForestSettings(2, 1, groves=1),
    )
    root_sample_counts = [root.draws for root in nodes_df.where("node = 1").collect()]
    assert root_sample_counts == pytest.approx(
        [num_rows, num_rows], abs=6 * np.sqrt(num_rows)
    )


@pytest.mark.parametrize("depth", [0, 2])
def test_pruned_forest_matches_forest_trained_to_same_depth(spark, depth):
    train_df = make_synthetic_rows(spark, 2000)
    pruned = Forest.fit(train_df, SMALL_FOREST).cut_back(depth)
    expected = Forest.fit(train_df, replace(SMALL_FOREST, max_depth=depth))
    assert [tree.tobytes() for tree in pruned.trees] == [
        tree.tobytes() for tree in expected.trees
    ]


def test_depth_search_trains_once_at_max_depth(spark):
    with patch.object(Forest, "grow", wraps=Forest.grow) as grow_spy:
        results_df = experiments.search_forest_depth(
            make_synthetic_rows(spark, 500), (3, 1), SMALL_FOREST
        )
    assert [call.args[1].max_depth for call in grow_spy.call_args_list] == [3]
    assert sorted(row[:3] for row in results_df.collect()) == [
        (1, 500, 100),
        (3, 500, 100),
    ]


def test_scoring_requires_no_shuffle_or_sort(spark, capsys):
    train_df = make_synthetic_rows(spark, 500)
    Forest.fit(train_df, SMALL_FOREST).score(train_df).explain()
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan
        and "Sort" not in plan
        and plan.count("ArrowEvalPython") == 1
    )


def make_random_tree(rng, max_depth):
    """Build a tree with random splits and leaves at every depth from 2 to ``max_depth``."""
    nodes = [[0, 0]]
    for node_index, node in enumerate(nodes):
        if node[1] < max_depth and node_index % 5 != 4:
            node[0] = len(nodes)
            nodes += [[0, node[1] + 1], [0, node[1] + 1]]
    tree = np.zeros(len(nodes), trees.NODE_DTYPE)
    tree["left"] = [left for left, _ in nodes]
    tree["feature"] = rng.integers(len(MODEL_FEATURES), size=len(tree))
    tree["bin"] = rng.integers(trees.BINS - 1, size=len(tree))
    return tree


@pytest.mark.parametrize(
    ("depth", "look_ups"), [(0, 0), (2, 2), (3, 0), (7, 0), (12, 5)]
)
def test_bitmap_traversal_skips_upper_level_lookups_and_matches_naive_traversal(
    depth, look_ups
):
    rng = np.random.default_rng(depth)
    tree = make_random_tree(rng, 12)
    cells = rng.integers(
        2 * trees.BINS, size=(1001, len(MODEL_FEATURES)), dtype=np.uint8
    )

    def traverse_row(row):
        node_index = 0
        for _ in range(depth):
            left, feature, split_bin, *_ = tree[node_index].item()
            node_index = (
                left + int(row[feature] // 2 > split_bin) if left else node_index
            )
        return node_index

    row_indices = np.arange(0, len(cells), 2)
    plan = trees.build_traversal_plan(trees.pack_nodes(tree), depth)
    row_offsets = row_indices * len(MODEL_FEATURES)
    node_indices = trees.traverse_tree(
        plan, cells.ravel(), trees.build_split_bitmaps(cells), row_indices, row_offsets
    )
    assert (node_indices.tolist(), plan[-1]) == (
        list(map(traverse_row, cells[row_indices])),
        look_ups,
    )


def test_tasks_per_level_depend_on_row_count_not_shuffle_partitions(
    spark, configure, as_on_a_cluster
):
    train_df = make_synthetic_rows(spark, 2000)
    blocks_df = groves.build_binned_blocks(
        train_df, 2000, groves.compute_bin_edges(train_df, 1), 1
    )
    configure({"spark.sql.shuffle.partitions": "50"})
    (estimator,) = ForestSettings(trees=20, max_depth=3, groves=1).estimators()

    def fit():
        spark.sparkContext.setJobGroup("levels", "three levels of a grove")
        estimator.fit(blocks_df)

    run_concurrently(spark, [fit])
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("levels"))
    assert {
        tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds
    } == {1}
