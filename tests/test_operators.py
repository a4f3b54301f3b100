"""Tests that skew-resistant operators match plain Python when one group spans many tasks."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, groupby

import numpy as np
import pandas as pd
import pytest

from catalytics.operators import sampling
from catalytics.operators.correlation import correlation_matrix
from catalytics.operators.grids import fill_missing_bins, create_local_df
from catalytics.operators.joins import with_group_minimum
from catalytics.operators.ordered import (
    SLICE_COL,
    number_rows,
    running_totals,
    slice_by_range,
    with_previous,
)
from catalytics.operators.quantiles import cumulative_value_counts, exact_quantiles
from catalytics.operators.ranking import get_page
from tests.support import make_df

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

_rng = random.Random(3)
ROWS = [
    (
        _rng.choice(["hot", "hot", "hot", None, f"rare {n % 40}"]),
        7 * n,
        _rng.randrange(50),
    )
    for n in range(600)
]


@pytest.fixture
def skewed(spark):
    return make_df(
        spark, ROWS, {"name": "string", "id": "bigint", "value": "bigint"}
    ).repartition(5)


def sorted_row_groups():
    sorted_rows = sorted(ROWS, key=lambda row: (str(row[0]), row[1]))
    return [list(rows) for _, rows in groupby(sorted_rows, key=lambda row: row[0])]


def test_slice_by_range_splits_hot_key_evenly(skewed):
    slice_sizes = Counter(
        row[SLICE_COL] for row in slice_by_range(skewed, ["name", "id"]).collect()
    )
    assert max(slice_sizes.values()) < len(ROWS) / 4


def test_rows_are_numbered_without_gaps(skewed):
    row_numbers = {
        row.id: row.position for row in number_rows(skewed, ["value", "id"]).collect()
    }
    sorted_rows = sorted(ROWS, key=lambda row: (row[2], row[1]))
    assert row_numbers == {
        row[1]: position for position, row in enumerate(sorted_rows, 1)
    }


def test_running_totals_cross_slice_boundaries(skewed):
    actual = running_totals(skewed, ["name"], ["id"], ["value"]).collect()
    expected = {}
    for rows in sorted_row_groups():
        sums = list(accumulate(row[2] for row in rows))
        expected |= {
            row[1]: (running_sum, sums[-1]) for row, running_sum in zip(rows, sums)
        }
    assert {row.id: (row.running_value, row.total_value) for row in actual} == expected


def test_running_totals_preserve_explicit_partition_count(skewed, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    coalesced, repartitioned = (
        running_totals(skewed, ["name"], ["id"], ["value"], n) for n in (None, 8)
    )
    partition_sizes = repartitioned.rdd.glom().map(len).collect()
    assert len(partition_sizes) == 8 and max(partition_sizes) < len(ROWS) * 2 / 3
    assert Counter(repartitioned.collect()) == Counter(coalesced.collect())


def test_lag_values_cross_slice_boundaries(skewed):
    actual = with_previous(skewed, ["name"], ["id"], ["value"]).collect()
    expected = {}
    for rows in sorted_row_groups():
        expected |= zip((row[1] for row in rows), [None, *(row[2] for row in rows)])
    assert {row.id: row.previous_value for row in actual} == expected


def test_group_minimum_is_added_to_every_row(skewed):
    actual = with_group_minimum(skewed, "name", "id", "lowest").collect()
    expected = [(row[1], rows[0][1]) for rows in sorted_row_groups() for row in rows]
    assert sorted((row.id, row.lowest) for row in actual) == sorted(expected)


@pytest.mark.parametrize("method", ["hazen", "linear"])
def test_quantiles_are_exact(skewed, method):
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99}
    quantiles = exact_quantiles(
        cumulative_value_counts(skewed, ["name"]), ["name"], probabilities, method
    )
    actual = {name: stats for name, *stats in quantiles.collect()}
    for rows in sorted_row_groups():
        expected = np.quantile(
            [row[2] for row in rows], list(probabilities.values()), method=method
        )
        assert actual[rows[0][0]] == pytest.approx([len(rows), *expected])


@pytest.mark.parametrize("digit_bits", [2, sampling.DIGIT_BITS])
def test_stratified_splits_have_exact_sizes_under_any_partitioning(
    skewed, monkeypatch, digit_bits
):
    monkeypatch.setattr(sampling, "DIGIT_BITS", digit_bits)
    labelled_df = skewed.selectExpr("id", "if(id = 0, 2, int(value < 5)) AS label")
    cumulative_fractions = [Fraction(1, 5), Fraction(1, 2)]

    def assign_splits(df, seed):
        split_expr = sampling.stratified_split_expr(
            df, "id", "label", cumulative_fractions, seed
        )
        return sorted(df.selectExpr("id", "label", f"{split_expr} AS part").collect())

    assignments = assign_splits(labelled_df, 42)
    for label in range(3):
        splits = [row.part for row in assignments if row.label == label]
        cumulative_sizes = [
            sum(split <= i for split in splits)
            for i in range(len(cumulative_fractions))
        ]
        assert cumulative_sizes == [
            round(len(splits) * fraction) for fraction in cumulative_fractions
        ]
    assert (
        assign_splits(labelled_df.repartition(2), 42)
        == assignments
        != assign_splits(labelled_df, 43)
    )


def test_correlations_use_complete_pairs_and_handle_constant_columns(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"a": rng.normal(size=200), "constant": 0.1, "single": np.nan})
    pdf["far"] = 1e9 + pdf.a + rng.normal(size=200)
    pdf["gappy"] = pdf.a.where(pdf.index % 3 == 0) ** 2
    pdf["flat_there"] = np.where(pdf.gappy.notna(), 0.3, pdf.a)
    pdf.loc[0, "single"] = 1.0
    correlations = correlation_matrix(
        spark.createDataFrame(pdf).replace(np.nan, None), list(pdf)
    )
    matrix = correlations.toPandas().pivot(
        index="column_a", columns="column_b", values="r"
    )
    expected = pdf.corr().loc[matrix.index, matrix.columns]
    np.testing.assert_allclose(matrix, expected, atol=1e-6)


def test_fill_missing_bins_returns_all_bins_for_empty_input(spark):
    empty_df = create_local_df(
        spark, [], {"bin": "int", "size": "bigint", "mean": "double"}
    )
    assert fill_missing_bins(empty_df, [], 2, ["size"]).collect() == [
        (0, 0, None),
        (1, 0, None),
    ]


def test_page_numbers_are_one_based(skewed):
    assert [row.id for row in get_page(skewed, ["id"], 2, 3).collect()] == [21, 28, 35]
    with pytest.raises(ValueError, match="positive"):
        get_page(skewed, ["id"], 0, 3)
