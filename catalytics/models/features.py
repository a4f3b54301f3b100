"""Modelling rows, stratified splits and feature scaling for the hit prediction models.

Popularity is excluded from the features to avoid target leakage: the label is derived from it.
"""

from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import DataFrame

from catalytics.functions.sql import to_column_map, literal, to_aliased_columns
from catalytics.operators.sampling import stratified_split_expr
from catalytics.schema import MODEL_FEATURES

SEED = 42
TEST_FRACTION = Fraction(1, 5)

HAS_FEATURES = " AND ".join(f"{name} IS NOT NULL" for name in MODEL_FEATURES)
IS_COMPLETE = f"track_id IS NOT NULL AND {HAS_FEATURES}"
FEATURE_ARRAY = f"array({', '.join(f'double({name})' for name in MODEL_FEATURES)})"

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


def modelling_rows(tracks: DataFrame) -> DataFrame:
    """Select the id, features and label of complete tracks. Missing values are not imputed."""
    return tracks.filter(IS_COMPLETE).selectExpr("track_id", *MODEL_FEATURES, "is_hit")


def class_balance(df: DataFrame) -> DataFrame:
    """Return a single row with the modelling row count and the hit rate."""
    return df.agg(
        *to_aliased_columns(modelling_rows="count(*)", hit_rate="avg(is_hit)")
    )


def with_split(
    df: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a random 'train'/'test' ``split`` column, stratified by class to the nearest row."""
    split_index = stratified_split_expr(df, "track_id", "is_hit", [test_fraction], seed)
    return df.withColumns(
        to_column_map(split=f"if({split_index} = 0, 'test', 'train')")
    )


def with_fold(df: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a random 1-based ``fold`` column that divides each class evenly, to within one row."""
    boundaries = [Fraction(fold, num_folds) for fold in range(1, num_folds)]
    fold_index = stratified_split_expr(df, "track_id", "is_hit", boundaries, seed)
    return df.withColumns(to_column_map(fold=f"{fold_index} + 1"))


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and population standard deviation. ``rows`` is the training row count."""

    means: tuple[float, ...]
    deviations: tuple[float, ...]
    rows: int | None = field(default=None, compare=False)

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Scaler":
        """Compute the scaling statistics in a single pass."""
        # Rounding error would give a constant feature a nonzero stddev, so compare min and max.
        stat_exprs = (
            f"if(min({name}) < max({name}), array(avg({name}), stddev_pop({name})),"
            f" array(coalesce(min({name}), 0D), 0D))"
            for name in MODEL_FEATURES
        )
        row_count, *feature_stats = train_df.selectExpr("count(*)", *stat_exprs).first()
        return cls(*zip(*feature_stats), row_count)

    def scaled_array(self) -> str:
        """Return SQL for the standardised feature array. Constant features are only centred."""
        scaled_exprs = (
            f"({name} - {literal(mean)}) * {literal(1 / (stddev or 1))}"
            for name, mean, stddev in zip(MODEL_FEATURES, self.means, self.deviations)
        )
        return f"array({', '.join(scaled_exprs)})"
