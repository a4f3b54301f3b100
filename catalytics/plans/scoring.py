"""Batch scoring: predict which of an export's new tracks are hits using a saved random forest."""

from pyspark.sql import DataFrame

from catalytics.models.features import HAS_FEATURES, modelling_rows
from catalytics.models.forest import Forest, ForestSettings
from catalytics.plans.merges import find_new_tracks
from catalytics.sources.tables import Table


def train_forest(
    tracks: DataFrame, model_path: str, settings: ForestSettings = ForestSettings()
) -> None:
    """Fit the random forest on the full catalogue and save it, replacing any previous model."""
    Forest.fit(modelling_rows(tracks), settings).save(tracks.sparkSession, model_path)


def score_new_tracks(
    tracks: DataFrame, listings: DataFrame, model_path: str, output: str
) -> DataFrame:
    """Overwrite the table at ``output`` with the saved model's prediction for each new track.

    Tracks with a missing feature are included with ``scorable`` set to false.
    """
    spark = tracks.sparkSession
    scores = (
        Forest.load(spark, model_path)
        .score(find_new_tracks(tracks, listings))
        .selectExpr(
            "track_id",
            "is_hit",
            f"{HAS_FEATURES} AS scorable",
            "probability",
            "predicted",
        )
    )
    return Table(spark, output).replace(scores)
