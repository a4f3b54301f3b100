"""Streaming inference on feed messages with a saved logistic regression model."""

from pyspark.sql import DataFrame, SparkSession

from catalytics.cleaning.rules import get_valid_readings
from catalytics.models.features import HAS_FEATURES, modelling_rows
from catalytics.models.logistic import LogisticModel
from catalytics.sources.tables import Table
from catalytics.streaming.job import StreamJob
from catalytics.streaming.updates import deduplicate_messages

SCORED_FIELDS = {
    "feed_id": "bigint",
    "track_id": "string",
    "probability": "double",
    "predicted": "int",
}


class HitScoring(StreamJob):
    """Appends one score for each valid message that has all features. Call ``train`` first."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.model_path = self.path("model")
        self.scores = Table(spark, self.path("scores"), SCORED_FIELDS)

    def train(self, tracks: DataFrame) -> None:
        """Fit and save the model unless one exists, so a resumed run scores with the same model."""
        if not Table(self.spark, self.model_path).live():
            LogisticModel.fit(modelling_rows(tracks)).save(self.spark, self.model_path)

    def prepare(self, stream: DataFrame) -> DataFrame:
        model = LogisticModel.load(self.spark, self.model_path)
        scored = model.score(get_valid_readings(stream).filter(HAS_FEATURES))
        return deduplicate_messages(scored.selectExpr(*SCORED_FIELDS))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.scores.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self.scores.read(self.scores.live())
