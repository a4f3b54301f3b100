"""The baseline model: L2-regularised logistic regression on standardised features."""

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalytics.functions.sql import to_column_map, literal
from catalytics.models.evaluation import with_prediction
from catalytics.models.features import Scaler
from catalytics.operators.grids import create_local_df
from catalytics.schema import MODEL_FEATURES
from catalytics.sources.tables import Table

MAX_ITERATIONS = 500
TOLERANCE = 1e-8

_INTERCEPT = "intercept"
_TERM_FIELDS = {
    "term": "string",
    "mean": "double",
    "sd": "double",
    "coefficient": "double",
}


def hit_probability_expr(weight_exprs: Iterable[str]) -> str:
    """Return SQL for the hit probability given the model weights; null if a feature is missing."""
    intercept, *coefficients = weight_exprs
    terms = (f"{coef} * {name}" for coef, name in zip(coefficients, MODEL_FEATURES))
    return f"1 / (1 + exp(-({' + '.join([intercept, *terms])})))"


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression that scores with a SQL expression and is saved as a table."""

    scaler: Scaler
    coefficients: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(cls, train_df: DataFrame, penalty: float = 1.0) -> "LogisticModel":
        """Minimise the summed log loss plus ``penalty`` / 2 times the squared coefficients.

        Empty or single-class input gives a constant model with an infinite intercept.
        """
        scaler = Scaler.fit(train_df)
        if not scaler.rows:
            return cls(scaler, (0.0,) * len(MODEL_FEATURES), -math.inf)
        estimator = LogisticRegression(
            labelCol="is_hit",
            family="binomial",
            # MLlib averages the loss over the rows, so divide the penalty by the row count too.
            regParam=penalty / scaler.rows,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        )
        features = array_to_vector(F.expr(scaler.scaled_array())).alias("features")
        model = estimator.fit(train_df.select(features, "is_hit"))
        return cls(
            scaler, tuple(model.coefficients.toArray().tolist()), model.intercept
        )

    @property
    def saw_both_classes(self) -> bool:
        """Whether the training data contained both classes."""
        return math.isfinite(self.intercept)

    def weights(self) -> list[float]:
        """Return the intercept and coefficients, converted to apply to unscaled features."""
        unscaled_coefs = [
            coef / (stddev or 1)
            for coef, stddev in zip(self.coefficients, self.scaler.deviations)
        ]
        return [
            self.intercept
            - sum(coef * mean for coef, mean in zip(unscaled_coefs, self.scaler.means)),
            *unscaled_coefs,
        ]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``predicted`` columns to a batch or streaming DataFrame."""
        return with_prediction(df, hit_probability_expr(map(literal, self.weights())))

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return each term's scaling, coefficient and odds ratio per standard deviation."""
        feature_rows = zip(
            MODEL_FEATURES, self.scaler.means, self.scaler.deviations, self.coefficients
        )
        rows = [*feature_rows, (_INTERCEPT, None, None, self.intercept)]
        terms_df = create_local_df(spark, rows, _TERM_FIELDS)
        return terms_df.withColumns(to_column_map(odds_ratio="exp(coefficient)"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        Table(spark, path).replace(self.terms(spark).coalesce(1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        """Load the model most recently saved to ``path``."""
        terms = {
            term: values
            for term, *values in Table(spark, path, _TERM_FIELDS).read().collect()
        }
        means, stddevs, coefficients = zip(*(terms[name] for name in MODEL_FEATURES))
        return cls(Scaler(means, stddevs), coefficients, terms[_INTERCEPT][-1])
