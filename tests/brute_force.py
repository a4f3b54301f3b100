"""NumPy reference implementations used to verify the distributed models."""

import numpy as np
import pandas as pd

from catalytics.schema import MODEL_FEATURES

FEATURES = list(MODEL_FEATURES)


def modelling_rows(data_dir):
    """Load the tracks that have an id and all features, indexed by ``track_id``."""
    tracks = pd.read_parquet(f"{data_dir}/tracks.parquet")
    return tracks.dropna(subset=["track_id", *FEATURES]).set_index("track_id")


def auc(labels, scores):
    """Compute ROC AUC as the fraction of (hit, non-hit) pairs ranked correctly; ties count half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def best_single_auc(df):
    """Return the highest AUC achieved by any single feature, ranked in either direction."""
    return max(0.5 + abs(auc(df.is_hit, df[name]) - 0.5) for name in FEATURES)


def standardise(df, train_df):
    """Standardise the features of ``df`` with the training set's mean and standard deviation."""
    std = train_df[FEATURES].std(ddof=0).where(train_df[FEATURES].nunique() > 1, 1)
    return ((df[FEATURES] - train_df[FEATURES].mean()) / std).to_numpy(float)


def fit_reference_logistic(train_df):
    """Fit logistic regression by Newton's method and return the 14 coefficients and intercept."""
    inputs = np.c_[standardise(train_df, train_df), np.ones(len(train_df))]
    penalty = np.diag([1.0] * len(FEATURES) + [0.0])
    weights = np.zeros(len(penalty))
    for _ in range(30):
        probs = 1 / (1 + np.exp(-inputs @ weights))
        gradient = inputs.T @ (probs - train_df.is_hit.to_numpy()) + penalty @ weights
        weights -= np.linalg.solve(
            inputs.T * (probs * (1 - probs)) @ inputs + penalty, gradient
        )
    return weights


def predict_logistic_probabilities(df, train_df):
    """Fit the reference model on ``train_df`` and return its hit probabilities for ``df``."""
    *coefficients, intercept = fit_reference_logistic(train_df)
    return 1 / (1 + np.exp(-standardise(df, train_df) @ coefficients - intercept))
