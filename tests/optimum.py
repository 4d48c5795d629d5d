"""Reference L2-regularized logistic regression, solved locally with a dense Newton's method."""

import numpy as np
import pandas as pd

from wheelsdown.columns import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES, SPLITS
from wheelsdown.sources.tables import get_table_path


def load_pandas_splits(data_dir: str) -> list[pd.DataFrame]:
    return [
        pd.read_parquet(get_table_path(data_dir, f"{split}_flights"))
        for split in SPLITS
    ]


class ReferenceModel:
    def __init__(self, train_df: pd.DataFrame, c_value=1.0, class_weight="balanced"):
        self.train, self.c_value = train_df, c_value
        self.keys = [
            (feature, value)
            for feature in CATEGORICAL_FEATURES
            for value in sorted(set(train_df[feature]))
        ]
        self.keys += [(name, "") for name in (*NUMERIC_FEATURES, "intercept")]
        self.labels = train_df[LABEL].to_numpy()
        balanced_weights = len(train_df) / (2 * np.bincount(self.labels))[self.labels]
        self.costs = c_value * (
            balanced_weights if class_weight else np.ones(len(train_df))
        )
        design = self.design(train_df)
        ridge = np.diag([1.0] * (len(self.keys) - 1) + [0.0])
        self.weights = np.zeros(len(self.keys))
        for _ in range(50):
            probs = 1 / (1 + np.exp(-design @ self.weights))
            gradient = (
                design.T @ (self.costs * (probs - self.labels)) + ridge @ self.weights
            )
            hessian = (
                design.T @ (design * (self.costs * probs * (1 - probs))[:, None])
                + ridge
            )
            step = np.linalg.solve(hessian, gradient)
            self.weights -= step
            if np.abs(step).max() < 1e-8:
                return
        raise AssertionError("Newton's method did not converge")

    def design(self, df: pd.DataFrame) -> np.ndarray:
        def encode_feature(feature, category):
            if feature == "intercept":
                return np.ones(len(df))
            if feature in CATEGORICAL_FEATURES:
                return df[feature] == category
            train_values = self.train[feature]
            return (df[feature] - train_values.mean()) / (train_values.std(ddof=0) or 1)

        return np.column_stack([encode_feature(*key) for key in self.keys]).astype(
            float
        )

    def objective(self, terms_df: pd.DataFrame | None = None) -> float:
        """Return the objective at the given coefficients, or at the optimum if none are given."""
        weights = self.weights if terms_df is None else self.weights_of(terms_df)
        margins = (1 - 2 * self.labels) * (self.design(self.train) @ weights)
        return weights[:-1] @ weights[:-1] / 2 + self.costs @ np.logaddexp(0, margins)

    def weights_of(self, terms_df: pd.DataFrame) -> np.ndarray:
        weight_by_key = dict(
            zip(zip(terms_df.feature, terms_df.category), terms_df.weight)
        )
        assert set(weight_by_key) == set(self.keys) and len(terms_df) == len(
            weight_by_key
        )
        return np.array([weight_by_key[key] for key in self.keys])

    def probabilities(self, df: pd.DataFrame) -> np.ndarray:
        return (1 + np.tanh(self.design(df) @ self.weights / 2)) / 2

    def assert_counts(self, metrics, test_df: pd.DataFrame) -> None:
        """Assert the confusion matrix matches this model's, except for scores near the threshold."""
        probs = self.probabilities(test_df)
        labels = test_df[LABEL].to_numpy()
        for label, n_pred_pos, n_pred_neg in (
            (1, metrics.tp, metrics.fn),
            (0, metrics.fp, metrics.tn),
        ):
            class_probs = probs[labels == label]
            assert (
                (class_probs > 0.5005).sum()
                <= n_pred_pos
                <= (class_probs > 0.4995).sum()
            )
            assert n_pred_pos + n_pred_neg == len(class_probs)
        assert metrics.test_rows == len(test_df)
