"""One tuned random forest per series, predicting 30-day revenue directly from the look-back features.

A series has only one feature row per day, so its rows are collected into a single array. Each combination of
series, criterion and fold is then an independent fit that Spark distributes across the cluster.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.models.base import model_udf
from tallycast.models.forest_trees import FOREST_SCHEMA, Forest, grow_forest
from tallycast.operators.features import FEATURES
from tallycast.placement import spread

FOREST_SIZES = (10, 15, 20, 25)


@dataclass(frozen=True)
class ForestSearch:
    """A grid search over split criteria and forest sizes, scored by cross-validated R-squared."""

    criteria: tuple[str, ...] = ("mse", "mae")
    sizes: tuple[int, ...] = FOREST_SIZES
    folds: int = 5
    seed: int = 42

    def cross_validate(
        self, df: DataFrame, keys: Sequence[str], order_by: Column | str = "date"
    ) -> DataFrame:
        """Compute ``r2`` per series, ``criterion``, ``n_trees`` and ``fold``; folds are contiguous in ``order_by``.

        ``is_best`` flags each series' highest ``mean_r2``. Ties go to the earlier criterion, then to fewer
        trees. Only the largest forest is trained; smaller sizes are scored using its first ``n_trees`` trees.
        """

        @model_udf("array<double>")
        def score_folds(
            features: pd.Series,
            target: pd.Series,
            is_test: pd.Series,
            criterion: pd.Series,
        ) -> pd.Series:
            return pd.Series(
                list(map(self._score_fold, features, target, is_test, criterion)),
                dtype=object,
            )

        fold = F.ntile(self.folds).over(
            Window.partitionBy(*keys).orderBy(order_by, "date")
        )
        trials_df = (
            packed(
                df.select(*keys, "date", *FEATURES, "target", fold.alias("fold")), keys
            )
            .withColumn("criterion", F.explode(F.lit(list(self.criteria))))
            .withColumn("fold", F.explode(F.array_distinct("days.fold")))
        )
        is_test = F.transform("days.fold", lambda fold: fold == F.col("fold"))
        fold_dates = F.filter("days", lambda day: day["fold"] == F.col("fold"))["date"]
        fold_cols = {
            "fold_start": F.array_min(fold_dates),
            "fold_rows": F.size(fold_dates),
        }
        score_cols = {
            "n_trees": F.lit(list(self.sizes)),
            "r2": score_folds(feature_values(), "days.target", is_test, "criterion"),
        }
        candidate_window = Window.partitionBy(*keys, "criterion", "n_trees").orderBy(
            "fold"
        )
        rank_window = Window.partitionBy(*keys).orderBy(
            F.desc("mean_r2"),
            F.array_position(F.lit(list(self.criteria)), F.col("criterion")),
            "n_trees",
        )
        return (
            spread(trials_df)
            .withColumns(fold_cols | score_cols)
            .select(
                *keys,
                "criterion",
                "fold",
                *fold_cols,
                F.inline(F.arrays_zip(*score_cols))
            )
            .withColumn(
                "mean_r2",
                F.avg("r2").over(candidate_window.rowsBetween(-self.folds, self.folds)),
            )
            .withColumn("is_best", F.rank().over(rank_window) == 1)
        )

    def fit_best(
        self, df: DataFrame, keys: Sequence[str], order_by: Column | str = "date"
    ) -> DataFrame:
        """Return each series' best ``criterion`` and ``n_trees``, with the ``forest`` refitted on all its rows."""

        @model_udf(FOREST_SCHEMA)
        def fit_forest(
            features: pd.Series,
            target: pd.Series,
            criterion: pd.Series,
            size: pd.Series,
        ) -> pd.DataFrame:
            forests = map(
                self._grow, features.map(feature_matrix), target, criterion, size
            )
            return pd.DataFrame([vars(forest) for forest in forests])

        best_params_df = self.cross_validate(df, keys, order_by).where(
            "is_best AND fold = 1"
        )
        training_df = packed(df.select(*keys, "date", *FEATURES, "target"), keys).join(
            best_params_df, list(keys)
        )
        forest = fit_forest(feature_values(), "days.target", "criterion", "n_trees")
        return spread(training_df).select(
            *keys, "criterion", "n_trees", forest.alias("forest")
        )

    def _grow(
        self, features: np.ndarray, target: np.ndarray, criterion: str, n_trees: int
    ) -> Forest:
        return grow_forest(features, target, criterion, n_trees, self.seed)

    def _score_fold(
        self,
        values: np.ndarray,
        target: np.ndarray,
        is_test: np.ndarray,
        criterion: str,
    ) -> list[float]:
        features = feature_matrix(values)
        forest = self._grow(
            features[~is_test], target[~is_test], criterion, max(self.sizes)
        )
        tree_predictions = forest.predict_each(features[is_test])
        return [
            _r_squared(target[is_test], tree_predictions[:size].mean(axis=0))
            for size in self.sizes
        ]


def apply_forests(
    df: DataFrame, models_df: DataFrame, key: str, output_col: str = "y_pred"
) -> DataFrame:
    """Add predictions from each series' ``forest`` to its feature rows. Expects at most one row per series and date.

    Rows of a series without a model are dropped.
    """

    @model_udf("array<double>")
    def predict(forests: pd.DataFrame, features: pd.Series) -> pd.Series:
        pairs = zip(forests.to_dict("records"), features)
        return pd.Series(
            [
                Forest(**forest).predict(feature_matrix(values))
                for forest, values in pairs
            ],
            dtype=object,
        )

    return (
        packed(df, [key])
        .join(models_df.select(key, "forest"), key)
        .select(key, "days", predict("forest", feature_values()).alias(output_col))
        .select(key, F.inline(F.arrays_zip("days", output_col)))
        .select(key, "days.*", output_col)
    )


def packed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and collect each group's rows into ``days``, an array of structs sorted by date."""
    day_struct = F.struct(
        "date", *(name for name in df.columns if name not in (*keys, "date"))
    )
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(day_struct)).alias("days"))


def feature_values() -> Column:
    """Flatten the features in ``days`` into one array, which ``feature_matrix`` reshapes on the executor."""
    return F.concat(*(F.col("days")[name] for name in FEATURES))


def feature_matrix(values: np.ndarray) -> np.ndarray:
    return values.reshape(len(FEATURES), -1).T


def _r_squared(actual: np.ndarray, predicted: np.ndarray) -> float:
    """Compute R-squared. Constant targets have zero variance, so they score 1 if the predictions match, else 0."""
    if np.ptp(actual) == 0:
        return float(np.allclose(actual, predicted, rtol=1e-12, atol=0))
    return 1 - np.mean((actual - predicted) ** 2) / actual.var()
