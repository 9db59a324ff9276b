"""A single random forest of fully grown trees, pooled across all series and scalable to any row count.

The trees share their top splits, which range-partition the rows into equal-sized cells by longest look-back revenue.
Within a cell, each tree is fully grown on its own bootstrap sample, as in Gieseke and Igel (2018). Each cell and fold
is an independent task, no rows are discarded, and the model is a table with one row per cell. Results do not depend
on input partitioning, row order or cluster size.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.models.base import model_udf
from tallycast.models.forest import (
    FOREST_SIZES,
    apply_forests,
    feature_matrix,
    feature_values,
    packed,
)
from tallycast.models.forest_trees import FOREST_SCHEMA, grow_forest
from tallycast.operators.features import FEATURES, LOOK_BACKS
from tallycast.operators.ordering import forward_fill, with_global_row_number
from tallycast.operators.sampling import SEED, random_sort_key
from tallycast.placement import broadcast_if_small, materialize, spread

CELL_ROWS = 4_000

_SPLIT_ORDER = list(dict.fromkeys([f"previous_{max(LOOK_BACKS)}", *FEATURES]))


def train_pooled_forest(
    rows: DataFrame,
    key: str,
    sizes: Sequence[int] = FOREST_SIZES,
    n_folds: int = 5,
    cell_rows: int = CELL_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Train a forest of the size with the best cross-validated R-squared; ties go to the first size listed.

    Returns one row per ``cell`` of at most ``cell_rows`` training rows, with its lower bound (``lowest``), ``n_trees``
    and ``forest``, including feature scaling. The result is empty if there are no training rows.
    """
    ranked_df = with_global_row_number(
        rows.select(key, "date", *FEATURES, "target"), *_SPLIT_ORDER, key, "date"
    )
    n_rows = max(ranked_df.count(), 1)
    cell = F.floor((F.col("place") - 1) * math.ceil(n_rows / cell_rows) / n_rows)
    cv_df = ranked_df.withColumns(
        {
            "cell": cell,
            "fold": F.pmod(random_sort_key(key, "folds", seed), F.lit(n_folds)),
        }
    )
    cells_df = materialize(packed(cv_df, ["cell"]))
    scores = dict(_mean_r_squared(cells_df, sizes, seed).collect())
    n_trees = max(sizes, key=lambda size: round(scores.get(size) or 0.0, 9))

    @model_udf(FOREST_SCHEMA)
    def fit_cell_forests(features: pd.Series, targets: pd.Series) -> pd.DataFrame:
        pairs = zip(features.map(feature_matrix), targets)
        return pd.DataFrame(
            [
                vars(grow_forest(matrix, target, "mse", n_trees, seed))
                for matrix, target in pairs
            ]
        )

    bound = F.array_min(
        F.transform(
            "days",
            lambda day: F.struct(*(day[name].alias(name) for name in _SPLIT_ORDER)),
        )
    )
    model = fit_cell_forests(feature_values(), "days.target")
    return spread(cells_df).select(
        "cell",
        bound.alias("lowest"),
        F.lit(n_trees).alias("n_trees"),
        model.alias("forest"),
    )


def _mean_r_squared(cells_df: DataFrame, sizes: Sequence[int], seed: int) -> DataFrame:
    """Compute cross-validated R-squared per size. Only the largest forest is trained; the rest use its first trees."""

    def score_fold(
        values: np.ndarray, target: np.ndarray, is_test: np.ndarray
    ) -> list[float]:
        features = feature_matrix(values)
        forest = grow_forest(
            features[~is_test], target[~is_test], "mse", max(sizes), seed
        )
        tree_predictions = forest.predict_each(features[is_test])
        return [
            np.square(tree_predictions[:size].mean(axis=0) - target[is_test]).sum()
            for size in sizes
        ]

    @model_udf("array<double>")
    def sum_squared_errors(
        features: pd.Series, targets: pd.Series, is_test: pd.Series
    ) -> pd.Series:
        return pd.Series(
            list(map(score_fold, features, targets, is_test)), dtype=object
        )

    tss_df = (
        cells_df.select(F.inline("days"))
        .groupBy("fold")
        .agg((F.var_pop("target") * F.count("*")).alias("spread"))
    )
    trials_df = cells_df.withColumn("fold", F.explode(F.array_distinct("days.fold")))
    trials_df = trials_df.withColumn(
        "held_out", F.transform("days.fold", lambda fold: fold == F.col("fold"))
    )
    return (
        spread(trials_df.where(F.array_contains("held_out", False)))
        .withColumn(
            "errors", sum_squared_errors(feature_values(), "days.target", "held_out")
        )
        .withColumn("size", F.lit(list(sizes)))
        .select("fold", F.inline(F.arrays_zip("size", "errors")))
        .join(tss_df, "fold")
        .groupBy("size")
        .agg(1 - F.sum(F.try_divide("errors", "spread")) / F.count_distinct("fold"))
    )


def apply_pooled_forest(rows: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``y_pred`` and ``n_trees`` to feature rows. Cell lookup is sort-based, so it scales to any cell count."""
    bounds_df = model_df.select("cell", "lowest.*")
    union_df = rows.unionByName(bounds_df, allowMissingColumns=True).withColumn(
        "is_row", F.col("cell").isNull()
    )
    assigned_df = forward_fill(
        union_df.withColumn("pool", F.lit(0)),
        ["pool"],
        [*_SPLIT_ORDER, "is_row"],
        "cell",
    )
    assigned_df = materialize(
        assigned_df.where("is_row").fillna({"cell": 0}).select(*rows.columns, "cell")
    )
    # New rows may be skewed towards a few cells, so salt each cell according to its row count and replicate its model.
    salts_df = materialize(
        assigned_df.groupBy("cell").agg(F.ceil(F.count("*") / CELL_ROWS).alias("parts"))
    )
    replica_df = model_df.join(salts_df, "cell").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    salted_df = assigned_df.join(
        broadcast_if_small(salts_df.join(model_df.select("cell", "n_trees"), "cell")),
        "cell",
    )
    salted_df = salted_df.withColumn("part", F.pmod(F.xxhash64(*rows.columns), "parts"))
    salted_df, replica_df = (
        df.withColumn("piece", F.struct("cell", "part"))
        for df in (salted_df, replica_df)
    )
    return apply_forests(salted_df, replica_df, "piece").select(
        *rows.columns, "y_pred", "n_trees"
    )
