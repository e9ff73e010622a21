"""Classification metrics, computed in a single pass over the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, try_divide, when

METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def compute_metrics(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    classes: Sequence[str],
    by: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1, grouped by the ``by`` columns.

    Also returns the ``reviews`` and ``correct`` counts and the flattened ``confusion`` matrix, ordered by actual
    then predicted class. Predictions outside ``classes`` count as incorrect. Metrics are null for empty input.
    This is a single aggregation, so it also supports streaming DataFrames.
    """
    y_true = col(label_col)
    y_pred = col(prediction_col)

    def count_where(condition: Column) -> Column:
        return coalesce(
            F.sum(when(condition, col(weight_col) if weight_col else 1)), lit(0)
        )

    cells = [
        count_where((y_true == actual) & (y_pred == predicted))
        for actual in classes
        for predicted in classes
    ]
    counts_df = df.groupBy(*by).agg(
        array(*cells).alias("confusion"),
        array(*[count_where(y_true == actual) for actual in classes]).alias("support"),
    )

    n_classes = len(classes)
    support = [col("support")[i] for i in range(n_classes)]
    true_positives = [col("confusion")[i * n_classes + i] for i in range(n_classes)]
    pred_counts = [
        sum(col("confusion")[row * n_classes + i] for row in range(n_classes))
        for i in range(n_classes)
    ]
    total, correct = sum(support), sum(true_positives)
    precision_sum = sum(
        n * _safe_divide(tp, n_pred)
        for n, tp, n_pred in zip(support, true_positives, pred_counts)
    )
    f1_sum = sum(
        n * _safe_divide(tp * 2, n + n_pred)
        for n, tp, n_pred in zip(support, true_positives, pred_counts)
    )
    return counts_df.select(
        *by,
        total.alias("reviews"),
        correct.alias("correct"),
        "confusion",
        try_divide(correct, total).alias("accuracy"),
        try_divide(precision_sum, total).alias("weighted_precision"),
        try_divide(correct, total).alias("weighted_recall"),
        try_divide(f1_sum, total).alias("weighted_f1"),
    )


def confusion(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Count ``reviews`` per confusion matrix cell, with each cell's share of its actual and predicted class.

    On the diagonal these shares are the class's recall and precision.
    """
    counts_df = df.groupBy(label_col, prediction_col).agg(count("*").alias("reviews"))
    return counts_df.withColumns(
        {
            "share_of_actual": col("reviews")
            / F.sum("reviews").over(Window.partitionBy(label_col)),
            "share_of_predicted": col("reviews")
            / F.sum("reviews").over(Window.partitionBy(prediction_col)),
        }
    )
