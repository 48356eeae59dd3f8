"""Classification metrics that compare predictions with gold labels. Each report is a single aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

BINARY = (0, 1)


def accuracy_by_method(
    df: DataFrame, label_col: str, prediction_cols: Mapping[str, str]
) -> DataFrame:
    """Return ``n_gold``, ``n_correct`` and ``accuracy`` per method, given each method's prediction column."""
    method_counts = [
        struct(
            lit(method).alias("method"),
            count("*").alias("n_gold"),
            count_if(col(prediction_col) == col(label_col)).alias("n_correct"),
        )
        for method, prediction_col in prediction_cols.items()
    ]
    return _aggregate_to_rows(df, method_counts).withColumn(
        "accuracy", try_divide("n_correct", "n_gold")
    )


def accuracy_by_group(
    df: DataFrame, group_col: str, label_col: str, prediction_col: str
) -> DataFrame:
    """Return ``n_rows`` and ``accuracy`` for each value of ``group_col``, such as the dataset split."""
    is_correct = (col(label_col) == col(prediction_col)).cast("double")
    return df.groupBy(group_col).agg(
        count("*").alias("n_rows"), avg(is_correct).alias("accuracy")
    )


def confusion_matrix(
    df: DataFrame, label_col: str, prediction_col: str, classes: Sequence = BINARY
) -> DataFrame:
    """Return ``n_rows`` for every (``gold``, ``prediction``) pair, including pairs that never occur."""
    cells = [
        struct(
            lit(actual).alias("gold"),
            lit(predicted).alias("prediction"),
            count_if(
                (col(label_col) == actual) & (col(prediction_col) == predicted)
            ).alias("n_rows"),
        )
        for actual in classes
        for predicted in classes
    ]
    return _aggregate_to_rows(df, cells)


def classification_report(
    df: DataFrame, label_col: str, prediction_col: str, classes: Sequence = BINARY
) -> DataFrame:
    """Return precision, recall and F1 as percentages, per class and as micro, macro and weighted averages.

    Metrics with a zero denominator are reported as 0.
    """

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return zeroifnull(try_divide(numerator, denominator))

    def build_report_row(
        scope: str, scores: Sequence[Column], support: Column
    ) -> Column:
        metric_cols = [
            (100 * score).alias(name)
            for name, score in zip(("precision", "recall", "f1"), scores)
        ]
        return struct(lit(scope).alias("scope"), *metric_cols, support.alias("support"))

    is_correct = col(label_col) == col(prediction_col)
    n_rows = count("*")
    supports = [count_if(col(label_col) == label) for label in classes]
    scores_by_class = []
    for label, support in zip(classes, supports):
        tp = count_if(is_correct & (col(label_col) == label))
        n_predicted = count_if(col(prediction_col) == label)
        scores_by_class.append(
            (
                safe_divide(tp, n_predicted),
                safe_divide(tp, support),
                safe_divide(2 * tp, n_predicted + support),
            )
        )
    scores_by_metric = list(zip(*scores_by_class))
    weighted_scores = [
        safe_divide(
            sum(score * support for score, support in zip(scores, supports)), n_rows
        )
        for scores in scores_by_metric
    ]
    report_rows = [
        *map(build_report_row, map(str, classes), scores_by_class, supports),
        build_report_row(
            "micro", [safe_divide(count_if(is_correct), n_rows)] * 3, n_rows
        ),
        build_report_row(
            "macro", [sum(scores) / len(classes) for scores in scores_by_metric], n_rows
        ),
        build_report_row("weighted", weighted_scores, n_rows),
    ]
    return _aggregate_to_rows(df, report_rows)


def _aggregate_to_rows(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    return df.agg(array(*aggregates).alias("lines")).select(inline("lines"))
