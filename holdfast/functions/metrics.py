"""Classification metrics computed from confusion matrix counts, which are additive across any grouping."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnOrName, as_column, flag

# Maps each confusion matrix cell to its (prediction, label) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}


def confusion_flags(
    prediction: ColumnOrName = "prediction", label: ColumnOrName = "churned"
) -> dict[str, Column]:
    """Return a 0/1 indicator column per cell. All are 0 if the prediction or label is not 0 or 1."""
    return {
        cell: flag((as_column(prediction) == predicted) & (as_column(label) == actual))
        for cell, (predicted, actual) in CONFUSION_CELLS.items()
    }


def confusion_counts(
    prediction: ColumnOrName = "prediction", label: ColumnOrName = "churned"
) -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn``."""
    return [
        F.count_if(indicator == 1).alias(cell)
        for cell, indicator in confusion_flags(prediction, label).items()
    ]


def prediction_count() -> Column:
    return F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")


def accuracy() -> Column:
    """Return the fraction of correct predictions, or null if there are no predictions."""
    return F.try_divide(F.col("tp") + F.col("tn"), prediction_count())


def weighted_f1() -> Column:
    """Return the support-weighted F1 score of both classes, or null if there are no predictions."""
    errors = F.col("fp") + F.col("fn")

    def f1_term(correct: Column, missed: Column) -> Column:
        return (correct + missed) * F.coalesce(
            F.try_divide(2 * correct, 2 * correct + errors), F.lit(0.0)
        )

    return F.try_divide(
        f1_term(F.col("tp"), F.col("fn")) + f1_term(F.col("tn"), F.col("fp")),
        prediction_count(),
    )


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
