"""Forecast churn from month-end snapshots, using an out-of-time test set.

A snapshot's label covers the following 90 days. To avoid leakage, the model trains only on snapshots
whose labels were complete by the test date, and the months in between are excluded as a gap.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import as_double
from holdfast.operators import classifiers
from holdfast.operators.model_selection import Trial, run_trial
from holdfast.operators.preparation import TEST, TRAIN
from holdfast.operators.purchases import LAPSE_DAYS
from holdfast.sources.schemas import KEY, LABEL

SNAPSHOT_DATE_COL = "snapshot_date"
FEATURE_COLUMNS = (
    "days_since_last_purchase",
    "n_purchases",
    "n_returned",
    "total_spent",
    "avg_rating",
)
OPEN, GAP = "open", "gap"
# Fill value for missing features. It is below all real values so that a tree split can isolate it.
MISSING_SENTINEL = -1e30


@dataclass(frozen=True)
class Timeline:
    """A time-based split: the latest snapshot date, the latest labelled date, and training row counts per class."""

    latest_date: dt.date | None
    test_date: dt.date | None
    n_retained: int
    n_churned: int

    @classmethod
    def of(cls, snapshots: DataFrame) -> "Timeline":
        # Safe to collect: at most three rows per calendar month.
        counts = snapshots.groupBy(SNAPSHOT_DATE_COL, LABEL).count().collect()
        test_date = max(
            (date for date, label, _ in counts if label is not None), default=None
        )
        train_counts = [0, 0]
        for date, label, n_rows in counts:
            if label is not None and (test_date - date).days >= LAPSE_DAYS:
                train_counts[label] += n_rows
        return cls(
            max((row[SNAPSHOT_DATE_COL] for row in counts), default=None),
            test_date,
            *train_counts
        )

    def is_train(self) -> Column:
        return F.col(LABEL).isNotNull() & (
            F.col(SNAPSHOT_DATE_COL) <= F.date_sub(F.lit(self.test_date), LAPSE_DAYS)
        )

    def is_test(self) -> Column:
        return F.col(LABEL).isNotNull() & (
            F.col(SNAPSHOT_DATE_COL) == F.lit(self.test_date)
        )

    def split(self) -> Column:
        labelled_split = (
            F.when(self.is_test(), TEST).when(self.is_train(), TRAIN).otherwise(GAP)
        )
        return F.when(F.col(LABEL).isNull(), OPEN).otherwise(labelled_split)


def train_and_evaluate(
    snapshots: DataFrame, timeline: Timeline, estimator: Estimator
) -> Trial | None:
    """Fit on the training split and evaluate on the test split. Return None if the training split lacks either class."""
    if not (timeline.n_retained and timeline.n_churned):
        return None
    features = _with_feature_vector(snapshots)
    n_train = timeline.n_retained + timeline.n_churned
    with classifiers.training_set(
        features.where(timeline.is_train()), [estimator], n_train, FEATURE_COLUMNS
    ) as train:
        return run_trial(estimator, train, features.where(timeline.is_test()))


def score_snapshots(
    snapshots: DataFrame, timeline: Timeline, trial: Trial | None
) -> DataFrame:
    """Return each snapshot's ``split``, ``probability`` and ``prediction``. The last two are null if there is no model."""
    if trial:
        scored = classifiers.score(trial.model, _with_feature_vector(snapshots))
    else:
        scored = snapshots.selectExpr(
            "*", "double(NULL) AS probability", "int(NULL) AS prediction"
        )
    return scored.select(
        SNAPSHOT_DATE_COL,
        KEY,
        LABEL,
        timeline.split().alias("split"),
        "probability",
        "prediction",
    )


def _with_feature_vector(snapshots: DataFrame) -> DataFrame:
    """Add ``features``, rounded to single precision so that floating-point noise in sums does not affect reproducibility."""
    features = (
        F.coalesce(as_double(F.col(name).cast("float")), F.lit(MISSING_SENTINEL))
        for name in FEATURE_COLUMNS
    )
    return snapshots.withColumn("features", F.array(*features))
