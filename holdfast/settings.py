"""Library settings, read from the Spark session config so that they apply to every job."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    key: str
    default: int | None
    meaning: str

    def of(self, spark: SparkSession) -> int | None:
        value = spark.conf.get(self.key, None)
        if value is not None and int(value) < 1:
            raise ValueError(f"{self.key} must be at least 1.")
        return self.default if value is None else int(value)


ROWS_PER_TASK = Setting(
    "spark.holdfast.training.rowsPerTask", 300_000, "most rows in one task of a fit"
)
MIN_TASKS = Setting(
    "spark.holdfast.training.minTasks", 8, "fewest tasks that share a fit"
)
MAX_TRAINING_ROWS = Setting(
    "spark.holdfast.training.maxRows",
    None,
    "fit classifiers on a sample of about so many rows; by default on all",
)
STATE_PARTITIONS = Setting(
    "spark.holdfast.stream.statePartitions",
    None,
    "state stores of a new stream; by default the shuffle partitions",
)

SETTINGS = {
    "rows_per_task": ROWS_PER_TASK,
    "min_tasks": MIN_TASKS,
    "max_training_rows": MAX_TRAINING_ROWS,
    "state_partitions": STATE_PARTITIONS,
}
