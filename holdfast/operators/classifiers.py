"""Configuration, training and scoring of the three churn classifiers, all represented as MLlib models."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import java
from holdfast.execution import cached, run_in_parallel
from holdfast.functions.columns import as_double, flag
from holdfast.functions.draws import DEFAULT_SEED, uniform
from holdfast.operators import boosting, ensembles, forests
from holdfast.operators.preparation import INPUT_NAMES, Preparation
from holdfast.settings import MAX_TRAINING_ROWS, MIN_TASKS, ROWS_PER_TASK
from holdfast.sources.files import get_shared_folder
from holdfast.sources.schemas import KEY, LABEL

VECTOR_COL = "_vector"
CLASS_COL = "_class"
TREE_COLUMN_PARAMS = {"featuresCol": VECTOR_COL, "labelCol": CLASS_COL}

REGRESSION = "Logistic Regression"
FOREST = "Random Forest"
BOOSTING = "Gradient Boosted Trees"

# Rows with similar values for these features follow the same paths through a tree. Sorting by them
# improves CPU cache locality, which cuts random forest training time by more than a third.
SORT_KEY_INPUTS = (
    "is_inactive",
    "is_low_rating",
    "is_high_returner",
    "is_frequent_buyer",
    "is_high_spender",
    "rating",
    "returns",
    "days_since_last_purchase",
)
# Bit width and quantisation steps per unit for each numeric feature in the sort key. Flags use one bit.
LOCALITY_BITS, LOCALITY_STEPS = 19, 1024


def logistic_regression(max_iterations: int = 20) -> LogisticRegression:
    """Create a logistic regression with an intercept and no regularisation."""
    return LogisticRegression(
        featuresCol=VECTOR_COL,
        labelCol=LABEL,
        maxIter=max_iterations,
        family="binomial",
    )


def random_forest(
    trees: int = 100, depth: int = 8, seed: int = DEFAULT_SEED
) -> RandomForestClassifier:
    return RandomForestClassifier(
        **TREE_COLUMN_PARAMS, numTrees=trees, maxDepth=depth, seed=seed
    )


def boosted_trees(
    rounds: int = 50, depth: int = 6, seed: int = DEFAULT_SEED
) -> GBTClassifier:
    return GBTClassifier(
        **TREE_COLUMN_PARAMS, maxIter=rounds, maxDepth=depth, seed=seed
    )


def default_candidates() -> dict[str, Estimator]:
    """Return the candidate estimators, simplest first. Ties in model selection go to the earlier one."""
    return {
        REGRESSION: logistic_regression(),
        FOREST: random_forest(),
        BOOSTING: boosted_trees(),
    }


def feature_vector(size: int = len(INPUT_NAMES)) -> Column:
    """Convert ``features`` to an MLlib vector. The size metadata saves MLlib a job to infer it."""
    return array_to_vector(F.col("features")).alias(
        VECTOR_COL, metadata={"ml_attr": {"num_attrs": size}}
    )


def binary_label() -> Column:
    """Return the label with two-class metadata, so tree models score churn even without positive examples.

    Logistic regression uses the plain label: with this metadata, it treats any constant label as churn.
    """
    return as_double(LABEL).alias(
        CLASS_COL, metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
    )


def get_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks for ``n_rows`` rows, based on the ``ROWS_PER_TASK`` and ``MIN_TASKS`` settings.

    Cluster size is deliberately ignored, since models that sample rows would otherwise depend on it.
    """
    return max(math.ceil(n_rows / ROWS_PER_TASK.of(spark)), MIN_TASKS.of(spark))


def locality_sort_key(inputs: Sequence[str] = INPUT_NAMES) -> Column:
    """Pack ``SORT_KEY_INPUTS`` into a single bigint sort key, since Spark sorts fastest on its first key."""
    key = F.lit(0).cast("bigint")
    half_range = 2 ** (LOCALITY_BITS - 1)
    for name in (name for name in SORT_KEY_INPUTS if name in inputs):
        value = F.col("features")[inputs.index(name)]
        if name.startswith("is_"):
            key = key * 2 + flag(value > 0)
        else:
            key = key * (2 * half_range) + F.floor(
                F.greatest(
                    F.least(value * LOCALITY_STEPS, F.lit(half_range - 1)),
                    F.lit(-half_range),
                )
            )
    return key


@contextmanager
def training_set(
    prepared: DataFrame,
    estimators: Iterable[Estimator],
    n_rows: int | None = None,
    inputs: Sequence[str] = INPUT_NAMES,
) -> Iterator[DataFrame]:
    """Yield a cached training set for the estimators. ``n_rows`` may be approximate; if omitted, rows are counted as needed.

    Tree models sample by row position, so their rows are partitioned and sorted by content: neither input
    order nor a recomputed partition changes the model. Logistic regression does not sample and skips
    this shuffle. Above the ``MAX_TRAINING_ROWS`` setting, rows are downsampled by a hash of the customer key.
    ``inputs`` names the elements of the ``features`` column.
    """
    spark = prepared.sparkSession
    # Setting up the shared folder enables MLlib checkpointing for long fits.
    get_shared_folder(spark)
    if (max_rows := MAX_TRAINING_ROWS.of(spark)) and (
        n_rows := prepared.count()
    ) > max_rows:
        prepared = prepared.where(
            uniform(KEY, "training", DEFAULT_SEED) < max_rows / n_rows
        )
        n_rows = max_rows
    if not all(isinstance(estimator, LogisticRegression) for estimator in estimators):
        prepared = (
            prepared.select(
                F.xxhash64(KEY, "features").alias("_position"), "features", LABEL
            )
            .repartition(
                get_task_count(spark, prepared.count() if n_rows is None else n_rows),
                "_position",
            )
            .withColumn("_locality", locality_sort_key(inputs))
            .sortWithinPartitions("_locality", "_position", LABEL)
        )
    with cached(
        prepared.select(feature_vector(len(inputs)), LABEL, binary_label())
    ) as rows:
        if rows.count() == 0:
            raise ValueError("There are no usable rows to learn from.")
        yield rows


def fit_classifier(estimator: Estimator, rows: DataFrame) -> Model:
    """Fit the estimator on a ``training_set``. The estimator can be shared across threads.

    Supported tree models use block-based training above ``ROWS_PER_TASK`` rows. On smaller inputs, building
    the blocks and converting the trees to an MLlib model would cost about as much as it saves.
    """
    trainer = (
        boosting
        if boosting.is_supported(estimator)
        else forests if forests.supports(estimator, rows) else None
    )
    if trainer and (n_rows := rows.count()) > ROWS_PER_TASK.of(rows.sparkSession):
        return trainer.fit(estimator, rows, n_rows)
    return estimator.copy().fit(rows)


def fit(estimator: Estimator, prepared: DataFrame, n_rows: int | None = None) -> Model:
    with training_set(prepared, [estimator], n_rows) as rows:
        return fit_classifier(estimator, rows)


def fit_candidates(
    candidates: Mapping[str, Estimator], prepared: DataFrame, n_rows: int | None = None
) -> dict[str, Model]:
    """Fit the candidates in parallel on one cached training set. The estimators can be shared across threads."""
    with training_set(prepared, candidates.values(), n_rows) as rows:
        models = run_in_parallel(
            prepared.sparkSession,
            lambda estimator: fit_classifier(estimator, rows),
            candidates.values(),
        )
    return dict(zip(candidates, models))


def score(model: Model, prepared: DataFrame) -> DataFrame:
    """Add the churn class's ``raw_score`` and ``probability``, and a ``prediction`` of 1 if the probability exceeds 0.5."""
    spark = prepared.sparkSession
    if trees := ensembles.flatten_ensemble(spark, model):
        scores = java.apply_double_array_udf(
            spark, java.create_function(spark, "Trees$Score", trees), F.col("features")
        )
        outputs = prepared.withColumn("_scores", scores)
        raw_score = F.col("_scores")[0]
        probability = F.col("_scores")[1]
    else:
        outputs = model.transform(
            prepared.select("*", feature_vector(model.numFeatures))
        )
        raw_score, probability = (
            vector_to_array(F.col(name))[1] for name in ("rawPrediction", "probability")
        )
    scored = outputs.select(
        *prepared.columns,
        raw_score.alias("raw_score"),
        probability.alias("probability"),
    )
    return scored.withColumn("prediction", flag(F.col("probability") > 0.5))


@dataclass(frozen=True)
class ChurnModel:
    """A classifier bundled with its fitted feature preprocessing."""

    preparation: Preparation
    classifier: Model

    @classmethod
    def fit(cls, estimator: Estimator, records: DataFrame) -> "ChurnModel":
        """Fit the preprocessing and the classifier on the same usable records."""
        preparation = Preparation.fit(records)
        return cls(
            preparation,
            fit(estimator, preparation.transform(records), preparation.scaling.n_rows),
        )

    def score(self, records: DataFrame) -> DataFrame:
        """Add ``raw_score``, ``probability`` and ``prediction`` to scorable records."""
        return score(self.classifier, self.preparation.transform(records)).drop(
            "features", "n_unseen"
        )

    def save(self, folder: str) -> None:
        """Save the preprocessing and the classifier to a new folder."""
        self.preparation.save(f"{folder}/preparation")
        save_classifier(self.classifier, f"{folder}/classifier")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ChurnModel":
        return cls(
            Preparation.load(spark, f"{folder}/preparation"),
            load_classifier(f"{folder}/classifier"),
        )


def save_classifier(model: Model, folder: str) -> None:
    """Save the model as a single-stage pipeline so it can be loaded without knowing its class."""
    PipelineModel([model]).save(folder)


def load_classifier(folder: str) -> Model:
    return PipelineModel.load(folder).stages[0]
