"""Jobs that score requests and retrain the scoring model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.execution import stored
from holdfast.operators import changes, classifiers, model_selection, request_audit
from holdfast.operators.classifiers import ChurnModel
from holdfast.operators.evaluation import MODEL_COL
from holdfast.operators.linear_model import LinearModel, to_weights_table
from holdfast.operators.preparation import (
    TEST,
    TRAIN,
    Preparation,
    prepare,
    side,
    with_split,
)
from holdfast.operators.validation import is_scorable, filter_usable
from holdfast.sources.files import resolve_output_folder, unique_name
from holdfast.sources.inputs import read_customers, read_input
from holdfast.sources.local import create_local_df
from holdfast.sources.registry import ModelRegistry
from holdfast.sources.schemas import ATTRIBUTES, KEY
from holdfast.sources.table import publish


def load_stored_model(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> LinearModel:
    """Load the registry's live model, or the ``model_weights`` table if no registry is given."""
    if registry_dir:
        return LinearModel(ModelRegistry(spark, registry_dir).live_weights())
    return LinearModel(read_input(spark, data_dir, "model_weights"))


def score_with_stored_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score every request with the stored linear model and publish the result as ``scores``."""
    scored_df = load_stored_model(spark, data_dir, registry_dir).score(
        read_input(spark, data_dir, "scoring_requests")
    )
    # Duplicate requests get identical scores, so deduplicate after scoring, when there are fewer columns to shuffle.
    scores = scored_df.select(
        "request_id", KEY, "raw_score", "probability", "prediction"
    ).distinct()
    return publish(scores, resolve_output_folder(spark, output_dir), "scores")


def churn_reason_codes(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Return the three features that raise each request's stored-model score furthest above the average."""
    return load_stored_model(spark, data_dir, registry_dir).reasons(
        _read_requests(spark, data_dir), "request_id"
    )


def audit_scoring_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Compare each request with the customer record as of the request time, to find callers with stale data.

    ``request_audit`` lists the mismatched attributes and the stored model's probability for both the
    request and the record. ``attribute_disagreements`` aggregates the mismatches per attribute. Updates
    that arrived after a request never change its audit row.
    """
    folder = resolve_output_folder(spark, output_dir)
    model = load_stored_model(spark, data_dir, registry_dir)
    requests, updates = (
        read_input(spark, data_dir, name)
        for name in ("scoring_requests", "customer_updates")
    )
    audit_df = request_audit.audit_requests(
        requests, read_customers(spark, data_dir), updates, model
    )
    audit_df = publish(audit_df, folder, "request_audit")
    publish(
        request_audit.summarise_mismatches(audit_df), folder, "attribute_disagreements"
    )
    return audit_df


def prepare_scoring_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform requests with a preprocessor fitted on the customer table, allowing unseen categorical values.

    Requests that cannot be preprocessed are quarantined in ``unscorable_requests`` and counted in ``unscorable_count``.
    """
    folder = resolve_output_folder(spark, output_dir)
    requests = _read_requests(spark, data_dir)
    _quarantine_unscorable(requests, folder)
    preprocessor = Preparation.fit(filter_usable(read_customers(spark, data_dir)))
    return preprocessor.transform(requests.where(is_scorable())).select(
        "request_id", "features", "n_unseen"
    )


def score_new_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a boosted-tree model on all usable customers, then reload it to score the requests.

    The ``saved_model`` table records the model's path for reuse with ``score_with_saved_model``.
    """
    folder = resolve_output_folder(spark, output_dir)
    model_dir = f"{folder}/{unique_name('model')}"
    ChurnModel.fit(
        classifiers.boosted_trees(), filter_usable(read_customers(spark, data_dir))
    ).save(model_dir)
    publish(
        create_local_df(spark, [(model_dir,)], "model_dir string"),
        folder,
        "saved_model",
    )
    return score_with_saved_model(spark, data_dir, model_dir, folder)


def score_with_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score requests with a saved ``ChurnModel`` and publish ``scores``. Unscorable requests get a null probability."""
    folder = resolve_output_folder(spark, output_dir)
    requests = _read_requests(spark, data_dir)
    unscorable_df = _quarantine_unscorable(requests, folder).select(
        "request_id", KEY, F.lit(False).alias("scorable")
    )
    scored_df = ChurnModel.load(spark, model_dir).score(requests.where(is_scorable()))
    scores = scored_df.select(
        "request_id", KEY, F.lit(True).alias("scorable"), "probability", "prediction"
    )
    return publish(
        scores.unionByName(unscorable_df, allowMissingColumns=True), folder, "scores"
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a challenger on the updated customer table and promote it only if it beats the champion's ROC-AUC.

    The output folder is a ``ModelRegistry``. ``model_weights`` is its first version and is promoted again
    whenever it changes; otherwise the champion is the model left live by the previous run. Both models
    are evaluated on the same test set, using the weights tables that would be served.
    """
    registry = ModelRegistry(spark, resolve_output_folder(spark, output_dir))
    registry.adopt(read_input(spark, data_dir, "model_weights"))
    updated_df = changes.apply_updates(
        read_customers(spark, data_dir), read_input(spark, data_dir, "customer_updates")
    )
    with stored(filter_usable(updated_df)) as usable_df:
        preprocessor, prepared_df = prepare(usable_df)
        n_rows = preprocessor.scaling.n_rows
        lr_model = classifiers.fit(
            classifiers.logistic_regression(), side(prepared_df, TRAIN), n_rows
        )
        weights_by_model = {
            "champion": registry.live_weights(),
            "challenger": to_weights_table(lr_model, preprocessor),
        }
        test_df = side(with_split(usable_df), TEST)
        scores_by_model = {
            name: LinearModel(weights).score(test_df)
            for name, weights in weights_by_model.items()
        }
        results = model_selection.measure(scores_by_model)
    n_test = results["challenger"].n_test
    auc = results["challenger"].auc
    promoted = auc is not None and auc > results["champion"].auc
    registry.add(weights_by_model["challenger"], promoted, n_test, auc)
    return create_local_df(
        spark,
        [
            (name, n_rows, n_test, result.auc, promoted == (name == "challenger"))
            for name, result in results.items()
        ],
        f"{MODEL_COL} string, n_rows bigint, n_test bigint, auc double, is_live boolean",
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_input(spark, data_dir, "scoring_requests")
        .select("request_id", KEY, *ATTRIBUTES)
        .distinct()
    )


def _quarantine_unscorable(requests: DataFrame, folder: str) -> DataFrame:
    unscorable_df = publish(
        requests.where(~is_scorable()), folder, "unscorable_requests"
    )
    publish(
        unscorable_df.agg(F.count("*").alias("n_requests")), folder, "unscorable_count"
    )
    return unscorable_df
