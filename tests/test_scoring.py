import shutil

import pytest
from pyspark.sql import functions as F

from holdfast.functions.risk import rule_risk_score
from holdfast.operators import classifiers
from holdfast.operators.classifiers import ChurnModel
from holdfast.operators.linear_model import LinearModel, to_weights_table
from holdfast.operators.validation import is_scorable, filter_usable
from holdfast.plans.scoring import jobs
from holdfast.sources.inputs import read_customers, read_input
from holdfast.sources.registry import ModelRegistry
from holdfast.sources.table import read_output
from holdfast.statements import load_statement
from tests.support import (
    SimulatedJobKill,
    assert_same_rows,
    index_by_key,
    append_input_file,
    collect_dicts,
    run_sql,
    inject_failure_before_commit,
)


@pytest.fixture(scope="module")
def odd_requests(spark, odd_data):
    return (
        read_input(spark, odd_data, "scoring_requests").distinct().where(is_scorable())
    )


@pytest.fixture(scope="module")
def regression(spark, odd_data) -> ChurnModel:
    return ChurnModel.fit(
        classifiers.logistic_regression(),
        filter_usable(read_customers(spark, odd_data)),
    )


def test_reloaded_model_produces_same_scores(spark, regression, odd_requests, tmp_path):
    regression.save(str(tmp_path / "model"))
    assert_same_rows(
        ChurnModel.load(spark, str(tmp_path / "model")).score(odd_requests),
        regression.score(odd_requests),
    )


def test_weights_table_scores_match_logistic_regression(regression, odd_requests):
    assert (
        regression.preparation.transform(odd_requests).where("n_unseen > 0").count() > 0
    )
    weights_df = to_weights_table(regression.classifier, regression.preparation)
    assert_same_rows(
        LinearModel(weights_df).score(odd_requests), regression.score(odd_requests)
    )


def test_unscorable_requests_are_quarantined_and_counted(spark, odd_data, tmp_path):
    prepared = index_by_key(
        jobs.prepare_scoring_inputs(spark, odd_data, str(tmp_path)), "request_id"
    )
    quarantined = index_by_key(
        read_output(spark, str(tmp_path), "unscorable_requests"), "request_id"
    )
    assert sorted([*prepared, *quarantined]) == list(range(300))
    assert (
        read_output(spark, str(tmp_path), "unscorable_count").first().n_requests
        == len(quarantined)
        > 0
    )


def test_new_customer_scores_correlate_with_rule_based_risk(
    spark, training_data, tmp_path
):
    output_dir = str(tmp_path)
    scores_df = jobs.score_new_customers(spark, training_data, output_dir)
    requests_df = read_input(spark, training_data, "scoring_requests").distinct()
    joined_df = scores_df.join(
        requests_df.select(
            "request_id",
            rule_risk_score().alias("risk"),
            is_scorable().alias("complete"),
        ),
        "request_id",
    )
    pdf = joined_df.toArrow().to_pandas()
    assert len(pdf) == pdf.request_id.nunique() == requests_df.count()
    assert (pdf.scorable == pdf.complete).all() and (
        pdf.scorable == pdf.probability.notna()
    ).all()
    assert (pdf.scorable == pdf.prediction.notna()).all() and not pdf.scorable.all()
    assert pdf.probability.corr(pdf.risk) >= 0.65

    model_dir = read_output(spark, output_dir, "saved_model").first().model_dir
    jobs.score_with_saved_model(spark, training_data, model_dir, output_dir)
    assert_same_rows(read_output(spark, output_dir, "scores"), scores_df)


def test_better_challenger_is_promoted_only_after_commit(
    spark, training_data, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    registry = ModelRegistry(spark, output_dir)
    inject_failure_before_commit(monkeypatch, "models", after=1)
    with pytest.raises(SimulatedJobKill):
        jobs.retrain_and_promote(spark, training_data, output_dir)
    assert_same_rows(
        registry.live_weights(),
        read_input(spark, training_data, "model_weights").drop("term_id"),
    )

    results = index_by_key(
        jobs.retrain_and_promote(spark, training_data, output_dir), "model_name"
    )
    champion = results["champion"]
    challenger = results["challenger"]
    assert (
        0.68 < champion["auc"] < challenger["auc"] < 0.85
        and challenger["is_live"]
        and not champion["is_live"]
    )
    upsert_sql = f"SELECT * EXCLUDE last_update_id FROM ({load_statement('upsert_customer_updates')})"
    usable_rows = run_sql(
        training_data,
        f"WITH customer_records AS ({upsert_sql}) {load_statement('usable_customers')}",
    )
    assert challenger["n_rows"] == usable_rows.num_rows
    versions = index_by_key(registry.models.read(), "version")
    assert {
        version: (row["auc"], row["is_live"]) for version, row in versions.items()
    } == {1: (None, False), 2: (challenger["auc"], True)}
    assert (
        registry.weights(1).count()
        == read_input(spark, training_data, "model_weights").count()
    )

    live_scores_df = jobs.score_with_stored_model(
        spark, training_data, registry_dir=output_dir
    )
    assert collect_dicts(live_scores_df.agg(F.sum("raw_score"))) != collect_dicts(
        jobs.score_with_stored_model(spark, training_data).agg(F.sum("raw_score"))
    )


def test_tied_challenger_is_registered_but_not_promoted(spark, small_data, tmp_path):
    for name in ("customer_records", "customer_updates"):
        shutil.copy(f"{small_data}/{name}.parquet", tmp_path)
    data_dir = append_input_file(
        tmp_path,
        "model_weights",
        [{"term_id": 1, "input_name": "intercept", "weight": 0.0}],
    )
    first_run, second_run = (
        index_by_key(
            jobs.retrain_and_promote(spark, data_dir, f"{tmp_path}/registry"),
            "model_name",
        )
        for _ in range(2)
    )
    assert first_run["champion"]["auc"] == 0.5 and first_run["challenger"]["is_live"]
    assert (
        second_run["champion"]["auc"] == second_run["challenger"]["auc"]
        and second_run["champion"]["is_live"]
    )
    versions_df = ModelRegistry(spark, f"{tmp_path}/registry").models.read()
    assert dict(versions_df.select("version", "is_live").collect()) == {
        1: False,
        2: True,
        3: False,
    }
