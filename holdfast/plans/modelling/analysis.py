"""End-to-end churn analysis, from CSV ingestion to model selection, run in resumable stages."""

import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.execution import run_in_parallel
from holdfast.operators import (
    classifiers,
    evaluation,
    importance,
    model_selection,
    profiling,
    reports,
)
from holdfast.operators.csv_lines import OUTPUT_TABLE_BUILDERS
from holdfast.operators.evaluation import MODEL_COL
from holdfast.plans.ingestion.jobs import load_customer_files
from holdfast.plans.modelling.inputs import (
    MODEL_DATA_TABLES,
    load_preparation,
    publish_model_data,
)
from holdfast.plans.modelling.training import TOP_INPUT_TABLES, publish_top_inputs
from holdfast.plans.reporting.jobs import REPORT_TABLES, publish_exploration
from holdfast.sources.files import fingerprint, resolve_output_folder, unique_name
from holdfast.sources.local import create_local_df
from holdfast.sources.table import Table, publish, publish_all, read_output

RESULT_SCHEMA = f"{MODEL_COL} string, {model_selection.QUALITY}, {model_selection.TIMES}, classifier string"


def analyse_churn(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    candidates: Mapping[str, Estimator] | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Load customer CSV files, build the reports, and compare churn models on the test set.

    Every table is labelled with a fingerprint of its inputs. A rerun on the same output folder
    skips completed stages and recomputes those whose input files or model parameters have
    changed.
    """
    input_fingerprint = fingerprint(spark, input_dir)
    stages = _AnalysisStages(
        spark,
        resolve_output_folder(spark, output_dir),
        f"{input_fingerprint}:{line_end!r}",
    )
    candidates = candidates or classifiers.default_candidates()
    stages.load(input_dir, line_end)
    run_in_parallel(spark, lambda stage: stage(), [stages.report, stages.prepare])
    stages.train(candidates)
    return stages.compare(candidates).drop("fit_seconds", "seconds").orderBy("position")


def load_model(
    spark: SparkSession, output_dir: str, name: str | None = None
) -> classifiers.ChurnModel:
    """Load a model from a completed analysis to score customer records. Defaults to the best model."""
    name = (
        name
        or read_output(spark, output_dir, "model_comparison")
        .where("is_best")
        .first()[MODEL_COL]
    )
    classifier_subdir = (
        read_output(spark, output_dir, _result_table_name(name)).first().classifier
    )
    classifier = classifiers.load_classifier(f"{output_dir}/{classifier_subdir}")
    return classifiers.ChurnModel(load_preparation(spark, output_dir), classifier)


class _AnalysisStages:
    """The stages of one analysis. A stage is complete once all its tables have the current fingerprint label."""

    def __init__(self, spark: SparkSession, folder: str, label: str):
        self.spark = spark
        self.folder = folder
        self.label = label

    def load(self, input_dir: str, line_end: str | None) -> None:
        if not self._done([*OUTPUT_TABLE_BUILDERS, "schema"], self.label):
            load_customer_files(
                self.spark, input_dir, self.folder, line_end, self.label
            )

    def report(self) -> None:
        summary_builders = {
            "top_categories": reports.worst_categories,
            "summary_statistics": profiling.describe,
        }
        if not self._done([*REPORT_TABLES, *summary_builders], self.label):
            customers = self._read("customers")
            publish_exploration(customers, self.folder, self.label)
            publish_all(
                {name: build(customers) for name, build in summary_builders.items()},
                self.folder,
                self.label,
            )

    def prepare(self) -> None:
        if not self._done(MODEL_DATA_TABLES, self.label):
            publish_model_data(self._read("customers"), self.folder, self.label)

    def train(self, candidates: Mapping[str, Estimator]) -> None:
        """Fit, evaluate and save each missing or stale model as a separate stage.

        Models are trained sequentially so that their timings are comparable.
        """
        pending = {
            name: estimator
            for name, estimator in candidates.items()
            if not self._done(_model_table_names(name), self._model_label(estimator))
        }
        if pending:
            n_rows = self._read("model_data").first().n_train
            with classifiers.training_set(
                self._read("train_set"), pending.values(), n_rows
            ) as train_df:
                for name, estimator in pending.items():
                    self._train_one(name, estimator, train_df)

    def compare(self, candidates: Mapping[str, Estimator]) -> DataFrame:
        sizes = self._read("model_data").first()
        result_dfs = [
            self._read(_result_table_name(name)).withColumn("position", F.lit(position))
            for position, name in enumerate(candidates, start=1)
        ]
        results = reduce(DataFrame.union, result_dfs)
        best = evaluation.select_best_model(results, "position").first()
        comparison = results.select(
            MODEL_COL,
            "position",
            F.lit(sizes.n_train + sizes.n_test).cast("bigint").alias("n_rows"),
            F.lit(sizes.n_inputs).alias("n_inputs"),
            F.lit(sizes.n_train).cast("bigint").alias("n_train"),
            *model_selection.Quality._fields,
            "fit_seconds",
            "seconds",
            F.col(MODEL_COL)
            .eqNullSafe(best[MODEL_COL] if best else None)
            .alias("is_best"),
        )
        tables = {
            "chart_metrics": evaluation.unpivot_metrics(results, "n_test", "n_test"),
            "model_comparison": comparison,
        }
        return publish_all(tables, self.folder)["model_comparison"]

    def _train_one(self, name: str, estimator: Estimator, rows: DataFrame) -> None:
        trial = model_selection.run_trial(estimator, rows, self._read("test_set"))
        classifier_subdir = unique_name("classifier")
        label = self._model_label(estimator)
        classifiers.save_classifier(trial.model, f"{self.folder}/{classifier_subdir}")
        if name == classifiers.FOREST:
            publish_top_inputs(
                importance.impurity_importances(self.spark, trial.model),
                self.folder,
                label,
            )
        result = create_local_df(
            self.spark, [(name, *trial.figures(), classifier_subdir)], RESULT_SCHEMA
        )
        publish(result, self.folder, _result_table_name(name), label)

    def _model_label(self, estimator: Estimator) -> str:
        params = {
            param.name: estimator.getOrDefault(param)
            for param in estimator.params
            if estimator.isSet(param)
        }
        return f"{self.label}:{type(estimator).__name__}{params}:{RESULT_SCHEMA}"

    def _done(self, table_names: Iterable[str], label: str) -> bool:
        return all(
            Table(self.spark, f"{self.folder}/{name}").has_label(label)
            for name in table_names
        )

    def _read(self, name: str) -> DataFrame:
        return read_output(self.spark, self.folder, name)


def _result_table_name(model_name: str) -> str:
    return "result_" + re.sub(r"\W+", "_", model_name.lower())


def _model_table_names(model_name: str) -> list[str]:
    return [
        _result_table_name(model_name),
        *(TOP_INPUT_TABLES if model_name == classifiers.FOREST else ()),
    ]
