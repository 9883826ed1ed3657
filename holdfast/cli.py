"""Command-line interface. Run ``python -m holdfast <job> --help`` for a job's description and options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.ingestion import jobs as ingestion
from holdfast.plans.lifecycle import jobs as lifecycle
from holdfast.plans.modelling import analysis, inputs, training
from holdfast.plans.monitoring import jobs as monitoring
from holdfast.plans.reporting import jobs as reporting
from holdfast.plans.scoring import consolidation
from holdfast.plans.scoring import jobs as scoring
from holdfast.session import build_session
from holdfast.settings import SETTINGS
from holdfast.sources.table import Table
from holdfast.streaming import csv_ingest, customer_changes, purchases, scores

JOB_MODULES = (
    analysis,
    ingestion,
    reporting,
    inputs,
    training,
    monitoring,
    scoring,
    consolidation,
    lifecycle,
    csv_ingest,
    customer_changes,
    scores,
    purchases,
)

# Job parameters exposed as CLI options, mapped to (type, help text).
OPTIONS = {
    "data_dir": (str, "folder of the input tables"),
    "input_dir": (str, "folder of customer CSV files"),
    "output_dir": (
        str,
        "folder for the job's tables; by default a new one below spark.checkpoint.dir",
    ),
    "model_dir": (str, "folder of a saved model"),
    "registry_dir": (
        str,
        "model registry whose live version replaces the table model_weights",
    ),
    "tokenizer_dir": (str, "folder of the vocabulary files; by default $TOKENIZER_DIR"),
    "index_dir": (str, "folder of an index of the texts that earlier runs have seen"),
    "n_rows": (int, "number of customers"),
    "seed": (int, "seed of the random draws"),
    "compression": (str, "codec for the CSV files, such as gzip; by default none"),
    "export_no": (int, "number of an earlier export"),
    "days": (int, "days to look ahead"),
    "timed": (bool, "fit the models one at a time, and report their seconds"),
    "every": (str, "keep running, with a batch at this interval, such as '1 minute'"),
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` that take a session plus CLI options and return a DataFrame."""
    jobs_by_name = {}
    for module in modules:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                signature = inspect.signature(function)
                required = {
                    param.name
                    for param in signature.parameters.values()
                    if param.default is param.empty
                }
                if (
                    required - set(OPTIONS) == {"spark"}
                    and signature.return_annotation is DataFrame
                ):
                    jobs_by_name[name] = function
    return jobs_by_name


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Run a job on Apache Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="job", required=True)
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in OPTIONS:
                arg_type, help_text = OPTIONS[parameter.name]
                option = "--" + parameter.name.replace("_", "-")
                required = parameter.default is parameter.empty
                kwargs = (
                    {"action": "store_true"} if arg_type is bool else {"type": arg_type}
                )
                subparser.add_argument(
                    option,
                    **kwargs,
                    required=required,
                    default=argparse.SUPPRESS,
                    help=help_text,
                )
        for option, setting in SETTINGS.items():
            subparser.add_argument(
                "--" + option.replace("_", "-"),
                type=int,
                metavar="N",
                help=setting.meaning,
            )
        subparser.add_argument(
            "--save-as", metavar="PATH", help="also keep the result as a table"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=25,
            metavar="ROWS",
            help="rows of the result to print",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job, save_as, rows_to_show = (
        options.pop(name) for name in ("job", "save_as", "show")
    )
    spark = spark or build_session()
    for option, setting in SETTINGS.items():
        if (value := options.pop(option)) is not None:
            spark.conf.set(setting.key, value)
    result = job(spark, **options)
    if save_as:
        result = Table(spark, save_as).replace(result)
    result.show(rows_to_show, truncate=100)
