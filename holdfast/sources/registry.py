"""Model registry tracking the linear churn model's versions, their metrics and the live version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.sources.files import unique_name
from holdfast.sources.local import create_local_df
from holdfast.sources.table import Table

REGISTRY_SCHEMA = (
    "version int, weights string, n_test bigint, auc double, is_live boolean"
)


class ModelRegistry:
    """A directory with one weights table per model version and a ``models`` metadata table.

    The metadata is replaced last and atomically, so an interrupted write leaves the live model unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.models = Table(spark, f"{folder}/models")

    def live_weights(self) -> DataFrame:
        return self.weights(self.models.read().where("is_live").first().version)

    def weights(self, version: int) -> DataFrame:
        entry = self.models.read().where(F.col("version") == version).first()
        return Table(self.spark, f"{self.folder}/{entry.weights}").read()

    def add(
        self,
        weights: DataFrame,
        live: bool,
        n_test: int | None = None,
        auc: float | None = None,
    ) -> int:
        """Register the weights as a new model version and return its version number."""
        table_name = unique_name("weights")
        Table(self.spark, f"{self.folder}/{table_name}").replace(
            weights.select("input_name", "match_value", "weight")
        )
        existing_entries = self.models.read().collect() if self.models.exists() else []
        entries = [
            (*entry[:-1], entry.is_live and not live) for entry in existing_entries
        ]
        version = len(existing_entries) + 1
        self.models.replace(
            create_local_df(
                self.spark,
                [*entries, (version, table_name, n_test, auc, live)],
                REGISTRY_SCHEMA,
            )
        )
        return version

    def adopt(self, weights: DataFrame) -> None:
        """Register manually set weights as a new live version, unless they match the last ones imported."""
        terms_df = weights.select("input_name", "match_value", "weight")
        digest = str(
            terms_df.agg(
                F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)"))
            ).first()[0]
        )
        last_import = Table(self.spark, f"{self.folder}/adopted")
        if not last_import.has_label(digest):
            last_import.replace(
                create_local_df(
                    self.spark, [(self.add(terms_df, live=True),)], "version int"
                ),
                label=digest,
            )
