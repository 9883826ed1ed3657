"""Feature engineering, preprocessing and train/test split jobs for the customer table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import preparation
from holdfast.operators.preparation import (
    CategoryCodes,
    Preparation,
    with_features,
    with_split,
)
from holdfast.operators.validation import is_usable, filter_usable
from holdfast.sources.files import resolve_output_folder, unique_name
from holdfast.sources.inputs import read_customers
from holdfast.sources.local import create_local_df
from holdfast.sources.schemas import KEY, LABEL
from holdfast.sources.table import Table, publish, read_output, write_partitioned

MODEL_DATA_TABLES = ("train_set", "test_set", "unusable_rows", "model_data")


def engineer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the twelve derived features to every customer and publish the result as ``features``."""
    return publish(
        with_features(read_customers(spark, data_dir)),
        resolve_output_folder(spark, output_dir),
        "features",
    )


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index of every category, gender, device and payment method, by descending frequency."""
    return preparation.build_category_indexes(
        filter_usable(read_customers(spark, data_dir))
    )


def assemble_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each usable customer's 25 unscaled features into one array column."""
    usable_df = filter_usable(read_customers(spark, data_dir))
    encoded_df = CategoryCodes.fit(usable_df).encode(with_features(usable_df))
    return encoded_df.select(
        KEY, preparation.assemble_unscaled_inputs().alias("features_raw")
    )


def train_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign customers to a deterministic 80/20 train/test split and publish the row counts as ``split_sizes``."""
    split_df = with_split(read_customers(spark, data_dir).select(KEY))
    publish(
        preparation.compute_split_sizes(split_df),
        resolve_output_folder(spark, output_dir),
        "split_sizes",
    )
    return split_df


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of usable train and test rows, and the number of features."""
    return preparation.compute_split_sizes(
        with_split(filter_usable(read_customers(spark, data_dir)))
    )


def prepare_model_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each usable customer's standardised features and split assignment; see ``publish_model_data``."""
    return publish_model_data(
        read_customers(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def publish_model_data(
    customers: DataFrame, folder: str, label: str | None = None
) -> DataFrame:
    """Write ``train_set``, ``test_set`` and ``unusable_rows``, and save the fitted preprocessor.

    The ``model_data`` table is written last and records the three row counts and the preprocessor's folder.
    """
    preprocessor = Preparation.fit(filter_usable(customers))
    preprocessor_subdir = unique_name("preparation")
    preprocessor.save(f"{folder}/{preprocessor_subdir}")
    # One scan and one partitioned write produce all three tables. Columns outside a row's target table are null.
    model_cols = [KEY, LABEL, "features", "split"]
    columns_by_table = {
        "train_set": model_cols,
        "test_set": model_cols,
        "unusable_rows": customers.columns,
    }
    df = preprocessor.transform(
        with_split(customers).withColumn("is_usable", is_usable())
    )
    routed_df = df.select(
        F.when(~df.is_usable, "unusable_rows")
        .otherwise(F.concat("split", F.lit("_set")))
        .alias("table"),
        KEY,
        LABEL,
        *(F.when(df.is_usable, df[name]).alias(name) for name in ("features", "split")),
        *(
            F.when(~df.is_usable, df[name]).alias(name)
            for name in customers.columns
            if name not in model_cols
        ),
    )
    staging_dir = write_partitioned(routed_df, "table", folder)
    published = {}
    for name, table_cols in columns_by_table.items():
        table = Table(customers.sparkSession, f"{folder}/{name}")
        published[name] = table.adopt(
            f"{staging_dir}/table={name}", routed_df.select(*table_cols).schema, label
        )
    summary = (
        *(table_df.count() for table_df in published.values()),
        len(preparation.INPUT_NAMES),
        preprocessor_subdir,
    )
    schema = "n_train bigint, n_test bigint, n_unusable bigint, n_inputs int, preparation string"
    publish(
        create_local_df(customers.sparkSession, [summary], schema),
        folder,
        "model_data",
        label,
    )
    return published["train_set"].union(published["test_set"])


def load_preparation(spark: SparkSession, folder: str) -> Preparation:
    """Load the preprocessor that ``publish_model_data`` last saved to an output folder."""
    return Preparation.load(
        spark,
        f"{folder}/{read_output(spark, folder, 'model_data').first().preparation}",
    )
