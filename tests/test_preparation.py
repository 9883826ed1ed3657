import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from holdfast.operators.preparation import (
    INDEX_COLUMNS,
    INPUT_COLUMNS,
    INPUT_NAMES,
    Preparation,
    Scaling,
    build_category_indexes,
    prepare,
    with_features,
    with_split,
)
from holdfast.operators.validation import filter_usable
from holdfast.plans.modelling.inputs import (
    load_preparation,
    prepare_model_data,
    split_summary,
    train_test_split,
)
from holdfast.sources.inputs import read_customers
from holdfast.sources.local import create_local_df
from holdfast.sources.synthetic import generate_synthetic_customers
from holdfast.sources.table import read_output
from tests.support import (
    assert_same_rows,
    index_by_key,
    customer,
    make_df,
    collect_dicts,
    run_statement,
)


def test_category_indexes_are_ordered_by_frequency_then_code_point(spark):
    values = ["c", "c", "b", "a", "\U0001f600", "\uff5e"]
    indexes_df = build_category_indexes(
        create_local_df(spark, [(value,) for value in values], "category string"),
        ["category"],
    )
    assert {row.text_value: row.value_index for row in indexes_df.collect()} == {
        "c": 0,
        "a": 1,
        "b": 2,
        "\uff5e": 3,
        "\U0001f600": 4,
    }


def test_constant_column_scales_to_zero(spark):
    df = spark.range(0, 3, numPartitions=3).select("id", F.lit(0.1).alias("constant"))
    scaled_df = df.select(Scaling.fit(df, ["id", "constant"]).standardised())
    assert [row[0] for row in scaled_df.collect()] == [[-1, 0], [0, 0], [1, 0]]


def test_single_row_scales_to_zero_vector(spark):
    _, prepared_df = prepare(make_df(spark, "customer_records", [customer("a")]))
    assert prepared_df.first().features == [0.0] * 25


def test_preparation_matches_mllib_pipeline(spark, small_data):
    customers_df = filter_usable(read_customers(spark, small_data))
    stages = [
        StringIndexer(
            inputCols=list(INDEX_COLUMNS), outputCols=list(INDEX_COLUMNS.values())
        ),
        VectorAssembler(inputCols=list(INPUT_COLUMNS), outputCol="assembled"),
        StandardScaler(inputCol="assembled", outputCol="scaled", withMean=True),
    ]
    expected_df = (
        Pipeline(stages=stages)
        .fit(with_features(customers_df))
        .transform(with_features(customers_df))
    )
    assert_same_rows(
        Preparation.fit(customers_df)
        .transform(customers_df)
        .select("customer_id", "features"),
        expected_df.select("customer_id", vector_to_array("scaled").alias("features")),
    )


def test_high_cardinality_column_is_encoded_via_join(spark):
    customers_df = generate_synthetic_customers(spark, 600).withColumn(
        "category", F.col("customer_id")
    )
    preparation = Preparation.fit(customers_df)
    assert preparation.codes.sizes["category"] == 600
    prepared_rows = sorted(preparation.transform(customers_df).collect())
    indexes = np.arange(600)
    assert [
        row.features[INPUT_NAMES.index("category")] for row in prepared_rows
    ] == pytest.approx((indexes - indexes.mean()) / indexes.std(ddof=1))


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_model_data_is_standardised_and_split_and_row_counts_reconcile(
    spark, request, data, tmp_path
):
    data_dir = request.getfixturevalue(data)
    output_dir = str(tmp_path)
    prepared_df = prepare_model_data(spark, data_dir, output_dir)
    assert prepared_df.columns == ["customer_id", "churned", "features", "split"]
    assert_same_rows(
        prepared_df.select("customer_id", "features"),
        run_statement(data_dir, "standardised_inputs"),
    )
    splits_by_customer = index_by_key(train_test_split(spark, data_dir), "customer_id")
    assert all(
        row.split == splits_by_customer[row.customer_id]["split"]
        for row in prepared_df.collect()
    )

    (summary,) = collect_dicts(read_output(spark, output_dir, "model_data"))
    split_shapes = {
        row.split: (row.n_rows, row.n_features)
        for row in split_summary(spark, data_dir).collect()
    }
    assert split_shapes == {
        "train": (summary["n_train"], 25),
        "test": (summary["n_test"], 25),
    }
    assert (
        summary["n_unusable"]
        == read_output(spark, output_dir, "unusable_rows").count()
        == len(splits_by_customer) - prepared_df.count()
    )
    recomputed_df = load_preparation(spark, output_dir).transform(
        filter_usable(read_customers(spark, data_dir))
    )
    assert_same_rows(
        recomputed_df.select("customer_id", "features"),
        prepared_df.select("customer_id", "features"),
    )


def test_fit_on_train_centres_only_train_split(spark, small_data):
    _, prepared_df = prepare(read_customers(spark, small_data), fit_on_train=True)
    means = dict(
        prepared_df.groupBy("split").agg(F.avg(F.col("features")[0])).collect()
    )
    assert abs(means["train"]) < 1e-12 < abs(means["test"])


def test_split_is_proportional_within_groups_and_deterministic(spark):
    customers_df = generate_synthetic_customers(spark, 50_000)
    splits_pdf = with_split(customers_df).toArrow().to_pandas()
    for grouping_key in (
        splits_pdf.churned,
        splits_pdf.category,
        splits_pdf.age,
        splits_pdf.customer_id.str[:9],
        splits_pdf.customer_id.str[-1],
    ):
        for _, group in splits_pdf.groupby(grouping_key):
            assert abs(
                (group.split == "test").sum() - 0.2 * len(group)
            ) <= 2 * math.sqrt(max(len(group), 100))
    subset_pdf = (
        with_split(customers_df.where("age < 20").repartition(5)).toArrow().to_pandas()
    )
    assert (
        dict(zip(subset_pdf.customer_id, subset_pdf.split)).items()
        <= dict(zip(splits_pdf.customer_id, splits_pdf.split)).items()
    )
