"""Convert customer records to 25 standardised model inputs and split them into train and test sets."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions import draws
from holdfast.functions.columns import as_double, flag, sum_columns
from holdfast.functions.features import DEFAULT_THRESHOLDS, Thresholds, feature_columns
from holdfast.operators.lookup import TextLookup
from holdfast.operators.ordering import with_row_numbers
from holdfast.operators.validation import filter_usable
from holdfast.sources.local import create_local_df
from holdfast.sources.schemas import KEY, LABEL, NUMERIC_ATTRIBUTES, TEXT_ATTRIBUTES

# Derived features used as model inputs. Purchase year is excluded because future years never appear in training.
DERIVED_INPUTS = (
    "spend_per_item",
    "return_rate",
    "is_high_spender",
    "is_inactive",
    "is_low_rating",
    "is_frequent_buyer",
    "is_high_returner",
    "engagement_score",
    "purchase_month",
    "purchase_day",
    "log_purchase",
)
NUMERIC_INPUTS = (*NUMERIC_ATTRIBUTES, *DERIVED_INPUTS)
INPUT_NAMES = (*NUMERIC_INPUTS, *TEXT_ATTRIBUTES)
INDEX_COLUMNS = {name: f"{name}_index" for name in TEXT_ATTRIBUTES}
INPUT_COLUMNS = (*NUMERIC_INPUTS, *INDEX_COLUMNS.values())

TRAIN, TEST = "train", "test"
SPLIT_WEIGHTS = {TRAIN: 0.8, TEST: 0.2}


def with_features(
    records: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the twelve derived features, keeping every row and column."""
    return records.withColumns(feature_columns(thresholds))


def with_split(
    df: DataFrame,
    weights: Mapping[str, float] = SPLIT_WEIGHTS,
    seed: int = draws.DEFAULT_SEED,
) -> DataFrame:
    """Assign ``split`` deterministically from the customer key and seed, so a customer's rows share one split."""
    return df.withColumn(
        "split", draws.weighted_choice(draws.uniform(KEY, "split", seed), weights)
    )


def side(df: DataFrame, split: str) -> DataFrame:
    return df.where(F.col("split") == split)


def compute_split_sizes(df: DataFrame) -> DataFrame:
    return df.groupBy("split").agg(
        F.count("*").alias("n_rows"), F.lit(len(INPUT_NAMES)).alias("n_features")
    )


def build_category_indexes(
    records: DataFrame, columns: Sequence[str] = TEXT_ATTRIBUTES
) -> DataFrame:
    """Index each column's values from 0 by descending frequency, breaking ties in code point order.

    ``StringIndexer`` produces the same indexes, but collects all distinct values on one machine.
    """
    counts = (
        records.select(*columns)
        .unpivot([], list(columns), "column_name", "text_value")
        .groupBy("column_name", "text_value")
        .agg(F.count("*").alias("n_rows"))
    )
    ranked = with_row_numbers(
        counts, ["column_name"], [F.desc("n_rows"), "text_value"], fixed_groups=True
    )
    return ranked.select(
        *counts.columns, as_double(F.col("place") - 1).alias("value_index")
    )


@dataclass(frozen=True)
class Scaling:
    """Per-column means and sample standard deviations. A constant column has a standard deviation of 0."""

    columns: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    n_rows: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        # One row per value keeps the aggregation in whole-stage codegen; a hundred aggregates would not fit.
        exploded_df = df.select(
            F.posexplode(F.array(*(as_double(name) for name in columns))).alias(
                "slot", "x"
            )
        )
        # Rounding error can give a constant column a tiny standard deviation, so check min < max explicitly.
        stddev = F.when(F.min("x") < F.max("x"), F.stddev_samp("x")).otherwise(0.0)
        stats = sorted(
            exploded_df.groupBy("slot").agg(F.avg("x"), stddev, F.count("*")).collect()
        )
        _, means, deviations, counts = zip(
            *(stats or [(0, 0.0, 0.0, 0)] * len(columns))
        )
        return cls(
            tuple(columns),
            means,
            tuple(d if math.isfinite(d) else 0.0 for d in deviations),
            counts[0],
        )

    def standardised(self) -> Column:
        """Return the centred and scaled columns as one array, using 0 for constant columns."""
        column_stats = zip(self.columns, self.means, self.deviations)
        return F.array(
            *(
                (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
                for name, mean, stddev in column_stats
            )
        )


@dataclass(frozen=True)
class CategoryCodes:
    """The fitted category index of each text value. Unseen values get their column's highest index plus one."""

    lookup: TextLookup
    sizes: Mapping[str, int]

    @classmethod
    def fit(cls, records: DataFrame) -> "CategoryCodes":
        return cls.of(
            build_category_indexes(records).withColumnRenamed("value_index", "value")
        )

    @classmethod
    def of(cls, entries: DataFrame) -> "CategoryCodes":
        lookup = TextLookup(entries)
        return cls(lookup, {name: 0 for name in TEXT_ATTRIBUTES} | lookup.sizes())

    def encode(self, records: DataFrame) -> DataFrame:
        """Add the ``INDEX_COLUMNS`` and ``n_unseen``, the number of values in the row with no fitted index."""
        return self.lookup.attach(records, INDEX_COLUMNS).withColumns(
            {
                "n_unseen": sum_columns(
                    flag(F.col(index_col).isNull())
                    for index_col in INDEX_COLUMNS.values()
                )
            }
            | {
                index_col: F.coalesce(index_col, F.lit(float(self.sizes[name])))
                for name, index_col in INDEX_COLUMNS.items()
            }
        )


def assemble_unscaled_inputs() -> Column:
    """Return the 25 unscaled inputs as an array in ``INPUT_NAMES`` order. Requires encoded rows with features."""
    return F.array(*(as_double(name) for name in INPUT_COLUMNS))


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing state (category indexes and scaling) that can be applied to other records."""

    codes: CategoryCodes
    scaling: Scaling

    @classmethod
    def fit(cls, records: DataFrame) -> "Preparation":
        """Fit category indexes, means and standard deviations on scorable records. Labels are not used."""
        codes = CategoryCodes.fit(records)
        return cls(
            codes, Scaling.fit(codes.encode(with_features(records)), INPUT_COLUMNS)
        )

    def transform(self, records: DataFrame) -> DataFrame:
        """Add ``features`` (the standardised inputs) and ``n_unseen`` to scorable records."""
        encoded = self.codes.encode(with_features(records))
        return encoded.select(
            *records.columns, self.scaling.standardised().alias("features"), "n_unseen"
        )

    def save(self, path: str) -> None:
        """Write the fitted state to a new directory as two small Parquet tables."""
        entries = self.codes.lookup.entries
        scaling = self.scaling
        entries.write.parquet(f"{path}/codes")
        scaling_rows = [
            (*stats, scaling.n_rows)
            for stats in zip(scaling.columns, scaling.means, scaling.deviations)
        ]
        schema = "input_column string, mean double, deviation double, n_rows bigint"
        create_local_df(entries.sparkSession, scaling_rows, schema).coalesce(
            1
        ).write.parquet(f"{path}/scaling")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        stats_by_column = {
            row.input_column: row
            for row in spark.read.parquet(f"{path}/scaling").collect()
        }
        columns, means, deviations, counts = zip(
            *(stats_by_column[name] for name in INPUT_COLUMNS)
        )
        codes = CategoryCodes.of(spark.read.parquet(f"{path}/codes"))
        return cls(codes, Scaling(columns, means, deviations, counts[0]))


def prepare(
    customers: DataFrame, seed: int = draws.DEFAULT_SEED, fit_on_train: bool = False
) -> tuple[Preparation, DataFrame]:
    """Return a fitted ``Preparation`` and the usable customer rows with ``features`` and ``split``.

    By default it is fitted on all usable rows, which leaks no labels; ``fit_on_train`` also excludes the test rows.
    """
    records = with_split(filter_usable(customers), seed=seed)
    preparation = Preparation.fit(side(records, TRAIN) if fit_on_train else records)
    return preparation, preparation.transform(records).select(
        KEY, LABEL, "features", "split"
    )
