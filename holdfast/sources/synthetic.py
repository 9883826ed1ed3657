"""Generate reproducible synthetic customer data at any scale, in parallel and without a shuffle."""

import datetime as dt
import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions import draws
from holdfast.functions.risk import rule_risk_score
from holdfast.sources.schemas import KEY, LABEL

ROWS_PER_TASK = 1_000_000

ID_PREFIX = "CUST_"
ID_DIGITS = 7

# Possible values of the synthetic categorical attributes.
GENDERS = ("M", "F")
CATEGORIES = (
    "Electronics",
    "Clothing",
    "Books",
    "Home & Kitchen",
    "Sports",
    "Beauty",
    "Toys",
    "Automotive",
    "Food",
    "Health",
)
PAYMENT_METHODS = ("Credit Card", "Debit Card", "PayPal", "Cash")

# The distribution of each attribute, in column order. Ranges are inclusive.
DISTRIBUTIONS = {
    "age": partial(draws.uniform_int, low=18, high=74),
    "gender": partial(draws.choice, values=GENDERS),
    "category": partial(draws.choice, values=CATEGORIES),
    "purchase_amount": partial(draws.exponential_amount, mean=50, minimum=5),
    "quantity": partial(draws.uniform_int, low=1, high=9),
    "rating": partial(
        draws.weighted_choice, weights={1: 0.05, 2: 0.10, 3: 0.20, 4: 0.35, 5: 0.30}
    ),
    "review_length": partial(draws.uniform_int, low=10, high=499),
    "days_since_last_purchase": partial(draws.uniform_int, low=0, high=364),
    "total_past_purchases": partial(draws.uniform_int, low=0, high=99),
    "returns": partial(draws.uniform_int, low=0, high=9),
    "discount_used": partial(draws.bernoulli, probability=0.4),
    "payment_method": partial(draws.choice, values=PAYMENT_METHODS),
    "device": partial(
        draws.weighted_choice, weights={"Mobile": 0.5, "Desktop": 0.35, "Tablet": 0.15}
    ),
    "is_member": partial(draws.bernoulli, probability=0.6),
    "purchase_date": partial(
        draws.uniform_date, first=dt.date(2020, 1, 1), last=dt.date(2024, 12, 30)
    ),
}


def generate_synthetic_customers(
    spark: SparkSession,
    n_rows: int,
    seed: int = draws.DEFAULT_SEED,
    partitions: int | None = None,
) -> DataFrame:
    """Generate customers 1 to ``n_rows`` with independently sampled attributes.

    Each customer's churn probability is its rule-based risk score. A row depends only on its ID and
    the seed, so ``partitions`` does not affect the result.
    """
    if n_rows < 0:
        raise ValueError(f"Cannot generate {n_rows} customers.")
    partitions = partitions or max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK)
    )
    attributes_df = spark.range(1, n_rows + 1, numPartitions=partitions).select(
        "id",
        draws.format_padded_id(F.col("id"), ID_PREFIX, ID_DIGITS).alias(KEY),
        *(
            sampler(draws.uniform("id", name, seed)).alias(name)
            for name, sampler in DISTRIBUTIONS.items()
        ),
    )
    return attributes_df.withColumn(
        LABEL, draws.bernoulli(draws.uniform("id", LABEL, seed), rule_risk_score())
    ).drop("id")
