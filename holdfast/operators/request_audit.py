"""Audit scoring requests against the customer records as of request time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.changes import point_in_time_join
from holdfast.operators.linear_model import LinearModel
from holdfast.sources.schemas import ATTRIBUTES, KEY

FOUND = "found"
DELETED = "deleted"
UNKNOWN = "unknown"


def audit_requests(
    requests: DataFrame,
    customers: DataFrame,
    updates: DataFrame,
    model: LinearModel,
    busy: Sequence | None = None,
) -> DataFrame:
    """Compare each request with its point-in-time customer record and score both, returning one row per request.

    ``differing`` lists the mismatched attributes. ``status`` is found, deleted or unknown; a request without
    a customer is unknown. Values are compared as stored, using null-safe equality.
    """
    request_inputs = requests.select("request_id", KEY, "requested_at", *ATTRIBUTES)
    joined = point_in_time_join(
        request_inputs, "requested_at", customers, updates, tuple(ATTRIBUTES), busy
    )
    record = F.col("known")
    is_found = ~record.is_deleted
    mismatches = F.array_compact(
        F.array(
            *(
                F.when(~record[name].eqNullSafe(F.col(name)), name)
                for name in ATTRIBUTES
            )
        )
    )
    compared = model.score(joined).select(
        "request_id",
        KEY,
        F.when(is_found, FOUND)
        .when(record.is_deleted, DELETED)
        .otherwise(UNKNOWN)
        .alias("status"),
        "known.update_id",
        F.when(is_found, mismatches).alias("differing"),
        F.col("probability").alias("request_probability"),
        *(f"known.{name}" for name in ATTRIBUTES),
    )
    record_probability = F.when(F.col("status") == FOUND, F.col("probability")).alias(
        "record_probability"
    )
    return model.score(compared).select(
        *compared.drop(*ATTRIBUTES).columns, record_probability
    )


def summarise_mismatches(audit: DataFrame) -> DataFrame:
    """For each attribute, count the mismatched requests and compute their mean absolute score difference."""
    score_diff = F.abs(F.col("request_probability") - F.col("record_probability"))
    attribute_stats = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.count("differing").alias("n_found"),
            F.count_if(F.array_contains("differing", name)).alias("n_differing"),
            F.avg(F.when(F.array_contains("differing", name), score_diff)).alias(
                "mean_score_shift"
            ),
        )
        for name in ATTRIBUTES
    ]
    return audit.agg(F.array(*attribute_stats).alias("entries")).select(
        F.inline("entries")
    )
