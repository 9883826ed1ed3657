"""A linear churn model stored as a weights table, which scores rows without MLlib or a shuffle.

Each row of the table is a log-odds term: the ``intercept``, the coefficient of a numeric input,
or the weight for one ``match_value`` of a text input. Duplicate terms are summed. Terms for
unknown inputs contribute zero, as do null input values.
"""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import flag, sum_columns
from holdfast.functions.features import feature_columns
from holdfast.functions.metrics import sigmoid
from holdfast.operators.lookup import TextLookup
from holdfast.operators.preparation import (
    INPUT_NAMES,
    NUMERIC_INPUTS,
    Preparation,
    with_features,
)
from holdfast.sources.local import create_local_df
from holdfast.sources.schemas import NUMERIC_ATTRIBUTES, TEXT_ATTRIBUTES

INTERCEPT = "intercept"
TERM_SCHEMA = "input_name string, match_value string, weight double"
# A contribution must exceed the mean by more than this floating-point tolerance.
MIN_EXCESS = 1e-9


class LinearModel:
    """A linear model backed by a weights table.

    Numeric terms are summed to one coefficient per known input, so the driver collects few of them
    regardless of table size.
    """

    def __init__(self, weights: DataFrame):
        input_name = F.col("input_name")
        has_no_match_value = F.col("match_value").isNull()
        numeric_terms = weights.where(
            (input_name == INTERCEPT)
            | (
                input_name.isin(*NUMERIC_ATTRIBUTES, *feature_columns())
                & has_no_match_value
            )
        )
        self._slopes = dict(
            sorted(numeric_terms.groupBy("input_name").agg(F.sum("weight")).collect())
        )
        self._intercept = self._slopes.pop(INTERCEPT, 0.0)
        self._text_terms = TextLookup(
            weights.where(input_name.isin(*TEXT_ATTRIBUTES) & ~has_no_match_value)
            .groupBy(
                input_name.alias("column_name"),
                F.col("match_value").alias("text_value"),
            )
            .agg(F.sum("weight").alias("value"))
        )

    def score(self, records: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Add ``raw_score``, ``probability`` and ``prediction`` to every row, including rows with nulls.

        For streaming input, ``like`` is a representative batch DataFrame used to detect hot keys.
        It does not affect the scores.
        """
        inputs, contributions = self._contributions(records, like)
        raw_score = sum_columns([F.lit(self._intercept), *contributions.values()])
        return inputs.select(
            *records.columns, raw_score.alias("raw_score")
        ).withColumns(
            {
                "probability": sigmoid(F.col("raw_score")),
                "prediction": flag(F.col("raw_score") > 0),
            }
        )

    def reasons(self, records: DataFrame, key: str, k: int = 3) -> DataFrame:
        """Return each row's top ``k`` inputs by contribution above the mean, breaking ties by name."""
        inputs, contributions = self._contributions(records)
        names = sorted(contributions)
        means = inputs.agg(*(F.avg(contributions[name]) for name in names)).first()
        shortfalls = [
            F.struct(
                ((mean or 0.0) - contributions[name]).alias("shortfall"),
                F.lit(index).alias("place"),
            )
            for index, (name, mean) in enumerate(zip(names, means))
        ]
        top_k = F.slice(F.sort_array(F.array(*shortfalls)), 1, k)
        return (
            inputs.select(key, F.posexplode(top_k).alias("position", "reason"))
            .select(
                key,
                (F.col("position") + 1).alias("reason_no"),
                F.get(F.lit(names), "reason.place").alias("input_name"),
                (-F.col("reason.shortfall")).alias("excess"),
            )
            .where(F.col("excess") > MIN_EXCESS)
        )

    def _contributions(
        self, records: DataFrame, like: DataFrame | None = None
    ) -> tuple[DataFrame, dict[str, Column]]:
        weight_cols = {name: f"_{name}_weight" for name in TEXT_ATTRIBUTES}
        terms = {name: slope * F.col(name) for name, slope in self._slopes.items()}
        terms |= {name: F.col(column) for name, column in weight_cols.items()}
        inputs = self._text_terms.attach(with_features(records), weight_cols, like)
        return inputs, {
            name: F.coalesce(term, F.lit(0.0)) for name, term in terms.items()
        }


def to_weights_table(
    model: LogisticRegressionModel, preparation: Preparation
) -> DataFrame:
    """Convert a fitted logistic regression to a weights table that gives scorable rows the same scores.

    Scaling is folded into the weights. Text weights are relative to the index assigned to unseen
    values, since those match no term.
    """
    scaling = preparation.scaling
    codes = preparation.codes
    slopes = {
        name: coefficient / stddev if stddev else 0.0
        for name, coefficient, stddev in zip(
            INPUT_NAMES, model.coefficients.toArray().tolist(), scaling.deviations
        )
    }
    unscaled_intercept = model.intercept - sum(
        slopes[name] * mean for name, mean in zip(INPUT_NAMES, scaling.means)
    )
    intercept = unscaled_intercept + sum(
        slopes[name] * codes.sizes[name] for name in TEXT_ATTRIBUTES
    )
    text_weight = F.coalesce(
        *(
            F.when(
                F.col("column_name") == name,
                slopes[name] * (F.col("value") - codes.sizes[name]),
            )
            for name in TEXT_ATTRIBUTES
        )
    )
    numeric_terms = [
        (INTERCEPT, None, intercept),
        *((name, None, slopes[name]) for name in NUMERIC_INPUTS),
    ]
    entries = codes.lookup.entries
    return create_local_df(entries.sparkSession, numeric_terms, TERM_SCHEMA).union(
        entries.select("column_name", "text_value", text_weight)
    )
