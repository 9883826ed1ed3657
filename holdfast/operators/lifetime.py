"""Estimate customer lifetime value with the BG/NBD model (Fader, Hardie and Lee, 2005).

Each customer's visits follow a Poisson process, with a customer-specific probability of dropping out after each
repeat visit. Across customers, visit rates are gamma distributed with shape ``r`` and rate ``alpha``, and dropout
probabilities are beta distributed with parameters ``a`` and ``b``. The sufficient statistics are frequency ``x``
(repeat visits), recency ``t`` (days from first to last visit) and ``age`` (days from first visit to end of observation).

Identical histories are grouped, and each Newton step of the fit is one aggregation over the distinct histories.
"""

from collections.abc import Generator, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.execution import broadcast_if_small, stored
from holdfast.operators.purchases import (
    filter_attributed_purchases,
    latest_purchase_date,
)
from holdfast.sources.schemas import KEY

HISTORY_COLUMNS = ("x", "t", "age")
PARAMETERS = ("r", "alpha", "a", "b")
PARAMETER_PAIRS = tuple(combinations_with_replacement(PARAMETERS, 2))

# Log-odds that a customer has dropped out, and its derivatives with respect to the log-parameters.
LOG_ODDS = "CASE WHEN x > 0 THEN ln(a / (x - 1 + b)) + (r + x) * log1p((age - t) / (alpha + t)) ELSE -1e4 END"
LOG_ODDS_GRADIENT = {
    "r": "r * log1p((age - t) / (alpha + t))",
    "alpha": "(r + x) * alpha * (t - age) / (alpha + age) / (alpha + t)",
    "a": "1e0",
    "b": "-b / (greatest(x - 1, 0) + b)",
}
LOG_ODDS_HESSIAN = {
    ("r", "r"): "by_r",
    ("r", "alpha"): "by_alpha * r / (r + x)",
    (
        "alpha",
        "alpha",
    ): "(r + x) * alpha * (age / pow(alpha + age, 2) - t / pow(alpha + t, 2))",
    ("b", "b"): "by_b * (1 + by_b)",
}
# Age-dependent term of the log-likelihood for a customer who is still alive, and its derivatives.
ALIVE_TERM = "-(r + x) * log1p(age / alpha) - x * ln(alpha)"
ALIVE_TERM_GRADIENT = {
    "r": "-r * log1p(age / alpha)",
    "alpha": "(r * age - x * alpha) / (alpha + age)",
}
ALIVE_TERM_HESSIAN = {
    ("r", "r"): "-r * log1p(age / alpha)",
    ("r", "alpha"): "r * age / (alpha + age)",
    ("alpha", "alpha"): "-(r + x) * alpha * age / pow(alpha + age, 2)",
}

# The likelihood is not concave, so it is optimised from several starting points at once.
INITIAL_GUESSES = (
    (1.0, 100.0, 1.0, 1.0),
    (0.3, 10.0, 0.3, 10.0),
    (5.0, 300.0, 3.0, 30.0),
)
MAX_ITERATIONS = 200
MAX_STEP_SIZE = 2.0
MAX_LOG_PARAMETER = 50.0
# Thresholds, in log-likelihood per customer, for treating curvature as zero and an improvement as rounding error.
FLATNESS_TOLERANCE = 1e-9
ROUNDING_TOLERANCE = 1e-19


class LogLikelihood(NamedTuple):
    """The mean log-likelihood (``height``) at a point, and its derivatives with respect to the log-parameters."""

    height: float
    gradient: np.ndarray
    hessian: np.ndarray


class BetaGeoModel(NamedTuple):
    r: float
    alpha: float
    a: float
    b: float

    def forecast(self, histories: DataFrame, days: int) -> DataFrame:
        """Add ``p_alive``, the probability of still being active, and ``expected_visits`` over the next ``days``."""
        visits_lookup = (
            histories.select("x", "age")
            .distinct()
            .withColumn("_visits", self._visits_if_alive(days))
        )
        joined = histories.join(broadcast_if_small(visits_lookup), ["x", "age"])
        p_alive = 1 / (1 + F.exp(F.expr(LOG_ODDS)))
        return joined.withColumns(
            {name: F.lit(value) for name, value in self._asdict().items()}
        ).select(
            *histories.columns,
            p_alive.alias("p_alive"),
            (p_alive * F.col("_visits")).alias("expected_visits"),
        )

    def _visits_if_alive(self, days: int) -> Column:
        """Return an active customer's expected visits: the sum of P(n) * E[visits | n] over n visit opportunities.

        Unlike the closed form, this series has only positive terms and no pole at a = 1. It is truncated
        once the tail of the negative binomial distribution of n is negligible in double precision.
        """
        shape = self.r + F.col("x")
        ratio = days / (self.alpha + F.col("age"))
        b = self.b + F.col("x")
        mean, log_p = shape * ratio, -F.log1p(1 / ratio)
        n_terms = F.ceil(
            mean + 10 * F.sqrt(mean * (1 + ratio)) + 45 * (1 + ratio)
        ).cast("int")

        def make_accumulator(*values: Column) -> Column:
            names = ("log_chance", "staying", "visits", "total")
            return F.struct(*(value.alias(name) for value, name in zip(values, names)))

        def add_term(acc: Column, n: Column) -> Column:
            log_pmf = acc.log_chance + F.log((shape + (n - 1)) / n) + log_p
            survival_prob = acc.staying / (1 + self.a / (b + (n - 1)))
            visits = acc.visits + acc.staying
            return make_accumulator(
                log_pmf, survival_prob, visits, acc.total + F.exp(log_pmf) * visits
            )

        initial = make_accumulator(
            -shape * F.log1p(ratio), F.lit(1.0), F.lit(0.0), F.lit(0.0)
        )
        return F.aggregate(F.sequence(F.lit(1), n_terms), initial, add_term).total


def build_purchase_histories(purchases: DataFrame) -> DataFrame:
    """Return each customer's ``n_visits``, ``spend_per_visit`` and ``HISTORY_COLUMNS``. A visit is a day with a purchase."""
    deduplicated = (
        filter_attributed_purchases(purchases)
        .select("purchase_id", KEY, "purchase_date", "purchase_amount")
        .distinct()
    )
    customer_stats = deduplicated.groupBy(KEY).agg(
        F.size(F.collect_set("purchase_date")).cast("long").alias("n_visits"),
        F.sum("purchase_amount").alias("spent"),
        F.min("purchase_date").alias("first"),
        F.max("purchase_date").alias("last"),
    )
    return customer_stats.select(
        KEY,
        "n_visits",
        (F.col("spent") / F.col("n_visits")).alias("spend_per_visit"),
        (F.col("n_visits") - 1).alias("x"),
        F.datediff("last", "first").alias("t"),
        F.datediff(latest_purchase_date(purchases), "first").alias("age"),
    )


def fit_beta_geo_model(histories: DataFrame) -> BetaGeoModel | None:
    """Fit the model by maximum likelihood. Return None if there is no unique finite optimum.

    That happens when there are no repeat visits, no evidence of dropout, or no heterogeneity between
    customers beyond chance. The likelihood then keeps increasing, or is flat, in some direction.
    """
    with stored(
        histories.groupBy(*HISTORY_COLUMNS).agg(F.count("*").alias("n"))
    ) as history_counts:
        # Safe to collect: the number of distinct visit counts is bounded by the number of calendar days.
        counts = history_counts.groupBy("x").agg(F.sum("n").alias("n")).toArrow()
        frequency_counts = np.bincount(counts["x"].to_numpy(), counts["n"].to_numpy())
        if len(frequency_counts) < 2:
            return None
        optimisers = [_maximise_likelihood(np.log(guess)) for guess in INITIAL_GUESSES]
        results = []
        points = {optimiser: next(optimiser) for optimiser in optimisers}
        while points:
            for optimiser, log_likelihood in zip(
                list(points),
                _evaluate_log_likelihoods(
                    history_counts, frequency_counts, list(points.values())
                ),
            ):
                try:
                    points[optimiser] = optimiser.send(log_likelihood)
                except StopIteration as stop:
                    results.append(stop.value)
                    del points[optimiser]
    return max(results, key=lambda result: result[0])[1]


def predict_lifetime_values(
    histories: DataFrame, model: BetaGeoModel | None, days: int = 365
) -> DataFrame:
    """Return each customer's past visits and spend, with forecasts for the next ``days`` (null if there is no model)."""
    null_forecasts = dict.fromkeys(
        ["p_alive", "expected_visits"], F.lit(None).cast("double")
    )
    forecasts = (
        model.forecast(histories, days)
        if model
        else histories.withColumns(null_forecasts)
    )
    return forecasts.drop(*HISTORY_COLUMNS).withColumn(
        "expected_value", F.col("expected_visits") * F.col("spend_per_visit")
    )


def _maximise_likelihood(
    point: np.ndarray,
) -> Generator[np.ndarray, LogLikelihood, tuple[float, BetaGeoModel | None]]:
    """Run damped Newton steps, yielding points to evaluate. Return the final log-likelihood and, if converged, the model."""
    current = yield point
    for _ in range(MAX_ITERATIONS):
        eigenvalues, eigenvectors = np.linalg.eigh(-current.hessian)
        step = eigenvectors @ (
            eigenvectors.T
            @ current.gradient
            / np.maximum(np.abs(eigenvalues), FLATNESS_TOLERANCE)
        )
        is_concave = eigenvalues.min() > FLATNESS_TOLERANCE
        improvement = current.gradient @ step
        if is_concave and improvement < ROUNDING_TOLERANCE:
            return current.height, BetaGeoModel(*np.exp(point + step).tolist())
        if (not is_concave and improvement < FLATNESS_TOLERANCE) or np.abs(
            point
        ).max() > MAX_LOG_PARAMETER:
            break
        step /= max(1.0, np.abs(step).max() / MAX_STEP_SIZE)
        while (candidate := (yield point + step)).height < current.height - 1e-12 * (
            1 + abs(current.height)
        ):
            step /= 4
        point, current = point + step, candidate
    return current.height, None


def _evaluate_log_likelihoods(
    histories: DataFrame, frequency_counts: np.ndarray, points: Sequence[np.ndarray]
) -> list[LogLikelihood]:
    """Evaluate the log-likelihood at all points in one pass. ``frequency_counts[x]`` counts customers with ``x`` repeat visits."""
    exploded = histories.select(
        "*", F.posexplode(F.lit(np.exp(points).tolist())).alias("point", "values")
    )
    terms = (
        exploded.selectExpr(
            "point",
            "n",
            *HISTORY_COLUMNS,
            *(f"values[{i}] AS {name}" for i, name in enumerate(PARAMETERS)),
        )
        .selectExpr(
            "*",
            f"{LOG_ODDS} AS odds",
            *(
                f"{derivative} AS by_{name}"
                for name, derivative in LOG_ODDS_GRADIENT.items()
            ),
        )
        .selectExpr("*", "1 / (1 + exp(-odds)) AS gone", "1 / (1 + exp(odds)) AS alive")
    )
    value = f"{ALIVE_TERM} + greatest(odds, 0) + log1p(exp(-abs(odds)))"
    gradient_exprs = [
        f"{ALIVE_TERM_GRADIENT.get(name, 0)} + gone * by_{name}" for name in PARAMETERS
    ]
    hessian_exprs = [
        f"{ALIVE_TERM_HESSIAN.get(pair, 0)} + gone * ({LOG_ODDS_HESSIAN.get(pair, 0)} + alive * by_{pair[0]} * by_{pair[1]})"
        for pair in PARAMETER_PAIRS
    ]
    sums = terms.groupBy("point").agg(
        *(
            F.expr(f"sum(n * ({term}))")
            for term in (value, *gradient_exprs, *hessian_exprs)
        )
    )

    log_likelihoods = []
    for point, (_, value, *derivatives) in zip(points, sorted(sums.collect())):
        gradient = np.array(derivatives[:4])
        hessian = np.zeros((4, 4))
        hessian[np.triu_indices(4)] = hessian.T[np.triu_indices(4)] = derivatives[4:]
        components = zip(
            (value, gradient, hessian),
            _compute_gamma_terms(frequency_counts, np.exp(point)),
        )
        log_likelihoods.append(
            LogLikelihood(
                *(
                    (summed + gamma_term) / frequency_counts.sum()
                    for summed, gamma_term in components
                )
            )
        )
    return log_likelihoods


def _compute_gamma_terms(
    frequency_counts: np.ndarray, parameters: np.ndarray
) -> LogLikelihood:
    """Compute the terms that depend only on ``x``: the sum of log((r + j) (b + j) / (a + b + j)) over j < x."""
    tail_counts = frequency_counts.sum() - np.cumsum(frequency_counts)
    value = 0.0
    gradient = np.zeros(4)
    hessian = np.zeros((4, 4))
    for sign, names in ((1, ["r"]), (1, ["b"]), (-1, ["a", "b"])):
        masked_params = parameters * np.isin(PARAMETERS, names)
        factors = masked_params.sum() + np.arange(len(tail_counts))
        value += sign * tail_counts @ np.log(factors)
        gradient += sign * (tail_counts / factors).sum() * masked_params
        hessian += sign * (
            (tail_counts / factors).sum() * np.diag(masked_params)
            - tail_counts @ factors**-2 * np.outer(masked_params, masked_params)
        )
    return LogLikelihood(value, gradient, hessian)
