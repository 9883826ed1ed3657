"""Odds ratios of features against churn, and pairwise correlations between features."""

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.errors import UnsupportedOperationException
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.execution import cached
from holdfast.functions.columns import as_double
from holdfast.operators.classifiers import VECTOR_COL, feature_vector
from holdfast.operators.preparation import Scaling
from holdfast.sources.local import create_local_df
from holdfast.sources.schemas import LABEL

# The fit converges in about a dozen steps if a finite optimum exists. Under class separation it never converges.
MAX_NEWTON_STEPS = 50
STEP_TOLERANCE = 1e-8
MIN_EIGENVALUE = 1e-11


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation of each column pair, or null if either is constant. Columns must have no nulls."""
    # Standardise the columns first, because MLlib treats a very small variance as zero.
    scaling = Scaling.fit(df, sorted(columns))
    with cached(
        _assemble_vectors(df, scaling.standardised(), len(columns))
    ) as vectors_df:
        matrix = _correlation_matrix(vectors_df, scaling.n_rows, len(columns))
    pairs = [
        (
            a,
            b,
            scaling.n_rows,
            None if math.isnan(matrix[i, j]) else float(matrix[i, j]),
        )
        for (i, a), (j, b) in combinations(enumerate(scaling.columns), 2)
    ]
    return create_local_df(
        df.sparkSession,
        pairs,
        "input_a string, input_b string, n_rows bigint, correlation double",
    )


def compute_odds_ratios(df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return coefficients, odds ratios and standard errors from a logistic regression of churn on unscaled terms.

    All estimates are null if the terms are collinear or separate the classes, because no unique
    finite maximum-likelihood estimate exists in that case.
    """
    with cached(
        _assemble_vectors(df, F.array(*map(as_double, terms)), len(terms), LABEL)
    ) as vectors_df:
        n_rows = vectors_df.count()
        matrix = _correlation_matrix(vectors_df, n_rows, len(terms))
        has_full_rank = (
            not np.isnan(matrix).any()
            and np.linalg.eigvalsh(matrix).min() > MIN_EIGENVALUE
        )
        estimates = _fit_to_convergence(vectors_df, terms) if has_full_rank else None
    estimates_df = create_local_df(
        df.sparkSession,
        [
            (term, n_rows, *(estimates[term] if estimates else (None, None)))
            for term in ("intercept", *terms)
        ],
        "term string, n_rows bigint, coefficient double, std_error double",
    )
    return estimates_df.select(
        "term",
        "n_rows",
        "coefficient",
        F.exp("coefficient").alias("odds_ratio"),
        "std_error",
    )


def _assemble_vectors(
    df: DataFrame, values: Column, n_features: int, *passthrough_cols: str
) -> DataFrame:
    return df.select(values.alias("features"), *passthrough_cols).select(
        feature_vector(n_features), *passthrough_cols
    )


def _correlation_matrix(
    vectors_df: DataFrame, n_rows: int, n_features: int
) -> np.ndarray:
    """Return the Pearson correlation matrix, with NaN entries for constant columns."""
    if n_rows < 2:
        return np.full((n_features, n_features), np.nan)
    return Correlation.corr(vectors_df, VECTOR_COL).first()[0].toArray().clip(-1, 1)


def _fit_to_convergence(
    vectors_df: DataFrame, terms: Sequence[str]
) -> dict[str, tuple[float, float]] | None:
    model = GeneralizedLinearRegression(
        featuresCol=VECTOR_COL,
        labelCol=LABEL,
        family="binomial",
        maxIter=MAX_NEWTON_STEPS,
        tol=STEP_TOLERANCE,
    ).fit(vectors_df)
    if model.summary.numIterations >= MAX_NEWTON_STEPS:
        return None
    try:
        std_errors = model.summary.coefficientStandardErrors
    except UnsupportedOperationException:
        # MLlib provides no standard errors if the information matrix became singular during fitting.
        return None
    return dict(
        zip(
            (*terms, "intercept"),
            zip([*model.coefficients.toArray().tolist(), model.intercept], std_errors),
        )
    )
