"""Covariance, principal components and anomaly scores for the six vehicle measures."""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, lit

from wattshed.functions.specs import has_positive_dimensions, is_plausible
from wattshed.functions.stats import has_multiple_values
from wattshed.schema import CORE_MEASURES, SIZE_COLUMNS_MM
from wattshed.sources.tables import create_local_df

SIX_MEASURES = (*CORE_MEASURES, *SIZE_COLUMNS_MM)

# The 0.999 chi-squared quantile for six degrees of freedom: one in 1,000 normally distributed rows scores higher.
ANOMALY_THRESHOLD = 22.46

# Correlation matrix eigenvalues below this are indistinguishable from zero because of rounding error.
_SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Mean and population covariance of the six measures. A constant measure has a variance of exactly zero."""

    mean: np.ndarray
    covariance: np.ndarray

    @property
    def deviation(self) -> np.ndarray:
        """The population standard deviations."""
        return np.sqrt(self.covariance.diagonal())

    def z_scores(self) -> list[Column]:
        """Return a z-score expression for each measure, or 0 for a constant measure."""
        return [
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(
                SIX_MEASURES, self.mean.tolist(), self.deviation.tolist()
            )
        ]

    def principal_axes(self) -> list[tuple[float, np.ndarray]]:
        """Return the correlation matrix's eigenvalues and unit eigenvectors, largest eigenvalue first.

        The result is empty if any measure is constant.
        """
        if not self.deviation.all():
            return []
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.covariance / np.outer(self.deviation, self.deviation)
        )
        oriented_vectors = [
            vector * np.sign(vector[np.abs(vector).argmax()])
            for vector in eigenvectors.T
        ]
        return list(zip(eigenvalues.clip(min=0).tolist(), oriented_vectors))[::-1]


def filter_valid_measures(raw: DataFrame) -> DataFrame:
    """Return the rows whose six measures are all non-null and plausible."""
    return raw.filter(is_plausible() & has_positive_dimensions())


def compute_moments(df: DataFrame) -> Moments:
    """Compute the means and population covariance matrix in a single pass."""
    pairs = list(combinations_with_replacement(range(len(SIX_MEASURES)), 2))
    means, has_variance, covariances = df.agg(
        array(*[avg(name) for name in SIX_MEASURES]),
        array(*[has_multiple_values(name) for name in SIX_MEASURES]),
        array(*[covar_pop(SIX_MEASURES[i], SIX_MEASURES[j]) for i, j in pairs]),
    ).first()
    covariance = np.zeros((len(SIX_MEASURES), len(SIX_MEASURES)))
    for (i, j), value in zip(pairs, covariances):
        if has_variance[i] and has_variance[j]:
            covariance[i, j] = covariance[j, i] = value
    return Moments(np.array(means, float), covariance)


def standardise_measures(df: DataFrame) -> DataFrame:
    """Replace each of the six measures with its z-score."""
    return df.withColumns(dict(zip(SIX_MEASURES, compute_moments(df).z_scores())))


def compute_principal_components(raw: DataFrame) -> DataFrame:
    """Run PCA on the measures and return each component's loadings and explained variance ratio."""
    loadings = [
        (component, name, loading, eigenvalue / len(SIX_MEASURES))
        for component, (eigenvalue, eigenvector) in enumerate(
            compute_moments(filter_valid_measures(raw)).principal_axes(), 1
        )
        for name, loading in zip(SIX_MEASURES, eigenvector.tolist())
    ]
    schema = "component int, measure string, loading double, variance_share double"
    return create_local_df(raw.sparkSession, loadings, schema)


def compute_anomaly_scores(raw: DataFrame) -> DataFrame:
    """Score rows by squared Mahalanobis distance from the mean, or null if the measures are linearly dependent."""
    valid_df = filter_valid_measures(raw)
    moments = compute_moments(valid_df)
    axes = moments.principal_axes()
    score = lit(None).cast("double")
    if axes and axes[-1][0] > _SINGULARITY_TOLERANCE:
        valid_df = valid_df.withColumns(dict(zip(SIX_MEASURES, moments.z_scores())))
        score = sum(
            F.pow(
                sum(
                    col(name) * weight
                    for name, weight in zip(SIX_MEASURES, eigenvector.tolist())
                ),
                2,
            )
            / eigenvalue
            for eigenvalue, eigenvector in axes
        )
    return valid_df.select("row_id", score.alias("score")).withColumn(
        "flagged", col("score") > ANOMALY_THRESHOLD
    )
