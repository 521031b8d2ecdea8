"""Feature correlations and variance inflation factors (VIF).

Spark reduces the rows to one correlation matrix. Every regression of one feature on the others
is derived from that matrix, whose size depends only on the number of features.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart import catalog
from riskmart.functions.treatment import Treatment
from riskmart.operators.cells import melt, with_slot_names
from riskmart.operators.frames import create_small_df
from riskmart.operators.quantiles import compute_medians, compute_modes
from riskmart.operators.statistics import count_min_max_aggregates
from riskmart.session import run_in_parallel

HIGH_CORRELATION = 0.8
HIGH_VIF = 10.0
# At or above this VIF (R squared of 0.999), a feature is treated as perfectly collinear with the others.
INFINITE_VIF = 1000.0
_ROUNDING_TOLERANCE = 1e-11


def compute_vif(matrix: np.ndarray) -> np.ndarray:
    """Compute each feature's VIF, 1 / (1 - R squared), from a correlation matrix; ``inf`` if perfectly collinear.

    The VIFs are the diagonal of the inverse. If the matrix is singular, features in an exact linear
    dependency get ``inf`` and the other VIFs are computed from the remaining eigenvectors.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    near_zero = eigenvalues < _ROUNDING_TOLERANCE
    weights = eigenvectors**2
    vifs = np.maximum(weights[:, ~near_zero] @ (1 / eigenvalues[~near_zero]), 1.0)
    is_collinear = (weights[:, near_zero].sum(axis=1) > _ROUNDING_TOLERANCE) | (
        vifs >= INFINITE_VIF
    )
    return np.where(is_collinear, np.inf, vifs)


def _finite_or_none(value: float) -> float | None:
    return value if math.isfinite(value) else None


@dataclass(frozen=True)
class Correlations:
    """The Pearson correlations of the ``varying`` features; the other ``features`` are constant or all null."""

    spark: SparkSession
    features: tuple[str, ...]
    varying: tuple[str, ...]
    matrix: np.ndarray
    n_rows: int

    def _coefficients(self) -> dict[tuple[str, str], float]:
        cleaned = np.where(np.abs(self.matrix) < 1e-12, 0.0, self.matrix)
        return dict(
            zip(
                combinations(self.varying, 2),
                cleaned[np.triu_indices_from(cleaned, 1)].tolist(),
            )
        )

    def _factors(self, features: Sequence[str]) -> dict[str, float]:
        indices = [self.varying.index(feature) for feature in features]
        return dict(
            zip(features, compute_vif(self.matrix[np.ix_(indices, indices)]).tolist())
        )

    def pairs(self, threshold: float = HIGH_CORRELATION) -> DataFrame:
        """Return every feature pair with its ``r``, ranking highly correlated pairs from strongest to weakest."""
        r = self._coefficients()
        high_pairs = sorted(
            (-round(abs(value), 9), pair)
            for pair, value in r.items()
            if abs(value) >= threshold
        )
        ranks = {pair: rank for rank, (_, pair) in enumerate(high_pairs, 1)}
        rows = [
            (*pair, r.get(pair), pair in ranks, ranks.get(pair))
            for pair in combinations(self.features, 2)
        ]
        return create_small_df(
            self.spark,
            rows,
            "feature_a string, feature_b string, r double, high boolean, ordinal int",
        )

    def inflation(self, threshold: float = HIGH_VIF) -> DataFrame:
        """Return each feature's VIF and status: ``constant``, ``infinite``, ``high`` or ``ok``."""
        rows = [
            (feature, None, "constant")
            for feature in self.features
            if feature not in self.varying
        ]
        for feature, vif in self._factors(self.varying).items():
            status = (
                "infinite" if math.isinf(vif) else "high" if vif >= threshold else "ok"
            )
            rows.append((feature, _finite_or_none(vif), status))
        return create_small_df(
            self.spark, rows, "feature string, vif double, status string"
        )

    def elimination(self, threshold: float = HIGH_VIF) -> DataFrame:
        """Drop the highest-VIF feature until all are below ``threshold``. On ties, drop the name that sorts last."""
        removed = []
        vifs = self._factors(self.varying)
        while (max_vif := max(vifs.values(), default=0.0)) >= threshold:
            feature = max(
                name
                for name, vif in vifs.items()
                if math.isclose(vif, max_vif, rel_tol=1e-6)
            )
            removed.append(
                (
                    feature,
                    "removed",
                    len(removed) + 1,
                    _finite_or_none(vifs.pop(feature)),
                )
            )
            vifs = self._factors(list(vifs))
        retained = [(feature, "kept", None, vif) for feature, vif in vifs.items()]
        constant = [
            (feature, "constant", None, None)
            for feature in self.features
            if feature not in self.varying
        ]
        schema = "feature string, status string, removed_in int, vif double"
        return create_small_df(self.spark, removed + retained + constant, schema)

    def summary(self) -> DataFrame:
        """Return one row counting highly correlated pairs and constant, perfectly collinear and high-VIF features."""
        abs_correlations = [abs(r) for r in self._coefficients().values()]
        vifs = self._factors(self.varying).values()
        row = (
            self.n_rows,
            len(self.features),
            sum(abs_r >= HIGH_CORRELATION for abs_r in abs_correlations),
            max(abs_correlations, default=None),
            len(self.features) - len(self.varying),
            sum(map(math.isinf, vifs)),
            sum(vif >= HIGH_VIF for vif in vifs),
            max(filter(math.isfinite, vifs), default=None),
        )
        schema = (
            "n_rows bigint, n_features int, n_high_pairs int, max_abs_r double, "
            "n_constant int, n_infinite int, n_high_vif int, max_finite_vif double"
        )
        return create_small_df(self.spark, [row], schema)


def compute_correlations(
    df: DataFrame,
    features: Sequence[str] = catalog.FEATURES,
    discrete: Sequence[str] = catalog.DISCRETE,
) -> Correlations:
    """Compute feature correlations, imputing nulls with the median, or the mode for ``discrete`` features."""
    spark = df.sparkSession
    stats_df = (
        melt(df, features)
        .groupBy("slot")
        .agg(F.count("*").alias("n_rows"), *count_min_max_aggregates())
    )
    feature_stats = sorted(with_slot_names(stats_df, features).collect())
    varying = [stats for stats in feature_stats if stats.min_value != stats.max_value]
    features_with_nulls = [
        stats.feature for stats in varying if stats.n_values < stats.n_rows
    ]
    medians, modes = run_in_parallel(
        spark,
        lambda: compute_medians(
            df, [name for name in features_with_nulls if name not in discrete]
        ),
        lambda: compute_modes(
            df, [name for name in features_with_nulls if name in discrete]
        ),
    )
    fill_values = medians | modes
    # Min-max scale first, so that differing units and offsets do not cause precision loss.
    scalers = [
        Treatment(name, fill_values.get(name), center=low, spread=high - low)
        for name, _, _, low, high in varying
    ]
    names = tuple(stats.feature for stats in varying)
    n_rows = feature_stats[0].n_rows if feature_stats else 0
    return Correlations(
        spark,
        tuple(sorted(features)),
        names,
        _compute_pearson_matrix(df, scalers),
        n_rows,
    )


def _compute_pearson_matrix(
    df: DataFrame, treatments: Sequence[Treatment]
) -> np.ndarray:
    if not treatments:
        return np.empty((0, 0))
    values = F.expr(f"array({', '.join(treatment.sql() for treatment in treatments)})")
    (matrix,) = Correlation.corr(
        df.select(array_to_vector(values).alias("vector")), "vector"
    ).first()
    return np.clip(matrix.toArray(), -1.0, 1.0)
