"""Spark ML tree ensembles that avoid the overhead of creating a Python wrapper for every tree after each fit.

Fitting, scoring and the persistence format are unchanged from Spark, so saved models load without this library.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession


def without_summary(java_model):
    """Clear the model's training summary in place and return the model.

    The summary references the SparkSession, which is not serializable once it has observed any metric. Scoring
    serializes the whole model for the executors, so it would fail with the summary attached.
    """
    java_model.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return java_model


class _Ensemble:
    @property
    def trees(self) -> list:
        """The individual trees. Defined as a plain property so PySpark does not wrap each tree on model creation."""
        return super().trees


class BoostedTreesModel(_Ensemble, GBTClassificationModel):
    """Model fitted by :class:`BoostedTrees`."""


class ForestModel(_Ensemble, RandomForestClassificationModel):
    """Model fitted by :class:`Forest`."""


class BoostedTrees(GBTClassifier):
    """Gradient-boosted tree classifier that produces a :class:`BoostedTreesModel`."""

    def _create_model(self, java_model) -> BoostedTreesModel:
        return BoostedTreesModel(java_model)


class Forest(RandomForestClassifier):
    """Random forest classifier that produces a :class:`ForestModel` without a training summary."""

    def _create_model(self, java_model) -> ForestModel:
        return ForestModel(without_summary(java_model))
