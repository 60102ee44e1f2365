"""Workarounds for gaps in MLlib's Python API."""

from __future__ import annotations

from collections.abc import Iterable
from uuid import uuid4

from pyspark import SparkContext
from pyspark.ml import Model, classification
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import Vectors


def build_logistic_model(
    coefficients: Iterable[float], intercept: float
) -> classification.LogisticRegressionModel:
    """Build a model from known coefficients. The required constructor is only exposed in Scala."""
    jvm_ml = SparkContext.getOrCreate()._jvm.org.apache.spark.ml
    java_vector = _py2java(
        SparkContext.getOrCreate(), Vectors.dense(list(coefficients))
    )
    java_model = jvm_ml.classification.LogisticRegressionModel(
        f"logreg_{uuid4().hex[:12]}", java_vector, intercept
    )
    return classification.LogisticRegressionModel(java_model)


def without_summary(model: Model) -> Model:
    """Drop the training summary. It references the session, which cannot be serialised after observing a metric."""
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(SparkContext.getOrCreate()._jvm.scala.Option.empty())
    return model
