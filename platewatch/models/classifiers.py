"""A common interface for the four classifier types.

Input DataFrames have an `inspection_id`, a `features` vector and, for training, a 0/1 `label`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import partial
from math import ceil
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model, classification
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, pmod, when, xxhash64

from platewatch import rules
from platewatch.functions.numbers import finite_or_zero
from platewatch.models import mllib, newton
from platewatch.models.blocks import ArrayModel, to_blocks, kept, get_vector_reader
from platewatch.models.boosting import BoostedTrees, Course, fit_boosted_trees
from platewatch.models.forest import RandomForest, fit_random_forest
from platewatch.models.levels import with_vectors
from platewatch.models.perceptron import Perceptron
from platewatch.models.trees import Bins, Growth
from platewatch.operators.sampling import balanced_weight, count_classes
from platewatch.session import materialize
from platewatch.sources.warehouse import Output

T = TypeVar("T")

# Training runs many short Spark jobs, so scheduling overhead outweighs the benefit of smaller tasks. Once there are
# `MIN_FIT_TASKS` tasks, they grow to `MAX_ROWS_PER_TASK` rows before more are added.
ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 250_000
MIN_FIT_TASKS = 24
MAX_FIT_TASKS = 4096
CONCURRENT_FITS = 12

# Tree models scan the data once per level, so by default they train on a sample of about this many rows.
MAX_FIT_ROWS = 1_000_000

# Newton's method aggregates a Hessian that is quadratic in the feature count, so wider inputs use L-BFGS.
MAX_NEWTON_FEATURES = 1024

_ARRAY_MODELS = {
    model_class.__name__: model_class
    for model_class in (BoostedTrees, Perceptron, RandomForest)
}

# Number of concurrent jobs sharing the cores, including the current thread's.
_concurrent_jobs = ContextVar("sharers", default=1)


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark workloads in a thread pool, so each can use the idle time between the others' jobs."""
    tasks = list(tasks)
    concurrency = _concurrent_jobs.get() * min(len(tasks), CONCURRENT_FITS)
    with ThreadPoolExecutor(
        CONCURRENT_FITS, initializer=_concurrent_jobs.set, initargs=(concurrency,)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def available_cores(spark: SparkSession) -> int:
    """Return the caller's share of the session's cores. Short jobs would only queue if each requested every core."""
    return ceil(spark.sparkContext.defaultParallelism / _concurrent_jobs.get())


def feature_vector(values: Iterable[Column]) -> Column:
    """Assemble columns into a vector, replacing missing and infinite values with 0.

    An empty input yields a single zero, because MLlib requires at least one feature.
    """
    return array_to_vector(
        array(*([finite_or_zero(value) for value in values] or [lit(0.0)]))
    )


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier.

    If the training data lacked a class, `model` is None and every row is scored with `share`, the positive rate.
    """

    model: Model | ArrayModel | None
    share: float

    def score(self, df: DataFrame, name: str) -> DataFrame:
        """Add the probability of label 1 as column `name`."""
        model = self.model
        if model is None:
            return df.withColumn(name, lit(self.share))
        if isinstance(model, ArrayModel):
            return df.withColumn(name, model.probability(df))
        output_params = {
            model.probabilityCol: name,
            model.rawPredictionCol: "",
            model.predictionCol: "",
        }
        return model.transform(with_vectors(df), output_params).withColumn(
            name, vector_to_array(col(name))[1]
        )

    def first_trees(self, num_trees: int) -> Classifier:
        """Truncate a boosted classifier to its first `num_trees` trees, which avoids fitting a smaller model."""
        has_more_trees = self.model is not None and self.model.getNumTrees > num_trees
        return (
            replace(self, model=self.model.first_trees(num_trees))
            if has_more_trees
            else self
        )


@dataclass(frozen=True)
class Examples:
    """Training rows and their class counts. Fitting may scan the rows repeatedly, so keep them cheap to compute."""

    rows: DataFrame
    negatives: int
    positives: int

    @classmethod
    def of(cls, df: DataFrame) -> Examples:
        """Count the classes and add a `weight` column that balances them."""
        negatives, positives = count_classes(df, "label")
        weight = balanced_weight(col("label"), negatives, positives).alias("weight")
        return cls(
            df.select("inspection_id", "features", "label", weight),
            negatives,
            positives,
        )

    def tasks(self, soft_limit: int = MIN_FIT_TASKS) -> int:
        """Return the number of tasks per pass, exceeding `soft_limit` only to stay within `MAX_ROWS_PER_TASK`."""
        preferred_tasks = ceil(self.size / ROWS_PER_TASK)
        required_tasks = ceil(self.size / MAX_ROWS_PER_TASK)
        return min(
            max(1, min(preferred_tasks, soft_limit), required_tasks), MAX_FIT_TASKS
        )

    def boosting_tasks(self) -> int:
        """Return the number of tasks for boosting.

        Use one task if the data fits. Otherwise every tree level blocks on a pass, so spread it over spare cores.
        """
        required_tasks = ceil(self.size / MAX_ROWS_PER_TASK)
        cores = available_cores(self.rows.sparkSession)
        return (
            max(required_tasks, min(3 * required_tasks, cores))
            if required_tasks > 1
            else 1
        )

    def width(self) -> int:
        """Return the number of features. Requires at least one row."""
        features, read_vectors = get_vector_reader(self.rows)
        return read_vectors(
            self.rows.select(features).limit(1).toArrow()[0].combine_chunks()
        ).width

    def laid_out(self) -> DataFrame:
        """Repartition and sort based only on ids and row count, so that floating-point sums are reproducible."""
        return self.rows.repartition(
            self.tasks(), "inspection_id"
        ).sortWithinPartitions("inspection_id")

    def sampled(self, max_rows: int) -> Examples:
        """Take a stratified sample of about `max_rows` rows by seeded hash. The minority class may fill up to half."""
        if self.size <= max_rows:
            return self
        quota = max(max_rows / 2, max_rows - min(self.negatives, self.positives))
        class_size = when(col("label") == 1, self.positives).otherwise(self.negatives)
        return Examples.of(
            self.rows.filter(
                pmod(xxhash64(lit(rules.SEED), "inspection_id"), class_size) < quota
            )
        )

    @property
    def size(self) -> int:
        """The number of rows."""
        return self.negatives + self.positives

    @property
    def share(self) -> float:
        """The fraction of rows with label 1, or 0 if there are no rows."""
        return self.positives / max(self.size, 1)

    @property
    def has_both_classes(self) -> bool:
        """Whether the data has both positive and negative rows."""
        return bool(self.negatives and self.positives)

    @property
    def weights(self) -> tuple[float, float]:
        """The balanced class weights for labels 0 and 1. Requires both classes."""
        return self.size / (2 * self.negatives), self.size / (2 * self.positives)

    def growth(self, depth: int, min_leaf_rows: int) -> Growth:
        """Fit the feature bins and return the tree parameters for this data. Requires both classes."""
        return Growth(
            Bins.fit(self.rows, self.size), self.weights, depth, min_leaf_rows
        )

    def fit(self, estimator: Estimator) -> Classifier:
        """Fit an MLlib estimator, or return a constant classifier if a class is missing."""
        if not self.has_both_classes:
            return Classifier(None, self.share)
        return Classifier(
            mllib.without_summary(
                estimator.fit(materialize(with_vectors(self.laid_out())))
            ),
            self.share,
        )


@dataclass(frozen=True)
class Logistic:
    """L2-regularized logistic regression: minimizes the summed loss plus half the squared, unscaled coefficients."""

    balanced: bool = True
    iterations: int = 1000
    tolerance: float = 1e-12

    def fit(self, data: Examples) -> Classifier:
        """Fit to convergence. MLlib averages the loss, so the penalty is divided by the number of rows."""
        if data.has_both_classes and data.width() <= MAX_NEWTON_FEATURES:
            class_weights = data.weights if self.balanced else (1.0, 1.0)
            with kept(to_blocks(data.laid_out())) as blocks:
                solution = newton.minimize_logistic_loss(
                    blocks, class_weights, self.iterations, self.tolerance
                )
            return Classifier(mllib.build_logistic_model(*solution), data.share)
        estimator = classification.LogisticRegression(
            regParam=1 / max(data.size, 1),
            standardization=False,
            maxIter=self.iterations,
            tol=self.tolerance,
        )
        return data.fit(
            estimator.setWeightCol("weight") if self.balanced else estimator
        )


@dataclass(frozen=True)
class Forest:
    """A random forest with balanced class weights, trained on up to about `max_fit_rows` rows."""

    trees: int = 100
    depth: int = 30
    min_leaf_rows: int = 50
    max_fit_rows: int = MAX_FIT_ROWS

    def fit(self, data: Examples) -> Classifier:
        """Train all trees together, one level at a time."""
        train = data.sampled(self.max_fit_rows)
        if not train.has_both_classes:
            return Classifier(None, train.share)
        tree_params = train.growth(self.depth, self.min_leaf_rows)
        binned_rdd = tree_params.bins.spread(
            train.rows,
            train.tasks(train.rows.sparkSession.sparkContext.defaultParallelism),
        )
        return Classifier(
            fit_random_forest(tree_params, self.trees, binned_rdd), train.share
        )


@dataclass(frozen=True, order=True)
class Boosting:
    """Gradient-boosted trees with balanced class weights, trained on up to about `max_fit_rows` rows."""

    trees: int = 100
    depth: int = 6
    rate: float = 0.1
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 20
    max_fit_rows: int = MAX_FIT_ROWS

    def fit(self, data: Examples) -> Classifier:
        """Train the trees sequentially, each on all partitions."""
        return self.fit_rates(data, [self.rate])[self.rate]

    def fit_rates(
        self, data: Examples, rates: Sequence[float]
    ) -> dict[float, Classifier]:
        """Fit one classifier per learning rate with the other settings fixed, sharing every pass over the data."""
        train = data.sampled(self.max_fit_rows)
        if not train.has_both_classes:
            return dict.fromkeys(rates, Classifier(None, train.share))
        tree_params = train.growth(self.depth, self.min_leaf_rows)
        binned_rdd = tree_params.bins.spread(train.rows, train.boosting_tasks())
        models = fit_boosted_trees(
            Course(tree_params, self.trees, rates, self.row_share, self.feature_share),
            binned_rdd,
        )
        return {
            rate: Classifier(model, train.share) for rate, model in zip(rates, models)
        }


def save_bundle(
    output: Output, classifiers: Mapping[str, Classifier], **settings: Any
) -> None:
    """Publish named classifiers together with the settings needed for scoring."""
    members = {
        name: {
            "kind": classifier.model and type(classifier.model).__name__,
            "share": classifier.share,
        }
        for name, classifier in classifiers.items()
    }

    def save_model(model: Model | ArrayModel, path: str) -> None:
        if isinstance(model, ArrayModel):
            model.save(output.spark, path)
        else:
            model.save(path)

    with output.publishing(members=members, settings=settings) as output_dir:
        models = {
            name: classifier.model
            for name, classifier in classifiers.items()
            if classifier.model is not None
        }
        run_concurrently(
            output.spark,
            (
                partial(save_model, model, f"{output_dir}/{name}")
                for name, model in models.items()
            ),
        )


def load_bundle(output: Output) -> tuple[dict[str, Classifier], dict[str, Any]]:
    """Load the most recently published classifiers and settings."""
    manifest = output.manifest()

    def load_classifier(name: str, kind: str | None, share: float) -> Classifier:
        path = f"{manifest['folder']}/{name}"
        if kind in _ARRAY_MODELS:
            return Classifier(_ARRAY_MODELS[kind].load(output.spark, path), share)
        return Classifier(
            getattr(classification, kind).load(path) if kind else None, share
        )

    members = manifest["members"]
    classifiers = run_concurrently(
        output.spark,
        (partial(load_classifier, name, **member) for name, member in members.items()),
    )
    return dict(zip(members, classifiers)), manifest["settings"]
