"""Training, scoring and cross-validation of the model that predicts failing the next inspection."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from platewatch.functions.scores import soft_vote
from platewatch.models import classifiers
from platewatch.models.classifiers import (
    Boosting,
    Classifier,
    Examples,
    Forest,
    Logistic,
)
from platewatch.models.decision import VOTE_BOOSTING
from platewatch.models.validation import cross_validation
from platewatch.operators.place_history import RISK_FEATURES
from platewatch.operators.ranking import exact_quantiles
from platewatch.operators.sampling import filter_split, with_stratified_split
from platewatch.session import materialize_as_parquet, materialize
from platewatch.sources.warehouse import Output

ROUTES = ("low", "high")

# Cross-validation folds need no test split, so train and validation keep roughly their usual 70:15 ratio.
INNER_SPLIT_SHARES = {"train": 82, "validation": 18}


@dataclass(frozen=True)
class RiskSettings:
    """Learners for the soft-voting ensemble. `boosted` is also used to train the two specialist models."""

    logistic: Logistic = Logistic(tolerance=1e-8)
    forest: Forest = Forest()
    boosted: Boosting = VOTE_BOOSTING


def risk_vector() -> Column:
    """Assemble the 13 risk features into a vector, in their fixed order."""
    return classifiers.feature_vector(map(col, RISK_FEATURES))


def build_risk_examples(training_df: DataFrame) -> DataFrame:
    """Convert the risk training set to feature vectors, labelled by whether the next inspection failed."""
    labelled_df = training_df.withColumns(
        {"label": col("future_fail"), "features": risk_vector()}
    )
    return materialize_as_parquet(
        labelled_df.select("inspection_id", "label", "features")
    )


def _with_soft_vote(voters: Mapping[str, Classifier], df: DataFrame) -> DataFrame:
    for name, voter in voters.items():
        df = voter.score(df, name)
    return df.withColumn("vote", soft_vote(*voters)).drop(*voters)


def _route_by_median(median: float | None) -> Column:
    return when(col("vote") < lit(median), "low").otherwise("high")


@dataclass(frozen=True)
class RiskModel:
    """A two-stage ensemble. A three-model soft vote, split at its median, routes each row to a specialist model."""

    voters: dict[str, Classifier]
    median: float | None
    specialists: dict[str, Classifier]

    @classmethod
    def fit(
        cls, examples_df: DataFrame, settings: RiskSettings = RiskSettings()
    ) -> RiskModel:
        """Fit the voters on the train split, then the median and the specialists on the validation split."""
        spark, learners = examples_df.sparkSession, vars(settings)
        train = Examples.of(filter_split(examples_df, "train"))
        fitted = classifiers.run_concurrently(
            spark, (partial(learner.fit, train) for learner in learners.values())
        )
        voters = dict(zip(learners, fitted))

        validation_df = materialize(
            _with_soft_vote(voters, filter_split(examples_df, "validation"))
        )
        median = (
            exact_quantiles(validation_df, "vote", {"median": Fraction(1, 2)})
            .first()
            .median
        )

        def fit_specialist(route: str) -> Classifier:
            return settings.boosted.fit(
                Examples.of(validation_df.filter(_route_by_median(median) == route))
            )

        specialists = classifiers.run_concurrently(
            spark, (partial(fit_specialist, route) for route in ROUTES)
        )
        return cls(voters, median, dict(zip(ROUTES, specialists)))

    def score(self, df: DataFrame) -> DataFrame:
        """Add `vote`, `route` and the specialist's `probability`, falling back to `vote` if it has no fitted model."""
        routed_df = _with_soft_vote(self.voters, df).withColumn(
            "route", _route_by_median(self.median)
        )
        probability = col("vote")
        for route, specialist in self.specialists.items():
            if specialist.model is not None:
                routed_df = specialist.score(routed_df, route)
                probability = when(col("route") == route, col(route)).otherwise(
                    probability
                )
        return routed_df.withColumn("probability", probability).drop(*ROUTES)

    def save(self, output: Output) -> None:
        """Publish the five classifiers with the feature order and the median."""
        classifiers.save_bundle(
            output,
            self.voters | self.specialists,
            features=RISK_FEATURES,
            median=self.median,
        )

    @classmethod
    def load(cls, output: Output) -> RiskModel:
        """Load the latest published model. Raise ValueError if it was fitted on different features."""
        models, settings = classifiers.load_bundle(output)
        if tuple(settings["features"]) != RISK_FEATURES:
            raise ValueError(
                f"the saved model expects the features {settings['features']}"
            )
        specialists = {route: models.pop(route) for route in ROUTES}
        return cls(models, settings["median"], specialists)


def cross_validate(
    training_df: DataFrame, num_folds: int = 5, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Cross-validate the full model, fitting the voters, median and specialists without the held-out fold."""

    def fit_and_score(train_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
        model = RiskModel.fit(
            materialize_as_parquet(
                with_stratified_split(train_df, ["label"], INNER_SPLIT_SHARES)
            ),
            settings,
        )
        return model.score(holdout_df).withColumnRenamed("probability", "score")

    return cross_validation(build_risk_examples(training_df), fit_and_score, num_folds)
