"""Fitting a linear model on past cases and scoring later ones.

A case is one symbol and day. Its features use nothing dated after it. `known_on` is the day on which
its outcome is settled, and training takes only cases known before the cut-off, so that no outcome
from the scored period leaks into the model.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lead, lit, when

from candlewake.operators.series import daily_window
from candlewake.session import materialize


class LabeledDataset:
    """The rows of a daily series on which `is_case` holds, written once for fitting and scoring to share.

    `outcome` names a column of `days` that is settled `horizon` rows later. It is null on the newest
    cases, which are scored like any other. `shown` names further columns for the result.
    """

    def __init__(
        self,
        days: DataFrame,
        is_case: Column,
        features: Sequence[Column],
        outcome: str,
        horizon: int,
        shown: Sequence[str] = (),
    ) -> None:
        known_on = lead("bar_date", horizon).over(daily_window())
        described = days.select(
            "symbol",
            "bar_date",
            *shown,
            when(known_on.isNotNull(), col(outcome)).alias(outcome),
            known_on.alias("known_on"),
            array(*features).alias("features"),
            is_case.alias("is_case"),
        )
        self._outcome = outcome
        self._rows = materialize(described.where("is_case").drop("is_case"))

    def classify(self, cutoff: date, shrinkage: float) -> DataFrame:
        """The cases from `cutoff` on, with the `probability` of their outcome by logistic regression."""
        training = self._training_set(cutoff)
        probability = _constant_outcome(training)
        if probability is None:
            model = LogisticRegression(regParam=shrinkage, maxIter=30, tol=1e-4).fit(
                training
            )
            probability = 1 / (
                1 + exp(-_linear_score(model.intercept, model.coefficients))
            )
        return self._scored(cutoff, probability.alias("probability"))

    def regress(self, cutoff: date) -> DataFrame:
        """The cases from `cutoff` on, with their outcome `predicted` by least squares."""
        training = self._training_set(cutoff)
        predicted = _constant_outcome(training)
        if predicted is None:
            model = LinearRegression(solver="normal", regParam=1e-6).fit(training)
            predicted = _linear_score(model.intercept, model.coefficients)
        return self._scored(cutoff, predicted.alias("predicted"))

    def _training_set(self, cutoff: date) -> DataFrame:
        return self._rows.where(col("known_on") < cutoff).select(
            col(self._outcome).cast("double").alias("label"),
            array_to_vector(col("features")).alias("features"),
        )

    def _scored(self, cutoff: date, prediction: Column) -> DataFrame:
        return (
            self._rows.where(col("bar_date") >= cutoff)
            .select("*", prediction)
            .drop("known_on", "features")
        )


def _constant_outcome(training: DataFrame) -> Column | None:
    """The prediction to make when there is nothing to learn: no training cases, or one outcome only."""
    lowest, highest = training.agg(F.min("label"), F.max("label")).first()
    return lit(lowest or 0.0) if lowest == highest else None


def _linear_score(intercept: float, weights: Sequence[float]) -> Column:
    """A fitted linear model as a plain expression, which scores inside generated code."""
    return sum(
        (
            col("features")[index] * float(weight)
            for index, weight in enumerate(weights)
        ),
        lit(intercept),
    )
