"""Logistic regression helpers shared by the three predictive models."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.arithmetic import logistic
from courtside.scaling.iteration import cached
from courtside.scaling.scratch import materialize

# Models are trained on seasons that started before this year and applied to the remaining seasons.
FIRST_HELD_OUT_SEASON = 2018


def fit_probability(
    cases: DataFrame,
    features: Sequence[Column],
    untrained: float = 0.5,
    penalty: float = 1e-4,
) -> Column:
    """Fit a logistic regression and return the predicted probability as an expression over the feature columns.

    Each row of ``cases`` represents ``trials`` examples with identical features, and ``rate`` is the fraction with a
    positive outcome. The expression runs in generated code without a model object. If ``cases`` is empty, it is the
    constant ``untrained``.
    """
    feature_vector = array_to_vector(
        F.array(*(feature.cast("double") for feature in features))
    )
    train_df = cases.select(feature_vector.alias("features"), "rate", "trials")
    with cached(train_df):
        min_rate, max_rate = train_df.agg(F.min("rate"), F.max("rate")).first()
        if min_rate == max_rate:
            return F.lit(untrained if min_rate is None else min_rate)
        regression = GeneralizedLinearRegression(
            family="binomial", labelCol="rate", weightCol="trials"
        )
        model = regression.setRegParam(penalty).fit(train_df)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return logistic(sum(terms, F.lit(model.intercept)))


def aggregate_training_cases(
    examples: DataFrame, input_cols: Sequence[str], outcome: Column
) -> DataFrame:
    """Group examples by ``input_cols`` and materialize the ``trials`` and ``rate`` that ``fit_probability`` expects."""
    cases = examples.groupBy(*input_cols).agg(
        F.count("*").alias("trials"), F.avg(outcome.cast("double")).alias("rate")
    )
    return materialize(cases)
