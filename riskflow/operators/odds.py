"""How each of several attributes changes the odds of an event, all others being equal."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.session import materialize

RESULT = "factor string, level string, policies long, claims long, expected_claims double, odds_ratio double"


def odds_by_level(rows: DataFrame, event: Column, factors: Sequence[str]) -> DataFrame:
    """The odds ratio of every level of every text column in ``factors``, null being a level.

    A logistic regression with an effect per level; half the sum of their squares is taken off the
    log-likelihood, so rare levels stay near 1 and a factor's ratios multiply to 1. The row
    ``base`` has the odds where all effects are nil. Without both outcomes there are no rows.

    The model sees each combination of levels once, with its counts, so only the counting reads
    all rows.
    """
    named = [f"_level_{i}" for i in range(len(factors))]  # "=text", or "-" for null
    levels = [F.coalesce(F.concat(F.lit("="), F.col(f)), F.lit("-")).alias(n) for f, n in zip(factors, named)]
    combined = materialize(rows.groupBy(*levels).agg(F.count(F.lit(1)).alias("n"), F.count_if(event).alias("events")), "level-counts")
    n, events = combined.agg(F.sum("n"), F.sum("events")).first()
    if not events or events == n:
        return rows.sparkSession.createDataFrame([], RESULT)

    places, marks = [f"{x}_at" for x in named], [f"{x}_marks" for x in named]
    encode = Pipeline(stages=[
        StringIndexer(inputCols=named, outputCols=places),
        OneHotEncoder(inputCols=places, outputCols=marks, dropLast=False),
        VectorAssembler(inputCols=marks, outputCol="features"),
    ]).fit(combined)
    encoded = encode.transform(combined)
    outcome = lambda label, weight: F.struct(F.lit(label).alias("label"), weight.cast("double").alias("weight"))
    outcomes = F.array(outcome(1.0, F.col("events")), outcome(0.0, F.col("n") - F.col("events")))
    observed = encoded.select("features", F.inline(outcomes)).where("weight > 0")
    # The estimator divides the likelihood, but not the penalty, by the number of rows.
    estimator = LogisticRegression(weightCol="weight", regParam=1.0 / n, standardization=False, tol=1e-12, maxIter=1000)
    model = estimator.fit(observed)

    effects, at = [], 0
    for factor, labels in zip(factors, encode.stages[0].labelsArray):
        effects += [(factor, label, float(model.coefficients[at + i])) for i, label in enumerate(labels)]
        at += len(labels)
    ratios = rows.sparkSession.createDataFrame(effects, "factor string, marked string, effect double")
    # The probabilities come from the effects, not from the model: that holds on to the session,
    # which can't be sent to the executors once it has tagged a job.
    scored = combined.withColumn("margin", F.lit(float(model.intercept)))
    for factor, name in zip(factors, named):
        own = ratios.where(F.col("factor") == factor).select(F.col("marked").alias(name), "effect")
        scored = scored.join(own, name).withColumn("margin", F.col("margin") + F.col("effect")).drop("effect")
    expected = (F.col("n") / (1 + F.exp(-F.col("margin")))).alias("expected")
    each = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(x).alias("marked")) for f, x in zip(factors, named)])
    sums = [F.sum("n").alias("policies"), F.sum("events").alias("claims"), F.sum("expected").alias("expected_claims")]
    scored = scored.select("n", "events", expected, each.alias("each"))
    by_level = scored.select("n", "events", "expected", F.inline("each")).groupBy("factor", "marked").agg(*sums).join(ratios, ["factor", "marked"]).select(
        "factor", F.when(F.col("marked") != "-", F.substr("marked", F.lit(2))).alias("level"), "policies", "claims", "expected_claims",
        F.exp("effect").alias("odds_ratio"))
    overall = scored.agg(*sums).select(
        F.lit("base").alias("factor"), F.lit(None).cast("string").alias("level"), "*", F.lit(math.exp(model.intercept)).alias("odds_ratio"))
    return by_level.union(overall)
