"""How likely each member is to stay away, learned from earlier visits.

A cut-off some time before the latest visit splits each member's history.  What came before gives the features, and
whether the member came back gives the label.  A logistic model is fitted on all folds of members but one and scores
that one, so no probability rests on the member's own label.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.functions.stats import fitted_values
from segmentkit.operators.features import lrfm_from_visits, valid_visits
from segmentkit.sources.tables import live

AWAY_DAYS = 180
FOLDS = 5
FEATURES = ("length", "recency", "frequency", "monetary")


def latest_visit(visits: DataFrame) -> Column:
    """The latest scheduled time of any live visit."""
    return fitted_values(live(visits).agg(F.max("scheduled_date").alias("latest")))["latest"]


def churn_labels(visits: DataFrame, lines: DataFrame, days: int = AWAY_DAYS) -> DataFrame:
    """LRFM as of ``days`` before the latest visit, and ``churned``: no valid visit since."""
    cut = latest_visit(visits).cast("timestamp") - F.make_dt_interval(F.lit(days))
    sales = valid_visits(visits, lines)
    seen = sales.groupBy("member_id").agg(F.max("scheduled_date").alias("last"))
    return (lrfm_from_visits(sales.filter(F.col("scheduled_date") <= cut), cut).join(seen, "member_id")
            .withColumn("churned", F.col("last") <= cut).drop("last"))


def _assembled(lrfm: DataFrame) -> DataFrame:
    """The features on a logarithmic scale, as a vector: visits and money are heavy-tailed."""
    logs = [F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"_{c}") for c in FEATURES]
    rows = lrfm.select("*", *logs).na.fill(0.0, [f"_{c}" for c in FEATURES])
    return VectorAssembler(inputCols=[f"_{c}" for c in FEATURES], outputCol="_features").transform(rows)


def scored_by(labelled: DataFrame, lrfm: DataFrame) -> DataFrame:
    """``lrfm`` with ``churn_probability`` from a logistic model of the ``labelled`` members.

    If those all have the same label, there is nothing to learn and the probability is 1 or 0.
    """
    counts = labelled.agg(F.count_if("churned").alias("churned"), F.count_if(~F.col("churned")).alias("retained")).first()
    if not counts.churned or not counts.retained:
        return lrfm.withColumn("churn_probability", F.lit(1.0 if counts.churned else 0.0))
    rows = _assembled(labelled).withColumn("_label", F.col("churned").cast("double"))
    model = LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_chance").fit(rows)
    return model.transform(_assembled(lrfm)).select(*lrfm.columns, vector_to_array("_chance")[1].alias("churn_probability"))


def cross_fitted(labelled: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``labelled`` with a ``churn_probability`` from a fit on the members of the other folds."""
    place = F.pmod(F.xxhash64("member_id"), F.lit(folds))
    return reduce(DataFrame.unionByName, [
        scored_by(labelled.filter(place != fold), labelled.filter(place == fold)) for fold in range(folds)])


def churn_quality(scored: DataFrame) -> DataFrame:
    """One row on how the probabilities keep to the labels: shares, ranking (area under the curve) and squared error."""
    both = scored.select(F.col("churned").cast("double").alias("label"), "churn_probability")
    area = None  # with one label there is nothing to rank
    if both.select("label").distinct().count() == 2:
        area = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label", numBins=0).evaluate(both)
    return both.agg(F.count(F.lit(1)).alias("members"), F.avg("label").alias("churned_share"),
                    F.avg("churn_probability").alias("mean_probability"), F.lit(area).cast("double").alias("ranking"),
                    F.avg((F.col("label") - F.col("churn_probability")) ** 2).alias("squared_error"))
