"""How likely each customer is to buy again soon, learned from earlier periods by logistic regression."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.ranking import materialize
from cartwheel.plans.silver import Silver

HOLDOUT_DAYS = 90
#: So many earlier periods of the same length are learned from: a year's, so that every season counts once.
PERIODS = 4
#: Orders of the last so many days are counted one by one.
RECENT_DAYS = (30, 91, 182, 365)


def _history(days: DataFrame, start: Column, end: Column) -> DataFrame:
    """Signs of each customer's purchase days before ``start``, and whether one lies between ``start`` and ``end``."""
    ago = F.datediff(start, "day")
    past = ago > 0
    found = days.groupBy("period", "customer_id").agg(
        F.min(F.when(past, ago)).alias("recency"),
        F.max(F.when(past, ago)).alias("tenure"),
        F.count_if(past).alias("purchases"),
        *[F.count_if(past & (ago <= n)).alias(f"last_{n}") for n in RECENT_DAYS],
        F.max(~past & (F.col("day") <= end)).alias("purchased"),
    )
    usual_gap = (F.col("tenure") - F.col("recency")) / F.greatest(F.col("purchases") - 1, F.lit(1))
    return found.where("purchases > 0").select(
        "period", "customer_id", "purchased",
        F.log1p("recency").alias("log_recency"),
        (F.col("recency") / 365).alias("recency_years"),
        F.log1p("tenure").alias("log_tenure"),
        F.log("purchases").alias("log_purchases"),
        F.log1p(usual_gap).alias("log_gap"),
        *[F.log1p(f"last_{n}").alias(f"log_last_{n}") for n in RECENT_DAYS],
    )


def purchase_propensity(silver: Silver, holdout_days: int = HOLDOUT_DAYS, periods: int = PERIODS) -> DataFrame:
    """(customer_id, purchase_probability, purchased) of every customer with an order before the cutoff.

    Period 0 runs from the cutoff to the latest order. The model learns from
    the ``periods`` periods before it, each with the purchases known at its
    start. Without any such customer every probability is a half.
    """
    spans = silver.observation_date.select(
        F.col("observation_date").alias("latest"), F.explode(F.sequence(F.lit(0), F.lit(periods))).alias("period")
    )
    days = (
        silver.order_header.select("customer_id", F.to_date("orderdate").alias("day")).distinct()
        .join(silver.customer.select("customer_id"), "customer_id")
        .crossJoin(F.broadcast(spans))
    )
    end = F.date_sub("latest", F.col("period") * (holdout_days + 1))
    days = days.withColumns({"end": end, "start": F.date_sub(end, holdout_days)})
    # Start and end are the same for all rows of a period.
    rows = _history(days.where(F.col("day") <= F.col("end")), F.col("start"), F.col("end"))
    signs = [c for c in rows.columns if c not in ("period", "customer_id", "purchased")]
    rows = materialize(rows)
    known, asked = rows.where("period > 0"), rows.where("period = 0")
    if known.isEmpty():
        probability = F.lit(0.5)
    else:
        learned = known.select(array_to_vector(F.array(*signs)).alias("features"), F.col("purchased").cast("double").alias("label"))
        model = LogisticRegression(regParam=1e-4, maxIter=100).fit(learned)
        weighted = (F.col(c) * float(w) for c, w in zip(signs, model.coefficients))
        probability = 1 / (1 + F.exp(-sum(weighted, F.lit(float(model.intercept)))))
    return asked.select("customer_id", probability.alias("purchase_probability"), "purchased")


def ranking_report(scores: DataFrame) -> DataFrame:
    """One row: customers, mean probability, share that bought, and the chance that a buyer scores above a non-buyer."""
    judged = scores.withColumn("label", F.col("purchased").cast("double"))
    found = judged.agg(F.count(F.lit(1)).alias("customers"), F.avg("purchase_probability").alias("mean_probability"), F.avg("label").alias("share_purchased"))
    both = judged.select("label").distinct().count() == 2
    area = BinaryClassificationEvaluator(rawPredictionCol="purchase_probability", numBins=0).evaluate(judged) if both else None
    return found.withColumn("ranking", F.lit(area).cast("double"))
