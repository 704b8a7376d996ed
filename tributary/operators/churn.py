"""Which customers will not order again soon: features as of a date, and a model of them."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RECENT = (1, 3, 7, 14)  # days
_FEATURES = ["rate", "idle", "idle_squared", "age", "orders", *(f"orders_{d}" for d in _RECENT)]
_LEAST = 0.001  # no user's probability is nearer to 0 or 1


def daily_orders(fact: DataFrame) -> DataFrame:
    """``user_id, order_date, n``: each user's orders per day, without orders that lack a user or a date."""
    dated = fact.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    return dated.groupBy("user_id", "order_date").agg(F.count("*").alias("n"))


def user_features(daily: DataFrame, days: list[dt.date], horizon: int = 3) -> DataFrame:
    """Each user as of each of the ``days`` before which they had an order.

    The features use only orders before ``as_of``. ``churned`` tells whether the user had none on that day and
    the ``horizon - 1`` days after it.
    """
    as_of = F.explode(F.array(*(F.lit(d) for d in days))).alias("as_of")
    rows = daily.select("*", as_of).withColumn("ago", F.date_diff("as_of", "order_date"))

    def orders(within: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("ago").between(1, within), F.col("n"))), F.lit(0))

    before = F.when(F.col("ago") > 0, F.col("ago"))
    users = rows.where(F.col("ago") > -horizon).groupBy("user_id", "as_of").agg(
        F.min(before).alias("last"),
        F.max(before).alias("first"),
        F.sum(F.when(F.col("ago") > 0, F.col("n"))).alias("all"),
        (F.count(F.when(F.col("ago") <= 0, 1)) == 0).alias("churned"),
        *(F.log1p(orders(d)).alias(f"orders_{d}") for d in _RECENT),
    )
    idle, age = F.log(F.least("last", F.lit(90))), F.log(F.least("first", F.lit(90)))
    known = users.where(F.col("last").isNotNull())
    return known.select(
        "user_id",
        "as_of",
        "churned",
        idle.alias("idle"),
        (idle * idle).alias("idle_squared"),
        age.alias("age"),
        F.log("all").alias("orders"),
        F.log(F.col("all") / F.least("first", F.lit(90))).alias("rate"),
        *(f"orders_{d}" for d in _RECENT),
    )


def train_churn_model(daily: DataFrame, until: dt.date, path: str, horizon: int = 3, periods: int = 5) -> None:
    """Learn from the last ``periods`` stretches of ``horizon`` days before ``until``, and save the model at ``path``."""
    days = [until - dt.timedelta(days=horizon * i) for i in range(1, periods + 1)]
    rows = user_features(daily.where(F.col("order_date") < F.lit(until)), days, horizon)
    examples = rows.withColumn("label", F.col("churned").cast("double"))
    if examples.isEmpty():  # nothing known yet: one user who left and one who stayed
        examples = daily.sparkSession.createDataFrame([(0.0,), (1.0,)], "label double").select("*", *(F.lit(0.0).alias(f) for f in _FEATURES))
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(assembler.transform(examples))
    PipelineModel([assembler, model]).save(path)


def churn_probabilities(daily: DataFrame, as_of: dt.date, path: str, horizon: int = 3) -> DataFrame:
    """``user_id, churn_probability, churned`` of each user with an order before ``as_of``, by the model saved at ``path``."""
    scored = PipelineModel.load(path).transform(user_features(daily, [as_of], horizon))
    likely = F.get(vector_to_array("probability"), 1)
    return scored.select("user_id", F.greatest(F.lit(_LEAST), F.least(likely, F.lit(1 - _LEAST))).alias("churn_probability"), "churned")
