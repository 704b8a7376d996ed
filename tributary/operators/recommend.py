"""Product recommendations from past orders: "people whose favourite product is yours also bought".

Each user's favourite is the product they ordered most (ties by product id). Users are grouped by
favourite, and a product's score for a user is the number of other buyers in the user's group who
bought it. Every purchase counts in exactly one group, so the scores cost one pass over the
purchases; no pairs of products or users are formed.

The top ``k`` unbought products per user are found exactly without scoring every product: within a
group, products are ranked once; a user who bought ``b`` of the group's products needs at most the
first ``k + b`` ranks, which are joined to the user by ``(group, rank)`` and then filtered.

Ranking a group never sorts the whole group in one task: products are first ranked within
``(group, salt)`` slices and cut to the deepest rank any user of the group needs, and only those
survivors are ranked per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def purchases(fact: DataFrame) -> DataFrame:
    """Distinct ``(user_id, product_id)`` with the number of orders, rows with nulls left out."""
    return (
        fact.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("user_id", "product_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def favourites(bought: DataFrame) -> DataFrame:
    """Each user's most ordered product, ties by the smaller product id."""
    top = bought.groupBy("user_id").agg(F.max("n").alias("top_n"))
    return (
        bought.join(top, "user_id")
        .where(F.col("n") == F.col("top_n"))
        .groupBy("user_id")
        .agg(F.min("product_id").alias("favourite"))
    )


def top_ranks(scores: DataFrame, needed: DataFrame, salts: int = 64) -> DataFrame:
    """``pos`` of each product within its group by score (descending), then product id, for the first
    ``n_need`` positions of each group, computed in two stages over ``salts`` slices per group."""
    order = [F.col("score").desc(), F.col("product_id")]
    sliced = scores.withColumn("__salt", F.pmod(F.xxhash64("product_id"), F.lit(salts))).join(needed, "favourite")
    local = sliced.withColumn("__local", F.row_number().over(Window.partitionBy("favourite", "__salt").orderBy(*order)))
    survivors = local.where(F.col("__local") <= F.col("n_need"))
    ranked = survivors.withColumn("pos", F.row_number().over(Window.partitionBy("favourite").orderBy(*order)))
    return ranked.where(F.col("pos") <= F.col("n_need")).select("favourite", "product_id", "score", "pos")


def recommend_products(fact: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` products per user that the user has not ordered: ``user_id, rank, product_id, score``."""
    bought = purchases(fact)
    fav = favourites(bought)
    in_group = bought.join(fav, "user_id")
    scores = in_group.groupBy("favourite", "product_id").agg(F.count(F.lit(1)).alias("score"))
    # Ranks a user may need: k plus the number of the group's products the user already bought.
    owned = in_group.groupBy("user_id", "favourite").agg(F.count(F.lit(1)).alias("b"))
    depth = owned.groupBy("favourite").agg((F.max("b") + F.lit(k)).alias("n_need"))
    ranked = top_ranks(scores, depth)
    needed = owned.select(
        "user_id", "favourite", F.explode(F.sequence(F.lit(1), F.col("b") + F.lit(k))).alias("pos")
    )
    candidates = needed.join(ranked, ["favourite", "pos"]).join(
        bought.select("user_id", "product_id"), ["user_id", "product_id"], "left_anti"
    )
    best = Window.partitionBy("user_id").orderBy("pos")
    return (
        candidates.withColumn("rank", F.row_number().over(best).cast("int"))
        .where(F.col("rank") <= k)
        .select("user_id", "rank", "product_id", "score")
    )
