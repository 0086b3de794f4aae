"""Items liked by the same users, as for "people who starred this also starred".

Two items are as similar as their fans overlap: common fans divided by the fans of
either. Fans of few items are joined with themselves, which gives a bounded number of
pairs for each. A busy user, such as a bot, would link all pairs of thousands of items.
So busy users are left out of that join and counted in two other ways:

- Pairs that the join found get their common busy fans from the items' lists of them.
- Pairs that only busy users link are compared as groups of items with the same busy
  fans. With as many common fans, the item with fewer fans is the more similar one,
  whatever it is compared with. So for each group and number of common fans a few items
  with the fewest fans are enough, and all others come after them.

The result is the same as that of comparing all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.sources.shared import fresh_dir


def _through_busy_fans(items: DataFrame, most: int, least: int) -> DataFrame:
    """For each item those that may be among its ``most`` similar ones by common busy
    fans alone: ``item, fans, other, other_fans, shared``."""
    grouped = items.where(F.array_size("busy") >= least)
    rank = F.row_number().over(Window.partitionBy("group").orderBy("fans", "item"))
    # One more than needed, since an item is not similar to itself.
    first = grouped.select("group", "item", "fans", rank.alias("place")).where(F.col("place") <= most + 1)
    members = first.select(F.col("group").alias("other_group"), F.col("item").alias("other"), F.col("fans").alias("other_fans"))

    groups = first.where("place = 1").join(items.select("item", "busy"), "item").select("group", F.explode("busy").alias("user"))
    common = groups.join(groups.withColumnRenamed("group", "other_group"), "user").groupBy("group", "other_group")
    common = common.agg(F.count(F.lit(1)).alias("shared")).where(F.col("shared") >= least)
    rank = F.row_number().over(Window.partitionBy("group", "shared").orderBy("other_fans", "other"))
    best = common.join(members, "other_group").withColumn("place", rank).where(F.col("place") <= most + 1)
    return grouped.join(best, "group").where("item != other").select("item", "fans", "other", "other_fans", "shared")


def similar_items(likes: DataFrame, item: str = "item", user: str = "user", most: int = 10, least: int = 2, busy: int = 500) -> DataFrame:
    """For every item the ``most`` similar ones: ``item, rank, other, shared, similarity``.

    ``shared`` counts the common fans, of which a pair needs ``least``; ``similarity`` is
    that number divided by the fans of either. Equal similarity goes to the larger
    ``shared``, then to the smallest name. Repeated likes count once, those with a null
    item or user not at all.

    Users of more than ``busy`` items are counted apart. The number changes the work, not
    the result: up to ``busy`` joined rows for each like, and one comparison for each two
    different sets of busy fans that overlap.
    """
    spark = likes.sparkSession
    work = fresh_dir(spark, "similar")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    links = written(likes.select(F.col(item).alias("item"), F.col(user).alias("user")).dropna().distinct(), "likes")
    many = links.groupBy("user").count().where(F.col("count") > busy).select("user")
    lists = links.join(many, "user", "left_semi").groupBy("item").agg(F.sort_array(F.collect_list("user")).alias("busy"))
    sizes = links.groupBy("item").agg(F.count(F.lit(1)).alias("fans"))
    items = written(sizes.join(lists, "item", "left").withColumn("group", F.md5(F.to_json("busy"))), "items")

    few = links.join(many, "user", "left_anti")
    pairs = few.join(few.select("user", F.col("item").alias("other")), "user").where("item < other")
    pairs = pairs.groupBy("item", "other").agg(F.count(F.lit(1)).alias("n"))
    others = items.select(F.col("item").alias("other"), F.col("fans").alias("other_fans"), F.col("busy").alias("other_busy"))
    shared = F.col("n") + F.coalesce(F.array_size(F.array_intersect("busy", "other_busy")), F.lit(0))
    pairs = pairs.join(items, "item").join(others, "other").withColumn("shared", shared).where(F.col("shared") >= least)
    both = F.explode(F.array(
        F.struct("item", "fans", "other", "other_fans", "shared"),
        F.struct(F.col("other").alias("item"), F.col("other_fans").alias("fans"), F.col("item").alias("other"), F.col("fans").alias("other_fans"), "shared"),
    ))
    found = pairs.select(both.alias("pair")).select("pair.*").union(_through_busy_fans(items, most, least))

    # A pair found both ways has its full number of common fans in the first.
    found = found.groupBy("item", "other", "fans", "other_fans").agg(F.max("shared").alias("shared"))
    found = found.withColumn("similarity", F.col("shared") / (F.col("fans") + F.col("other_fans") - F.col("shared")))
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), F.desc("shared"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("item", "rank", "other", "shared", "similarity")
