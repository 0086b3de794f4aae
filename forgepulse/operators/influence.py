"""Influence in a graph of links: a link from an influential node weighs more.

A node's score is a fixed share for everyone plus, from each node that links to
it, an equal part of that node's score. What nodes without outgoing links hold is
spread over all nodes, which only scales every score by the same factor. So the
rounds leave it out, and the scores are scaled to a sum of 1 at the end.

Each round passes on what the last one added, so it reads only nodes that gained
something. The ratios between a node's gains in successive rounds bound all that
is still to come, from below and above. The rounds stop when these bounds are
close together for every node, and the rest is taken from their middle; or when the
largest gain is small, which bounds the rest as well.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.sources.shared import fresh_dir

DAMPING = 0.85


def _rest(ratio: float) -> float:
    """The sum of all further gains, in units of the last one, if each is
    ``ratio`` times the one before."""
    return ratio / (1 - ratio) if ratio < 1 else math.inf


def influence(links: DataFrame, source: str = "source", target: str = "target",
              damping: float = DAMPING, within: float = 0.004) -> DataFrame:
    """One row per linked name: ``name``, ``linked_by`` (names that link to it) and
    ``score``, which sum to 1.

    Repeated links count once; links with a null end and links to oneself are
    ignored. Scores differ from the exact ones by at most twice ``within``, relative
    to each score. A source with very many links, or a target, costs no task more
    than others: gains are summed map-side, and the links are a written table whose
    oversized join partitions Spark splits.
    """
    spark = links.sparkSession
    work = fresh_dir(spark, "influence")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    pairs = links.select(F.col(source).alias("name"), F.col(target).alias("to")).dropna().where("name != to")
    pairs = written(pairs.distinct(), "links")
    ends = F.explode(F.array(
        F.struct("name", F.lit(1).alias("out"), F.lit(0).alias("into")),
        F.struct(F.col("to").alias("name"), F.lit(0).alias("out"), F.lit(1).alias("into")),
    ))
    nodes = pairs.select(ends.alias("e")).select("e.*").groupBy("name").agg(
        F.sum("out").alias("out"), F.sum("into").alias("linked_by")
    )
    state = written(nodes.select("*", F.lit(1.0).alias("score"), F.lit(1.0).alias("gain"), F.lit(1.0).alias("before")), "state-0")
    # From the second round on only links from names that are linked to pass anything on.
    inner, rounds, rest = pairs, 0, 0.0
    while True:
        rounds += 1
        giving = state.where("gain > 0 and out > 0").select("name", (F.col("gain") * damping / F.col("out")).alias("part"))
        gains = inner.join(giving, "name").groupBy(F.col("to").alias("name")).agg(F.sum("part").alias("new"))
        new = F.coalesce("new", F.lit(0.0))
        state = written(state.join(gains, "name", "left").select(
            "name", "out", "linked_by", (F.col("score") + new).alias("score"), new.alias("gain"), F.col("gain").alias("before")
        ), f"state-{rounds}")
        ratio = F.when(F.col("before") > 0, F.col("gain") / F.col("before")).when(F.col("gain") > 0, F.lit(math.inf))
        seen = state.agg(
            F.min(ratio).alias("least"), F.max(ratio).alias("most"),
            F.max(F.col("gain") / F.col("score")).alias("share"), F.max("gain").alias("largest"),
        ).first()
        if not seen["largest"]:
            break
        low, high = _rest(seen["least"]), _rest(seen["most"])
        if (high - low) / 2 * seen["share"] <= within:
            rest = (high + low) / 2
            break
        # Every name is given 1 at the start, so what is still to come is no larger a part of any score.
        if seen["largest"] <= within:
            break
        if rounds == 1:
            inner = written(pairs.join(nodes.where("linked_by > 0").select("name"), "name", "left_semi"), "inner")
    scored = state.select("name", "linked_by", (F.col("score") + F.col("gain") * rest).alias("score"))
    total = scored.agg(F.sum("score")).first()[0] or 1.0
    return scored.withColumn("score", F.col("score") / total)


def star_links(stored: DataFrame) -> DataFrame:
    """Who starred whose repositories: ``source`` (a username) and ``target`` (the
    repository's owner, its name up to the first slash)."""
    stars = stored.where((F.col("type") == "WatchEvent") & F.col("username").isNotNull() & F.col("repo").isNotNull())
    return stars.select(F.col("username").alias("source"), F.substring_index("repo", "/", 1).alias("target"))
