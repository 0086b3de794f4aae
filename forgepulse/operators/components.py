"""Connected components of a graph given as a table of links.

The graph is contracted until no link is left. In each round every node points
to the neighbour (or itself) that comes first in that round's order. Pointers
lead to ever earlier nodes, so each is followed four steps; nodes that reach
the same node merge, and links between merged nodes go. Even rounds order nodes
by id, which settles a group around its smallest id at once; odd rounds order
them by a hash, which shortens chains whatever their ids. So the number of
rounds grows with the logarithm of the longest chain, and there is no limit on
it. Afterwards the pointers are followed back, last round first.

A node with very many links costs no task more than others: its best
neighbour is a minimum with map-side combine, and it is joined as a plain
join of two written tables, whose oversized partitions Spark splits (it does
not split a join whose input is an aggregate). Each round's tables are
written under the session's shared checkpoint folder, so a lost executor costs
at most part of a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.sources.shared import fresh_dir


def link_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row per linked id: ``id`` and ``component``, the smallest id that can
    be reached from it. ``a`` and ``b`` are integer columns; links with a null
    end are ignored, and an id linked only to itself is its own component."""
    spark = links.sparkSession
    work = fresh_dir(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    ends = links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.col(a).cast("bigint").alias("u"), F.col(b).cast("bigint").alias("v")
    )
    both = F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v"))))
    edges = written(ends.select(both.alias("e")).select("e.u", "e.v").distinct(), "edges-0")
    pointers = []
    while edges.take(1):
        i = len(pointers)
        rank = (lambda c: F.xxhash64(c, F.lit(i))) if i % 2 else F.col
        best = edges.groupBy("u").agg(F.min_by("v", rank("v")).alias("v"))
        first = F.when(rank("v") < rank("u"), F.col("v")).otherwise(F.col("u"))
        to = best.select("u", first.alias("p"))
        for _ in range(2):
            to = to.join(to.select(F.col("u").alias("p"), F.col("p").alias("q")), "p").select("u", F.col("q").alias("p"))
        to = written(to, f"pointers-{i}")
        pointers.append(to)
        ends = edges.join(to, "u").select(F.col("p").alias("a"), F.col("v").alias("u")).join(to, "u")
        edges = written(ends.where("a != p").select(F.col("a").alias("u"), F.col("p").alias("v")).distinct(), f"edges-{i + 1}")

    if not pointers:
        return spark.createDataFrame([], "id bigint, component bigint")
    roots = pointers.pop().select("u", F.col("p").alias("root"))
    for to in reversed(pointers):
        up = roots.select(F.col("u").alias("p"), "root")
        roots = to.join(up, "p", "left").select("u", F.coalesce("root", "p").alias("root"))
    roots = written(roots, "roots")
    smallest = written(roots.groupBy("root").agg(F.min("u").alias("component")), "smallest")
    return roots.join(smallest, "root").select(F.col("u").alias("id"), "component")


def connected_components(edges: DataFrame, left: str = "username", right: str = "repo") -> DataFrame:
    """Groups the ``left`` values that are linked through shared ``right``
    values: one row per ``left`` value that has a link, with ``component``, the
    smallest ``left`` value in its group (code-point order).

    Both kinds of value get ``bigint`` ids first. Those of ``left`` follow its
    order (range partitions, sorted, numbered by position) and come before all
    ids of ``right``, so the smallest id names the smallest value.
    """
    spark = edges.sparkSession
    work = fresh_dir(spark, "names")
    pairs = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).dropna().distinct()
    pairs.write.parquet(f"{work}/pairs")
    pairs = spark.read.parquet(f"{work}/pairs")
    (
        pairs.select("l").distinct().repartitionByRange("l").sortWithinPartitions("l")
        .select("l", F.monotonically_increasing_id().alias("a"))
        .write.parquet(f"{work}/left")
    )
    (
        pairs.select("r").distinct()
        .select("r", (F.monotonically_increasing_id() + F.lit(1 << 62)).alias("b"))
        .write.parquet(f"{work}/right")
    )
    names, others = spark.read.parquet(f"{work}/left"), spark.read.parquet(f"{work}/right")
    pairs.join(names, "l").select("a", "r").write.parquet(f"{work}/half")
    found = link_components(spark.read.parquet(f"{work}/half").join(others, "r").select("a", "b"))
    found = found.join(names.select(F.col("a").alias("id"), F.col("l").alias(left)), "id").select(left, "component")
    found.write.parquet(f"{work}/found")
    return spark.read.parquet(f"{work}/found").join(
        names.select(F.col("a").alias("component"), F.col("l").alias("name")), "component"
    ).select(left, F.col("name").alias("component"))
