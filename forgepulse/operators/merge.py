"""Merging several sources of the same records into one written table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.sources.versions import committed_versions, read_current, write_version


def merge_sources(spark: SparkSession, sources: Mapping[str, DataFrame], key: str, table: str) -> DataFrame:
    """Merge ``sources``, best one first, into the versioned ``table`` and return
    its rows: one per non-NULL ``key``, with the name of its ``source``.

    All sources have the same columns. A row is taken whole from the best source that
    has its key; values of different sources never mix. Rows already in the table
    keep the rank of their source, and new rows of the same source replace them, so
    merging the same inputs again changes nothing. A source should hold each key once;
    of several rows it has for a key, the smallest counts.

    The merge is one grouped minimum over all rows. Its result becomes the next
    version of the table, which readers see once it is complete.
    """
    names = list(sources)
    columns = sources[names[0]].columns
    values = [c for c in columns if c != key]

    def candidates(df: DataFrame, age: int) -> DataFrame:
        rank = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("source"))
        return df.select(key, F.struct(rank.alias("rank"), F.lit(age).alias("age"), *values, "source").alias("row"))

    rows = [candidates(df.select(*columns, F.lit(name).alias("source")), 0) for name, df in sources.items()]
    schema = sources[names[0]].select(*columns, F.lit("").alias("source")).schema
    if committed_versions(spark, table):
        rows.append(candidates(read_current(spark, table, schema), 1))
    merged = rows[0]
    for other in rows[1:]:
        merged = merged.unionByName(other)
    best = merged.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("row").alias("row"))
    write_version(spark, best.select(key, *[f"row.{c}" for c in (*values, "source")]).select(*columns, "source"), table)
    return read_current(spark, table, schema)
