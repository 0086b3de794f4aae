"""Readers for the stored tables and topic logs, and SQL over named views.

A *table folder* holds one dataset per table name (``<root>/<name>.parquet``
by default). Readers always pass a declared schema, so nothing is inferred
and Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgepulse.functions.parsing import stored_counter, utc_time
from forgepulse.sources import schemas
from forgepulse.sources.shared import is_directory


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of a named table inside a table folder."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a named table; with a schema, the reader infers nothing."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.format(fmt).load(table_path(root, name, fmt))


def as_stored(df: DataFrame, entity: str) -> DataFrame:
    """An ingested table, typed or as JSON text, in the columns of a stored one:
    counters and times as text, times in UTC to the second."""

    def text(field: T.StructField) -> Column:
        c, kind = F.col(field.name), df.schema[field.name].dataType
        if field.name == "created_at":
            # JSON tables write times with fractions and the zone of the session that wrote them.
            fraction = c.rlike(r"^[0-9-]{10}T[0-9:]{8}\.[0-9]+") if isinstance(kind, T.StringType) else F.lit(True)
            utc = F.to_utc_timestamp(c.try_cast("timestamp"), F.current_timezone())
            return F.when(fraction, F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'Z'")).otherwise(c.cast("string"))
        return c.cast(field.dataType)

    return df.select(*[text(f).alias(f.name) for f in schemas.STORED[entity]])


def stored_table(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """The table ``stored_<entity>`` of a table folder, whether it holds text or is
    the output of an ingest, as Parquet or as JSON lines.

    Ingests write folders, so only folders are asked for their types.
    """
    name, schema = f"stored_{entity}", schemas.STORED[entity]
    if is_directory(spark, table_path(root, name)):
        found = spark.read.parquet(table_path(root, name))
        if any(found.schema[f.name].dataType != f.dataType for f in schema if f.name in found.columns):
            return as_stored(found, entity)
    elif is_directory(spark, table_path(root, name, "json")):
        return as_stored(read_table(spark, root, name, schema, "json"), entity)
    return read_table(spark, root, name, schema)


def stored_events(spark: SparkSession, root: str) -> DataFrame:
    """The stored events table of a table folder, all columns text."""
    return stored_table(spark, root, "events")


def stored_users(spark: SparkSession, root: str) -> DataFrame:
    """The stored users table of a table folder, all columns text."""
    return stored_table(spark, root, "users")


def stored_repos(spark: SparkSession, root: str) -> DataFrame:
    """The stored repositories table; counters text, ``has_wiki`` boolean."""
    return stored_table(spark, root, "repos")


def messages(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """The message log of a topic (``users``, ``events`` or ``repos``)."""
    name = {"users": "user_messages", "events": "event_messages", "repos": "repo_messages"}[topic]
    return read_table(spark, root, name, schemas.MESSAGE)


def feed_pages(spark: SparkSession, root: str) -> DataFrame:
    """The saved pages of the public event feed."""
    schema = T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("http_status", T.IntegerType()),
            T.StructField("body", T.StringType()),
        ]
    )
    return read_table(spark, root, "feed_pages", schema)


def scan_table(
    spark: SparkSession,
    path: str,
    entity: str = "events",
    fmt: str = "parquet",
) -> DataFrame:
    """Read a stored table with its declared schema into typed columns.

    Text columns stay unchanged; counters become ``bigint`` and ``created_at``
    a timestamp. Repeated and all-NULL rows are kept. ``fmt="json"`` reads
    the JSON-lines layout an ingest sink writes.
    """
    raw = spark.read.schema(schemas.STORED[entity]).format(fmt).load(path)
    raw = as_stored(raw, entity) if fmt == "json" else raw
    return typed_stored(raw, entity)


def read_ingest_layout(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Read JSON-lines tables in the capitalised key layout (``ID``,
    ``Type``, ``User`` ... for events) as the stored columns.

    Keys are matched exactly as written; counters stay text, as in the
    stored tables, so ``typed_stored`` applies unchanged.
    """
    layout = schemas.INGEST_LAYOUT[entity]
    target = schemas.STORED[entity]
    wire = T.StructType(
        [T.StructField(k, target[v].dataType) for k, v in layout.items()]
    )
    raw = spark.read.schema(wire).json(path)
    return raw.select(*[F.col(k).alias(v) for k, v in layout.items()]).select(*target.names)


def typed_stored(raw: DataFrame, entity: str) -> DataFrame:
    """Type the text columns of a stored table, keeping its column order."""
    if entity == "events":
        return raw.select(
            "id", "type", "username", "repo",
            stored_counter("size").alias("size"),
            utc_time("created_at").alias("created_at"),
        )
    if entity == "users":
        return raw.select(
            "username",
            *[stored_counter(c).alias(c) for c in schemas.USER_COUNTERS],
            utc_time("created_at").alias("created_at"),
        )
    if entity == "repos":
        return raw.select(
            "name",
            *[stored_counter(c).alias(c) for c in schemas.REPO_COUNTERS],
            "has_wiki",
        )
    raise ValueError(f"unknown entity {entity!r}")


def sql_views(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Expose DataFrames as temporary views under the caller's names and run
    caller-supplied SQL over them.

    Only the names the caller passes are (re)bound; no other view of the
    session is touched.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)

