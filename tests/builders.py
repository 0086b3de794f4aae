"""Build small input tables for tests. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import DataFrame, SparkSession

from forgepulse.sources import schemas

BASE_TIME = dt.datetime(2026, 3, 10, 12, 0, 0, tzinfo=dt.timezone.utc)


def messages(spark: SparkSession, values: list[str | bytes], partition: int = 0, start: int = 0) -> DataFrame:
    """Topic messages with consecutive offsets and publish times."""
    rows = []
    for i, v in enumerate(values):
        b = v.encode("utf-8") if isinstance(v, str) else v
        rows.append((start + i, partition, BASE_TIME + dt.timedelta(seconds=start + i), bytearray(b)))
    return spark.createDataFrame(rows, schemas.MESSAGE)


def stored_events(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.STORED_EVENTS)


def stored_users(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.STORED_USERS)


def stored_repos(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.STORED_REPOS)


def table_folder(**tables: DataFrame) -> str:
    """Write DataFrames as ``<folder>/<name>.parquet`` in a new scratch folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def empty_tables(spark: SparkSession) -> str:
    """A folder with every stored table present and empty."""
    return table_folder(
        stored_events=spark.createDataFrame([], schemas.STORED_EVENTS),
        stored_users=spark.createDataFrame([], schemas.STORED_USERS),
        stored_repos=spark.createDataFrame([], schemas.STORED_REPOS),
        event_messages=spark.createDataFrame([], schemas.MESSAGE),
        user_messages=spark.createDataFrame([], schemas.MESSAGE),
        repo_messages=spark.createDataFrame([], schemas.MESSAGE),
        feed_pages=spark.createDataFrame([], "page_id bigint, fetched_at timestamp, http_status int, body string"),
    )
