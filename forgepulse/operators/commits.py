"""The commits that push events carry, as a table of their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgepulse.functions.parsing import utc_time
from forgepulse.operators.parse import one_record, payload_text

TEXT = T.StringType()
PUSH_WIRE = T.StructType(
    [
        T.StructField("id", TEXT),
        T.StructField("type", TEXT),
        T.StructField("actor", T.StructType([T.StructField("login", TEXT)])),
        T.StructField("repo", T.StructType([T.StructField("name", TEXT)])),
        T.StructField("payload", T.StructType([T.StructField("commits", T.VariantType())])),
        T.StructField("created_at", TEXT),
    ]
)
#: Columns of a commit and where they lie in the objects of a push's list.
COMMIT_FIELDS = {"sha": "$.sha", "author_name": "$.author.name", "author_email": "$.author.email", "message": "$.message"}


def _commits(listed: Column) -> Column:
    """The objects of a JSON list, given as a variant, that have a sha."""

    def commit(item: Column) -> Column:
        return F.struct(*[F.try_variant_get(item, path, "string").alias(name) for name, path in COMMIT_FIELDS.items()])

    found = F.transform(F.try_variant_get(listed, "$", "array<variant>"), commit)
    return F.filter(found, lambda c: c["sha"].isNotNull())


def commit_table(messages: DataFrame) -> DataFrame:
    """One row per push event and commit in it, from event messages.

    Messages that are not one JSON object with an id are ignored. Of the copies of an
    event the one published first decides, whatever type the others have. A sha that
    a push lists twice counts where it comes first. Text is what the JSON means, with
    line breaks and white space kept.
    """
    r = messages.select("msg_time", "msg_partition", "msg_offset", one_record(payload_text(messages), PUSH_WIRE).alias("r"))
    event = F.struct(
        F.col("r.repo.name").alias("repo"), F.col("r.actor.login").alias("pusher"),
        F.col("r.created_at").alias("pushed_at"),
        F.when(F.col("r.type") == "PushEvent", _commits(F.col("r.payload.commits"))).alias("commits"),
    )
    events = r.where(F.col("r.id").isNotNull()).select(
        F.col("r.id").alias("event_id"), F.struct("msg_time", "msg_partition", "msg_offset").alias("place"), event.alias("event")
    )
    first = events.groupBy("event_id").agg(F.min_by("event", "place").alias("event"))
    listed = first.select(
        "event_id", "event.repo", "event.pusher", utc_time("event.pushed_at").alias("pushed_at"),
        F.posexplode("event.commits").alias("at", "commit"),
    )
    row = F.struct("repo", "pusher", "pushed_at", *[f"commit.{c}" for c in COMMIT_FIELDS if c != "sha"])
    # The rows are dealt by event already, so this needs no further shuffle.
    return listed.groupBy("event_id", F.col("commit.sha").alias("sha")).agg(F.min_by(row, "at").alias("row")).select(
        "event_id", "sha", "row.*"
    )
