"""Message validation: malformed payloads, missing keys, repeats.

A message is *malformed* when its UTF-8 payload, ignoring one trailing
newline, is not one JSON object; a well-formed message *misses its key* when
its key field (``login``, ``id`` or ``full_name``) is absent, null or not a
JSON string.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgepulse.operators.parse import one_record, payload_text
from forgepulse.sources.schemas import TOPIC_KEYS


def strip_one_newline(text: Column) -> Column:
    """The text without one trailing newline, if it ends in one."""
    return F.regexp_replace(text, r"\n\z", "")


def classify(df: DataFrame, topic: str, keep: tuple[str, ...] = ("msg_partition", "msg_offset")) -> DataFrame:
    """Add ``value`` (the decoded payload, unchanged), ``body`` (one trailing
    newline removed) and ``reason``: 'malformed', 'missing_key' or NULL for
    an accepted message.

    The text is parsed as ingest parses it, with the key as a variant so that
    its JSON type can be checked without reading any other field.
    """
    text = payload_text(df)
    base = df.select(*keep, text.alias("value")).withColumn("body", strip_one_newline(F.col("value")))
    return base.withColumn("reason", reject_reason(F.col("body"), topic))


def reject_reason(body: Column, topic: str) -> Column:
    """'malformed', 'missing_key', or NULL when the message is usable."""
    key = TOPIC_KEYS[topic]
    schema = T.StructType([T.StructField(key, T.VariantType())])
    kind = F.transform(
        F.array(one_record(body, schema)),
        lambda r: F.when(r.isNull(), F.lit("malformed")).when(
            F.coalesce(F.schema_of_variant(r[key]), F.lit("")) != "STRING", F.lit("missing_key")
        ),
    )
    return F.get(kind, F.lit(0))


def validate_messages(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Per topic: messages, malformed, missing_key, and repeated (well-formed
    messages minus distinct well-formed bodies).

    Distinct bodies are counted over a SHA-256 digest of the body, so the
    shuffle carries 32 bytes per message instead of whole payloads.
    """
    parts = []
    for topic, df in topics.items():
        c = classify(df, topic, keep=())
        ok = F.col("reason").isNull() | (F.col("reason") == "missing_key")
        parts.append(
            c.select(
                F.lit(topic).alias("topic"),
                F.col("reason"),
                F.when(ok, F.sha2(F.col("body"), 256)).alias("digest"),
            )
        )
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    counts = u.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("reason") == "malformed", F.lit(1))).alias("malformed"),
        F.count(F.when(F.col("reason") == "missing_key", F.lit(1))).alias("missing_key"),
        (F.count("digest") - F.count_distinct("digest")).alias("repeated"),
    )
    # Topics with no messages at all still get a row of zeros.
    names = u.sparkSession.createDataFrame([(t,) for t in topics], "topic string")
    return names.join(counts, "topic", "left").select(
        "topic",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("messages", "malformed", "missing_key", "repeated")],
    )
