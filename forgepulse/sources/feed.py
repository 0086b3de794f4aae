"""Saved pages of the public recent-events feed.

A good page body is a JSON array of up to 100 events, newest first. Pages
overlap, so one event appears on several pages with the same content; error
responses (rate-limit objects, HTML, truncated text) may carry status 200.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgepulse.functions.parsing import INTEGER_KINDS, utc_time


def _text(e, path: str):
    """A field as text: a JSON string's content, a number's literal; NULL
    when absent, null, or not convertible."""
    return F.try_variant_get(e, path, "string")


def is_one_array(text: Column) -> Column:
    """Whether the text is one JSON array and nothing else. As the first element
    of another array, text after it breaks or shortens that array."""
    wrapped = F.concat(F.lit("["), text, F.lit(",0]"))
    return F.json_array_length(text).isNotNull() & (F.coalesce(F.json_array_length(wrapped), F.lit(0)) == 2)


def feed_events(pages: DataFrame, body: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every event element of every valid page, copies included.

    Bodies that are not one valid JSON array (``json_array_length`` is NULL)
    give no rows, whatever the HTTP status says. Each element is parsed as a
    variant, so one element that is not an object (a number, null) drops only
    itself; elements that are not JSON objects or have no id are dropped. ``keep``
    names columns of the pages to keep; with any, ``place`` tells where in its page's
    array an event stands.
    """
    valid = pages.where(is_one_array(F.col(body)))
    items = valid.select(*keep, F.posexplode(F.from_json(F.col(body), T.ArrayType(T.VariantType()))).alias("place", "e"))
    e = F.col("e")
    size = F.try_variant_get(e, "$.payload.size", "variant")
    events = items.where(F.schema_of_variant(e).startswith("OBJECT")).select(
        *((*keep, "place") if keep else ()),
        _text(e, "$.id").alias("id"),
        _text(e, "$.type").alias("type"),
        _text(e, "$.actor.login").alias("username"),
        _text(e, "$.repo.name").alias("repo"),
        F.when(F.schema_of_variant(size).isin(*INTEGER_KINDS), F.try_variant_get(size, "$", "bigint")).alias("size"),
        utc_time(_text(e, "$.created_at")).alias("created_at"),
    )
    return events.where(F.col("id").isNotNull())


def scan_event_pages(pages: DataFrame, body: str = "body") -> DataFrame:
    """Typed event rows from saved feed pages, one per distinct event id.

    An event carries the same content on every page it appears on, so a hash
    ``distinct`` over its columns keeps one row per id, combining copies
    map-side before the shuffle.
    """
    return feed_events(pages, body).distinct()


def first_feed_events(pages: DataFrame) -> DataFrame:
    """Typed event rows, one per id, also where the pages disagree about an event: its
    first place on the page with the smallest ``page_id`` decides."""
    events = feed_events(pages, keep=("page_id",))
    values = [c for c in events.columns if c not in ("page_id", "place", "id")]
    first = events.groupBy("id").agg(F.min(F.struct("page_id", "place", *values)).alias("row"))
    return first.select("id", *[f"row.{c}" for c in values])


def page_health(pages: DataFrame, body: str = "body") -> DataFrame:
    """Per saved page: whether its body is one valid JSON array, how many
    events (objects with an id) it holds, and how many of them no earlier page
    showed (pages ordered by ``fetched_at``, then ``page_id``).

    Each event's first page is a grouped minimum keyed by id, with map-side
    combine, so an event repeated on many pages costs one row per task in the
    shuffle; the per-page counts are then joined back by page id.
    """
    ok = is_one_array(F.col(body))
    items = pages.where(ok).select(
        "page_id", "fetched_at",
        F.explode(F.from_json(F.col(body), T.ArrayType(T.VariantType()))).alias("e"),
    )
    e = F.col("e")
    seen = items.where(F.schema_of_variant(e).startswith("OBJECT")).select(
        "page_id", "fetched_at", _text(e, "$.id").alias("id")
    ).where(F.col("id").isNotNull())
    per_page = seen.groupBy("page_id").agg(F.count(F.lit(1)).alias("events"))
    first = seen.groupBy("id").agg(F.min(F.struct("fetched_at", "page_id")).alias("first"))
    new = first.groupBy(F.col("first.page_id").alias("page_id")).agg(F.count(F.lit(1)).alias("new_events"))
    return (
        pages.select("page_id", "fetched_at", "http_status", ok.alias("valid"))
        .join(per_page, "page_id", "left")
        .join(new, "page_id", "left")
        .select(
            "page_id", "fetched_at", "http_status", "valid",
            F.coalesce("events", F.lit(0)).alias("events"),
            F.coalesce("new_events", F.lit(0)).alias("new_events"),
        )
    )
