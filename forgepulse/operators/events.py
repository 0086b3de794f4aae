"""Event-table operators: typing, de-duplication and time order.

The stored events table is a bag: a message published twice is stored
twice, and rows sharing an id are identical copies. Operators that count
events therefore count distinct ids; operators that only need a set of values
per group (distinct users per day) skip the de-duplication, because copies
cannot change a set.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.parsing import event_order, event_order_desc, id_order, stored_counter, utc_time


def typed_events(stored: DataFrame) -> DataFrame:
    """Stored event text to typed columns; every row kept."""
    return stored.select(
        "id", "type", "username", "repo",
        stored_counter("size").alias("size"),
        utc_time("created_at").alias("created_at"),
    )


STORED_COLUMNS = ("id", "type", "username", "repo", "size", "created_at")


def dedupe_events(stored: DataFrame, cols: tuple[str, ...] = STORED_COLUMNS, by: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per non-NULL event id, with the columns ``cols``.

    Rows sharing an id are identical copies, so a ``distinct`` over the
    needed columns keeps exactly one row per id. It plans as a hash aggregate
    with map-side partial aggregation (copies inside a task collapse before
    the shuffle), keyed by whole rows, which spreads hot actors and
    repositories evenly; a ``dropDuplicates`` on id alone would have to carry
    the other columns through a sort-based aggregate. Typing happens after
    the reduction, on fewer rows.

    ``by`` is for steps that need all events of a key in one task anyway: all
    rows with the same first column of ``by`` meet there and are sorted by
    ``by``, so that copies are neighbours and the next step needs no shuffle
    or sort of its own. No such key may have too many rows for one task.
    """
    rows = stored.where(F.col("id").isNotNull()).select(*cols)
    if by:
        order = [*by[1:], *[c for c in cols if c not in by]]
        sorted_rows = Window.partitionBy(by[0]).orderBy(*order)
        same = [F.col(c).eqNullSafe(F.lag(c).over(sorted_rows)) for c in order]
        rows = rows.withColumn("copy", reduce(and_, same)).where(~F.col("copy"))
    else:
        rows = rows.distinct()
    typed = {
        "size": stored_counter("size").alias("size"),
        "created_at": utc_time("created_at").alias("created_at"),
    }
    return rows.select(*[typed.get(c, F.col(c)) for c in cols])


def timed_candidates(stored: DataFrame, need_type: bool = False) -> DataFrame:
    """Typed rows with an id and a valid time (and a type, if asked)."""
    t = typed_events(stored.where(F.col("id").isNotNull()))
    cond = F.col("created_at").isNotNull()
    if need_type:
        cond = cond & F.col("type").isNotNull()
    return t.where(cond)


def first_event(stored: DataFrame, cols=("id", "type", "created_at"), need_type: bool = True) -> DataFrame:
    """The first event in the event order; copies do not matter."""
    c = timed_candidates(stored, need_type)
    return c.orderBy(*event_order("id", "created_at")).limit(1).select(*cols)


def last_event(stored: DataFrame, cols=("id", "type", "created_at"), need_type: bool = True) -> DataFrame:
    """The last event in the event order; copies do not matter."""
    c = timed_candidates(stored, need_type)
    return c.orderBy(*event_order_desc("id", "created_at")).limit(1).select(*cols)


#: The columns that ``latest_per_task`` sorts by, all descending.
LATEST_FIRST = ["created_at", "_nonint", "_size", "_digits", "id"]


def _latest_distinct_in_task(order: list[str], key: str, k: int):
    """Arrow batches of one task -> its ``k`` latest rows with distinct ``key``.

    Sorts each batch together with the running best rows (all ``order``
    columns descending, NULLs last, as Spark sorts them), drops a row whose
    key equals the row before it (copies share every sort column, so they
    are adjacent), and keeps the first ``k``. Memory is one batch plus ``k``
    rows.
    """

    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        best = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            t = pa.Table.from_batches([batch])
            if best is not None:
                t = pa.concat_tables([best, t])
            t = t.take(pc.sort_indices(t, sort_keys=[(c, "descending") for c in order], null_placement="at_end"))
            ids = t.column(key).combine_chunks()
            first = pa.concat_arrays([pa.array([True]), pc.not_equal(ids.slice(1), ids.slice(0, len(ids) - 1))])
            best = t.filter(first).slice(0, k)
        if best is not None:
            yield from best.to_batches()

    return run


def latest_per_task(events: DataFrame, k: int) -> DataFrame:
    """Each task's ``k`` latest distinct events, with the sort columns of
    the event order added; no shuffle."""
    size, digits = id_order("id")
    c = events.where(F.col("id").isNotNull() & F.col("created_at").isNotNull()).select(
        *events.columns, size.isNull().alias("_nonint"), size.alias("_size"), digits.alias("_digits")
    )
    return c.mapInArrow(_latest_distinct_in_task(LATEST_FIRST, "id", k), c.schema)


def latest_events(events: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` distinct events that come last in the event order.

    ``events`` has typed ``id`` and ``created_at``; rows without them are
    ignored. Each task first reduces its rows to its own ``k`` latest
    distinct events (a vectorised Arrow step: sort, drop adjacent copies,
    keep ``k``), so however many copies one event has, at most ``k`` rows per
    task leave it and nothing is shuffled before that. Every global top-``k``
    event is among its task's top ``k``. Copies from different tasks are then
    dropped by a hash shuffle, so the last step merges ``k`` rows per shuffle
    partition however many tasks read the table.
    """
    latest = latest_per_task(events, k).distinct().orderBy(*[F.col(c).desc() for c in LATEST_FIRST]).limit(k)
    return latest.select(*events.columns)


def latest_event_types(events: DataFrame, k: int = 100) -> DataFrame:
    """How the ``k`` latest distinct events divide among types (NULL type is a
    group of its own)."""
    return latest_events(events, k).groupBy("type").agg(F.count(F.lit(1)).alias("n"))
