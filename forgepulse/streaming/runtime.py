"""Running a stream until its input is drained.

Sink tables and checkpoints live under the session's shared folder (see
``forgepulse.sources.shared``).
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_until_drained(writer: DataStreamWriter, timeout_s: float | None = None) -> StreamingQuery:
    """Start a stream with ``availableNow``: it takes everything present at
    start (split into batches by the source's rate limits), commits, and
    stops. Raises if the query failed."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination(timeout_s)
    if q.isActive:
        q.stop()
        raise TimeoutError("stream did not drain its input in time")
    err = q.exception()
    if err is not None:
        raise RuntimeError(f"stream failed: {err}")
    return q
