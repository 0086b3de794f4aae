"""forgepulse: Spark jobs over code-hosting activity records.

The library moves JSON records about users, repositories and events from topic
logs into typed tables (batch or Structured Streaming), and answers questions
about them with DataFrame plans that Catalyst can optimise end to end.

Layout:

- ``functions``: column expressions (payload decoding, counters, UTC times,
  event order, sentence rendering).
- ``sources``: table and topic readers, feed-page scanning, publishing and
  archiving of topic messages.
- ``operators``: DataFrame-to-DataFrame building blocks (parsing, extremes,
  counting, activity summaries, sketches, graph components, validation).
- ``plans``: the named jobs; each takes ``(spark, root)`` where ``root`` is a
  folder holding the tables by name.
- ``streaming``: ingest, sinks and stateful stream jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
