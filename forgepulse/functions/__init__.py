"""Column expressions: payload decoding, counters, UTC times, event order,
and sentence rendering."""
