"""DataFrame-to-DataFrame building blocks: parsing, extremes, counting,
activity aggregates, sketches, graph components and message validation."""
