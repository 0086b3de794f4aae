"""Named jobs. Each takes ``(spark, root)``, where ``root`` is a folder that
holds the input tables by name, and returns a DataFrame."""
