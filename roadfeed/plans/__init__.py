"""Named jobs: each takes ``(spark, root)``, reads the tables under ``root``
and returns the result as a DataFrame."""
