"""starmart: quality-checked star schemas and cube reports on Spark.

The library turns wide, messy vaccination dose feeds (as Parquet tables or
landed ``;``-separated text) and landed JSON search responses into a gated
Parquet star schema, current-state tables and reports. Every job is a plain
DataFrame plan: operators take and return ``DataFrame``/``Column`` objects and
the ``plans`` modules compose them into named jobs that take a Spark session
and the folder holding the input tables.
"""

__version__ = "0.1.0"
