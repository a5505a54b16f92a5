"""Named jobs. Each public job takes a Spark session and the folder that
holds the input tables (``dose_feed``, ``column_manifest``, ``declared_columns``,
``feed_lines``, ``search_responses``) and returns a DataFrame."""
