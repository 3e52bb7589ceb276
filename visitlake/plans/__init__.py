"""Runnable jobs. Each takes a SparkSession and the folder holding the input
tables (``visit_lines``, ``profile_lines``, ``profile_changes``, ``lookups``,
``stats_snapshot`` as Parquet) and returns its result as a DataFrame. Jobs that
write tables do so in a fresh warehouse under the session's shared folder."""
