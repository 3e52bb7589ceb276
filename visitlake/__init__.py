"""visitlake: web-traffic analytics on Spark.

Cleans raw visit and user-profile export lines, loads them into keyed Parquet
tables (bulk load, quoted-CSV load, per-file upsert, full reload), counts and
ranks visits, enriches visits with profiles, answers key and key-prefix
lookups, and writes statistics tables and text reports. Every step is a
DataFrame plan that Spark partitions and shuffles; nothing passes whole
through the Spark driver.
"""

__all__ = ["catalogs", "session", "tables"]
