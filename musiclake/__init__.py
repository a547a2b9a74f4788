"""musiclake: a Spark-native analytics lake for a crawled music catalogue.

Entry points live in `musiclake.jobs`; layers are composed lazily by
`musiclake.lake.MusicLake`; building blocks are in `functions` (column
expressions), `operators` (dedup, ranking, cleaning), `sources` (landing
tables and collections), `plans` (layers, queries, models) and `streaming`.
"""

__version__ = "0.1.0"
