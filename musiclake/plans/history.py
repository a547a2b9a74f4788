"""Every version of an album with the dates between which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musiclake.operators.dedup import first_per_key
from musiclake.plans.gold import dim_album
from musiclake.plans.layers_sql import layered
from musiclake.plans.silver import SILVER_ALBUM_COLUMNS, album_records


def album_history(bronze_album: DataFrame) -> DataFrame:
    """One row per album version: the album dimension's columns, valid_from and valid_to (null for the current one).

    A day's record is chosen among that day's rows as the silver build chooses
    among all. A version lasts as long as successive records are equal. An
    album has one record a day at most, so its sort is small however often it
    was crawled.
    """
    records = album_records(bronze_album).where("id IS NOT NULL")
    daily = first_per_key(records, ["id", "execution_date"], [], SILVER_ALBUM_COLUMNS, [*SILVER_ALBUM_COLUMNS, "execution_date"])
    columns = dim_album(daily).columns
    by_date = Window.partitionBy("id").orderBy("execution_date")
    record = F.struct(*columns)
    changed = daily.withColumn("_same", record.eqNullSafe(F.lag(record).over(by_date))).where(~F.col("_same"))
    return changed.select(*columns, F.col("execution_date").alias("valid_from"), F.lead("execution_date").over(by_date).alias("valid_to"))


_COLUMNS = "id, name, type, label, popularity, release_date, copyrights, url, link_image"
_RECORD = "artist, artist_id, id, name, type, label, popularity, release_date, release_date_precision, total_tracks, copyrights, url, link_image"

ALBUM_HISTORY_SQL = layered(f"""
, records AS (
  SELECT artist, artist_id, album_id AS id, name, type, label, coalesce(popularity, 0) AS popularity, release_date,
         release_date_precision, coalesce(total_tracks, 0) AS total_tracks, copyrights, external_url AS url,
         image AS link_image, execution_date
  FROM bronze_album WHERE album_id IS NOT NULL),
daily AS (
  SELECT {_COLUMNS}, execution_date FROM records
  QUALIFY row_number() OVER (PARTITION BY id, execution_date ORDER BY {", ".join(f"{c} NULLS LAST" for c in _RECORD.split(", "))}) = 1),
changed AS (
  SELECT * FROM (SELECT *, row({_COLUMNS}) AS record, lag(row({_COLUMNS})) OVER (PARTITION BY id ORDER BY execution_date) AS before FROM daily)
  WHERE before IS NULL OR record IS DISTINCT FROM before)
SELECT {_COLUMNS}, execution_date AS valid_from, lead(execution_date) OVER (PARTITION BY id ORDER BY execution_date) AS valid_to FROM changed
""")
