"""Chart careers: how long and how high each artist charted.

Repeated chart rows are reduced to one row per artist and day before any
window runs, so an artist's window holds at most one row per chart day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musiclake.functions.scalars import iso_date


def chart_history(ranking: DataFrame) -> DataFrame:
    """Per artist: days charted, best position with its earliest day, and the longest unbroken run.

    `ranking` holds (artist, pos, execution_date) as text. Rows without a
    whole-number position, an artist name or an ISO date are left out. A run
    counts successive chart days; dates without any chart don't break it.
    """
    position = F.when(F.col("pos").rlike(r"^[+-]?[0-9]+\z"), F.col("pos").try_cast("int"))
    charted = ranking.select("artist", iso_date("execution_date").alias("day"), position.alias("position")).where(
        (F.col("artist") != "") & F.col("day").isNotNull() & F.col("position").isNotNull()
    )
    daily = charted.groupBy("artist", "day").agg(F.min("position").alias("position"))
    # One row per calendar date, so one task can number them and every task can hold them.
    chart_days = charted.select("day").distinct().withColumn("_day_number", F.row_number().over(Window.orderBy("day")))
    nth = F.row_number().over(Window.partitionBy("artist").orderBy("day"))
    runs = (
        daily.join(F.broadcast(chart_days), "day")
        .withColumn("_run", F.col("_day_number") - nth)
        .groupBy("artist", "_run")
        .agg(
            F.count(F.lit(1)).alias("length"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.min(F.struct("position", "day")).alias("best"),
        )
    )
    careers = runs.groupBy("artist").agg(
        F.sum("length").alias("days"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.min("best").alias("best"),
        F.max("length").alias("longest_run"),
    )
    return careers.select(
        "artist",
        "days",
        "first_day",
        "last_day",
        F.col("best.position").alias("best_position"),
        F.col("best.day").alias("best_day"),
        "longest_run",
    )
