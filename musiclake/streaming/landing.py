"""Structured Streaming jobs over a landing folder that receives new files.

A landing folder gets one Parquet file or folder of files per collection per
arrival, named after the collection (`landing_artist.parquet`, `landing_artist-<n>.parquet`,
...). Each job reads its collection's files as a file stream, so only new
files are processed, and keeps its progress in a checkpoint folder: a
restart resumes after the last committed micro-batch.

* `stream_landing_to_bronze` keeps the bronze tables that daily loads write
  and silver reads: the run dates that new documents carry, late ones included,
  are typed again from the landing folder and replaced. A replayed batch
  replaces the same days with the same rows.
* `stream_new_artist_names` keeps the chart rows of each day and the first date
  of each name. A batch changes only its own days and those on which its names
  were first seen until now, and only these are ranked again. History is judged
  by run date, not arrival, so a page that arrives late still counts as history
  for later days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musiclake import storage
from musiclake.functions.scalars import iso_date
from musiclake.plans import bronze
from musiclake.plans.ingest import RANKING_COLUMNS, first_new_rows, ranking_extract
from musiclake.plans.layers_sql import iso_date_sql
from musiclake.plans.refresh import BRONZE_OF_LANDING


def collection_glob(name: str) -> str:
    """Files or folders of one collection: `<name>.parquet` or `<name>-<anything>.parquet`."""
    return f"{{{name}.parquet,{name}-*.parquet}}"


def read_collection_stream(spark: SparkSession, folder: str, name: str, schema, files: int = 1000) -> DataFrame:
    """New files of a collection, at most `files` at a time."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(f"{folder}/{collection_glob(name)}")


def stream_landing_to_bronze(
    spark: SparkSession, landing_folder: str, root: str, schemas: dict[str, object], files: int = 1000
) -> DataFrame:
    """Bring bronze up to date with every landed file not yet seen; report rows held per table and run date.

    The four collections are followed at the same time, each in order of
    arrival. Fewer `files` at a time write more often and repeat more work.
    """

    def keep(landing_name: str, table: str):
        _, build = bronze.BRONZE_BUILDERS[table]

        def on_batch(batch: DataFrame, _: int) -> None:
            # At most one value per day of the catalogue's history.
            days = [row[0] for row in batch.where(iso_date("execution_date").isNotNull()).select("execution_date").distinct().collect()]
            if days:
                landed = spark.read.schema(schemas[landing_name]).parquet(f"{landing_folder}/{collection_glob(landing_name)}")
                frame = build(landed.where(F.col("execution_date").isin(days)))
                storage.replace_partitions(frame, storage.table_path(root, "bronze", table), "execution_date")

        return on_batch

    queries = [
        read_collection_stream(spark, landing_folder, landing_name, schemas[landing_name], files)
        .writeStream.foreachBatch(keep(landing_name, table))
        .option("checkpointLocation", storage.table_path(root, "checkpoints", f"bronze_{table}"))
        .trigger(availableNow=True)
        .start()
        for landing_name, table in BRONZE_OF_LANDING.items()
    ]
    for query in queries:
        query.awaitTermination()
    reports = []
    for landing_name, table in BRONZE_OF_LANDING.items():
        _, build = bronze.BRONZE_BUILDERS[table]
        schema = build(spark.createDataFrame([], schemas[landing_name])).schema
        path = storage.table_path(root, "bronze", table)
        held = storage.read(spark, path, schema) if storage.exists(spark, path) else spark.createDataFrame([], schema)
        reports.append(held.groupBy("execution_date").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table"), "execution_date", "rows"))
    return reduce(DataFrame.unionByName, reports)


def stream_new_artist_names(spark: SparkSession, pages: DataFrame, artists: DataFrame, root: str) -> DataFrame:
    """Follow streams of chart pages and landed artists; return every day's new names after the last batch.

    What a batch writes carries its number, and it reads only what earlier
    batches wrote, so a repeated batch leaves the same state.
    """
    rows_path, seen_path = (storage.table_path(root, "stream_state", name) for name in ("chart_rows", "first_seen"))
    names_path = storage.table_path(root, "stream", "chart_new_names")
    names_schema = "page_id bigint, pos string, artist string, batch bigint, execution_date string"

    def on_batch(batch: DataFrame, number: int) -> None:
        own = F.col("batch") == number
        rows = ranking_extract(batch.where("charted")).where(iso_date("execution_date").isNotNull())
        storage.replace_partitions(rows.withColumn("batch", F.lit(number)), rows_path, ["execution_date", "batch"])
        rows = storage.read(spark, rows_path, "page_id bigint, pos string, artist string, row int, execution_date string, batch bigint")
        rows = rows.withColumn("_day", iso_date("execution_date"))

        landed = batch.where("NOT charted").select("artist", iso_date("run_date").alias("_day"))
        dates = rows.where(own).select("artist", "_day").unionByName(landed).dropna().groupBy("artist").agg(F.min("_day").alias("day"))
        seen_schema = "artist string, day date, until_now date, batch bigint"
        seen = storage.read(spark, seen_path, seen_schema) if storage.exists(spark, seen_path) else spark.createDataFrame([], seen_schema)
        known = seen.where(F.col("batch") < number).groupBy("artist").agg(F.min("day").alias("until_now"))
        earlier = dates.join(known, "artist", "left").where("until_now IS NULL OR day < until_now")
        storage.replace_partitions(earlier.withColumn("batch", F.lit(number)), seen_path, "batch")
        seen = storage.read(spark, seen_path, seen_schema)

        # At most one value per day of the charts' history.
        changed = rows.where(own).select("_day").union(seen.where(own).select("until_now")).dropna().distinct()
        days = F.col("execution_date").isin([row[0].isoformat() for row in changed.collect()])
        names = first_new_rows(rows.where(days), seen.groupBy("artist").agg(F.min("day").alias("_first")))
        storage.replace_partitions(names.withColumn("batch", F.lit(number)), names_path, "execution_date")
        # Days whose last new name turned out to be known keep their old rows until they are emptied.
        held = storage.read(spark, names_path, names_schema)
        for row in held.where(days & ~own).select("execution_date").distinct().collect():
            storage.replace_partition(spark.createDataFrame([], names_schema), names_path, {"execution_date": row[0]})

    charts = pages.select("page_id", "run_date", "html", F.lit(None).cast("string").alias("artist"), F.lit(True).alias("charted"))
    landed = artists.select(
        F.lit(None).cast("bigint").alias("page_id"), F.col("execution_date").alias("run_date"),
        F.lit(None).cast("string").alias("html"), F.col("artist_name").alias("artist"), F.lit(False).alias("charted"),
    )
    query = (
        charts.union(landed)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", storage.table_path(root, "checkpoints", "chart_new_names"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    held = storage.read(spark, names_path, names_schema) if storage.exists(spark, names_path) else spark.createDataFrame([], names_schema)
    return held.select(*RANKING_COLUMNS)


# What the bronze stream holds after the whole input, stated in SQL (DuckDB dialect).
LANDING_STREAM_BRONZE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS \"table\", CAST(execution_date AS DATE) AS execution_date, count(*) AS rows "
    f"FROM {landing} WHERE {iso_date_sql('execution_date')} IS NOT NULL GROUP BY execution_date"
    for landing, table in BRONZE_OF_LANDING.items()
)
