"""Publishing the layers: bronze per run date, silver and gold in full, the warehouse.

Layout under a lake root:

    landing/<collection>/execution_date=<d>/origin=<seed|crawl>/
    bronze/<table>/execution_date=<d>/
    silver/<table>/, gold/<table>/
    state/bronze_days/run_date=<d>/ run dates that catch-ups have completed

Bronze writes replace only the run date's partition, so rerunning a day never
duplicates it, a day without rows becomes empty and other days stay as they
are. Silver and gold are rebuilt from the layer below and overwritten.
A silver merge saves its rows in the cluster's shared folder before it
overwrites the table it read.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musiclake import storage
from musiclake.functions.scalars import iso_date
from musiclake.plans import bronze, gold, silver
from musiclake.plans.layers_sql import iso_date_sql, layered
from musiclake.sources.landing import COLLECTION_NAMES, LANDING_TABLES

BRONZE_OF_LANDING = {
    "landing_artist": "bronze_artist",
    "landing_album": "bronze_album",
    "landing_track": "bronze_track",
    "landing_track_feature": "bronze_track_feature",
}

# Warehouse DDL: columns in declared order with their SQL types.
WAREHOUSE_DDL = {
    "dim_genres": "id VARCHAR(20), genres VARCHAR(200)",
    "dim_artist": (
        "id VARCHAR(30), name VARCHAR(400), followers INT, popularity INT, link_image VARCHAR(200), url VARCHAR(200)"
    ),
    "dim_artist_genres": "artist_id VARCHAR(30), genres_id VARCHAR(20)",
    "dim_album": (
        "id VARCHAR(30), name VARCHAR(400), type VARCHAR(100), label VARCHAR(400), popularity INT, "
        "release_date DATE, copyrights STRING, url VARCHAR(200), link_image VARCHAR(200)"
    ),
    "dim_track_feature": (
        "id VARCHAR(30), danceability FLOAT, energy FLOAT, key INT, loudness FLOAT, mode INT, speechiness FLOAT, "
        "acousticness FLOAT, instrumentalness FLOAT, liveness FLOAT, valence FLOAT, tempo FLOAT, time_signature INT"
    ),
    "fact_track": (
        "track_id VARCHAR(30), artist_id VARCHAR(30), album_id VARCHAR(30), name VARCHAR(400), track_number INT, "
        "disc_number INT, duration_ms INT, explicit VARCHAR(10), url VARCHAR(200), restriction VARCHAR(100), "
        "preview VARCHAR(200)"
    ),
}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class Lakehouse:
    """The published layers under one lake root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, layer: str, name: str) -> str:
        return storage.table_path(self.root, layer, name)

    def read(self, layer: str, name: str, schema=None) -> DataFrame:
        return storage.read(self.spark, self.path(layer, name), schema)

    def has(self, layer: str, name: str) -> bool:
        return storage.exists(self.spark, self.path(layer, name))

    # Landing.
    def seeded(self) -> bool:
        """Whether a landing store exists, seeded or crawled."""
        return any(self.has("landing", collection) for collection in SEED_FILES)

    def replace_landing(self, seeds: dict[str, DataFrame], run_date: str) -> None:
        """Make the seed collections the whole landing store; crawled rows go."""
        for collection, df in seeds.items():
            tagged = df.withColumn("origin", F.lit("seed"))
            tagged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("execution_date", "origin").parquet(self.path("landing", collection))
        storage.overwrite(self.spark.createDataFrame([(run_date,)], "run_date string"), self.path("landing", "_seeded"))

    # Bronze.
    def load_bronze(self, landing: dict[str, DataFrame], run_date: str) -> DataFrame:
        """Type one run date's landed rows into the four bronze tables; report rows written."""
        reports = []
        for landing_name, table in BRONZE_OF_LANDING.items():
            _, build = bronze.BRONZE_BUILDERS[table]
            frame = build(landing[landing_name], run_date)
            storage.replace_partition(frame, self.path("bronze", table), {"execution_date": run_date})
            reports.append(self.bronze_rows(table, frame.schema, [run_date]))
        return _union(reports)

    def backfill_bronze(self, landing: dict[str, DataFrame]) -> None:
        """Make bronze hold exactly the ISO-dated landed rows, one partitioned write per table."""
        for landing_name, table in BRONZE_OF_LANDING.items():
            _, build = bronze.BRONZE_BUILDERS[table]
            storage.overwrite(build(landing[landing_name]), self.path("bronze", table), "execution_date")

    def fill_bronze(self, landing: dict[str, DataFrame], until: str) -> None:
        """Type the landed run dates up to `until` that bronze lacks; dates it holds stay as they are."""
        for landing_name, table in BRONZE_OF_LANDING.items():
            _, build = bronze.BRONZE_BUILDERS[table]
            frame = build(landing[landing_name]).where(F.col("execution_date") <= F.lit(until).cast("date"))
            if self.has("bronze", table):
                # One value per day of history, read from the partition names.
                held = self.read("bronze", table, frame.schema).select("execution_date").distinct().collect()
                frame = frame.where(~F.col("execution_date").isin([row[0] for row in held]))
            storage.replace_partitions(frame, self.path("bronze", table), "execution_date")

    def bronze_rows(self, table: str, schema, run_dates: list[str]) -> DataFrame:
        """Rows held for each run date (0 when a date has none)."""
        dates = self.spark.createDataFrame([(d,) for d in run_dates], "d string").select(
            F.col("d").cast("date").alias("execution_date")
        )
        if self.has("bronze", table):
            held = (
                self.read("bronze", table, schema)
                .where(F.col("execution_date").isin([dt.date.fromisoformat(d) for d in run_dates]))
                .groupBy("execution_date")
                .agg(F.count(F.lit(1)).alias("rows"))
            )
        else:
            held = self.spark.createDataFrame([], "execution_date date, rows long")
        return dates.join(held, "execution_date", "left").select(
            F.lit(table).alias("table"), "execution_date", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
        )

    def bronze_history(self, table: str, landing: DataFrame) -> DataFrame:
        _, build = bronze.BRONZE_BUILDERS[table]
        return self.read("bronze", table, build(landing).schema)

    # Silver and gold.
    def silver_frames(self, bronze_frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return {
            "silver_artist": silver.silver_artist(bronze_frames["bronze_artist"]),
            "silver_album": silver.silver_album(bronze_frames["bronze_album"]),
            "silver_track": silver.silver_track(bronze_frames["bronze_track"]),
            "silver_track_feature": silver.silver_track_feature(bronze_frames["bronze_track_feature"]),
        }

    def publish(self, layer: str, frames: dict[str, DataFrame]) -> DataFrame:
        """Overwrite each table of a layer; report row counts read back from the files."""
        for name, df in frames.items():
            storage.overwrite(df, self.path(layer, name))
        return _union(
            [
                self.read(layer, name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
                for name in frames
            ]
        )

    def gold_frames(self) -> dict[str, DataFrame]:
        s_artist = self.read("silver", "silver_artist")
        s_album = self.read("silver", "silver_album")
        genres = gold.dim_genres(s_artist)
        return {
            "dim_genres": genres,
            "dim_artist": gold.dim_artist(s_artist),
            "dim_artist_genres": None,
            "dim_album": gold.dim_album(s_album),
            "dim_track_feature": gold.dim_track_feature(self.read("silver", "silver_track_feature")),
            "fact_track": gold.fact_track(self.read("silver", "silver_track"), s_album),
        }

    def publish_gold(self) -> DataFrame:
        """Build the six gold tables; genre ids are written first and the bridge reads them back."""
        frames = self.gold_frames()
        storage.overwrite(frames["dim_genres"], self.path("gold", "dim_genres"))
        written_genres = self.read("gold", "dim_genres")
        frames["dim_artist_genres"] = gold.dim_artist_genres(self.read("silver", "silver_artist"), written_genres)
        rest = {k: v for k, v in frames.items() if k != "dim_genres"}
        for name, df in rest.items():
            storage.overwrite(df, self.path("gold", name))
        return _union(
            [
                self.read("gold", name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
                for name in gold.GOLD_TABLES
            ]
        )

    # Warehouse.
    def load_warehouse(self, database: str | None = None) -> DataFrame:
        """Create the database and tables when absent, then overwrite each from gold, columns in DDL order.

        The default database is named after the lake, so that two lakes in one
        catalog keep their own. A database that holds another lake's tables
        fails the load before any row is written.
        """
        database = database or f"musiclake_{hashlib.sha1(self.root.encode('utf-8')).hexdigest()[:12]}"
        location = self.path("warehouse", database)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
        reports = []
        for name, ddl in WAREHOUSE_DDL.items():
            # With a location the table's files outlive the session catalog and are found again.
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({ddl}) USING parquet LOCATION '{location}/{name}'")
            described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {database}.{name}")
            held = described.where("col_name = 'Location'").first()["data_type"]
            if not held.endswith(f"{location.split(':', 1)[-1].lstrip('/')}/{name}"):
                raise ValueError(f"{database}.{name} belongs to another lake: {held}")
            columns = [c.strip().split()[0] for c in ddl.split(",")]
            self.read("gold", name).select(*columns).write.insertInto(f"{database}.{name}", overwrite=True)
            reports.append(
                self.spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(name).alias("table"), "rows"
                )
            )
        return _union(reports)

    # Progress of loads.
    def record_completed(self, run_date: str, rows: int) -> None:
        """Note that a run date is in bronze, with the landed rows that it had."""
        storage.replace_partition(self.spark.createDataFrame([(rows,)], "rows long"), self.path("state", "bronze_days"), {"run_date": run_date})

    def completed_days(self) -> dict[str, int]:
        """Run dates that a catch-up has loaded into bronze, each with the rows landed by then."""
        if not self.has("state", "bronze_days"):
            return {}
        days = self.read("state", "bronze_days", "rows long, run_date string").where("rows IS NOT NULL")
        return {row["run_date"]: row["rows"] for row in days.collect()}

    def publish_silver(self, frames: dict[str, DataFrame], until: str | None) -> DataFrame:
        """Overwrite the silver tables and note the last run date they hold."""
        self.note_silver(None)
        report = self.publish("silver", frames)
        self.note_silver(until)
        return report

    def note_silver(self, until: str | None) -> None:
        """The last run date in silver; None while its tables are being replaced."""
        storage.overwrite(self.spark.createDataFrame([(until,)], "until string"), self.path("state", "silver"))

    def silver_until(self) -> str | None:
        row = self.read("state", "silver", "until string").first() if self.has("state", "silver") else None
        return row["until"] if row else None


def landed_rows(landing: dict[str, DataFrame], days: list[str]) -> dict[str, int]:
    """Rows of all collections with each run date."""
    dates = _union([df.select("execution_date") for df in landing.values()]).where(F.col("execution_date").isin(days))
    found = {row["execution_date"]: row["count"] for row in dates.groupBy("execution_date").count().collect()}
    return {day: found.get(day, 0) for day in days}


def date_range(after: str, until: str) -> list[str]:
    """ISO dates d with after < d <= until, in order."""
    start = dt.date.fromisoformat(after) + dt.timedelta(days=1)
    end = dt.date.fromisoformat(until)
    return [(start + dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]


def latest_run_date(landing: dict[str, DataFrame]) -> str:
    """The latest ISO run date present in any landing collection."""
    found = last_date_before(landing, None)
    if found is None:
        raise ValueError("no landed rows with an ISO run date")
    return found


def last_date_before(landing: dict[str, DataFrame], run_date: str | None) -> str | None:
    """The latest ISO run date in any landing collection, or the latest before a given one."""
    dates = _union([df.select(iso_date("execution_date").alias("d")) for df in landing.values()])
    if run_date is not None:
        dates = dates.where(F.col("d") < F.lit(run_date).cast("date"))
    found = dates.agg(F.max("d").alias("d")).first()["d"]
    return None if found is None else found.isoformat()


def seed_frames(landing: dict[str, DataFrame], run_date: str) -> dict[str, DataFrame]:
    """The seed: landed rows of the first run date, every collection column as text."""
    out = {}
    for name in LANDING_TABLES:
        df = landing[name].where(F.col("execution_date") == F.lit(run_date))
        cols = [c for c in df.columns if c not in ("landed_at", "execution_date")]
        out[COLLECTION_NAMES[name]] = df.select(
            *[F.col(c).cast("string").alias(c) for c in cols], F.lit(run_date).alias("execution_date")
        )
    return out


SEED_FILES = ("artist_name", *COLLECTION_NAMES.values())


def read_seed_csv(spark: SparkSession, path: str, run_date: str, **options) -> DataFrame:
    """A seed CSV file, or a folder of them, as text with a header, stamped with the run date.

    Fields may hold commas, line breaks, backslashes and outer spaces, and
    quotes written twice; an empty field is null. Lines end in a line feed
    unless `options`, which are Spark's own, say otherwise. A file is read by
    one task, so a large seed belongs in several files.
    """
    lossless = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
    df = spark.read.options(**(lossless | options)).csv(path)
    filled = [F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in df.columns]
    return df.select(*filled, F.lit(run_date).alias("execution_date"))


def column_profile(df: DataFrame) -> DataFrame:
    """(column_name, rows, filled, distinct_values) of each text column; a value is counted once before columns are summed."""
    values = df.unpivot([], df.columns, "column_name", "value").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    return values.groupBy("column_name").agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("_n"))), F.lit(0)).alias("filled"),
        F.count("value").alias("distinct_values"),
    )


# What the publishing jobs report, stated in SQL over the landing tables (DuckDB dialect),
# for their default parameters: the latest landed ISO run date, and 2024-10-01 for the seed.

_LATEST_CTE = ", latest AS (SELECT max(d) AS r FROM (" + " UNION ALL ".join(
    f"SELECT {iso_date_sql('execution_date')} AS d FROM {t}" for t in LANDING_TABLES
) + "))\n"


def _bronze_day_sql(table: str) -> str:
    return layered(_LATEST_CTE + f"SELECT b.* FROM {table} b, latest WHERE b.execution_date = latest.r")


BRONZE_ARTIST_SQL = _bronze_day_sql("bronze_artist")
BRONZE_ALBUM_SQL = _bronze_day_sql("bronze_album")
BRONZE_TRACK_SQL = _bronze_day_sql("bronze_track")
BRONZE_TRACK_FEATURE_SQL = _bronze_day_sql("bronze_track_feature")

BRONZE_LOAD_SQL = layered(
    _LATEST_CTE
    + "\nUNION ALL\n".join(
        f"SELECT '{b}' AS \"table\", latest.r AS execution_date, "
        f"(SELECT count(*) FROM {lt} WHERE execution_date = CAST(latest.r AS VARCHAR)) AS rows FROM latest"
        for lt, b in BRONZE_OF_LANDING.items()
    )
)

SILVER_LOAD_SQL = layered(
    "\nUNION ALL\n".join(f"SELECT '{t}' AS \"table\", count(*) AS rows FROM {t}" for t in silver.SILVER_TABLES)
)

GOLD_LOAD_SQL = layered(
    ", dim_track_feature AS (SELECT * FROM silver_track_feature)\n"
    + "\nUNION ALL\n".join(f"SELECT '{t}' AS \"table\", count(*) AS rows FROM {t}" for t in gold.GOLD_TABLES)
)

WAREHOUSE_LOAD_SQL = GOLD_LOAD_SQL
SILVER_UPSERT_SQL = SILVER_LOAD_SQL

REFRESH_CATCH_UP_SQL = layered(
    _LATEST_CTE
    + ", days AS (SELECT CAST(d AS DATE) AS d FROM latest, "
    "generate_series(latest.r - INTERVAL 2 DAY, CAST(latest.r AS TIMESTAMP), INTERVAL 1 DAY) AS g(d))\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{b}' AS \"table\", days.d AS execution_date, "
        f"(SELECT count(*) FROM {lt} WHERE execution_date = CAST(days.d AS VARCHAR)) AS rows FROM days"
        for lt, b in BRONZE_OF_LANDING.items()
    )
)

INITIAL_SEED_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{COLLECTION_NAMES[t]}' AS \"table\", count(*) AS rows FROM {t} WHERE execution_date = '2024-10-01'"
    for t in LANDING_TABLES
)
