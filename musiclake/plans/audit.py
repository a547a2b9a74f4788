"""Data-quality audits: key constraints of the warehouse and profiles of landed data.

Each audit is a union of small aggregates; Spark runs the branches as one job
and every branch reduces with a partial aggregate before its shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musiclake.functions.scalars import iso_date, parse_release_date, unix_seconds
from musiclake.plans.layers_sql import iso_date_sql, layered, release_date_sql
from musiclake.sources.landing import COLLECTION_NAMES, LANDING_KEYS


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is null or shared with another row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    bad = F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n")).otherwise(F.lit(0))
    return per_key.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("long").alias("violations"))


def foreign_key_violations(df: DataFrame, column: str, referenced: DataFrame, ref_key: str) -> DataFrame:
    """Rows with a non-null value absent from the referenced key."""
    keys = referenced.select(F.col(ref_key).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    orphans = df.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_ref"), "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("violations"))


def key_audit(gold: dict[str, DataFrame]) -> DataFrame:
    """Violation counts of the warehouse's four primary and five foreign keys."""
    checks = [
        ("dim_genres.id", "primary", primary_key_violations(gold["dim_genres"], "id")),
        ("dim_artist.id", "primary", primary_key_violations(gold["dim_artist"], "id")),
        ("dim_album.id", "primary", primary_key_violations(gold["dim_album"], "id")),
        ("dim_track_feature.id", "primary", primary_key_violations(gold["dim_track_feature"], "id")),
        (
            "dim_artist_genres.artist_id",
            "foreign",
            foreign_key_violations(gold["dim_artist_genres"], "artist_id", gold["dim_artist"], "id"),
        ),
        (
            "dim_artist_genres.genres_id",
            "foreign",
            foreign_key_violations(gold["dim_artist_genres"], "genres_id", gold["dim_genres"], "id"),
        ),
        (
            "fact_track.track_id",
            "foreign",
            foreign_key_violations(gold["fact_track"], "track_id", gold["dim_track_feature"], "id"),
        ),
        (
            "fact_track.artist_id",
            "foreign",
            foreign_key_violations(gold["fact_track"], "artist_id", gold["dim_artist"], "id"),
        ),
        (
            "fact_track.album_id",
            "foreign",
            foreign_key_violations(gold["fact_track"], "album_id", gold["dim_album"], "id"),
        ),
    ]
    return _union(
        [
            df.select(F.lit(name).alias("constraint"), F.lit(kind).alias("kind"), "violations")
            for name, kind, df in checks
        ]
    )


def duplicate_report(landing: dict[str, DataFrame]) -> DataFrame:
    """Key repeats per landing collection: null keys, exact copies, keys on several run dates."""
    parts = []
    for table, df in landing.items():
        key = LANDING_KEYS[table]
        whole = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(key).isNull()).alias("null_keys"))
        copies = df.distinct().agg(F.count(F.lit(1)).alias("_distinct_rows"))
        per_key = (
            df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count_distinct("execution_date").alias("_days"))
            .agg(
                F.count(F.lit(1)).alias("distinct_keys"),
                F.count_if(F.col("_days") >= 2).alias("multi_day_keys"),
            )
        )
        # Three one-row aggregates side by side, matched on a constant key.
        one = F.lit(1).alias("_one")
        parts.append(
            whole.select("*", one)
            .join(copies.select("*", one), "_one")
            .join(per_key.select("*", one), "_one")
            .select(
                F.lit(COLLECTION_NAMES[table]).alias("table"),
                "rows",
                "null_keys",
                "distinct_keys",
                (F.col("rows") - F.col("_distinct_rows")).alias("exact_repeats"),
                "multi_day_keys",
            )
        )
    return _union(parts)


def late_landing_report(landing: dict[str, DataFrame]) -> DataFrame:
    """Per collection and run date: rows, rows landed after the date ended, and the largest delay."""
    parts = []
    for table, df in landing.items():
        day = iso_date("execution_date")
        end = (F.unix_date(day) + F.lit(1)).cast("long") * F.lit(86400)
        delay = unix_seconds("landed_at") - end
        late = delay >= 0
        parts.append(
            df.where(day.isNotNull())
            .groupBy(day.alias("execution_date"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(late).alias("late_rows"),
                F.max(F.when(late, F.floor(delay / F.lit(86400)) + F.lit(1))).cast("int").alias("max_delay_days"),
            )
            .select(
                F.lit(COLLECTION_NAMES[table]).alias("table"), "execution_date", "rows", "late_rows", "max_delay_days"
            )
        )
    return _union(parts)


def release_date_parse(landing_album: DataFrame) -> DataFrame:
    """How each distinct landed release-date text parses, with its row count."""
    return (
        landing_album.where(F.col("release_date").isNotNull())
        .groupBy(F.col("release_date").alias("raw"))
        .agg(F.count(F.lit(1)).alias("albums"))
        .select("raw", parse_release_date("raw").alias("release_date"), "albums")
    )


# The same audits stated in SQL over the landing tables (DuckDB dialect).
def _pk_sql(name: str, table: str, key: str) -> str:
    return (
        f"SELECT '{name}' AS \"constraint\", 'primary' AS kind, "
        f"coalesce(sum(CASE WHEN {key} IS NULL OR n > 1 THEN n ELSE 0 END), 0)::BIGINT AS violations "
        f"FROM (SELECT {key}, count(*) AS n FROM {table} GROUP BY {key})"
    )


def _fk_sql(name: str, table: str, column: str, ref: str, ref_key: str) -> str:
    return (
        f"SELECT '{name}', 'foreign', count(*)::BIGINT FROM {table} t "
        f"WHERE t.{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {ref} r WHERE r.{ref_key} = t.{column})"
    )


KEY_AUDIT_SQL = layered(
    ", dim_track_feature AS (SELECT * FROM silver_track_feature)\n"
    + "\nUNION ALL\n".join(
        [
            _pk_sql("dim_genres.id", "dim_genres", "id"),
            _pk_sql("dim_artist.id", "dim_artist", "id"),
            _pk_sql("dim_album.id", "dim_album", "id"),
            _pk_sql("dim_track_feature.id", "dim_track_feature", "id"),
            _fk_sql("dim_artist_genres.artist_id", "dim_artist_genres", "artist_id", "dim_artist", "id"),
            _fk_sql("dim_artist_genres.genres_id", "dim_artist_genres", "genres_id", "dim_genres", "id"),
            _fk_sql("fact_track.track_id", "fact_track", "track_id", "dim_track_feature", "id"),
            _fk_sql("fact_track.artist_id", "fact_track", "artist_id", "dim_artist", "id"),
            _fk_sql("fact_track.album_id", "fact_track", "album_id", "dim_album", "id"),
        ]
    )
)

DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{COLLECTION_NAMES[t]}' AS "table", count(*) AS rows, count(*) - count({k}) AS null_keys,
       count(DISTINCT {k}) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS exact_repeats,
       (SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k}
                              HAVING count(DISTINCT execution_date) >= 2)) AS multi_day_keys
FROM {t}"""
    for t, k in LANDING_KEYS.items()
)

LATE_LANDING_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{COLLECTION_NAMES[t]}' AS "table", d AS execution_date, count(*) AS rows,
       count(*) FILTER (WHERE epoch(landed_at) >= epoch(d) + 86400) AS late_rows,
       CAST(max(CASE WHEN epoch(landed_at) >= epoch(d) + 86400
                     THEN floor((epoch(landed_at) - epoch(d) - 86400) / 86400) + 1 END) AS INTEGER)
         AS max_delay_days
FROM (SELECT *, {iso_date_sql('execution_date')} AS d FROM {t}) WHERE d IS NOT NULL GROUP BY d"""
    for t in LANDING_KEYS
)

RELEASE_DATE_PARSE_SQL = f"""
SELECT release_date AS raw, {release_date_sql('release_date')} AS release_date, count(*) AS albums
FROM landing_album WHERE release_date IS NOT NULL GROUP BY release_date
"""
