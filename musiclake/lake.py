"""`MusicLake`: every layer of the catalogue as a lazily built DataFrame.

The layers are derived on demand from a source directory of landing tables,
so a query touches only what it needs and Catalyst sees one plan from the
Parquet scans to the result. Frames are memoized per instance, so two uses of
`silver_artist` inside one query share a plan (and its exchanges).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musiclake.functions.scalars import iso_date
from musiclake.plans import bronze, gold, silver
from musiclake.sources.landing import read_table


class MusicLake:
    """Layers of one catalogue.

    By default every layer is derived from the landing tables in
    `source_dir` (read-through). Passing `published`, a lake root written by
    the publishing jobs, makes silver and gold come from those tables
    instead, so queries skip the per-id dedup shuffles and the filters of a
    query reach the published Parquet files. `released` names the folders of
    single tables that come before both. `until`, an ISO date, leaves out
    landed rows of later run dates and of none.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        published: str | None = None,
        released: Mapping[str, str] | None = None,
        until: str | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.published = published
        self.released = dict(released or {})
        self.until = until

    def _published(self, layer: str, name: str) -> DataFrame | None:
        if name in self.released:
            return self.spark.read.parquet(self.released[name])
        if self.published is None:
            return None
        return self.spark.read.parquet(f"{self.published.rstrip('/')}/{layer}/{name}")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def _landed(self, name: str) -> DataFrame:
        rows = self.table(name)
        return rows if self.until is None else rows.where(iso_date("execution_date") <= F.lit(self.until).cast("date"))

    # Landing and payload tables.
    @cached_property
    def landing_artist(self) -> DataFrame:
        return self._landed("landing_artist")

    @cached_property
    def landing_album(self) -> DataFrame:
        return self._landed("landing_album")

    @cached_property
    def landing_track(self) -> DataFrame:
        return self._landed("landing_track")

    @cached_property
    def landing_track_feature(self) -> DataFrame:
        return self._landed("landing_track_feature")

    # Bronze history: every landed row with an ISO run date, typed.
    @cached_property
    def bronze_artist(self) -> DataFrame:
        return bronze.bronze_artist_frame(self.landing_artist)

    @cached_property
    def bronze_album(self) -> DataFrame:
        return bronze.bronze_album_frame(self.landing_album)

    @cached_property
    def bronze_track(self) -> DataFrame:
        return bronze.bronze_track_frame(self.landing_track)

    @cached_property
    def bronze_track_feature(self) -> DataFrame:
        return bronze.bronze_track_feature_frame(self.landing_track_feature)

    # Silver.
    @cached_property
    def silver_artist(self) -> DataFrame:
        published = self._published("silver", "silver_artist")
        if published is not None:
            return published
        return silver.silver_artist(self.bronze_artist)

    @cached_property
    def silver_album(self) -> DataFrame:
        published = self._published("silver", "silver_album")
        if published is not None:
            return published
        return silver.silver_album(self.bronze_album)

    @cached_property
    def silver_track(self) -> DataFrame:
        published = self._published("silver", "silver_track")
        if published is not None:
            return published
        return silver.silver_track(self.bronze_track)

    @cached_property
    def silver_track_feature(self) -> DataFrame:
        published = self._published("silver", "silver_track_feature")
        if published is not None:
            return published
        return silver.silver_track_feature(self.bronze_track_feature)

    # Gold.
    @cached_property
    def dim_genres(self) -> DataFrame:
        published = self._published("gold", "dim_genres")
        if published is not None:
            return published
        return gold.dim_genres(self.silver_artist)

    @cached_property
    def dim_artist(self) -> DataFrame:
        published = self._published("gold", "dim_artist")
        if published is not None:
            return published
        return gold.dim_artist(self.silver_artist)

    @cached_property
    def dim_artist_genres(self) -> DataFrame:
        published = self._published("gold", "dim_artist_genres")
        if published is not None:
            return published
        return gold.dim_artist_genres(self.silver_artist, self.dim_genres)

    @cached_property
    def dim_album(self) -> DataFrame:
        published = self._published("gold", "dim_album")
        if published is not None:
            return published
        return gold.dim_album(self.silver_album)

    @cached_property
    def dim_track_feature(self) -> DataFrame:
        published = self._published("gold", "dim_track_feature")
        if published is not None:
            return published
        return gold.dim_track_feature(self.silver_track_feature)

    @cached_property
    def fact_track(self) -> DataFrame:
        published = self._published("gold", "fact_track")
        if published is not None:
            return published
        return gold.fact_track(self.silver_track, self.silver_album)

    # Query bases.
    @cached_property
    def artist_tracks(self) -> DataFrame:
        from musiclake.plans.search import artist_tracks

        return artist_tracks(self.fact_track, self.dim_artist)

    @cached_property
    def track_summary(self) -> DataFrame:
        from musiclake.plans import summary

        albums = summary.artist_albums(self.silver_artist, self.silver_album)
        tracks = summary.track_features(self.silver_track, self.silver_track_feature)
        return summary.track_summary(albums, tracks)

    @cached_property
    def model_input(self) -> DataFrame:
        from musiclake.plans.summary import model_input

        return model_input(self.track_summary)

    @cached_property
    def feature_table(self) -> DataFrame:
        from musiclake.plans.features import feature_table

        return feature_table(self.model_input)

    @cached_property
    def genre_tokens(self) -> DataFrame:
        from musiclake.plans.features import genre_tokens

        return genre_tokens(self.model_input)

    @cached_property
    def vocabulary(self) -> DataFrame:
        from musiclake.plans.features import genre_counts

        return genre_counts(self.genre_tokens)
