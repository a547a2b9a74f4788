"""Versions of a song: live, remastered and featured-guest tracks under one title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACES = r"[ \t\r\n]+"
#: A title and the version endings after it; the title keeps at least one character.
_TITLE = r"(?s)^(.+?)(?: - live| - remastered(?: [0-9]{4})?| ?\(feat\.[^(]*\))*\z"


def song_title(name: Column) -> Column:
    """The name in lower case with single spaces and without version endings; '' for a blank name."""
    tidy = F.trim(F.regexp_replace(F.lower(name), _SPACES, " "))
    return F.regexp_extract(tidy, _TITLE, 1)


def song_versions(fact_track: DataFrame) -> DataFrame:
    """Each track with its song, named by the song's smallest track id, and the song's number of tracks.

    Tracks of one artist with the same song title are versions of one song.
    Tracks without an artist or a title are left out. Songs are aggregated and
    joined back, so a title with very many tracks never fills one task.
    """
    tracks = fact_track.select("track_id", "artist_id", song_title(F.col("name")).alias("song")).where(
        F.col("artist_id").isNotNull() & (F.col("song") != "")
    )
    songs = tracks.groupBy("artist_id", "song").agg(F.min("track_id").alias("song_id"), F.count(F.lit(1)).alias("versions"))
    return tracks.join(songs, ["artist_id", "song"]).select("track_id", "song_id", "versions")
