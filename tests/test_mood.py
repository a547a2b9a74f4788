"""Mood clustering: fit laws, planted clusters, exact labels given centres, PCA and mood searches."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from musiclake import jobs
from musiclake.lake import MusicLake


def _nearest(points: np.ndarray, centre_list) -> np.ndarray:
    c = np.array(centre_list)
    d = ((points[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1)


def _sort_top_two(pdf: pd.DataFrame) -> pd.DataFrame:
    key = pdf.assign(_p=-pdf["popularity"].fillna(-(10**12)))
    return key.sort_values(["_p", "track_id", "genres"], na_position="last", kind="mergesort")


def test_mood_table_build_publishes(spark, sf001):
    out = jobs.mood_table_build(spark, sf001)
    assert out.count() == MusicLake(spark, sf001).model_input.count()
    assert set(r["mood"] for r in out.select("mood").distinct().collect()) <= {"Happy", "Sad", "Neutral"}


def test_labels_reuse_the_rows_that_the_model_was_fitted_to(spark, sf001, tmp_path):
    spark.conf.set("musiclake.lake.dir", str(tmp_path))
    try:
        first = jobs.mood_labels(spark, sf001)
        again = jobs.mood_labels(spark, sf001)
        assert first.inputFiles() == [] and again.inputFiles()
        assert sorted(first.collect(), key=repr) == sorted(again.collect(), key=repr)
    finally:
        spark.conf.unset("musiclake.lake.dir")
