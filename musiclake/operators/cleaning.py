"""A declarative cleaning step for silver builds.

`CleanSpec` lists optional steps, and `clean_table` applies them in a fixed
order: drop columns, drop rows whose listed columns are all null, fill nulls,
keep the latest row per key, explode nested lists, rename. Each step is a
plain DataFrame transformation, so the whole spec becomes one lazy plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musiclake.functions.scalars import strip_leading_space
from musiclake.operators.dedup import latest_per_key


@dataclass(frozen=True)
class Dedup:
    """Keep one row per `key`: latest `date_col`, then smallest `order` (nulls last)."""

    key: str
    date_col: str
    order: Sequence[str]


@dataclass(frozen=True)
class CleanSpec:
    drop_columns: Sequence[str] = ()
    drop_null_columns: Sequence[str] = ()
    fill_nulls: Mapping[str, object] = field(default_factory=dict)
    dedup: Dedup | None = None
    nested_columns: Sequence[str] = ()
    rename_columns: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name in ("drop_columns", "drop_null_columns", "nested_columns"):
            value = getattr(self, name)
            if isinstance(value, str) or not all(isinstance(v, str) for v in value):
                raise TypeError(f"{name} must be a sequence of column names")
        for name in ("fill_nulls", "rename_columns"):
            if not isinstance(getattr(self, name), Mapping):
                raise TypeError(f"{name} must be a mapping")
        if self.dedup is not None and not isinstance(self.dedup, Dedup):
            raise TypeError("dedup must be a Dedup")


def drop_null_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop a row only when all listed columns are null."""
    return df.dropna(how="all", subset=list(columns)) if columns else df


def explode_nested(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per list element, left-trimmed; a null or empty list keeps one null row."""
    for c in columns:
        df = df.withColumn(c, F.explode_outer(c)).withColumn(c, strip_leading_space(c))
    return df


def clean_table(df: DataFrame, spec: CleanSpec) -> DataFrame:
    if spec.drop_columns:
        df = df.drop(*spec.drop_columns)
    df = drop_null_keys(df, spec.drop_null_columns)
    if spec.fill_nulls:
        df = df.fillna(dict(spec.fill_nulls))
    if spec.dedup is not None:
        d = spec.dedup
        kept = list(d.order)
        df = latest_per_key(df, d.key, d.date_col, kept)
    df = explode_nested(df, spec.nested_columns)
    if spec.rename_columns:
        df = df.withColumnsRenamed(dict(spec.rename_columns))
    return df
