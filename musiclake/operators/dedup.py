"""Keep one row per key, chosen by a total order, as an aggregation.

A window with `row_number` would send every row of a key to one task and sort
it there; a catalogue where one key holds a third of all rows would then run on
a single core. Taking the minimum of a struct is an ordinary aggregate instead:
Spark computes a partial minimum per input partition before the shuffle, so a
hot key moves one row per partition, not all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _asc_nulls_last(name: str, i: int) -> list[Column]:
    # (is null, value): non-null values sort first, then by value.
    return [F.col(name).isNull().alias(f"_n{i}"), F.col(name).alias(f"_v{i}")]


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    ascending_cols: Sequence[str],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """One row per `keys`: the smallest by `order`, then `ascending_cols` (nulls last).

    `order` holds leading sort expressions (already in ascending sense, e.g. a
    negated date for "latest first"); they must not be null. `ascending_cols` are
    compared as values, nulls last; floats order NaN above every number.
    `keep` names the output columns (default: `ascending_cols`).

    Keys come out as they were grouped, so a join on them needs no further shuffle.
    """
    keep = list(keep if keep is not None else ascending_cols)
    # Within a group the keys are equal, so they decide nothing.
    ascending_cols = [c for c in ascending_cols if c not in keys]
    fields: list[Column] = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    for i, name in enumerate(ascending_cols):
        fields.extend(_asc_nulls_last(name, i))
    extra = [c for c in keep if c not in ascending_cols and c not in keys]
    fields.extend(F.col(c).alias(f"_k_{c}") for c in extra)
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    out = []
    for c in keep:
        if c in keys:
            out.append(F.col(c))
        elif c in ascending_cols:
            out.append(F.col(f"_best._v{ascending_cols.index(c)}").alias(c))
        else:
            out.append(F.col(f"_best._k_{c}").alias(c))
    return best.select(*out)


def latest_per_key(df: DataFrame, key: str, date_col: str, columns: Sequence[str]) -> DataFrame:
    """One row per non-null `key`: the latest `date_col`, ties to the smallest `columns`.

    `columns` are the kept columns in output order (the key included); they are
    compared left to right with nulls last, so exact repeats collapse.
    """
    return first_per_key(
        df.where(F.col(key).isNotNull()),
        keys=[key],
        order=[-F.unix_date(F.col(date_col))],
        ascending_cols=list(columns),
    )
