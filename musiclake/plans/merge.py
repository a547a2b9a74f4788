"""Merge one run date's cleaned rows into existing silver tables by id.

Silver keeps the latest record per id, so rows of a run date later than all
merged dates win for every id they carry: such ids are replaced wholesale
(all genre rows of an artist together), new ids are inserted, and other ids
are kept. The merged table is an anti join plus a union, not a rebuild from
history. The date's rows are saved first: while their ids are few, Spark sends
them to the table's rows instead of shuffling the table. Before overwriting
the table it was read from, the result is saved in the cluster's shared
folder, which cuts the lineage back to the files being replaced and survives
lost executors. Merging the same date twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musiclake import storage


def merge_by_id(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Rows of `current` whose id is not in `incoming`, plus all of `incoming`, which is saved first."""
    incoming = storage.saved(incoming)
    ids = incoming.select("id").distinct()
    return current.join(ids, "id", "left_anti").select(*current.columns).unionByName(incoming)


def merge_silver(house, incoming: dict[str, DataFrame]) -> DataFrame:
    """Merge each incoming silver frame into its published table; report rows after the merge."""
    reports = []
    for name, new in incoming.items():
        current = house.read("silver", name)
        merged = storage.saved(merge_by_id(current, new.select(*current.columns)))
        storage.overwrite(merged, house.path("silver", name))
        reports.append(
            house.read("silver", name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
