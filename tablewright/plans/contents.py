"""The contents of all catalog tables in one stored table.

Catalog tables number in the thousands and most hold few rows, so a partition
for each would cost far more in folders and files than in rows. They share a
fixed number of partitions instead, chosen by a hash of the table's id.
"""

from __future__ import annotations

from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.catalog import partition_columns
from tablewright.operators.compaction import PARTITIONS_PER_PASS
from tablewright.operators.names import qualified
from tablewright.operators.partitions import drop_partitions
from tablewright.operators.writer import save
from tablewright.plans.replay import materialised

TABLE_GROUPS = 64
GROUP = "table_group"


def table_group(apart: bool = False) -> Column:
    """Partition for the rows of a catalog table; groups set ``apart`` share no partition, and so no file, with the others."""
    number = F.pmod(F.xxhash64("table_id"), F.lit(TABLE_GROUPS)).cast("int")
    return number + TABLE_GROUPS if apart else number


def replace_tables(new: DataFrame, replaced: DataFrame, database: str, table: str) -> None:
    """Store ``new`` in place of all rows of the catalog tables in ``replaced``; a table without new rows is emptied.

    ``replaced`` has each ``table_id`` once, with the partition its rows are to lie in. Only partitions that held or will
    hold such a table are rewritten, with the rows of other tables in them unchanged. Both frames are read several times
    and must not depend on the stored rows. After a stop, the same call does the rest.
    """
    spark = new.sparkSession
    parts = partition_columns(spark, database, table)
    stored = spark.table(qualified(database, table))
    ids = replaced.select("table_id")
    held = stored.select("table_id", *(c for c in parts if c != "table_id")).join(ids, "table_id", "left_semi").select(*parts)
    places = materialised(held.unionByName(replaced.select(*parts)).distinct())
    others = stored.join(places, parts, "left_semi").join(ids, "table_id", "left_anti")
    rows = new.join(replaced.select("table_id", *(c for c in parts if c != "table_id")), "table_id").select(*stored.columns).unionByName(others)
    # Partitions left without rows aren't replaced by the write: they are dropped.
    emptied = materialised(places.join(rows.select(*parts).distinct(), parts, "left_anti"))
    save(rows, database, table, mode="overwrite_partitions", rebalance=True)
    for chosen in batched(emptied.toLocalIterator(), PARTITIONS_PER_PASS):
        drop_partitions(spark, database, table, parts, chosen)
