"""Gapless row numbering over a global order, and rejoining columns by it.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the order key and sorted inside
each partition; a tiny table of per-partition counts (one row per
partition) gives each partition its starting offset, and the index is that
offset plus the row's position inside its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33  # monotonically_increasing_id puts the partition id above bit 33


def with_row_index(df: DataFrame, order: list[str], name: str = "row_idx",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1 to count(df), no gaps or repeats, ascending by ``order``.

    Rows equal in every ``order`` column may be numbered in any order among
    themselves.  The rows are written first: they are read once to find the
    bounds of the ranges and once to sort them.
    """
    from sentistream.session import cut_lineage, store

    df = store(df, "rows")
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    tagged = cut_lineage(ordered.withColumn("_mid", mid))
    part = F.shiftright(F.col("_mid"), _POS_BITS)
    pos = F.col("_mid") - F.shiftleft(part, _POS_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), part == F.col("_part"))
            .select((F.col("_offset") + pos + 1).alias(name), *df.columns))


def zip_by_position(left: DataFrame, right: DataFrame, index: str = "row_idx") -> DataFrame:
    """Inner equi-join of two indexed tables on their index column."""
    return left.join(right, index, "inner")
