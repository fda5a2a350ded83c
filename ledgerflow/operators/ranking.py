"""Order-dependent operators that stay distributed when one group holds most rows.

A window partitioned by a coarse key (a chain, say) sends the whole group to one task.
These helpers range-partition on (group, order) instead, so work splits evenly by
sampled quantiles; only a per-partition summary (one row per partition and group)
is exchanged to stitch the pieces together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def _partition_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def rank_within_groups(df: DataFrame, group_cols: list[str], order: list[Column],
                       order_cols: list[str], rank_col: str = "rank") -> DataFrame:
    """Row number (1, 2, ...) within each group under a total order, for groups of any size.

    ``order`` must make rows unique within a group (add a key column as the last
    tie-break); ``order_cols`` names the columns it reads.  Rows are range-partitioned
    on (group, order), numbered inside their partition, and shifted by the number of
    rows of the same group in earlier partitions.

    Range bounds come from sampling, and the numbering and the per-partition counts
    read the rows twice; the partitioned rows are therefore checkpointed once (to the
    shared checkpoint folder) so both reads see the same partition for every row.
    The cost is one write of the rows being ranked, so rank a filtered set.
    """
    n = _partition_count(df)
    ranged = df.repartitionByRange(n, *[F.col(c) for c in group_cols], *order) \
        .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", *group_cols).orderBy(*order)))
    sizes = local.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(
            Window.partitionBy(*group_cols).orderBy("_pid")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    joined = local.join(offsets, ["_pid", *group_cols])
    return joined.withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("int")) \
        .drop("_pid", "_local", "_offset")


def prefix_sums_within_groups(df: DataFrame, group_cols: list[str], order: list[Column],
                              weight: str, out_col: str = "cumulative") -> DataFrame:
    """Running sum of ``weight`` within each group under ``order`` (inclusive), for
    groups of any size.

    Same scheme as ``rank_within_groups``: range-partition on (group, order), checkpoint
    once, sum inside each partition, then add the totals of the group's earlier
    partitions.  ``order`` must make rows unique within a group.
    """
    n = _partition_count(df)
    ranged = df.repartitionByRange(n, *[F.col(c) for c in group_cols], *order) \
        .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    local = ranged.withColumn("_local", F.sum(weight).over(
        Window.partitionBy("_pid", *group_cols).orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)))
    sizes = local.groupBy("_pid", *group_cols).agg(F.sum(weight).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(
            Window.partitionBy(*group_cols).orderBy("_pid")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    return local.join(offsets, ["_pid", *group_cols]) \
        .withColumn(out_col, F.col("_offset") + F.col("_local")).drop("_pid", "_local", "_offset")
