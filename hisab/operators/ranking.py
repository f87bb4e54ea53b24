"""Position of each row in entry order within a ledger, without one task per ledger.

``row_number`` over a window partitioned by ledger sends a whole ledger to
one task; a ledger holding a third of all rows would make that task the
job.  Instead the order key is cut into fixed-width buckets:

1. count rows per (ledger, bucket), a small table;
2. a running sum over each ledger's bucket counts gives the bucket's offset;
3. ``row_number`` within (ledger, bucket) gives the local position.

position = offset + local position.  Every window holds at most one
bucket's rows, so a hot ledger spreads over many tasks.  The result equals
a plain ``row_number`` over the ledger ordered by the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 4096


def position_within(df: DataFrame, partition_cols: Sequence[str], order_col: str, tiebreak_col: str,
                    out_col: str = "ordinal", bucket_width: int = DEFAULT_BUCKET_WIDTH,
                    leading_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``out_col``: the 1-based position by (leading_cols, order_col, tiebreak_col) within partition_cols.

    ``order_col`` must be an integral, non-null column (an entry sequence);
    ``leading_cols`` are coarser sort keys (such as a record kind) that
    come before it.
    """
    parts = list(partition_cols)
    leading = list(leading_cols)
    bucketed = df.withColumn(
        "_bucket", F.struct(*leading, F.floor(F.col(order_col) / F.lit(int(bucket_width))).alias("_b")))
    counts = bucketed.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*parts, "_bucket").orderBy(*leading, order_col, tiebreak_col)
    ranked = bucketed.withColumn("_local", F.row_number().over(local))
    return (ranked.join(offsets, [*parts, "_bucket"])
            .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_bucket", "_local", "_offset"))
