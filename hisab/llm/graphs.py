"""Connected components of a graph that is too large for one machine, and tables that cut a job's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hisab.session import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder, so that a lost executor costs no earlier step."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def in_written_order(table: DataFrame) -> DataFrame:
    """The rows of a written table in their order there; a plain read deals files to tasks by size."""
    name = F.col("_metadata.file_name")
    place = {"_part": F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long"), "_file": name, "_row": F.col("_metadata.row_index")}
    return (table.select("*", *[value.alias(c) for c, value in place.items()])
            .repartitionByRange(*place).sortWithinPartitions(*place).drop(*place))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node that has an edge.

    ``edges`` has columns ``a`` and ``b``.  Two steps alternate: every node
    links its larger neighbours to its smallest one, then itself and its
    smaller neighbours to the smallest.  Edges turn into stars around the
    smallest nodes within a few rounds, and no step gathers a node's
    neighbours in one place.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("least"))
        edges = written(large.join(small, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
            .select("e.a", "e.b").filter("a <> b").distinct(), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
