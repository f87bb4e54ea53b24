"""Mixing sources to target weights with a proportionate-fair schedule.

Each source's documents are dealt into blocks of equal text length.  A source
with ``q`` of a cycle's ``n`` turns releases its block ``i`` at turn
``floor(i * n / q)`` and must have it placed before turn
``ceil((i + 1) * n / q)``; every turn goes to the released block with the
earliest deadline.  At any turn each source that still has blocks is then less
than one block away from its target share.  The cycle repeats, so only one
cycle is scheduled, whatever the size of the corpus; when a source runs out,
the others keep their order and every document keeps its place.

Blocks come from running text lengths in small hashed buckets of a source, so
a source that holds a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hisab.sources.tables import read_table

BLOCK_CHARS = 16_384
CYCLE_TURNS = 1_000
BUCKET_ROWS = 1_024


def earliest_deadline_turns(quotas: Column) -> Column:
    """For an array of quotas, the position in that array that gets each turn of one cycle.

    All arithmetic is on whole numbers.  The quotas add up to the number of
    turns, so a released block always exists.
    """
    total = F.aggregate(quotas, F.lit(0), lambda n, q: n + q)
    start = F.struct(F.transform(quotas, lambda q: F.lit(0)).alias("placed"), F.array().cast("array<int>").alias("turns"))

    def place(state: Column, turn: Column) -> Column:
        def window(quota: Column, i: Column) -> Column:
            placed = F.get(state["placed"], i)
            released = placed * total <= turn * quota + quota - 1
            return F.when(released & (placed < quota),
                          F.struct(F.ceil((placed + 1) * total / quota).alias("deadline"), i.alias("i")))

        first = F.array_min(F.filter(F.transform(quotas, window), lambda w: w.isNotNull()))["i"]
        return F.transform(F.array(first), lambda chosen: F.struct(
            F.transform(state["placed"], lambda n, i: n + F.when(i == chosen, 1).otherwise(0)).alias("placed"),
            F.concat(state["turns"], F.array(chosen)).alias("turns")))[0]

    return F.aggregate(F.sequence(F.lit(0), total - 1), start, place, lambda state: state["turns"])


def source_turns(sizes: DataFrame, weights: dict[str | None, float] | None, cycle_turns: int) -> DataFrame:
    """Per source the turns that it gets in a cycle; one small row for each source."""
    spark = sizes.sparkSession
    if weights is None:
        weighted = sizes.withColumn("_weight", F.sqrt("_chars"))
    else:
        named = spark.createDataFrame([(k, float(v)) for k, v in weights.items()], "_name string, _weight double")
        weighted = sizes.join(F.broadcast(named), F.col("_source").eqNullSafe(F.col("_name")), "left")
    listed = weighted.agg(F.sort_array(F.collect_list(F.struct(
        F.coalesce("_source", F.lit("")).alias("label"), F.col("_source").alias("source"),
        F.coalesce("_weight", F.lit(0.0)).alias("weight")))).alias("all"))
    total = F.aggregate("all", F.lit(0.0), lambda n, s: n + s["weight"])
    quota = F.transform("all", lambda s: F.greatest(F.lit(1), F.round(
        F.coalesce(F.try_divide(s["weight"], total), F.lit(0.0)) * cycle_turns).cast("int")))
    return (listed.filter(F.size("all") > 0).select("all", quota.alias("quotas"))
            .select("all", "quotas", earliest_deadline_turns(F.col("quotas")).alias("turns"))
            .select(F.size("turns").alias("_cycle"), "turns", F.posexplode("all").alias("i", "s"))
            .select(F.col("s.source").alias("_turn_source"), "_cycle", F.filter(
                F.transform("turns", lambda x, at: F.when(x == F.col("i"), at)), lambda at: at.isNotNull()).alias("_turns")))


def mix_sources(documents: DataFrame, weights: dict[str | None, float] | None = None,
                block_chars: int = BLOCK_CHARS, cycle_turns: int = CYCLE_TURNS) -> DataFrame:
    """Add ``block`` (number within the source), ``turn`` and ``place`` to every document.

    Ordering by ``turn``, then ``place``, gives the mixed corpus.  ``weights``
    names the target share of each source (any scale; a source without one
    gets one turn in a cycle); by default shares follow the square root of the
    sources' text lengths.  Sources are the named collections of a corpus, few
    enough to list.  A null source is a source of its own, a null or empty
    text takes one character of a block, repeated rows keep a place each, and
    an empty table stays empty.  Columns that are already called ``block``,
    ``turn`` or ``place`` are replaced.
    """
    size = F.coalesce(F.length("text"), F.lit(0)) + 1
    sizes = documents.groupBy(F.col("source").alias("_source")).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(size).alias("_chars"))
    rows = (documents.drop("block", "turn", "place")
            .withColumns({"_size": size, "_order": F.xxhash64("doc_id", "text")})
            .join(F.broadcast(sizes), F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "_chars")
            .withColumn("_bucket", F.pmod("_order", F.floor(F.col("_rows") / BUCKET_ROWS) + 1)).drop("_rows"))
    before = Window.partitionBy("_s").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (documents.select("source", size.alias("_size"), F.xxhash64("doc_id", "text").alias("_order"))
               .join(F.broadcast(sizes), F.col("source").eqNullSafe(F.col("_source")))
               .groupBy(F.col("source").alias("_s"), F.pmod("_order", F.floor(F.col("_rows") / BUCKET_ROWS) + 1).alias("_b"))
               .agg(F.sum("_size").alias("_sum"))
               .select("_s", "_b", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")))
    within = Window.partitionBy("source", "_bucket").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("_before", F.coalesce(F.sum("_size").over(within), F.lit(0)))
              .join(offsets, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_bucket") == F.col("_b"))).drop("_s", "_b")
              .withColumn("_start", F.col("_offset") + F.col("_before"))
              .withColumns({"block": F.floor(F.col("_start") / block_chars), "place": F.col("_start") % block_chars}))
    turns = source_turns(sizes, weights, cycle_turns)
    quota = F.size("_turns")
    return (placed.join(F.broadcast(turns), F.col("source").eqNullSafe(F.col("_turn_source")))
            .withColumn("turn", F.floor(F.col("block") / quota) * F.col("_cycle")
                        + F.get("_turns", (F.col("block") % quota).cast("int")))
            .select(*[c for c in documents.columns if c not in ("block", "turn", "place")], "block", "turn", "place"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which all documents are read for training, sources mixed to their target shares."""
    mixed = mix_sources(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "block", "turn", "place").orderBy("turn", "place", "source", "doc_id")
