"""Mix sources to target weights by drawing fixed-length blocks of words.

Each source is one long stream of words, cut into blocks.  The mix is a row of
output shards; each shard draws how many of its slots every source fills.  The
slots of a source run through a pseudorandom permutation of its blocks, so no
block comes up again before all have.  Everything is a column expression or a
join by block number: nothing grows beyond one row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drylands.llm.common import WORD, materialise, read_table

#: Weights of the sources in code point order, repeating; a null source comes last.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words, and how often a source may be repeated.
SHARE, MOST = 1.5, 2.0
BLOCK, SHARD_SLOTS, SEED = 64, 4096, 11


def targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Words to take from each source; input (source, source_size), one row per source.

    A source stops at ``most`` times its size and the others share the excess
    by weight.  That settles at one level for all: the least words per unit of
    weight at which everything is handed out.
    """
    by_source = Window.orderBy(F.col("source").asc_nulls_last())
    listed = sizes.withColumn("source_no", F.row_number().over(by_source) - 1).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights) + 1))
    listed = listed.withColumn("cap", most * F.col("source_size"))
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    full = F.coalesce(F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    level = (share * F.sum("source_size").over(every) - full) / open_weight
    return listed.withColumn("level", level).withColumn("level", F.max("level").over(every)).select(
        "source", "source_no", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def permuted(index: Column, size: Column, *seed: Column, rounds: int = 8) -> Column:
    """A pseudorandom permutation of 0 .. size - 1: in each round, index and its mirror image swap or don't."""
    def turn(x: Column, r: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(r, *seed), size) - x, size)
        return F.when(F.xxhash64(r, F.greatest(x, mirror), *seed).bitwiseAND(F.lit(1)) == 1, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index.cast("long"), turn)


def draw(sources: DataFrame, block: int = BLOCK, shard_slots: int = SHARD_SLOTS, seed: int = SEED) -> DataFrame:
    """The mix as rows (shard, source_no, block_no, turn); ``turn`` counts how often the block came up before.

    A shard's slots are its expected number per source, rounded down, and a
    multinomial draw over the fractions for the rest.
    """
    sources = (sources.where("source_size > 0")
               .withColumn("blocks", F.ceil(F.col("source_size") / block))
               .withColumn("slots", F.col("target") * F.col("blocks") / F.col("source_size"))
               .withColumn("shards", F.ceil(F.sum("slots").over(Window.partitionBy()) / shard_slots)))
    sources = sources.withColumn("mean", F.col("slots") / F.col("shards")).withColumn(
        "rest", F.col("mean") - F.floor("mean"))
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    sources = (sources.withColumn("high", F.sum("rest").over(upto)).withColumn("low", F.col("high") - F.col("rest"))
               .withColumn("all_rest", F.sum("rest").over(Window.partitionBy())))
    shards = sources.select("*", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"))
    # The nth free slot of a shard falls on the source whose stretch of [0, all_rest) its uniform number hits.
    hits = F.filter(F.sequence(F.lit(1), F.greatest(F.lit(1), F.round("all_rest").cast("int"))), lambda n: (
        (F.pmod(F.xxhash64(F.lit(seed), F.col("shard"), n), F.lit(1 << 40)) / F.lit(float(1 << 40)) * F.col("all_rest"))
        .between(F.col("low"), F.col("high"))) & (n <= F.round("all_rest")))
    shards = shards.withColumn("drawn", (F.floor("mean") + F.size(hits)).cast("long"))
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a given number is not merged: slots are many, rows few
    before = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    slots = (shards.withColumn("first", F.coalesce(F.sum("drawn").over(before), F.lit(0))).where("drawn > 0")
             .repartition(tasks, "shard", "source_no").select("shard", "source_no", "blocks",
                     F.explode(F.sequence(F.col("first"), F.col("first") + F.col("drawn") - 1)).alias("slot")))
    # Rounding may draw a few slots more than a source has room for; they stay empty.
    return slots.withColumn("turn", F.floor(F.col("slot") / F.col("blocks"))).where(f"turn < {int(MOST)}").select(
        "shard", "source_no", "turn",
        permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("source_no")).alias("block_no"))


def streams(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds ``source_no``, ``source_size``, ``target`` and ``first``, the row's place in its source's stream of words.

    Places are summed inside hashed groups of about 10,000 rows, then shifted
    by the groups before, so no task holds a whole source.
    """
    groups = max(1, rows.count() // 10_000)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id", "mark"), F.lit(groups)))
    shift = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("s"), F.col("part").alias("p"),
        F.coalesce(F.sum("words").over(shift.partitionBy("source")), F.lit(0)).alias("shift"))
    inside = Window.partitionBy("source", "part").orderBy("id", "mark").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("first", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
            .withColumn("first", F.col("first") + F.col("shift")).drop("s", "p", "part", "shift")
            .join(F.broadcast(sources.withColumnRenamed("source", "s")), F.col("source").eqNullSafe(F.col("s"))).drop("s"))


def taken_parts(placed: DataFrame, mix: DataFrame, block: int = BLOCK) -> DataFrame:
    """Joins rows and drawn blocks by number: (source_no, first, turn, low, high), words [low, high) of the row."""
    spread = placed.where("size > 0").select("source_no", "first", "size", F.explode(F.sequence(
        F.floor(F.col("first") / block), F.floor((F.col("first") + F.col("size") - 1) / block))).alias("block_no"))
    # The planner takes the mix for as small as the list of sources it is drawn from; both sides are large.
    return spread.join(mix.select("source_no", "block_no", "turn").hint("merge"), ["source_no", "block_no"]).select(
        "source_no", "first", "turn",
        F.greatest(F.lit(0), F.col("block_no") * block - F.col("first")).alias("low"),
        F.least(F.col("size"), (F.col("block_no") + 1) * block - F.col("first")).alias("high"))


def words_in(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def sources_of(rows: DataFrame, **rules) -> DataFrame:
    return targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), **rules)


def mix_report(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per input row: key, size in words, source_size, target, and ``taken`` words, repeats counted.

    Null and empty texts have no words and nothing is taken from them; rows
    with a null source form a source of their own.  Repeated rows count, and
    are drawn, one by one.  An empty table gives an empty one.  Other columns
    are not read, whatever their names.
    """
    rows = materialise(docs.select(F.col(key).alias("id"), F.col(source).alias("source"), F.xxhash64(text).alias("mark"),
                                   words_in(F.col(text)).alias("size")), "sizes")
    sources = materialise(sources_of(rows), "sources")
    placed = materialise(streams(rows, sources), "streams")
    taken = taken_parts(placed, draw(sources)).groupBy("source_no", "first").agg(
        F.sum(F.col("high") - F.col("low")).alias("taken"))
    full = placed.where("size > 0").join(taken, ["source_no", "first"], "left")
    columns = [F.col("id").alias(key), "size", "source_size", "target"]
    return full.select(*columns, F.coalesce("taken", F.lit(0)).alias("taken")).union(
        placed.where("size = 0").select(*columns, F.lit(0).cast("long")))


def mix_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix as documents with the same columns: each holds the words drawn in one turn of its source.

    A document drawn twice comes back as two rows, one drawn in part with the
    words of its blocks only, in their order; one never drawn is missing, as
    are null and empty texts.  Repeated rows count, and are drawn, one by one.
    """
    hashed = [F.col("row")[c] for c, kind in docs.dtypes if "map<" not in kind]
    every = docs.select(F.struct(*docs.columns).alias("row")).select(
        F.col("row")[key].alias("id"), F.col("row")[source].alias("source"), F.xxhash64(*hashed).alias("mark"), "row")
    rows = every.dropDuplicates(["id", "source", "mark"])  # equal rows differ only in which of their words are drawn
    whole = F.col("row")[text]
    sizes = materialise(every.select("id", "source", "mark", words_in(whole).alias("size")), "sizes")
    sources = materialise(sources_of(sizes), "sources")
    placed = materialise(streams(sizes, sources), "streams")
    parts = taken_parts(placed, draw(sources)).groupBy("source_no", "first", "turn").agg(
        F.array_sort(F.collect_list(F.struct("low", "high"))).alias("parts"),
        F.sum(F.col("high") - F.col("low")).alias("taken"))
    drawn = placed.where("size > 0").join(parts, ["source_no", "first"]).select(
        F.col("id").alias("i"), F.col("source").alias("s"), F.col("mark").alias("m"), "size", "parts", "taken")
    # A word keeps the white space before it, so joined words read as in the text.
    words = F.regexp_extract_all(whole, F.lit(rf"([\x20\x09-\x0D]*{WORD})"))
    partial = F.array_join(F.transform("parts", lambda p: F.array_join(
        F.slice(words, (p["low"] + 1).cast("int"), (p["high"] - p["low"]).cast("int")), "")), "")
    same = F.col("id").eqNullSafe(F.col("i")) & F.col("source").eqNullSafe(F.col("s")) & (F.col("mark") == F.col("m"))
    mixed = rows.join(drawn, same).withColumn("text", F.when(F.col("taken") == F.col("size"), whole).otherwise(partial))
    return mixed.select(*[F.col("text" if c == text else f"row.`{c}`").alias(c) for c in docs.columns])


def mixing_report(spark, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mix_report(read_table(spark, data_dir, "documents"))
