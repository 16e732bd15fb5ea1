"""Mix the sources of a corpus to target weights by Pfair scheduling, with DataFrame operations only.

The documents of a source are dealt into blocks. Of every period, a source gets as many slots as it has shares. Its m-th
block is released when its fair share reaches m blocks and is due when it reaches m + 1; of the released blocks the one
due first goes next. At every point of a period, each source is then less than one block from its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS = 1 << 14


def mix_sources(docs: DataFrame, shares: DataFrame, block: int = 32, id_column: str = "doc_id", source_column: str = "source", seed: int = 0) -> DataFrame:
    """Put all documents in an order in which sources alternate in the proportion of their shares.

    `shares` has (source, share), with whole shares from 1 on; the sum should stay within some thousands. Sources it
    doesn't name have one share. A source that has run out leaves its slots to the others, which keep their proportions
    among each other; nothing is dropped or repeated. Within a source, documents follow a hash of their id and `seed`.

    Returns `docs` with `mix_position` added (replaced, if it is there), by which to sort; numbers are left out where a
    source's last block is not full. A null source counts as the source with an empty name. Rows that repeat an id, or
    have none, are kept, in any order among themselves."""
    columns = [c for c in docs.columns if c != "mix_position"]
    rows = docs.select(F.struct(*columns).alias("doc"), _name(source_column).alias("source"), F.xxhash64(F.lit(seed), id_column).alias("draw"))
    rows = rows.withColumn("bucket", F.pmod("draw", F.lit(_BUCKETS)).cast("int"))

    # A source is counted in many buckets, so that no task has to number a large source alone.
    sizes = rows.groupBy("source", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("source", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "bucket").orderBy("draw")
    rows = rows.join(starts, ["source", "bucket"]).withColumn("rank", F.col("start") + F.row_number().over(within) - 1)

    slots = schedule(sizes.groupBy("source").agg(F.ceil(F.sum("n") / block).alias("blocks")), shares)
    phases = slots.groupBy("source").agg(F.sort_array(F.collect_set(F.struct("phase", "share"))).alias("phases"))
    rows = rows.withColumn("number", F.floor(F.col("rank") / block)).join(F.broadcast(phases), "source")
    rows = rows.withColumn("period", F.floor(F.col("number") / F.col("phases")[0]["share"]))
    rows = rows.withColumn("phase", F.array_max(F.filter("phases.phase", lambda p: p <= F.col("period"))))
    rows = rows.withColumn("turn", (F.col("number") - F.col("period") * F.col("phases")[0]["share"]).cast("int"))
    # The schedule has a row for each share and phase, however large the corpus is.
    rows = rows.join(F.broadcast(slots.drop("share")), ["source", "phase", "turn"])
    slot = F.col("first_slot") + (F.col("period") - F.col("phase")) * F.col("length") + F.col("slot")
    return rows.select("doc.*", (slot * block + F.col("rank") % block).alias("mix_position"))


def schedule(blocks: DataFrame, shares: DataFrame) -> DataFrame:
    """Slots of every kind of period for sources with so many `blocks`, as (source, share, phase, turn, slot, length,
    first_slot).

    Periods are alike until a source runs out, so a phase, named by its first period, stands for all periods up to the
    next phase. In a period of `length` slots, the source's block number `turn` is in `slot`; the phase starts at
    `first_slot` of the whole order."""
    named = shares.select(_name("source").alias("source"), F.greatest(F.col("share").cast("int"), F.lit(1)).alias("share")).groupBy("source").agg(F.max("share").alias("share"))
    sources = blocks.join(named, "source", "left").select("source", F.coalesce("share", F.lit(1)).alias("share"), "blocks")
    everything = sources.agg(F.sort_array(F.collect_list(F.struct("source", "share", "blocks"))).alias("sources"))
    ends = F.flatten(F.transform("sources", lambda s: F.array(F.floor(s["blocks"] / s["share"]), F.ceil(s["blocks"] / s["share"]))))
    phases = everything.select("sources", F.explode(F.array_distinct(F.concat(F.array(F.lit(0).cast("long")), ends))).alias("phase"))
    count = lambda s: F.least(s["share"].cast("long"), F.greatest(s["blocks"] - F.col("phase") * s["share"], F.lit(0))).cast("int")
    phases = phases.withColumn("counts", F.transform("sources", count)).withColumn("length", _total("counts")).where("length > 0")
    along = Window.orderBy("phase")  # two phases a source at most
    phases = phases.withColumn("periods", F.coalesce(F.lead("phase").over(along) - F.col("phase"), F.lit(1)))
    phases = phases.withColumn("first_slot", F.coalesce(F.sum(F.col("periods") * F.col("length")).over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    order = phases.select("sources", "phase", "length", "first_slot", F.posexplode(_earliest_deadline_first("counts", "length")).alias("slot", "pick"))
    return order.select(F.col("sources")[F.col("pick.source")]["source"].alias("source"), F.col("sources")[F.col("pick.source")]["share"].alias("share"),
                        "phase", F.col("pick.turn").alias("turn"), "slot", "length", "first_slot")


def tempered_shares(docs: DataFrame, power: float = 0.5, most: int = 50, source_column: str = "source") -> DataFrame:
    """Shares in proportion to a power of each source's number of documents, so that small sources weigh more than
    their size; the largest source gets `most`."""
    sizes = docs.groupBy(_name(source_column).alias("source")).agg(F.count("*").alias("n"))
    largest = sizes.agg(F.max("n").alias("largest"))
    return sizes.join(F.broadcast(largest), F.col("n") <= F.col("largest")).select(
        "source", F.greatest(F.lit(1), F.round(most * F.pow(F.col("n") / F.col("largest"), F.lit(power)))).cast("int").alias("share"))


def _name(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _total(array: str) -> Column:
    return F.aggregate(array, F.lit(0), lambda a, b: a + b)


def _earliest_deadline_first(counts: str, length: str) -> Column:
    """The order of one period as an array of (source, turn), for so many blocks of each source."""
    n = F.col(length)

    def step(state: Column, slot: Column) -> Column:
        due = F.transform(F.arrays_zip(F.col(counts).alias("count"), state["done"].alias("done")), lambda s, i: F.when(
            (s["done"] < s["count"]) & (F.floor(s["done"] * n / s["count"]) <= slot),
            F.struct(F.ceil((s["done"] + 1) * n / s["count"]).alias("deadline"), i.alias("source"), s["done"].alias("turn"))))
        return F.struct(state["done"].alias("done"), state["order"].alias("order"), F.array_min(due).alias("next"))

    def take(state: Column, slot: Column) -> Column:
        chosen = step(state, slot)
        return F.transform(F.array(chosen), lambda s: F.struct(
            F.transform(s["done"], lambda d, i: d + (i == s["next"]["source"]).cast("int")).alias("done"),
            F.array_append(s["order"], F.struct(s["next"]["source"].alias("source"), s["next"]["turn"].alias("turn"))).alias("order")))[0]

    start = F.struct(F.transform(counts, lambda _: F.lit(0)).alias("done"), F.array().cast("array<struct<source:int,turn:int>>").alias("order"))
    return F.aggregate(F.sequence(F.lit(0), n - 1), start, take, lambda s: s["order"])
