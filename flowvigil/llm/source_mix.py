"""Mixing sources to target weights by a Pfair schedule.

Each source is cut into blocks of equal text length.  With target weight w, the
k-th block of a source (from 0) may be placed from slot k/w on and must be
placed before slot (k+1)/w.  Filling each slot with the released block that has
the earliest deadline keeps every source within one block of its share at all
times.  The slots are filled in frames, side by side: which blocks stand before
a frame follows from the weights alone.

Where there are more than ``MOST_TOGETHER`` sources, the lighter ones are put into
groups of similar weight.  A group is scheduled like one source, and its members
share its slots by a schedule of their own.  A member then stays within
one block plus its share of the group, so within two blocks, of its weight.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowvigil.llm.storage import stored

BLOCK_CHARS = 100_000
FRAME_SLOTS = 1000
ROWS_PER_RANGE = 10_000
MOST_TOGETHER = 256
# weights are whole numbers with about this sum
WHOLE = 1_000_000_000
LEAST_SHARE = 1e-5


def source_weights(sizes: DataFrame, weights: dict[str, float] | None, slots: int) -> DataFrame:
    """Target weights as whole numbers: ``source, chars, weight``, from ``source, chars``.

    Without ``weights``, a source's weight is the square root of its size, which
    lifts small sources, and each gets a slot in two frames at least, or, where that
    would take more than a hundredth of all slots, an even share of a hundredth.
    Given ``weights`` hold as they are, in proportion to their sum; they must be
    positive.  Sources that they leave out are weighed as above among themselves and
    add to that sum what their natural share of all sources is.  A share below
    ``LEAST_SHARE`` (with over 1000 sources, a hundredth of an even share) counts as that,
    so that every source has its turn.
    """
    if weights and not all(0 < w < float("inf") for w in weights.values()):
        raise ValueError("weights must be positive; leave out the rows of sources that are not wanted")
    natural = F.sqrt(F.greatest("chars", F.lit(1)))
    everything = Window.partitionBy()
    given = F.lit(None).cast("double")
    if weights:
        given = F.create_map(*(F.lit(x) for k, w in weights.items() for x in (k, float(w))))[F.col("source")]
    weighed = sizes.withColumn("given", given).withColumn("weight", F.coalesce("given", natural / F.sum(natural).over(everything)))
    # only weights found here are lifted, at the cost of each other
    found = F.when(F.col("given").isNull(), F.col("weight"))
    least = F.least(F.lit(0.5 / slots), 0.01 / F.count("*").over(everything)) * F.sum("weight").over(everything)
    lifted = weighed.withColumn("found", F.sum(found).over(everything)).withColumn("raised", F.greatest(found, least))
    lifted = lifted.withColumn(
        "weight", F.coalesce(F.when(F.col("given").isNull(), F.col("raised") * F.col("found") / F.sum(F.when(F.col("given").isNull(), F.col("raised"))).over(everything)), "given")
    )
    exact = F.col("weight") / F.sum("weight").over(everything) * WHOLE
    left = WHOLE - F.sum(F.floor(exact)).over(everything)
    place = F.row_number().over(Window.orderBy(F.desc(exact - F.floor(exact)), "source"))
    smallest = F.greatest(F.floor(WHOLE * F.least(F.lit(LEAST_SHARE), 0.01 / F.count("*").over(everything))), F.lit(1))
    return lifted.select("source", "chars", F.greatest(F.floor(exact) + (place <= left).cast("long"), smallest).alias("weight"))


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once and not again for each item of an array."""
    return F.transform(F.array(value), use)[0]


def _with_start(frames: DataFrame) -> DataFrame:
    """Add ``done``: how many blocks of each source stand before the slot ``first``.

    These are the blocks due by then and, of each source, perhaps the one that is
    released and due later.  Such blocks are taken by deadline as long as all
    blocks taken find slots between their release and ``first``.
    """
    total, first, zero = F.col("total"), F.col("first"), F.lit(0).cast("long")
    ceil = lambda a, b: _div(a + b - 1, b)

    def begun(s, i):
        k = F.col("due")[i]
        return F.struct(
            ceil((k + 1) * total, s["weight"]).alias("due"), i.alias("i"), _div(k * total, s["weight"]).alias("released")
        )

    def free(slot):
        # without the blocks that are released from this slot on and due before the frame
        whole = lambda n, s: n + F.greatest(zero, _div(s["weight"] * first, total) - ceil(s["weight"] * slot, total))
        return F.struct(slot.alias("slot"), (first - slot - F.aggregate("sources", zero, whole)).alias("free"))

    def take(state, block, left):
        since = lambda x: x["slot"] <= block["released"]
        fits = (F.size(state["taken"]) < left) & ~F.exists(state["room"], lambda x: since(x) & (x["free"] <= 0))
        less = lambda x: F.struct(x["slot"].alias("slot"), (x["free"] - since(x).cast("long")).alias("free"))
        return F.when(
            fits,
            F.struct(
                F.transform(state["room"], less).alias("room"),
                F.concat(state["taken"], F.array(block["i"])).alias("taken"),
            ),
        ).otherwise(state)

    earliest = F.array_min(F.transform("begun", lambda x: x["released"]))
    no_room = F.array().cast("array<struct<slot:bigint,free:bigint>>")
    start = F.struct(F.col("room").alias("room"), F.array().cast("array<int>").alias("taken"))
    taken = _once(
        F.col("left"), lambda left: F.aggregate("begun", start, lambda s, block: take(s, block, left), lambda s: s["taken"])
    )
    done = _once(F.col("taken"), lambda taken: F.transform("due", lambda k, i: k + F.array_contains(taken, i).cast("long")))
    return (
        frames.withColumn("due", F.transform("sources", lambda s: _div(s["weight"] * first, total)))
        .withColumn("left", first - F.aggregate("due", zero, lambda n, k: n + k))
        .withColumn("begun", F.array_sort(F.filter(F.transform("sources", begun), lambda x: x["released"] < first)))
        .withColumn(
            "room", F.when(F.size("begun") > 0, F.transform(F.sequence(earliest, first - 1), free)).otherwise(no_room)
        )
        .withColumn("taken", taken)
        .withColumn("done", done)
        .select("group", "sources", "total", "first", "done")
    )


def _fill_slots(nodes: DataFrame, slots: int) -> DataFrame:
    """Earliest deadline first within each group of ``group, node, weight, blocks``.

    Returns ``group, node, nth, slot`` for each block of a node.
    """
    total = F.col("total")
    groups = nodes.groupBy("group").agg(
        F.array_sort(F.collect_list(F.struct("node", "weight", "blocks"))).alias("sources"), F.sum("weight").alias("total")
    )
    last = F.array_max(F.transform("sources", lambda s: _div(s["blocks"] * total, s["weight"])))
    frames = groups.where(total > 0).select(
        "group", "sources", "total", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(slots).cast("long"))).alias("first")
    )

    def place(state, slot):
        weight = lambda i: F.col("sources")[i]["weight"]
        released = lambda k, i: _div(k * total, weight(i)) <= slot
        deadline = lambda k, i: F.when(released(k, i), _div((k + 1) * total + weight(i) - 1, weight(i)))
        waiting = F.transform(state["done"], lambda k, i: F.struct(deadline(k, i).alias("due"), i.alias("i"), k.alias("nth")))
        return _once(
            F.array_min(F.filter(waiting, lambda x: x["due"].isNotNull())),
            lambda chosen: F.struct(
                F.transform(state["done"], lambda k, i: k + (i == chosen["i"]).cast("long")).alias("done"),
                F.concat(
                    state["order"],
                    F.array(F.struct(chosen["i"].alias("i"), chosen["nth"].alias("nth"), slot.alias("slot"))),
                ).alias("order"),
            ),
        )

    # a stated number of tasks, because frames are small rows with much work
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    start = F.struct(F.col("done").alias("done"), F.array().cast("array<struct<i:int,nth:bigint,slot:bigint>>").alias("order"))
    order = F.aggregate(F.sequence("first", F.col("first") + slots - 1), start, place, lambda s: s["order"])
    return (
        _with_start(frames.repartition(tasks, "group", "first"))
        .select("group", "sources", F.explode(order).alias("o"))
        .select("group", F.col("sources")[F.col("o.i")].alias("s"), "o.nth", "o.slot")
        .where("nth < s.blocks")
        .select("group", "s.node", "nth", "slot")
    )


def schedule(weights: DataFrame, block_chars: int, slots: int, together: int = MOST_TOGETHER) -> DataFrame:
    """Earliest deadline first: ``source, nth, slot`` for each block of ``source, chars, weight``.

    No more than ``together`` sources (at least 4) are scheduled in one row.
    """
    blocks = (F.floor(F.col("chars") / block_chars) + 1).alias("blocks")
    nodes = weights.select(F.concat(F.lit("source "), "source").alias("node"), "weight", blocks)
    n, alone, members = nodes.count(), together // 2, []
    while n > together:
        groups = -((alone - n) // together)
        place = F.row_number().over(Window.orderBy(F.desc("weight"), "node")) - alone - 1
        nth = _div(place.cast("long") * groups, F.lit(n - alone)).cast("string")
        group = F.when(place >= 0, F.concat(F.lit(f"group {len(members)} "), nth))
        grouped = nodes.withColumn("group", group)
        members.append(grouped.where("group is not null"))
        total = F.sum("weight").over(Window.partitionBy("group"))
        needed = F.max(_div(F.col("blocks") * F.col("total"), F.col("weight")) + 1).alias("blocks")
        sums = members[-1].withColumn("total", total).groupBy(F.col("group").alias("node")).agg(F.sum("weight").alias("weight"), needed)
        nodes = grouped.where("group is null").select("node", "weight", "blocks").unionByName(sums)
        n = alone + groups
    placed = _fill_slots(nodes.withColumn("group", F.lit("")), slots).select("node", "nth", "slot")
    for inner in reversed(members):
        # the nth slot of a group, counted within it, is where the group's nth block stands
        outer = placed.select(F.col("node").alias("group"), F.col("nth").alias("within"), F.col("slot").alias("place"))
        inside = _fill_slots(inner, slots).withColumnRenamed("slot", "within")
        placed = placed.join(inner.select(F.col("group").alias("node")).distinct(), "node", "left_anti").unionByName(
            inside.join(outer, ["group", "within"]).select("node", "nth", F.col("place").alias("slot"))
        )
    return placed.select(F.expr("substr(node, 8)").alias("source"), "nth", "slot")


def mix_sources(
    documents: DataFrame,
    weights: dict[str, float] | None = None,
    block_chars: int = BLOCK_CHARS,
    slots: int = FRAME_SLOTS,
) -> DataFrame:
    """Give every document its place in a mix of sources: adds ``block`` and ``mix_slot``.

    Reading the rows by ``mix_slot`` takes the sources in proportion to their
    weights, measured in characters, until one of them ends; its later slots
    stay empty and the others keep their proportions.  All rows are kept, once
    each.  Within a source the order is a fixed shuffle by ``doc_id``.

    A document belongs to the block in which it starts.  Null texts have no
    length; a null source counts as the source with the empty name.  Column
    names beginning with ``_mix`` are reserved.
    """
    ranges = F.greatest(F.ceil(F.count("*") / ROWS_PER_RANGE), F.lit(1)).alias("_mix_ranges")
    n_ranges = documents.agg(ranges).first()[0]
    shuffled = F.xxhash64(F.col("doc_id"), F.lit("mix"))
    rows = documents.withColumns(
        {
            "_mix_source": F.coalesce(F.col("source").cast("string"), F.lit("")),
            "_mix_size": F.coalesce(F.length("text"), F.lit(0)).cast("long"),
            "_mix_order": shuffled,
            "_mix_range": F.pmod(F.shiftrightunsigned(shuffled, 24), F.lit(n_ranges)),
        }
    )
    # characters before each range of a source, from one small row per range
    sizes = stored(rows.groupBy("_mix_source", "_mix_range").agg(F.sum("_mix_size").alias("chars")), "source-sizes")
    earlier = Window.partitionBy("_mix_source").orderBy("_mix_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_mix_source", "_mix_range", F.coalesce(F.sum("chars").over(earlier), F.lit(0)).alias("_mix_before")
    )
    by_source = sizes.groupBy(F.col("_mix_source").alias("source")).agg(F.sum("chars").alias("chars"))
    places = schedule(source_weights(by_source, weights, slots), block_chars, slots).select(
        F.col("source").alias("_mix_source"), F.col("nth").alias("block"), F.col("slot").alias("mix_slot")
    )
    within = (
        Window.partitionBy("_mix_source", "_mix_range")
        .orderBy("_mix_order", "doc_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.col("_mix_before") + F.coalesce(F.sum("_mix_size").over(within), F.lit(0))
    kept = [c for c in rows.columns if c not in ("block", "mix_slot")]
    return (
        rows.join(offsets, ["_mix_source", "_mix_range"])
        .select(*(rows[c] for c in kept), F.floor(start / block_chars).alias("block"))
        .join(places, ["_mix_source", "block"])
        .select(*(c for c in documents.columns if c not in ("block", "mix_slot")), "block", "mix_slot")
    )
