"""Mixing sources to target weights with Pfair scheduling.

Every source's documents form blocks. A source's weight gives its k-th block a window of slots: it
is released when the source is due its k-th block and must be placed before it is due the next.
Earliest-deadline-first fills the slots, so at any point of the mix each source is less than one
block away from its share.

The schedule of a long mix is made in two steps. The first deals the blocks to periods of slots, the
second orders each period on its own, so periods are scheduled in parallel. Either step strays by
less than one of its units from the weights; the unit is half a block, so both together stay below a
block for a mix of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def source_weights(sizes: DataFrame, weights: dict[str, float] | None) -> DataFrame:
    """Add ``weight``, a whole number: the units of a source, or its target to 15 digits."""
    if weights is None:
        return sizes.withColumn("weight", F.col("units").cast("decimal(18,0)"))
    total = sum(weights.values()) or 1.0
    given = F.create_map(*[F.lit(x) for name, weight in weights.items() for x in (name, weight / total)])
    share = F.coalesce(F.try_element_at(given, F.col("source")), F.lit(0.0))
    return sizes.withColumn("weight", F.round(share * 1e15).cast("decimal(18,0)")).where("weight > 0")


def deal_to_periods(sizes: DataFrame, shortest: int) -> DataFrame:
    """``(start, length, turns)`` per period: its first slot, its slots and who takes how many of them.

    ``turns`` holds ``(key, first, quota)`` of the sources that have a turn in the period. The
    schedule ends when at most one source has documents left. Periods grow with the square root of
    the mix, as do their number and the work of this step.
    """
    sources, total = F.col("sources"), F.col("total")

    def due(slot: Column, source: Column) -> Column:
        return F.call_function("div", slot * source["weight"], total)

    def deadline(turn: Column, source: Column) -> Column:
        return F.call_function("div", turn * total + source["weight"] - 1, source["weight"])

    def counts_at(slot: Column, before: Column) -> Column:
        """Turns every source has had by ``slot``: all that are due, then those with the first deadlines."""

        def offer(source: Column, i: Column) -> Column:
            def next_turn(had: Column) -> Column:
                released = had * total < slot * source["weight"]
                turn = F.when(released, F.struct(deadline(had + 1, source).alias("deadline"), i.alias("i")))
                return F.struct(had.alias("had"), turn.alias("turn"))

            return _with(F.greatest(F.get(before, i), due(slot, source)), next_turn)

        def fill(offers: Column) -> Column:
            free = slot - F.aggregate(offers, F.lit(0).cast("long"), lambda n, x: n + x["had"])
            waiting = F.array_sort(F.filter(F.transform(offers, lambda x: x["turn"]), lambda x: x.isNotNull()))
            return _with(
                F.get(waiting, (free - 1).cast("int")),
                lambda last: F.transform(offers, lambda x: x["had"] + F.when(x["turn"] <= last, 1).otherwise(0)),
            )

        return _with(F.transform(sources, offer), fill)

    def end(period: Column) -> Column:
        return F.least(period * F.col("length"), F.col("slots"))

    none = F.transform(sources, lambda _: F.lit(0).cast("long"))
    counts = F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.ceil(F.col("slots") / F.col("length"))),
        F.array(none),
        lambda seen, period: F.concat(seen, F.array(counts_at(end(period), F.element_at(seen, -1)))),
    )

    def turns(now: Column, period: Column) -> Column:
        before = F.get(F.col("counts"), period - 1)
        quotas = F.transform(
            sources,
            lambda source, i: F.struct(
                source["key"].alias("key"), F.get(before, i).alias("first"), (F.get(now, i) - F.get(before, i)).alias("quota")
            ),
        )
        start = end(period.cast("long") - 1)
        return F.struct(
            start.alias("start"),
            (end(period.cast("long")) - start).alias("length"),
            F.filter(quotas, lambda x: x["quota"] > 0).alias("turns"),
        )

    ends = F.sort_array(F.transform(sources, lambda s: deadline(s["units"], s)), asc=False)
    return (
        sizes.agg(
            F.sort_array(F.collect_list(F.struct("key", "weight", "units"))).alias("sources"),
            F.sum("weight").cast("decimal(18,0)").alias("total"),
        )
        .where("size(sources) > 0")
        .withColumn("slots", F.coalesce(F.get(ends, F.lit(1)), F.get(ends, F.lit(0))))
        .withColumn("length", F.greatest(F.lit(shortest).cast("long"), F.ceil(F.sqrt("slots"))))
        .withColumn("counts", counts)
        .select(F.inline(F.filter(F.transform("counts", turns), lambda x: x["start"] >= 0)))
    )


def schedule(periods: DataFrame) -> DataFrame:
    """``(key, turn, slot, release, deadline)`` of every turn, by earliest deadline within its period."""
    # A turn can be placed from its release on; the placed turn is the one with the first deadline.
    placed = """
        aggregate(sequence(0, length - 1),
          struct(transform(turns, s -> 0L) as done, cast(array() as array<int>) as placed),
          (state, slot) -> transform(array(array_min(filter(
              transform(turns, (s, i) -> struct(
                if(state.done[i] < s.quota and state.done[i] * length div s.quota <= slot,
                   ((state.done[i] + 1) * length + s.quota - 1) div s.quota, null) as deadline,
                i as i)),
              x -> x.deadline is not null)).i),
            next -> struct(
              transform(state.done, (n, i) -> n + int(i = next)) as done,
              concat(state.placed, array(next)) as placed))[0],
          state -> state.placed)
    """
    tasks = int(periods.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Which of its turns in the period a source takes follows from its earlier places.
    earlier = Window.partitionBy("start", "key").orderBy("place")
    return (
        periods.repartition(tasks, "start")
        .select("start", "length", "turns", F.posexplode(F.expr(placed)).alias("place", "i"))
        .select("start", "length", F.expr("inline(array(turns[i]))"), "place")
        .withColumn("n", F.row_number().over(earlier) - 1)
        .select(
            "key",
            (F.col("first") + F.col("n")).alias("turn"),
            (F.col("start") + F.col("place")).alias("slot"),
            F.expr("start + n * length div quota").alias("release"),
            F.expr("start + ((n + 1) * length + quota - 1) div quota").alias("deadline"),
        )
    )


def mix(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    source_col: str = "source",
    id_col: str = "doc_id",
    block_rows: int = 20,
    period_slots: int = 200,
    part_rows: int = 20_000,
) -> DataFrame:
    """Add ``mix_slot``, ``mix_release``, ``mix_deadline``, ``mix_place`` and ``in_mix`` to every row.

    Sorted by ``mix_place``, the rows with ``in_mix`` are the mix. A slot takes half a block, so
    ``block_rows`` is 2 or more. By default a source weighs as much as it has documents, and every
    document is in the mix.

    ``weights`` maps sources to target weights instead; sources without a weight stay out, with null
    in the new columns. A source that runs out early leaves its slots empty, and the others keep their
    proportions. The mix ends when only one source has documents left, as the weights can't be met
    any more; what that source has left is not ``in_mix`` and may have no slot. A null source is a
    source of its own. Within a source the order is that of a hash of the ids; of repeated rows any may
    come first. Columns with the names of the new ones are replaced.

    A source is numbered in parts of about ``part_rows`` rows, so a source that holds most of the
    corpus is spread over many tasks. Periods have ``period_slots`` slots or more.
    """
    new = ["mix_slot", "mix_release", "mix_deadline", "mix_place", "in_mix"]
    old = [c for c in docs.columns if c not in new]
    unit = max(1, block_rows // 2)
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    keyed = docs.select(source.alias("key"), F.col(source_col).cast("string").alias("source"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("rows"), F.first("source").alias("source"))
    sizes = source_weights(sizes.withColumn("units", F.expr(f"(rows + {unit - 1}) div {unit}")), weights)
    sizes = sizes.withColumn("parts", F.expr(f"1 + rows div {part_rows}")).checkpoint()
    turns = schedule(deal_to_periods(sizes, period_slots)).checkpoint()

    spread = F.xxhash64(id_col)
    part = F.expr("pmod(h, parts)").alias("part")
    known = F.broadcast(sizes.select("key", "parts"))
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        docs.select(source.alias("key"), spread.alias("h"))
        .join(known, "key")
        .groupBy("key", part)
        .count()
        .withColumn("offset", F.coalesce(F.sum("count").over(before), F.lit(0)))
    )
    span = F.expr(f"explode(sequence(offset div {unit}, (offset + count - 1) div {unit}))").alias("turn")
    slots = F.sort_array(F.collect_list(F.struct("slot", "release", "deadline")))
    placed = (
        parts.select("key", "part", "offset", span)
        .join(turns, ["key", "turn"], "left")
        .groupBy("key", "part", "offset")
        .agg(F.filter(slots, lambda x: x["slot"].isNotNull()).alias("slots"))
    )
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in old]).alias("row"), source.alias("key"), spread.alias("h"))
    within = Window.partitionBy("key", "part").orderBy("h", F.col("row").getField(id_col))
    numbered = (
        rows.join(known, "key", "left")
        .select("row", "key", "h", part)
        .withColumn("number", F.row_number().over(within) - 1)
        .join(placed, ["key", "part"], "left")
        .withColumn("number", F.col("number") + F.col("offset"))
        .withColumn("at", F.expr(f"get(slots, int(number div {unit} - offset div {unit}))"))
    )
    in_mix = F.lit(True)
    if weights is not None:
        # The last slots of the two sources that last longest; a source that outlasts the schedule has none.
        lasts = sizes.select("key", (F.col("units") - 1).alias("turn")).join(turns, ["key", "turn"], "left")
        ends = F.sort_array(F.collect_list(F.coalesce("slot", F.lit(2**62))), asc=False)
        end = lasts.agg(ends.alias("ends")).select(F.coalesce(F.get("ends", F.lit(1)), F.get("ends", F.lit(0))))
        in_mix = F.coalesce(F.col("at.slot") <= end.scalar(), F.lit(False))
    return numbered.select(
        "row.*",
        F.col("at.slot").alias("mix_slot"),
        F.col("at.release").alias("mix_release"),
        F.col("at.deadline").alias("mix_deadline"),
        F.expr(f"at.slot * {unit} + number % {unit}").alias("mix_place"),
        in_mix.alias("in_mix"),
    )
