"""Assignment of documents to shards on a consistent-hash ring with bounded loads."""

from __future__ import annotations

import math
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The ring is read in this many equal arcs; what is planned on the driver has this size, whatever the number of rows.
ARC_BITS = 12
#: Copies of a row that are expanded at a time.
RUN = 1 << 12


def ring_owners(points: list[tuple[int, int]], arcs: int) -> list[list[int]]:
    """For each arc the shards that its keys meet clockwise, each shard once.

    ``points``: (position on the ring from 0 to 2^32 - 1, shard) of the virtual nodes.
    """
    points = sorted(points)
    at, width = [p for p, _ in points], 2**32 // arcs
    shards = len({s for _, s in points})
    owners = []
    for arc in range(arcs):
        start, met = bisect_left(at, arc * width), {}
        for k in range(len(points)):
            met.setdefault(points[(start + k) % len(points)][1])
            if len(met) == shards:
                break
        owners.append(list(met))
    return owners


def plan_loads(counts: dict[int, int], owners: list[list[int]], slack: float) -> list[tuple[int, int, int, int, int]]:
    """How many keys of each arc go to which shard: rows (arc, first rank, end rank, shard, first slot).

    A shard takes at most its share of the rows times 1 + ``slack``. Keys first ask the next
    shard clockwise; those that find it full go on to the one after it, and so on.
    """
    total, shards = sum(counts.values()), len(owners[0])
    room = {s: math.ceil(total // shards * (1 + slack)) + (s < total % shards) for s in range(shards)}
    left, ranks, slots, plan = dict(counts), dict.fromkeys(counts, 0), dict.fromkeys(room, 0), []
    for step in range(shards):
        for arc in sorted(a for a, n in left.items() if n):
            shard = owners[arc][step]
            n = min(left[arc], room[shard])
            if n:
                plan.append((arc, ranks[arc], ranks[arc] + n, shard, slots[shard]))
                left[arc] -= n
                room[shard] -= n
                ranks[arc] += n
                slots[shard] += n
    return plan


def shard_rows(rows: DataFrame, key: str, shards: int, virtual_nodes: int = 64, slack: float = 0.0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to ``rows``.

    Keys and ``virtual_nodes`` points for each shard lie on one hash ring. A key belongs to the next
    point clockwise; if that shard is full, it continues to the next shard with room. With ``slack``
    0 the shards' row counts differ by one at most; a larger slack moves fewer keys when shards are
    added or removed.

    ``rows`` should hold only the columns that are needed, not the texts: all of them are sorted.
    Equal rows are counted before the shuffle and expanded after it, so a row with very many copies
    doesn't fill a task. Null keys have a place on the ring like any other; an empty table
    stays empty. Columns named ``shard`` or ``slot`` are replaced.
    """
    spark, arcs = rows.sparkSession, 2**ARC_BITS
    cols = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    place = F.xxhash64(F.lit("key"), F.col(f"row.`{key}`"))
    copies = rows.groupBy(F.struct(*[F.col(f"`{c}`") for c in cols]).alias("row")).agg(F.count("*").alias("n"))
    placed = copies.select("row", "n", place.alias("place"), F.shiftrightunsigned(place, 64 - ARC_BITS).cast("int").alias("arc"))

    point = F.shiftrightunsigned(F.xxhash64(F.lit("point"), F.col("id") % shards, F.floor(F.col("id") / shards)), 32)
    ring = spark.range(shards * virtual_nodes).select(point, (F.col("id") % shards).cast("int"))
    owners = ring_owners([tuple(r) for r in ring.collect()], arcs)
    counts = {r["arc"]: r["n"] for r in placed.groupBy("arc").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_loads(counts, owners, slack), "arc int, low bigint, high bigint, shard int, slot bigint")

    before = Window.partitionBy("arc").orderBy("place", "row").rowsBetween(Window.unboundedPreceding, -1)
    ranked = placed.withColumn("rank", F.coalesce(F.sum("n").over(before), F.lit(0)))
    low, high = F.greatest("rank", "low"), F.least(F.col("rank") + F.col("n"), F.col("high"))
    parts = ranked.join(plan, "arc").where(low < high)
    first, last = F.col("slot") + low - F.col("low"), F.col("slot") + high - F.col("low") - 1
    runs = parts.select("row", "shard", last.alias("last"), F.explode(F.sequence(first, last, F.lit(RUN))).alias("first"))
    slots = F.explode(F.sequence("first", F.least(F.col("first") + RUN - 1, "last")))
    return runs.select("row.*", "shard", slots.alias("slot"))
