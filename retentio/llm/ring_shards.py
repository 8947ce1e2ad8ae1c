"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring, and a row belongs to the first point
clockwise of its own. No shard may exceed its even share of all bytes by more
than a small slack: what finds a shard full goes on clockwise to the next one
with room. So balance is guaranteed, while a change of the number of shards
moves little more than the share of the shards that come or go.

The ring is cut into a fixed number of cells. Cells are what shards take, so
only their totals reach the driver; a cell holds one part in 16,384 of all rows,
at any scale.
"""

from __future__ import annotations

import bisect

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import set_aside

CELLS = 1 << 14


def ring_points(shards: int, virtual_nodes: int = 128) -> list[tuple[int, int]]:
    """The ring's points in order: (cell, shard). A shard's points depend on
    its own number alone, so shards that stay keep theirs."""
    return sorted(
        (xxhash.xxh3_64_intdigest(f"{shard}/{node}") % CELLS, shard)
        for shard in range(shards)
        for node in range(virtual_nodes)
    )


def assign_cells(loads: dict[int, int], shards: int, slack: float = 0.002, virtual_nodes: int = 128) -> dict[int, int]:
    """Give each cell with rows to a shard, none above ``1 + slack`` times the
    even share where cells are small enough to allow it.

    Heavy cells choose first, so that light ones fill what room is left. A cell
    that fits nowhere goes to the least loaded shard.
    """
    points = ring_points(shards, virtual_nodes)
    places = [cell for cell, _ in points]
    limit = sum(loads.values()) / shards * (1 + slack)
    held, owner = [0] * shards, {}
    for cell, load in sorted(loads.items(), key=lambda x: (-x[1], x[0])):
        at = bisect.bisect_left(places, cell)
        clockwise = dict.fromkeys(points[(at + i) % len(points)][1] for i in range(len(points)))
        shard = next((s for s in clockwise if held[s] + load <= limit), None)
        if shard is None:
            shard = min(clockwise, key=lambda s: held[s])
        owner[cell] = shard
        held[shard] += load
    return owner


def ring_shards(docs: DataFrame, shards: int = 8, slack: float = 0.002, virtual_nodes: int = 128) -> DataFrame:
    """``docs`` with size (UTF-8 bytes of the text plus 1), shard, and slot (the
    row's place in its shard, without gaps from 0).

    Null texts have size 1. Rows alike in doc_id and text lie side by side in
    one shard. Input columns of the new names are replaced.
    """
    aside, back = set_aside(docs, ("size", "shard", "slot"))
    placed = docs.select(
        *aside,
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.xxhash64("doc_id", "text").alias("ring_place"),
    ).withColumn("ring_cell", F.pmod("ring_place", F.lit(CELLS)).cast("int"))

    totals = {
        r["ring_cell"]: (r["load"], r["n"])
        for r in placed.groupBy("ring_cell").agg(F.sum("size").alias("load"), F.count("*").alias("n")).collect()
    }
    owner = assign_cells({cell: load for cell, (load, _) in totals.items()}, shards, slack, virtual_nodes)
    # One number for each cell, whatever the size of the input; cells without rows stay 0.
    used, shard_of, first_slot = [0] * shards, [0] * CELLS, [0] * CELLS
    for cell, shard in sorted(owner.items()):
        shard_of[cell], first_slot[cell] = shard, used[shard]
        used[shard] += totals[cell][1]

    def of_cell(numbers: list[int], kind: str) -> Column:
        return F.get(F.split(F.lit(",".join(map(str, numbers))), ",").cast(f"array<{kind}>"), F.col("ring_cell"))

    order = Window.partitionBy("ring_cell").orderBy("ring_place")
    return placed.select(
        *back,
        "size",
        of_cell(shard_of, "int").alias("shard"),
        (of_cell(first_slot, "long") + F.row_number().over(order) - 1).alias("slot"),
    )
