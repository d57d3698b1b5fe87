"""Shard rows using a weighted hash tree of regions, racks and shards.

At each level, every child draws an exponential waiting time from a hash of the row's key and the
child's name, at a rate equal to its weight. The row is assigned to the child with the minimum time
(CRUSH straw buckets; Weil, Brandt, Miller and Maltzahn, 2006). Draws are independent across
children, so rows move only into or out of subtrees whose weight has changed.

A shard may be vacant: it counts towards its ancestors' weights but receives no rows. A subtree's
time is then delayed until its first active shard. Because the exponential distribution is
memoryless, shares stay exactly proportional to the active weights, and activating or vacating a
shard moves rows only into or out of that shard. A uniform tree grows by activating vacant shards.

The implementation uses only built-in DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from furrow.llm.columns import nested_literal, let, pack_rows, passthrough_columns
from furrow.operators.ordering import add_row_number

_LEVELS = ("region", "rack", "shard")


@dataclass(frozen=True)
class ShardPlacement:
    """A shard's location in the tree and its relative weight."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0
    vacant: bool = False


def build_uniform_tree(
    shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[ShardPlacement]:
    """Build equal-weight shards numbered from 0, padding the last region with vacant shards."""
    shards_per_region = shards_per_rack * racks_per_region
    return [
        ShardPlacement(
            shard // shards_per_region,
            shard // shards_per_rack,
            shard,
            vacant=shard >= shards,
        )
        for shard in range(math.ceil(shards / shards_per_region) * shards_per_region)
    ]


def _nodes(
    placements: Sequence[ShardPlacement], levels: Sequence[str], parent: str = ""
) -> list[dict]:
    nodes, get_number = [], attrgetter(levels[0])
    for number, group in groupby(sorted(placements, key=get_number), get_number):
        members, name = list(group), f"{parent}/{number}"
        node = {
            "number": number,
            "name": name,
            "weight": math.fsum(placement.weight for placement in members),
            "full": not any(placement.vacant for placement in members),
        }
        nodes.append(
            node | {"children": _nodes(members, levels[1:], name)}
            if levels[1:]
            else node
        )
    return nodes


def _tree_literal(tree: Sequence[ShardPlacement]) -> Column:
    """Encode the tree as one literal so the query plan does not grow with the number of shards."""
    if len({placement.shard for placement in tree}) < len(tree):
        raise ValueError("each shard must have one place")
    if all(placement.vacant for placement in tree) or any(
        placement.weight <= 0 for placement in tree
    ):
        raise ValueError("weights must be positive, and one shard must be in service")
    fields = "number int, name string, weight double, full boolean"
    schema = f"array<struct<{fields}>>"
    for _ in _LEVELS[1:]:
        schema = f"array<struct<{fields}, children {schema}>>"
    return nested_literal(_nodes(tree, _LEVELS), schema)


def locate_shard(key: Column | str, tree: Sequence[ShardPlacement]) -> Column:
    """Return a key's ``region``, ``rack`` and ``shard`` as a struct. Null is a valid key."""

    def draw_wait_time(node: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, node["name"]), 12) + 0.5) / 2.0**52
        return -log(uniform) / node["weight"]

    def compute_wait_times(nodes: Column, height: int) -> Column:
        return transform(
            nodes, lambda node: draw_wait_time(node) + compute_delay(node, height)
        )

    def compute_delay(node: Column, height: int) -> Column:
        """Return the time between a node's earliest shard and its earliest active shard."""
        delay = lit(math.inf)
        if height:
            children = node["children"]
            min_active_time = array_min(compute_wait_times(children, height - 1))
            delay = min_active_time - array_min(transform(children, draw_wait_time))
        return when(node["full"], 0.0).otherwise(delay)

    def descend(nodes: Column, path: list[Column]) -> Column:
        height = len(_LEVELS) - len(path) - 1
        indexed_times = transform(
            compute_wait_times(nodes, height), lambda t, i: struct(t, i.alias("index"))
        )

        def visit(node: Column) -> Column:
            node_path = [*path, node["number"].alias(_LEVELS[len(path)])]
            return (
                descend(node["children"], node_path) if height else struct(*node_path)
            )

        return let(nodes[array_min(indexed_times)["index"]], visit)

    return descend(_tree_literal(tree), [])


def assign_shards(
    rows: DataFrame, tree: Sequence[ShardPlacement], key: str = "doc_id"
) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and a zero-based ``slot`` within the shard to each row.

    The shard depends only on the key and the tree, so rows with the same key, including null, share
    a shard. Slots are consecutive and ordered by key, nulls first, with ties broken by a row hash.
    Existing columns with these four names are replaced. Each shard is numbered in sorted ranges, so
    neither a shard nor a hot key has to fit in a single task.
    """
    assigned = pack_rows(
        rows, col(key).alias("key"), locate_shard(key, tree).alias("place")
    )
    order_by = ["key", xxhash64(col("row").cast("string"))]
    numbered = add_row_number(
        assigned.select("row", "key", "place.*"), order_by, ["shard"]
    )
    passthrough = (
        col("row")[name].alias(name)
        for name in passthrough_columns(rows.columns, [*_LEVELS, "slot"])
    )
    return numbered.select(*passthrough, *_LEVELS, (col("row_no") - 1).alias("slot"))
