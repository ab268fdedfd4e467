"""Cutting a table into shards of nearly equal size without splitting any group.

The groups are laid end to end in the order of their keys. A binary search finds the smallest
capacity at which filling shards greedily needs no more of them than there are, and the cuts are
made within that capacity. No other contiguous cut has a smaller largest shard.

Sorting, summing and assigning are DataFrame work. The search looks only at the groups near its
cuts, so it holds a number of them that follows the number of shards, not the size of the table.
"""

from bisect import bisect_right
from collections.abc import Callable
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.frames import (
    collection_literal,
    range_join,
    with_row_index,
    unwrap_struct,
)
from millrace.session import get_parallelism
from millrace.storage import saved


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    *,
    size: Column,
    group: Column,
    order: Column,
    groups_per_page: int = 256,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` there, both counted from 0 without gaps.

    Slots follow ``group`` and then ``order``. A group too large for any shard gets one to itself
    and does not raise the capacity of the others. With fewer groups than shards, the last shards
    stay empty. ``groups_per_page`` is about how many groups are fetched around a cut at a time.

    Null keys form one group and sort first. A null or negative size counts as 0, and a group as
    at least 1. Repeated rows each get a slot, and an empty table stays empty. All columns are
    kept, except that ``shard`` and ``slot`` are replaced.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    measured = rows.select(
        F.struct("*").alias("row"),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        group.alias("key"),
        order.alias("place"),
        F.monotonically_increasing_id().alias("tie"),
    )
    ordered = with_row_index(saved(measured), ["key", "place", "tie"], "number")
    line = _PagedGroupLayout(ordered, n_shards, groups_per_page)
    capacity = _find_min_capacity(line, n_shards)
    cuts = line.settled(lambda: _find_balanced_boundaries(line, n_shards, capacity))

    shards = [
        (*span, shard) for shard, span in enumerate(pairwise(map(line.row_at, cuts)))
    ]
    placed = range_join(ordered, "number", shards, "shard")
    return unwrap_struct(
        placed, "row", shard=F.expr("int(shard)"), slot=F.expr("number - first")
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Store a subfolder per shard, whose files in name order hold its rows in slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)


class _PagedGroupLayout:
    """The groups laid end to end, of which only the pages that were asked about are fetched.

    Where nothing is fetched yet the line is taken to be divisible at every position. That can
    only flatter a capacity, so a plan that meets fetched groups alone is exact.
    """

    def __init__(self, ordered: DataFrame, n_shards: int, groups_per_page: int):
        self._groups, self.total, n_groups = _compute_group_offsets(ordered)
        self._page_size = max(1, groups_per_page * self.total // max(n_groups, 1))
        self._missing_pages: set[int] = set()
        self._starts: list[int] = []
        self._stops: dict[int, int] = {}
        self._rows = {0: 0}
        # A feasible capacity is exceeded by no more groups than there are shards.
        self._fetch(
            self._groups.orderBy(F.expr("start - stop"), "start").limit(n_shards)
        )
        self.largest = list(self._stops.items())

    def group_at(self, position: int) -> tuple[int, int]:
        """Where the group that covers a position starts and stops."""
        if position >= self.total:
            return self.total, self.total
        if before := bisect_right(self._starts, position):
            start = self._starts[before - 1]
            if position < self._stops[start]:
                return start, self._stops[start]
        self._missing_pages.add(position // self._page_size)
        return position, position + 1

    def row_at(self, cut: int) -> int:
        """How many rows lie before a cut."""
        return self._rows[cut]

    def is_exact(self, plan: Callable[[], object]) -> bool:
        """Whether a plan meets fetched groups only. If not, what it lacked is fetched."""
        self._missing_pages.clear()
        plan()
        if not self._missing_pages:
            return True
        pages = collection_literal(sorted(self._missing_pages), "array<bigint>")
        first = F.expr(f"start DIV {self._page_size}")
        last = F.expr(f"(stop - 1) DIV {self._page_size}")
        reaches_one = (first < last) & F.exists(
            pages, lambda page: page.between(first, last)
        )
        starts_in_one = (
            f"start DIV {self._page_size} IN ({str(self._missing_pages)[1:-1]})"
        )
        self._fetch(self._groups.filter(F.expr(starts_in_one) | reaches_one))
        return False

    def settled[T](self, plan: Callable[[], T]) -> T:
        """What a plan gives once all that it looks at is fetched."""
        while not self.is_exact(plan):
            pass
        return plan()

    def _fetch(self, groups: DataFrame) -> None:
        for start, stop, first_row, stop_row in groups.collect():
            self._stops[start] = stop
            self._rows |= {start: first_row, stop: stop_row}
        self._starts = sorted(self._stops)


def _compute_group_offsets(ordered: DataFrame) -> tuple[DataFrame, int, int]:
    """Each group's span on the line and among the rows; the line's length; the group count."""
    rows_per_block = ordered.count() // (8 * get_parallelism(ordered.sparkSession)) + 1
    groups = ordered.groupBy("key").agg(
        F.expr("min(number) AS first_row"),
        F.expr("max(number) + 1 AS stop_row"),
        F.expr("greatest(sum(size), 1) AS size"),
    )
    in_block = Window.partitionBy("block").orderBy("first_row")
    groups = saved(
        groups.drop("key")
        .withColumn("block", F.expr(f"int(first_row DIV {rows_per_block})"))
        .withColumn("stop", F.sum("size").over(in_block))
    )
    blocks = groups.groupBy("block").agg(F.sum("size"), F.count("*")).collect()
    sizes = {block: size for block, size, _ in blocks}
    n_blocks = max(sizes, default=0) + 1
    before = list(
        accumulate((sizes.get(block, 0) for block in range(n_blocks)), initial=0)
    )
    stop = F.col("stop") + collection_literal(before, "array<bigint>")[F.col("block")]
    spans = groups.withColumn("stop", stop).selectExpr(
        "stop - size AS start", "stop", "first_row", "stop_row"
    )
    return spans, before[-1], sum(n_groups for _, _, n_groups in blocks)


def _find_min_capacity(line: _PagedGroupLayout, n_shards: int) -> int:
    def suffices(capacity: int) -> bool:
        position = 0
        for _ in range(n_shards):
            position = _find_shard_stop(line, position, capacity)
        return position == line.total

    while True:
        low, high = 1, max(1, line.total)
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if suffices(middle) else (middle + 1, high)
        if line.is_exact(lambda: suffices(low)):
            return low


def _find_shard_stop(line: _PagedGroupLayout, position: int, capacity: int) -> int:
    """Where the fullest shard that starts at a cut stops. It holds at least one group."""
    start, stop = line.group_at(position + capacity)
    return start if start > position else stop


def _find_shard_start(line: _PagedGroupLayout, position: int, capacity: int) -> int:
    """Where the fullest shard that stops at a cut starts."""
    if position <= capacity:
        return 0
    start, stop = line.group_at(position - capacity - 1)
    return stop if stop < position else start


def _find_balanced_boundaries(
    line: _PagedGroupLayout, n_shards: int, capacity: int
) -> list[int]:
    """Of the cuts that keep the capacity, those nearest to even shares of what is left.

    Greedy cuts alone would leave all the spare room to the last shards.
    """
    earliest = [line.total]
    for _ in range(n_shards - 1):
        earliest.append(_find_shard_start(line, earliest[-1], capacity))
    oversized = [
        (start, stop - start) for start, stop in line.largest if stop - start > capacity
    ]

    cuts = [0]
    while (position := cuts[-1]) < line.total:
        alone = [size for start, size in oversized if start >= position]
        share = (line.total - position - sum(alone)) // max(
            1, len(earliest) - len(alone)
        )
        target = min(position + share, line.total - 1)
        start, stop = line.group_at(target)
        nearest = start if start > position and target - start < stop - target else stop
        cuts.append(
            min(
                max(nearest, earliest.pop()), _find_shard_stop(line, position, capacity)
            )
        )
    return cuts
