"""Simple row-by-row reference implementations used to verify the Spark operators.

Each input event is a tuple of ``(key, arrived_at, side, id, value)``.
"""

import random
from collections import defaultdict

from millrace.functions.times import MINUTE
from tests.support import at

ARRIVAL_SCHEMA = (
    "key string, arrived_at timestamp, side_rank int, id bigint, value bigint"
)
ARRIVAL_ORDER = ("arrived_at", "side_rank", "id")


def random_arrivals(n, seed=0):
    """Generate sorted events with a hot key, a null key, ties and gaps of exactly one minute."""
    rng = random.Random(seed)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", "cold", "", None]),
            at(20 * rng.randrange(n // 2) + rng.choice([0, 0, 1e-6])),
            rng.randrange(2),
            row_id,
            rng.randrange(-5, 100),
        )
        for row_id in rng.sample(range(n), n)
    ]
    return sorted(rows, key=lambda row: row[1:4])


class ExpiringDict:
    def __init__(self):
        self._entries = {}

    def put(self, key, value, now):
        self._entries[key] = value, now

    def get(self, key, now):
        value, written_at = self._entries.get(key, (None, now))
        return value if now - written_at < MINUTE else None


def matched_sums(events):
    sums = ExpiringDict()
    for key, now, side, row_id, value in events:
        side_sum = (sums.get((key, side), now) or 0) + value
        sums.put((key, side), side_sum, now)
        yield row_id, side_sum, sums.get((key, 1 - side), now)


def matched_counts(events):
    counts, count_events = defaultdict(int), []
    for key, now, side, row_id, _ in events:
        counts[key, side] += 1
        count_events.append((key, now, side, row_id, counts[key, side]))
    return matched_sums(count_events)


def timed_buffers(events):
    open_buffers, buffers = ExpiringDict(), []
    for key, now, _, row_id, _ in events:
        if (ids := open_buffers.get(key, now)) is None:
            buffers.append((key, now, ids := []))
            open_buffers.put(key, ids, now)
        ids.append(str(row_id))
    return [
        (key, start, start + MINUTE, len(ids), ids[0], ids[-1])
        for key, start, ids in buffers
    ]


def matched_slots(events):
    slots = ExpiringDict()
    for key, now, side, row_id, _ in events:
        matched_id = slots.get((key, 1 - side), now)
        replaced_id = None
        if matched_id is None:
            replaced_id = slots.get((key, side), now)
            slots.put((key, side), row_id, now)
        yield row_id, matched_id, replaced_id


def deduplicate_within_ttl(events):
    seen = ExpiringDict()
    for key, now, _, row_id, _ in events:
        if not seen.get(key, now):
            yield (row_id,)
        seen.put(key, True, now)


def lifetimes(events):
    """Return one summary per state lifetime. Side 0 events write state; side 1 events read it."""
    state, entries = ExpiringDict(), []
    for key, now, is_read, _, value in events:
        entry = state.get(key, now)
        if is_read and entry:
            entry["reads"] += 1
        elif not is_read:
            if not entry:
                entry = {
                    "key": key,
                    "from": now,
                    "to": None,
                    "value": None,
                    "writes": 0,
                    "reads": 0,
                }
                entries.append(entry)
            entry.update(to=now + MINUTE, value=value, writes=entry["writes"] + 1)
            state.put(key, entry, now)
    return [tuple(entry.values()) for entry in entries]


def running_sums(events):
    totals = defaultdict(int)
    for key, _, _, row_id, value in events:
        totals[key] += value
        yield row_id, totals[key]


def bfs_connected_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited = set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                other for node in frontier for other in neighbours[node]
            } - component
        unvisited -= component
        yield component
