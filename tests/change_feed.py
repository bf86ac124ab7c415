"""A synthetic change feed with late, duplicate and invalid events, and its expected final state."""

import random
from datetime import datetime, timedelta

from tests.brute_force import ReferenceGraph

START = datetime(2025, 3, 1)


def random_events(seed, count=240, n_vertices=12):
    rng = random.Random(seed)
    vertices = [*range(-2, n_vertices - 2), 0, 0, 0, 0, None]
    timestamps = [
        *(START + timedelta(hours=12 * step, seconds=-1) for step in range(6)),
        None,
    ]
    ops = ["add"] * 6 + ["remove"] * 2 + ["ADD", None]
    events = [
        (
            event_id,
            rng.choice(timestamps),
            START + timedelta(minutes=event_id),
            rng.choice(ops),
            *rng.choices(vertices, k=2),
        )
        for event_id in range(count)
    ]
    events += rng.sample(events, count // 10)
    rng.shuffle(events)
    return events


def valid_events(events):
    """Return the valid events as ``(event_ts, event_id, op, pair)``, sorted in the order they are applied."""
    return sorted(
        (event_ts, event_id, op, (min(src, dst), max(src, dst)))
        for event_id, event_ts, _, op, src, dst in events
        if op in ("add", "remove") and None not in (event_ts, src, dst) and src != dst
    )


def expected_final_edges(links, events):
    """Map each edge in the final state to the id of its latest event, or None if it has no events."""
    edges = dict.fromkeys(ReferenceGraph(links).edges)
    for _, event_id, op, pair in valid_events(events):
        edges[pair] = event_id
        if op == "remove":
            del edges[pair]
    return edges
