"""Persons behind visitors and accounts, on chains, hubs and random links."""

from __future__ import annotations

import random

import pytest

from marketlens.operators.identities import resolve_identities


def expected(rows):
    """Persons by merging sets, one link at a time."""
    group = {}
    for visitor, user in rows:
        ends = [("visitor", visitor)] + ([("user", user)] if user is not None else [])
        merged = set(ends).union(*[group.get(end, set()) for end in ends])
        group.update(dict.fromkeys(merged, merged))
    out = []
    for visitor in {v for v, _ in rows}:
        members = group["visitor", visitor]
        users = [name for kind, name in members if kind == "user"]
        out.append((visitor, min(users, default=visitor), len(users), len(members) - len(users)))
    return sorted(out)


def random_links(seed):
    rng = random.Random(seed)
    return [(f"v{rng.randrange(400)}", rng.choice([None, str(rng.randrange(350)), "v1", " 7"])) if i % 9 else ("v1", "v1") for i in range(330)]


LINKS = {
    "chain": [(f"v{i}", f"u{i + step}") for i in range(300) for step in (0, 1)],
    "shuffled chain": [(f"v{hash((i, 5)) % 10**9}", f"u{hash((i + step, 7)) % 10**9}") for i in range(300) for step in (0, 1)],
    "shared browser": [("kiosk", str(i)) for i in range(2000)] + [("home", "1999"), ("work", None), ("work", None)],
    "shared account": [(f"v{i}", "family") for i in range(2000)] * 2,
    "random": random_links(1),
    "sparse": random_links(2)[:120],
    "none": [],
}


@pytest.mark.parametrize("name", LINKS)
def test_connected_visitors_are_one_person(spark, name):
    """All ids are made up."""
    rows = LINKS[name]
    result = resolve_identities(spark.createDataFrame(rows, "visitor_id string, user_id string").repartition(4))
    assert sorted(map(tuple, result.collect())) == expected(rows)
