"""Linked accounts against a union-find over the same pairs."""

from __future__ import annotations

import collections
import random

from martflow.plans import accounts


def expected(pairs: list[tuple]) -> dict[int, tuple]:
    parent = {user: user for _, user in pairs}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    links = [(mid, user) for mid, user in pairs if mid and mid.strip("0-")]
    first = {}
    for mid, user in links:
        a, b = sorted((root(user), root(first.setdefault(mid, user))))
        parent[b] = a
    groups, devices = collections.defaultdict(set), collections.defaultdict(set)
    for mid, user in pairs:
        groups[root(user)].add(user)
    for mid, user in links:
        devices[root(user)].add(mid)
    return {user: (min(members), len(members), len(devices[top])) for top, members in groups.items() for user in members}


def test_groups_equal_union_find(spark):
    rng = random.Random(2)
    pairs = [(f"m{rng.randrange(150)}", rng.randrange(200)) for _ in range(170)]
    pairs += [(f"chain{i}", 1000 + i + k) for i in range(40) for k in (0, 1)] + [("star", 2000 + i) for i in range(50)]
    pairs += [(mid, user) for mid in (None, "", "0000-00", "0") for user in (5, 3000, 3001)]
    found = accounts.account_groups(spark.createDataFrame(pairs * 2, "mid_id string, user_id long").distinct())
    assert {r.user_id: tuple(r)[1:] for r in found.collect()} == expected(pairs)


def test_groups_of_the_landed_log(spark, sf01):
    seen = [tuple(r) for r in accounts.device_users(spark.read.parquet(f"{sf01}/app_log.parquet")).collect()]
    assert {r.user_id: tuple(r)[1:] for r in accounts.linked_accounts(spark, sf01).collect()} == expected(seen)
