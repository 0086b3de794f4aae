"""Connected components against union-find, and estimates against exact
answers computed in Python from the same rows."""

from __future__ import annotations

import math
import random

import duckdb
import pytest

from forgepulse.operators.components import connected_components, link_components
from forgepulse.plans import activity
from tests.builders import stored_events


def union_find_components(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, r in pairs:
        for node in (("u", u), ("r", r)):
            parent.setdefault(node, node)
        a, b = find(("u", u)), find(("r", r))
        if a != b:
            parent[a] = b
    groups = {}
    for node in parent:
        if node[0] == "u":
            groups.setdefault(find(node), []).append(node[1])
    return {u: min(members) for members in groups.values() for u in members}


def test_components_on_a_long_chain(spark):
    # A made-up chain u0 - r0 - u1 - r1 - ... needs several rounds.
    rows = []
    for i in range(40):
        rows.append((str(i), "PushEvent", f"u{i:02d}", f"r{i}", None, None))
        rows.append((str(100 + i), "PushEvent", f"u{i + 1:02d}", f"r{i}", None, None))
    rows += [("900", "PushEvent", "Zed", "lonely/repo", None, None), ("901", None, None, "x/y", None, None),
             ("902", None, "zz", None, None, None), ("903", "PushEvent", "Zed", "lonely/repo", None, None)]
    got = {r.username: r.component for r in connected_components(stored_events(spark, rows)).collect()}
    want = union_find_components([(r[2], r[3]) for r in rows if r[2] is not None and r[3] is not None])
    assert got == want
    assert got["u40"] == "u00" and got["Zed"] == "Zed" and "zz" not in got


def test_link_components_on_shuffled_chain_and_stars(spark):
    order = list(range(400))
    random.Random(7).shuffle(order)
    links = [(order[i], order[i + 1]) for i in range(399)]
    links += [(9000, 2000 + i) for i in range(300)] + [(5000, 5001 + i) for i in range(300)]
    links += [(7000, 7000), (None, 1), (2, None)]
    got = {r.id: r.component for r in link_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {got[i] for i in order} == {0}
    assert got[9000] == got[2299] == 2000 and got[5300] == 5000 and got[7000] == 7000
    assert len(got) == 400 + 301 + 301 + 1


def test_components_of_no_links(spark):
    assert link_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    pairs = duckdb.sql(
        f"SELECT DISTINCT username, repo FROM '{root}/stored_events.parquet' "
        "WHERE username IS NOT NULL AND repo IS NOT NULL").fetchall()
    got = {r.username: r.component for r in activity.actor_repo_components(spark, root).collect()}
    assert got == union_find_components(pairs)


TS = "CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') " \
     "THEN CAST(try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS DATE) END"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_actor_estimates_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    exact = dict(duckdb.sql(
        f"SELECT day, count(DISTINCT username) FROM (SELECT username, {TS} AS day "
        f"FROM '{root}/stored_events.parquet') WHERE day IS NOT NULL GROUP BY day").fetchall())
    got = {r.day: r.users_estimate for r in activity.approx_distinct_actors_daily(spark, root).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitter_bounds(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    counts = dict(duckdb.sql(
        f"SELECT repo, count(*) FROM '{root}/stored_events.parquet' WHERE repo IS NOT NULL GROUP BY repo").fetchall())
    total = sum(counts.values())
    got = {r.repo: r.est_events for r in activity.approx_top_repos(spark, root).collect()}
    for repo, n in counts.items():
        if n >= 0.01 * total:
            assert repo in got
        if n < 0.005 * total:
            assert repo not in got
    for repo, est in got.items():
        assert abs(est - counts[repo]) <= 0.001 * total


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_push_size_quantile_ranks(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    sizes = sorted(v for (v,) in duckdb.sql(
        f"SELECT TRY_CAST(size AS BIGINT) FROM (SELECT DISTINCT id, size FROM '{root}/stored_events.parquet' "
        "WHERE id IS NOT NULL AND type = 'PushEvent' AND regexp_full_match(size, '-?[0-9]+'))").fetchall()
        if v is not None)
    n = len(sizes)
    got = {r.percentile: r.size for r in activity.approx_push_size_quantiles(spark, root).collect()}
    assert set(got) == {50, 90, 99}
    for p, v in got.items():
        target = math.ceil(p / 100 * n)
        ranks = [i + 1 for i, s in enumerate(sizes) if s == v]
        assert any(abs(r - target) <= 0.01 * n for r in ranks)


def test_activity_exact_with_a_hot_login_and_many_copies(spark):
    from collections import defaultdict

    from forgepulse.operators import activity as ops
    from forgepulse.operators.events import dedupe_events

    # Made-up rows: "bot" acts in a third of them, and one of its events is
    # stored 500 times; everyone else has a few events.
    rows = []
    for i in range(600):
        user = "bot" if i % 3 == 0 else f"u{i % 40}"
        rows.append((str(i), "PushEvent" if i % 2 else "WatchEvent", user, f"o{i % 7}/r{i % 11}",
                     str(i % 5), f"2026-03-{1 + i % 28:02d}T{i % 24:02d}:00:00Z"))
    rows += [rows[0]] * 500
    stored = stored_events(spark, rows).repartition(8)

    distinct = {r[0]: r for r in rows}
    per_user = defaultdict(list)
    for r in distinct.values():
        per_user[r[2]].append(r)
    want = {}
    for user, evs in per_user.items():
        pushes = [e for e in evs if e[1] == "PushEvent"]
        want[user] = (len(evs), len({e[3] for e in evs}), len(pushes), sum(int(e[4]) for e in pushes))
    got = {r.username: (r.events, r.repos, r.pushes, r.commits)
           for r in ops.user_activity_summary(stored).collect()}
    assert got == want
    assert dedupe_events(stored).count() == 600
    top = [(r.username, r.events) for r in ops.top_active(stored, "username", 3).collect()]
    assert top[0] == ("bot", 200)
