"""Tables derived from several records or sources: influence, profile history,
commits, merged sources, trends and overviews. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import numpy as np
import pytest

from forgepulse.operators.activity import shared_ranks, trending_repos, user_activity_summary, user_overview
from forgepulse.operators.commits import commit_table
from forgepulse.operators.events import dedupe_events
from forgepulse.operators.history import value_history
from forgepulse.operators.influence import influence, star_links
from forgepulse.operators.merge import merge_sources
from forgepulse.operators.search import search, write_index
from forgepulse.operators.similar import similar_items
from forgepulse.operators.timelines import activity_sessions, busiest, latest_before
from forgepulse.sources.feed import first_feed_events
from forgepulse.sources.versions import committed_versions
from tests.builders import BASE_TIME, messages, stored_events
from tests.test_plans import plan


def exact_scores(links):
    names = sorted({n for link in links for n in link})
    at = {n: i for i, n in enumerate(names)}
    out = {n: sum(a == n for a, _ in links) for n in names}
    m = np.full((len(names), len(names)), 0.0)
    for a, b in links:
        m[at[b], at[a]] = 0.85 / out[a]
    for n in names:
        if not out[n]:
            m[:, at[n]] = 0.85 / len(names)
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - m, np.full(len(names), 0.15 / len(names)))))


def random_links(n: int, seed: int):
    rnd = random.Random(seed)
    links = {(f"u{rnd.randrange(n)}", "hub" if rnd.random() < 0.3 else f"u{int(n * rnd.random() ** 3)}") for _ in range(4 * n)}
    return {(a, b) for a, b in links if a != b} | {("hub", "u1"), ("hub", "u2")}


@pytest.mark.parametrize("links", [
    {("a", "b")},
    {("a", "b"), ("b", "a")},
    {("a", "b"), ("b", "a"), ("c", "a"), ("c", "d"), ("D", "a")},
    {("a", "b"), ("b", "c"), ("c", "a"), ("x", "y"), ("y", "x"), ("x", "lost")},
    {(f"fan{i}", "star") for i in range(40)} | {("star", "friend"), ("friend", "fan0")},
    random_links(60, 1),
], ids=["one", "pair", "case", "circles", "star", "random"])
def test_influence_is_near_the_exact_solution(spark, links):
    rows = [(*link,) for link in links for _ in range(2)] + [("a", "a"), (None, "a"), ("a", None)]
    got = {r.name: r for r in influence(spark.createDataFrame(rows, "source string, target string")).collect()}
    want = exact_scores(links)
    assert set(got) == set(want)
    for name, score in want.items():
        assert got[name].score == pytest.approx(score, rel=0.01)
        assert got[name].linked_by == sum(b == name for _, b in links)
    assert sum(r.score for r in got.values()) == pytest.approx(1)


def test_star_links_and_no_links(spark):
    rows = [("1", "WatchEvent", "ann", "bob/x/y", None, None), ("2", "WatchEvent", "ann", "solo", None, None),
            ("3", "PushEvent", "ann", "bob/x", None, None), ("4", "WatchEvent", None, "bob/x", None, None)]
    links = star_links(stored_events(spark, rows))
    assert sorted(map(tuple, links.collect())) == [("ann", "bob"), ("ann", "solo")]
    assert influence(links.where("false")).collect() == []


def test_history_equals_a_plain_scan(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        at = BASE_TIME + dt.timedelta(minutes=10 * rnd.randrange(300))
        rows.append((rnd.choice("abC"), at, rnd.randrange(3), i, rnd.choice([None, 1, 2]), rnd.choice([None, 5])))
    schema = "k string, msg_time timestamp, msg_partition int, msg_offset bigint, x int, y int"
    got = sorted(map(tuple, value_history(spark.createDataFrame(rows, schema), "k", ["x", "y"]).collect()), key=repr)
    want = []
    for k in "abC":
        last = {}
        for r in sorted((r for r in rows if r[0] == k), key=lambda r: r[1:4]):
            last[r[1]] = r[4:]
        runs = []
        for at, values in sorted(last.items()):
            if not runs or runs[-1][1] != values:
                runs.append((at, values))
        ends = [at for at, _ in runs[1:]] + [None]
        plain = [t and t.replace(tzinfo=None) for t in ends]
        want += [(k, at.replace(tzinfo=None), end, *values) for (at, values), end in zip(runs, plain)]
    assert got == sorted(want, key=repr)


def push(i, commits, typ="PushEvent", **more):
    return json.dumps({"id": i, "type": typ, "actor": {"login": "ann"}, "repo": {"name": "a/b"},
                       "payload": {"commits": commits}, "created_at": "2026-03-01T10:00:00Z", **more})


def test_commit_table(spark):
    author = {"name": "Boé", "email": "b@example.org"}
    values = [
        push("1", [{"sha": "s1", "author": author, "message": "  line\r\n\tTwo \"q\" 漢\n"}, {"sha": "s2"}, {"sha": "s1", "message": "again"}]),
        push("1", [{"sha": "other"}]),  # a later copy
        push("2", [{"sha": "s1", "author": "text", "message": None}, None, 5, ["x"], {"sha": None}, {"message": "no sha"}]),
        push("3", []), push("4", {"sha": "no list"}), push("5", [{"sha": "x"}], typ="WatchEvent"), push("5", [{"sha": "x"}]),
        push(None, [{"sha": "x"}]), "{broken", "[]", push("6", [{"sha": "s9"}], created_at="2026-02-30T10:00:00Z", actor=None),
    ]
    got = {(r.event_id, r.sha): r for r in commit_table(messages(spark, values)).collect()}
    assert set(got) == {("1", "s1"), ("1", "s2"), ("2", "s1"), ("6", "s9")}
    first = got["1", "s1"]
    assert (first.author_name, first.author_email, first.repo, first.pusher) == ("Boé", "b@example.org", "a/b", "ann")
    assert first.message == "  line\r\n\tTwo \"q\" 漢\n" and first.pushed_at == dt.datetime(2026, 3, 1, 10)
    assert got["2", "s1"].message is None and got["2", "s1"].author_name is None
    assert got["6", "s9"].pushed_at is None and got["6", "s9"].pusher is None


def test_merging_again_changes_nothing_and_rows_stay_whole(spark, tmp_path):
    def rows(*r):
        return spark.createDataFrame(r, "id string, x string, y int")

    sources = {"best": rows(("1", None, 1), (None, "n", 0)), "next": rows(("1", "b", 2), ("2", "b", None)), "last": rows(("2", "c", 3), ("3", "c", 3))}
    table = str(tmp_path / "t")
    want = [("1", None, 1, "best"), ("2", "b", None, "next"), ("3", "c", 3, "last")]
    for _ in range(2):
        assert sorted(map(tuple, merge_sources(spark, sources, "id", table).collect())) == want
    # A better source replaces a row, a worse one does not, and a source's own row is renewed.
    more = {"best": rows(("3", "new", 9)), "next": rows(("1", "no", 0), ("2", "newer", 5)), "last": rows()}
    got = merge_sources(spark, more, "id", table)
    assert sorted(map(tuple, got.collect())) == [("1", None, 1, "best"), ("2", "newer", 5, "next"), ("3", "new", 9, "best")]
    assert committed_versions(spark, table) == [0, 1, 2]


def test_feed_copies_that_differ(spark):
    pages = [(2, '[{"id":"1","type":"late"}]'), (1, '[{"id":"2"},{"id":"1","type":"b"},{"id":"1","type":"a"}]'), (0, "{}")]
    got = first_feed_events(spark.createDataFrame(pages, "page_id bigint, body string")).collect()
    assert sorted((r.id, r.type) for r in got) == [("1", "b"), ("2", None)]


def test_shared_ranks_and_their_plan(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randrange(-3, 3), rnd.randrange(4)) for i in range(200)]
    ranked = shared_ranks(spark.createDataFrame(rows, "i int, a int, b int"), "a", "b")
    for r in ranked.collect():
        assert r["rank"] == 1 + sum((a, b) > (r.a, r.b) for _, a, b in rows)
    # The only step in one task reads the distinct values of the first column.
    lines = plan(ranked).splitlines()
    single = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert single and all("HashAggregate(keys=[a#" in lines[i + 1] for i in single)


def test_trends_need_a_valid_event(spark):
    rows = [("1", "WatchEvent", "a", "r", None, "2026-03-01"), (None, "WatchEvent", "a", "r", None, "2026-03-01T00:00:00Z")]
    assert trending_repos(stored_events(spark, rows)).collect() == []


def test_overview_of_users_in_one_source_only(spark):
    profiles = spark.createDataFrame(
        [("Ann", 1, None, 2, None, BASE_TIME), ("bob", 3, 4, 5, BASE_TIME, BASE_TIME)],
        "username string, repositories bigint, followers bigint, following bigint, created_at timestamp, last_seen timestamp")
    events = stored_events(spark, 2 * [("1", "PushEvent", "ann", "r", "3", "2026-03-01T10:00:00Z")] + [("2", "X", "bob", None, None, "")])
    got = {r.username: r for r in user_overview(profiles, user_activity_summary(events)).collect()}
    assert set(got) == {"Ann", "ann", "bob"}
    assert (got["Ann"].repositories, got["Ann"].events, got["Ann"].first_at) == (1, 0, None)
    assert (got["ann"].last_seen, got["ann"].events, got["ann"].commits, got["ann"].repos_touched) == (None, 1, 3, 1)
    assert (got["bob"].followers, got["bob"].events, got["bob"].repos_touched) == (4, 1, 0)


@pytest.mark.parametrize("busy", [[], ["bot", "nobody"], ["ann", "bot", "Ann"]])
def test_activity_is_the_same_with_busy_users_apart(spark, busy):
    rnd = random.Random(4)
    pick = [["PushEvent", "WatchEvent", None], ["ann", "bot", "bot", "Ann", None], ["r", "s", "", None], ["3", "-1", "x", None],
            ["2026-03-01T10:00:00Z", "2026-03-02T10:00:00Z", "soon", None]]
    rows = [(rnd.choice([str(i), str(i), None]), *map(rnd.choice, pick)) for i in range(200)]
    # Copies, and rows with the id of another that are no copies of it.
    rows += rows[:80] + [(r[0], *map(rnd.choice, pick)) for r in rows[:20]] + [("x", "PushEvent", "eve", None, None, None)]
    stored = stored_events(spark, rows)
    want = user_activity_summary(stored)
    got = user_activity_summary(stored, spark.createDataFrame([(b,) for b in busy], "username string"))
    assert got.columns == want.columns and got.count() == 4
    assert sorted(got.collect()) == sorted(want.collect())
    assert user_activity_summary(stored.where("false"), stored.select("username")).collect() == []


def test_activity_of_most_users_is_shuffled_once(spark):
    stored = stored_events(spark, [("1", "PushEvent", "ann", "r", "3", "2026-03-01T10:00:00Z")])
    others = plan(user_activity_summary(stored, busiest(stored))).split("LeftAnti")[0]
    assert others.count("Exchange") == 1 and others.count("Sort ") == 1 and "Exchange hashpartitioning(username#" in others


@pytest.mark.parametrize("busy", [None, [], ["bot", "nobody"], ["ann", "bot"]])
def test_sessions_equal_a_plain_scan(spark, busy):
    rnd = random.Random(5)
    rows = []
    for i in range(500):
        at = BASE_TIME + dt.timedelta(minutes=rnd.choice([1, 7, 31]) * rnd.randrange(150), seconds=rnd.randrange(2))
        rows.append((str(i), rnd.choice(["bot", "bot", "ann", None]), rnd.choice(["r", "s", None]), rnd.choice([at, at, at, None])))
    events = spark.createDataFrame(rows, "id string, username string, repo string, created_at timestamp")
    names = None if busy is None else spark.createDataFrame([(b,) for b in busy], "username string")
    got = activity_sessions(events, busy=names)
    want = []
    for name in ("ann", "bot"):
        session = []
        for _, _, repo, at in sorted((r for r in rows if r[1] == name and r[3]), key=lambda r: r[3]) + [(0, 0, 0, None)]:
            if session and (at is None or at - session[-1][1] > dt.timedelta(minutes=30)):
                times = [t.replace(tzinfo=None) for _, t in session]
                want.append((name, times[0], times[-1], len(session), len({r for r, _ in session if r})))
                session = []
            session.append((repo, at))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_sessions_of_copies_nulls_and_odd_times(spark):
    at = "2026-03-01T10:{}:00Z".format
    rows = 3 * [("1", "X", "ann", "r", None, at("00"))] + [
        ("2", "X", "ann", None, None, at("30")), ("3", "X", "ann", "r", None, "soon"), ("4", "X", "ann", "s", None, None),
        (None, "X", "ann", "s", None, at("10")), ("5", "X", None, "r", None, at("10")), ("6", "X", "Ann", None, None, at("10"))]
    for busy in ([], [("ann",)]):
        events = dedupe_events(stored_events(spark, rows), ("id", "username", "repo", "created_at"))
        got = activity_sessions(events, busy=spark.createDataFrame(busy, "username string")).collect()
        assert {(r.username, r.started_at.minute, r.ended_at.minute, r.events, r.repos) for r in got} == {("ann", 0, 30, 2, 1), ("Ann", 10, 10, 1, 0)}
        assert len(got) == 2


def test_only_busy_users_are_shuffled_hour_by_hour(spark):
    rows = [("1", "X", "ann", "r", None, "2026-03-01T10:00:00Z")]
    stored = stored_events(spark, rows)
    sessions = activity_sessions(dedupe_events(stored, ("id", "username", "repo", "created_at")), busy=busiest(stored))
    # Events of all others move twice: to drop copies, then to their user.
    others = plan(sessions).split("LeftAnti")[0]
    assert others.count("Exchange") == 2 and "Exchange hashpartitioning(username#" in others


def test_busiest_is_a_short_list(spark):
    rows = [(n,) for n, times in (("a", 5), ("b", 4), ("c", 4), ("d", 1), (None, 9)) for _ in range(times)]
    names = spark.createDataFrame(rows, "username string")
    assert [r.username for r in busiest(names, least=4).collect()] == ["a"]
    assert {r.username for r in busiest(names, least=1).collect()} == {"a", "b", "c"}
    assert {r.username for r in busiest(names, least=1, most=2).collect()} == {"a", "b"}


def test_latest_before_equals_a_plain_search(spark):
    rnd = random.Random(9)

    def time():
        return rnd.choice([None] + 9 * [BASE_TIME + dt.timedelta(minutes=20 * rnd.randrange(60))])

    events = [(i, rnd.choice(["a", "b", "c", None]), time()) for i in range(300)]
    snapshots = [(rnd.choice(["a", "b", "A", None]), time() or BASE_TIME, rnd.randrange(2), i, rnd.choice([None, i])) for i in range(80)]
    got = latest_before(spark.createDataFrame(events, "id int, k string, created_at timestamp"),
                        spark.createDataFrame(snapshots, "k string, msg_time timestamp, msg_partition int, msg_offset int, v int"), "k")
    want = {}
    for i, k, at in events:
        older = [s for s in snapshots if k and at and s[0] == k and s[1] <= at]
        last = max(older, key=lambda s: s[1:4], default=None)
        want[i] = last and (last[1].replace(tzinfo=None), last[4])
    rows = got.collect()
    assert len(rows) == 300 and {r.id: r.snapshot and tuple(r.snapshot) for r in rows} == want


@pytest.mark.parametrize("busy", [1, 4, 12, 1000])
def test_similar_items_equal_comparing_all_pairs(spark, busy):
    rnd = random.Random(busy)
    likes = {(f"r{rnd.randrange(70)}", f"u{int(40 * rnd.random() ** 2)}") for _ in range(260)}
    likes |= {(f"r{i}", f"bot{b}") for i in range(90) for b in range(4) if i % (b + 2) or b == 3}
    rows = 2 * list(likes) + [(None, "u1"), ("r1", None)]
    got = similar_items(spark.createDataFrame(rows, "item string, user string"), most=3, busy=busy).collect()
    fans = {}
    for item, user in likes:
        fans.setdefault(item, set()).add(user)
    want = []
    for a in fans:
        near = [(-len(fans[a] & fans[b]) / len(fans[a] | fans[b]), -len(fans[a] & fans[b]), b) for b in fans if b != a]
        near = sorted(x for x in near if x[1] <= -2)[:3]
        want += [(a, i + 1, b, -n, -s) for i, (s, n, b) in enumerate(near)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_similar_items_without_likes(spark):
    assert similar_items(spark.createDataFrame([], "item string, user string")).collect() == []


def test_search_reads_the_written_index(spark, tmp_path):
    texts = [("b/x", "Memory LEAK in the cache"), ("a/x", "memory leak, in the cache"), ("c", "leak leak leak"), ("d", "!?"), ("e", None), ("f", "Ünï 漢字")]
    write_index(spark.createDataFrame(texts, "name string, description string"), str(tmp_path / "i"))
    found = search(spark, str(tmp_path / "i"), ["leak memory", "漢字", "none", "", "漢字"], k=2).orderBy("phrase", "rank").collect()
    assert [(r.phrase, r["rank"], r.name) for r in found] == [("leak memory", 1, "a/x"), ("leak memory", 2, "b/x"), ("漢字", 1, "f")]
    write_index(spark.createDataFrame([], "name string, description string"), str(tmp_path / "empty"))
    assert search(spark, str(tmp_path / "empty"), ["leak"]).collect() == []
