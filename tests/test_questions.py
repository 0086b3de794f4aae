"""Chat questions, report and rendering on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from forgepulse.plans import questions as q
from forgepulse.plans import report, stored
from tests.builders import empty_tables, stored_events, stored_repos, stored_users, table_folder

USERS = [
    ("alder", "9", "40", "0", "2020-01-01T00:00:00Z"),
    ("birch", "10", "40", "3", "2020-02-01T00:00:00Z"),
    ("cedar", "x", None, "", "not-a-date"),
    (None, "99", "99999", "99", "2019-01-01T00:00:00Z"),
    ("alder", "9", "40", "0", "2020-01-01T00:00:00Z"),
]
REPOS = [
    ("alder/kiln", "120", "15", "2", "4", True),
    ("birch/loom", "0", "0", "6", "0", False),
    ("birch/mill", "1", "12e3", "NaN", "-", None),
]
EVENTS = [
    ("11", "PushEvent", "alder", "alder/kiln", "1", "2021-01-02T00:00:00Z"),
    ("10", "PushEvent", "birch", "birch/loom", "2", "2021-01-01T00:00:00Z"),
    ("9", "WatchEvent", "birch", "alder/kiln", None, "2021-01-01T00:00:00Z"),
    ("x7", "ForkEvent", "cedar", "alder/kiln", None, "2021-01-01T00:00:00Z"),
    ("12", None, "cedar", "birch/loom", None, "2021-01-03T00:00:00Z"),
    ("13", "WatchEvent", "alder", "birch/loom", None, "2021-02-30T00:00:00Z"),
    ("9", "WatchEvent", "birch", "alder/kiln", None, "2021-01-01T00:00:00Z"),
    (None, None, None, None, None, None),
]


@pytest.fixture(scope="module")
def root(spark):
    return table_folder(
        stored_users=stored_users(spark, USERS),
        stored_repos=stored_repos(spark, REPOS),
        stored_events=stored_events(spark, EVENTS),
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_numeric_most_and_ties_to_smallest_key(spark, root):
    assert rows(q.user_most_repos(spark, root)) == [("birch", 10)]
    assert rows(q.user_least_repos(spark, root)) == [("alder", 9)]
    assert rows(q.user_most_followers(spark, root)) == [("alder", 40)]
    assert rows(q.user_least_followers(spark, root)) == [("alder", 40)]
    assert rows(q.user_most_following(spark, root)) == [("birch", 3)]


def test_repo_questions_skip_junk(spark, root):
    assert rows(q.repo_most_stars(spark, root)) == [("alder/kiln", 15)]
    assert rows(q.repo_least_stars(spark, root)) == [("birch/loom", 0)]
    assert rows(q.repo_most_watchers(spark, root)) == [("birch/loom", 6)]
    assert rows(q.repo_least_forks(spark, root)) == [("birch/loom", 0)]


def test_wiki_counts_leave_nulls_out(spark, root):
    assert rows(q.repos_with_wiki(spark, root)) == [(1,)]
    assert rows(q.repos_without_wiki(spark, root)) == [(1,)]


def test_common_types_skip_null_type(spark, root):
    assert rows(q.event_most_common(spark, root)) == [("WatchEvent", 3)]
    assert rows(q.event_least_common(spark, root)) == [("ForkEvent", 1)]


def test_event_order(spark, root):
    # Ids 9 and 10 share a second: 9 comes first; the non-integer id x7 after both.
    assert rows(q.event_first(spark, root)) == [("9", "WatchEvent", dt.datetime(2021, 1, 1))]
    assert rows(q.event_last(spark, root)) == [("11", "PushEvent", dt.datetime(2021, 1, 2))]
    # last_by allows a NULL type: id 12 is later than 11.
    assert rows(stored.last_by(spark, root))[0][0] == "12"


def test_latest_types_count_distinct_events(spark, root):
    got = dict(rows(q.latest_event_types(spark, root)))
    assert got == {"PushEvent": 2, "WatchEvent": 1, "ForkEvent": 1, None: 1}


def test_render_histogram_orders_and_marks_null(spark, root):
    text = rows(q.render_histogram(spark, root))[0][0]
    assert text == "ForkEvent: 1\nPushEvent: 2\nWatchEvent: 1\n(none): 1"


def test_render_answer_sentence(spark, root):
    (name, n, answer), = rows(q.render_answer(spark, root))
    assert (name, n) == ("alder", 40)
    assert "alder" in answer and "40" in answer and "followers" in answer and "null" not in answer


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_agrees_with_single_questions(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rep = {}
    for question, subject, value, answer in rows(report.answer_report(spark, root)):
        rep.setdefault(question, []).append((subject, value))
        assert subject is None or subject in answer or question == "latest_event_types"
        if value is not None:
            assert str(value) in answer
    for question in list(q.USER_QUESTIONS) + list(q.REPO_QUESTIONS):
        assert rep[question] == rows(getattr(q, question)(spark, root))
    assert rep["repos_with_wiki"] == [(None, rows(q.repos_with_wiki(spark, root))[0][0])]
    assert rep["event_most_common"] == rows(q.event_most_common(spark, root))
    assert rep["event_first"] == [(rows(q.event_first(spark, root))[0][1], None)]
    assert rep["event_last"] == [(rows(q.event_last(spark, root))[0][1], None)]
    assert rep["event_least_common"] == rows(q.event_least_common(spark, root))
    assert rep["repos_without_wiki"] == [(None, rows(q.repos_without_wiki(spark, root))[0][0])]
    assert sorted(rep["latest_event_types"], key=str) == sorted(rows(q.latest_event_types(spark, root)), key=str)


def test_intents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = rows(report.answer_intent(spark, root, "mostfollowers"))
    assert [(g[0], g[1], g[2]) for g in got] == [("user_most_followers",) + rows(q.user_most_followers(spark, root))[0]]
    assert rows(report.answer_intent(spark, root, "nosuchintent")) == []
    feed = rows(report.answer_intent(spark, root, "recentevents"))
    assert sum(r[2] for r in feed) == 100


def test_empty_tables(spark):
    root = empty_tables(spark)
    assert rows(q.user_most_repos(spark, root)) == []
    assert rows(q.event_first(spark, root)) == []
    assert rows(q.repos_with_wiki(spark, root)) == [(0,)]
    assert rows(q.latest_event_types(spark, root)) == []
    assert rows(q.render_histogram(spark, root)) == [("",)]
    assert rows(stored.metric_max(spark, root)) == [(None, None, None)]
    got = {r[0]: r[2] for r in rows(report.answer_report(spark, root))}
    assert got == {"repos_with_wiki": 0, "repos_without_wiki": 0}


def test_every_intent_token_answers_in_report_shape(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    for token, question in report.INTENTS.items():
        df = report.answer_intent(spark, root, token)
        assert df.columns == ["question", "subject", "value", "answer"]
        got = rows(df)
        assert got and all(r[0] == question for r in got)


def test_latest_events_bounded_per_task_under_many_copies(spark):
    from forgepulse.operators.events import latest_events, latest_per_task, typed_events

    # Made-up events: one latest event copied 3000 times, plus 250 others.
    rows = [("9999", "ForkEvent", "bot", "a/b", None, "2026-03-31T23:59:59Z")] * 3000
    rows += [(str(i), "PushEvent", f"u{i}", "a/b", "1", f"2026-03-{1 + i % 28:02d}T10:{i % 60:02d}:00Z")
             for i in range(250)]
    ev = typed_events(stored_events(spark, rows)).repartition(6)
    per_task = latest_per_task(ev, 100)
    sizes = per_task.groupBy(F.spark_partition_id()).count().collect()
    assert all(r[1] <= 100 for r in sizes)
    got = latest_events(ev, 100)
    assert got.count() == 100 and got.select("id").distinct().count() == 100
    want = sorted(set(rows), key=lambda r: (r[5], int(r[0])), reverse=True)[:100]
    assert sorted(r.id for r in got.collect()) == sorted(r[0] for r in want)
