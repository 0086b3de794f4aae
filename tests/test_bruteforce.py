"""Answers re-derived in plain Python from the typing rules, row by row, as a
second oracle beside the SQL files."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from forgepulse.plans import activity, messages, questions, stored

INTEGER = re.compile(r"-?[0-9]+\Z")
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\Z")


def counter(text):
    if text is None or not INTEGER.match(text):
        return None
    v = int(text)
    return v if -(2**63) <= v < 2**63 else None


def utc(text):
    if text is None or not TIME.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def order_key(row):
    n = counter(row["id"]) if row["id"] is not None and INTEGER.match(row["id"]) else None
    return (row["_t"], n is None, n if n is not None else 0, row["id"])


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_user_extremes(spark, root):
    users = table(root, "stored_users")
    for metric in ("repositories", "followers", "following"):
        cands = [(counter(u[metric]), u["username"]) for u in users
                 if u["username"] is not None and counter(u[metric]) is not None]
        most = min(cands, key=lambda c: (-c[0], c[1]))
        least = min(cands, key=lambda c: (c[0], c[1]))
        name = {"repositories": "repos"}.get(metric, metric)
        assert [tuple(r) for r in getattr(questions, f"user_most_{name}")(spark, root).collect()] == [most[::-1]]
        assert [tuple(r) for r in getattr(questions, f"user_least_{name}")(spark, root).collect()] == [least[::-1]]


def test_first_last_and_latest(spark, root):
    events = table(root, "stored_events")
    for e in events:
        e["_t"] = utc(e["created_at"])
    cands = [e for e in events if e["id"] is not None and e["type"] is not None and e["_t"] is not None]
    first, last = min(cands, key=order_key), max(cands, key=order_key)
    assert [tuple(r) for r in questions.event_first(spark, root).collect()] == [(first["id"], first["type"], first["_t"])]
    assert [tuple(r) for r in questions.event_last(spark, root).collect()] == [(last["id"], last["type"], last["_t"])]

    distinct = {e["id"]: e for e in events if e["id"] is not None and e["_t"] is not None}
    latest = sorted(distinct.values(), key=order_key, reverse=True)[:100]
    want = Counter(e["type"] for e in latest)
    got = {r.type: r.n for r in questions.latest_event_types(spark, root).collect()}
    assert got == dict(want)

    typed = {e["type"] for e in events if e["type"] is not None}
    counts = Counter(e["type"] for e in events if e["type"] is not None)
    most = min(typed, key=lambda t: (-counts[t], t))
    assert [tuple(r) for r in questions.event_most_common(spark, root).collect()] == [(most, counts[most])]


def test_activity(spark, root):
    events = table(root, "stored_events")
    per_day = defaultdict(set)
    per_user = defaultdict(set)
    for e in events:
        t = utc(e["created_at"])
        if e["id"] is not None and t is not None and e["username"] is not None:
            per_day[t.date()].add(e["username"])
        if e["id"] is not None and e["username"] is not None:
            per_user[e["username"]].add(e["id"])
    got = {r.day: r.users for r in activity.daily_active_users(spark, root).collect()}
    assert got == {d: len(u) for d, u in per_day.items()}
    top = sorted(per_user, key=lambda u: (-len(per_user[u]), u))[:10]
    got = [(r.rank, r.username, r.events) for r in activity.top_active_users(spark, root).collect()]
    assert got == [(i + 1, u, len(per_user[u])) for i, u in enumerate(top)]


def test_message_validation(spark, root):
    keys = {"users": "login", "events": "id", "repos": "full_name"}
    names = {"users": "user_messages", "events": "event_messages", "repos": "repo_messages"}
    want = {}
    for topic, name in names.items():
        total = malformed = missing = 0
        bodies = []
        for m in table(root, name):
            total += 1
            text = bytes(m["value"]).decode("utf-8", "replace")
            body = text[:-1] if text.endswith("\n") else text
            try:
                obj = json.loads(body)
            except ValueError:
                obj = None
            if not isinstance(obj, dict):
                malformed += 1
                continue
            if not isinstance(obj.get(keys[topic]), str):
                missing += 1
            bodies.append(body)
        want[topic] = (total, malformed, missing, len(bodies) - len(set(bodies)))
    got = {r.topic: (r.messages, r.malformed, r.missing_key, r.repeated)
           for r in messages.validate_messages(spark, root).collect()}
    assert got == want


def test_stored_counters(spark, root):
    users = table(root, "stored_users")
    got = [tuple(r) for r in stored.to_count(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(((u["followers"], counter(u["followers"])) for u in users), key=repr)


def wire(v):
    """A wire counter by the rules: wrapped text, a JSON integer, or a JSON
    string holding one."""
    if isinstance(v, dict):
        inner = v.get("$numberInt", v.get("$numberLong"))
        if isinstance(inner, bool):
            return None
        v = str(inner) if isinstance(inner, int) else inner
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    return counter(v) if isinstance(v, str) else None


def parsed(root, name):
    out = []
    for m in table(root, name):
        try:
            obj = json.loads(bytes(m["value"]).decode("utf-8", "replace"))
        except ValueError:
            obj = None
        out.append(obj if isinstance(obj, dict) else {})
    return out


def text_or_none(v):
    return v if isinstance(v, str) else None


def test_normalizers(spark, root):
    users = [(text_or_none(o.get("login")), wire(o.get("public_repos")), wire(o.get("followers")),
              wire(o.get("following")), utc(text_or_none(o.get("created_at"))))
             for o in parsed(root, "user_messages")]
    got = [tuple(r) for r in messages.normalize_users(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(users, key=repr)

    repos = [(text_or_none(o.get("full_name")), wire(o.get("size")), wire(o.get("stargazers_count")),
              wire(o.get("watchers_count")), wire(o.get("forks_count")),
              o.get("has_wiki") if isinstance(o.get("has_wiki"), bool) else None)
             for o in parsed(root, "repo_messages")]
    got = [tuple(r) for r in messages.normalize_repos(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(repos, key=repr)

    def sub(o, a, b):
        x = o.get(a)
        return x.get(b) if isinstance(x, dict) else None

    events = [(text_or_none(o.get("id")), text_or_none(o.get("type")), text_or_none(sub(o, "actor", "login")),
               text_or_none(sub(o, "repo", "name")), wire(sub(o, "payload", "size")),
               utc(text_or_none(o.get("created_at"))))
              for o in parsed(root, "event_messages")]
    got = [tuple(r) for r in messages.normalize_events(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(events, key=repr)
