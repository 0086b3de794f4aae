"""From text dumps through topics and ingest to answers. All records are made up."""

from __future__ import annotations

import bz2
import gzip
import os
import re
import time

import pytest

from forgepulse.functions.parsing import event_order
from forgepulse.operators.parse import normalize_events
from forgepulse.operators.quality import classify
from forgepulse.plans import questions, report
from forgepulse.sources.feed import feed_events
from forgepulse.sources.publish import TextDumps, publish_dumps, read_dump, start_publish_increment
from forgepulse.sources.topics import FileTopic
from forgepulse.streaming.ingest import start_ingest
from tests.builders import messages


def values(df):
    return sorted(bytes(r.value) for r in df.select("value").collect())


def dump(folder, name, data: bytes, days_old: int = 0):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(data)
    then = time.time() - days_old * 86400
    os.utime(path, (then, then))


def test_text_dumps_keep_their_bytes(spark, tmp_path):
    dump(tmp_path / "d", "a.json", b'{"a":1}\r\n\n{"b":"\xff"}')
    dump(tmp_path / "d", "b.json", b"x\ny\n")
    assert values(read_dump(spark, str(tmp_path / "d"))) == sorted([b'{"a":1}\r\n', b"\n", b'{"b":"\xff"}', b"x\n", b"y\n"])


def test_compressed_dumps_and_byte_order_marks(spark, tmp_path):
    mark = b"\xef\xbb\xbf"
    texts = [b'{"a":1}\n{"b":2}\n', b'{"a":1}\n{"b":2}', b'x\n}', b"x\n}\n", b"open", b"\n", b"\n\n", b"}", b"", b'{"c":"}"}\r\n']
    texts += [mark + t for t in texts if t] + [mark + b"a" + mark + b"\n" + mark]
    want = []
    for i, text in enumerate(texts):
        dump(tmp_path / "d", f"{i} a.json", text)
        dump(tmp_path / "d", f"{i} b.json.gz", gzip.compress(text))
        dump(tmp_path / "d", f"{i} c.json.bz2", bz2.compress(text))
        want += 3 * [line for line in re.findall(rb"[^\n]*\n|[^\n]+", text)]
    assert values(read_dump(spark, str(tmp_path / "d"))) == sorted(want)


def test_a_new_checkpoint_publishes_every_file(spark, tmp_path):
    topic, cp = FileTopic(str(tmp_path / "topic"), recursive=True), tmp_path / "cp"
    dump(tmp_path / "d", "one.json", b"1\n")
    start_publish_increment(spark, TextDumps(str(tmp_path / "d")), topic, str(cp))
    cp.rename(tmp_path / "old-cp")
    dump(tmp_path / "d", "two.json", b"2\n")
    start_publish_increment(spark, TextDumps(str(tmp_path / "d")), topic, str(cp))
    assert values(topic.read(spark)) == [b"1\n", b"1\n", b"2\n"]
    start_publish_increment(spark, TextDumps(str(tmp_path / "d")), topic, str(cp))
    assert topic.read(spark).count() == 3


def test_increments_take_old_files_from_several_folders(spark, tmp_path):
    topic = FileTopic(str(tmp_path / "topic"), recursive=True)
    dump(tmp_path / "one", "new.json", b"1\n2")
    dump(tmp_path / "two", "other.json", b"3\n")
    for name in ("one", "two"):
        start_publish_increment(spark, TextDumps(str(tmp_path / name)), topic, str(tmp_path / f"cp-{name}"))
    dump(tmp_path / "one", "late.json", b"4\r\n", days_old=30)
    start_publish_increment(spark, TextDumps(str(tmp_path / "one")), topic, str(tmp_path / "cp-one"))
    assert values(topic.read(spark)) == [b"1\n", b"2", b"3\n", b"4\r\n"]


def test_dumps_published_twice_are_two_deliveries(spark, tmp_path):
    topic = FileTopic(str(tmp_path / "topic"), recursive=True)
    lines = messages(spark, ["a\n", "b\n"]).select("value")
    assert publish_dumps(spark, {"users": lines}, {"users": topic}).first().n == 2
    assert publish_dumps(spark, {"users": lines}, {"users": topic}).first().n == 2
    assert publish_dumps(spark, {"users": lines}, {"users": topic}, "named").first().n == 2
    assert publish_dumps(spark, {"users": lines}, {"users": topic}, "named").first().n == 0
    rows = topic.read(spark).collect()
    assert len(rows) == 6 and all(r.msg_time and r.msg_offset > 0 and r.msg_partition is not None for r in rows)


NOT_ONE_OBJECT = [
    '{"id":"1"} x', '{"id":"1"}{"id":"2"}', '{"id":"1"},{"id":"2"}', "{'id':'1'}", '{"id":"1"}] x', '{"id":"1"}} x',
    '{"id":"a\tb"}', '{"id":"1","n":NaN}', '[{"id":"1"}]', "null", "", "1", '{"id":"1"',
]


def test_parser_and_validator_agree(spark):
    good = ['{"id":"1"}', ' {"id":"1"} \n', '{"id":"1","x":[{}]}']
    df = messages(spark, NOT_ONE_OBJECT + good)
    ids = {r.msg_offset: r.id for r in normalize_events(df, keep=["msg_offset"]).collect()}
    reasons = {r.msg_offset: r.reason for r in classify(df, "events", keep=("msg_offset",)).collect()}
    for i in range(len(NOT_ONE_OBJECT)):
        assert ids[i] is None and reasons[i] == "malformed", NOT_ONE_OBJECT[i]
    for i in range(len(NOT_ONE_OBJECT), len(ids)):
        assert ids[i] == "1" and reasons[i] is None


def test_feed_bodies_are_one_array(spark):
    bodies = ['[{"id":"1"}]', '[{"id":"2"}] x', '[{"id":"3"}]]', '[{"id":"4"}],[{"id":"5"}]', '{"id":"6"}']
    pages = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r.id for r in feed_events(pages).collect()] == ["1"]


def test_integer_ids_of_any_length_are_ordered_by_value(spark):
    ids = ["-" + "9" * 41, "-12", "-3", "0", "007", "12", "9" * 40, "1" + "0" * 40, "x"]
    df = spark.createDataFrame([(i,) for i in reversed(ids)], "id string").selectExpr("id", "1 AS t")
    assert [r.id for r in df.orderBy(*event_order("id", "t")).collect()] == ids


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_questions_are_answered_from_ingested_tables(spark, tmp_path, fmt):
    records = {
        "users": ['{"login":"ann","public_repos":{"$numberInt":"3"},"followers":9,"following":1,"created_at":"2026-03-01T00:00:00Z"}'],
        "repos": ['{"full_name":"ann/x","size":1,"stargazers_count":5,"watchers_count":5,"forks_count":2,"has_wiki":true}'],
        "events": ['{"id":"7","type":"PushEvent","actor":{"login":"ann"},"repo":{"name":"ann/x"},"created_at":"2026-03-02T01:02:03Z"}'],
    }

    def arrive(topic, lines, delivery):
        source = FileTopic(str(tmp_path / topic), recursive=True)
        source.publish(messages(spark, lines).select("value"), delivery)
        start_ingest(spark, source, topic, f"{tmp_path}/root/stored_{topic}.{fmt}", f"{tmp_path}/cp-{topic}", fmt=fmt)

    for topic, lines in records.items():
        arrive(topic, lines, "first")
    root = f"{tmp_path}/root"
    assert questions.user_most_followers(spark, root).first()[:2] == ("ann", 9)
    assert questions.event_first(spark, root).first().id == "7"
    before = report.answer_report(spark, root).collect()
    assert len(before) > 15
    arrive("users", ['{"login":"bob","followers":20}'], "second")
    assert questions.user_most_followers(spark, root).first()[:2] == ("bob", 20)
