"""Typing rules: counters, times, payload decoding and message parsing.

Every record here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from forgepulse.functions.parsing import decode_payload, stored_counter, unwrap_number, utc_time, wire_counter
from forgepulse.operators import parse
from forgepulse.plans import messages as plans
from tests.builders import messages, table_folder


def _column(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_stored_counter_accepts_only_plain_integers(spark):
    values = ["7", "-3", "007", "12\n", " 4", "+3", "1.9", "12e3", "NaN", "-", "", "x",
              "9223372036854775807", "9223372036854775808", None]
    got = _column(spark, values, stored_counter)
    assert got == [7, -3, 7, None, None, None, None, None, None, None, None, None,
                   9223372036854775807, None, None]


def test_numeric_order_not_text_order(spark):
    got = _column(spark, ["9", "10"], stored_counter)
    assert max(got) == 10


def _counter(spark, raw, fn):
    return _column(spark, raw, lambda c: fn(F.parse_json(c)))


def test_wire_counter_forms(spark):
    raw = ['{"$numberInt":"7"}', "7", '{"$numberLong":"3000000000"}', '{"$numberInt":"x"}', "1.9", "7.0", "1e3", "true",
           "null", None, '{"other":"5"}', '{"$numberInt":7}', '"12"', '"x"', "[7]", "9223372036854775808"]
    want = [7, 7, 3000000000, None, None, None, None, None, None, None, None, 7, 12, None, None, None]
    assert _counter(spark, raw, wire_counter) == want


def test_a_string_that_looks_wrapped_is_a_string(spark):
    quoted = [json.dumps('{"$numberInt": "5"}'), json.dumps('{"$numberLong":"5"}')]
    assert _counter(spark, quoted, wire_counter) == [None, None]
    assert _counter(spark, quoted, unwrap_number) == ['{"$numberInt": "5"}', '{"$numberLong":"5"}']
    rows = messages(spark, ['{"full_name":"a/b","stargazers_count":%s}' % q for q in [*quoted, "7.0", "7.9", "null"]] + ["{", "[1]"])
    assert [r.stars for r in parse.normalize_repos(rows).collect()] == [None] * 7
    root = table_folder(repo_messages=rows)
    got = plans.unwrap_number(spark, root).orderBy("msg_offset").collect()
    assert [r.stars_text for r in got] == ['{"$numberInt": "5"}', '{"$numberLong":"5"}', "7.0", "7.9", None, None, None]


def test_unwrap_number_does_not_validate(spark):
    raw = ['{"$numberInt":"x"}', "7.9", "true", '{"$numberLong":"12"}', None]
    assert _counter(spark, raw, unwrap_number) == ["x", "7.9", "true", "12", None]


def test_times_are_strict_and_zone_independent(spark):
    texts = ["2026-03-01T10:00:00Z", "2026-02-30T10:00:00Z", "2026-03-01T24:00:00Z",
             "2026-03-01T10:00:00Z\n", "2026-03-07 25:61:00", "", "2024-02-29T23:59:59Z", None]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        secs = [r[0] for r in df.select(F.unix_seconds(utc_time("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    utc = dt.timezone.utc
    assert secs == [
        int(dt.datetime(2026, 3, 1, 10, tzinfo=utc).timestamp()), None, None, None, None, None,
        int(dt.datetime(2024, 2, 29, 23, 59, 59, tzinfo=utc).timestamp()), None,
    ]


def test_decode_replaces_invalid_bytes(spark):
    rows = [(bytearray(b"ab\xffcd"),), (bytearray("ñ\n".encode()),)]
    df = spark.createDataFrame(rows, "b binary")
    got = [r[0] for r in df.select(decode_payload("b")).collect()]
    assert got == ["ab�cd", "ñ\n"]


EVENT_OK = ('{"id":"11","type":"PushEvent","actor":{"login":"alder"},"repo":{"name":"alder/kiln"},'
            '"payload":{"size":{"$numberInt":"1"},"commits":[{"sha":"a1"}]},"created_at":"2021-01-02T00:00:00Z"}\n')


def test_malformed_messages_give_null_rows(spark):
    values = [EVENT_OK, '{"id":"12","type":"Push', "\n", "null", '[{"id":"13"}]', EVENT_OK]
    rows = parse.normalize_events(messages(spark, values)).collect()
    assert len(rows) == 6
    assert rows[0]["id"] == "11" and rows[0]["size"] == 1 and rows[0]["username"] == "alder"
    assert rows[0]["created_at"] == dt.datetime(2021, 1, 2)
    for r in rows[1:5]:
        assert all(v is None for v in r)
    assert rows[5] == rows[0]


def test_repo_flag_and_look_alikes(spark):
    values = [
        '{"name":"kiln","full_name":"alder/kiln","forks":{"$numberInt":"99"},"forks_count":{"$numberInt":"4"},'
        '"watchers":9,"watchers_count":"2","has_wiki":true}',
        '{"full_name":"birch/loom","has_wiki":"yes","size":{"$numberInt":"0"}}',
        '{"full_name":"birch/mill"}',
    ]
    rows = parse.normalize_repos(messages(spark, values)).collect()
    assert (rows[0]["name"], rows[0]["forks"], rows[0]["watchers"], rows[0]["has_wiki"]) == ("alder/kiln", 4, 2, True)
    assert (rows[1]["has_wiki"], rows[1]["size"]) == (None, 0)
    assert rows[2]["has_wiki"] is None


def test_user_counters_and_escapes(spark):
    values = ['{"login":"J\\u00f6rg","public_repos":{"$numberInt":"10"},"followers":40,'
              '"following":{"$numberLong":"3000000000"},"public_gists":5,"created_at":"2020-01-01T00:00:00Z"}']
    r = parse.normalize_users(messages(spark, values)).collect()[0]
    assert (r["username"], r["repositories"], r["followers"], r["following"]) == ("Jörg", 10, 40, 3000000000)


def test_parse_records_type_rules(spark):
    values = ['{"login":"alder","type":{"x":1},"site_admin":"true","created_at":7,"updated_at":["a"]}',
              '{"login":"birch","type":"User","site_admin":false}', "null"]
    rows = parse.parse_records(messages(spark, values), parse.USER_PROFILE).collect()
    assert tuple(rows[0]) == ("alder", None, None, "7", None)
    assert tuple(rows[1]) == ("birch", "User", False, None, None)
    assert all(v is None for v in rows[2])


def test_flatten_fields_keeps_only_text(spark):
    values = ['{"actor":{"login":"alder","display_login":5},"repo":{"name":"alder/kiln"},'
              '"payload":{"ref":"refs/heads/main","action":null}}',
              '{"actor":"alder","repo":{"name":["x"]}}']
    rows = parse.flatten_fields(messages(spark, values), parse.EVENT_FIELDS).collect()
    assert tuple(rows[0]) == ("alder", None, "alder/kiln", "refs/heads/main", None)
    assert all(v is None for v in rows[1])


def test_wrong_nested_type_nulls_only_that_field(spark):
    values = ['{"id":"5","type":"PushEvent","actor":"alder","repo":{"name":"a/b"},"payload":[1],'
              '"created_at":"2026-03-01T10:00:00Z"}']
    r = parse.normalize_events(messages(spark, values)).collect()[0]
    assert (r["id"], r["type"], r["username"], r["repo"], r["size"]) == ("5", "PushEvent", None, "a/b", None)
    assert r["created_at"] == dt.datetime(2026, 3, 1, 10)


def test_reads_the_ingest_key_layout(spark, tmp_path):
    from forgepulse.sources.tables import read_ingest_layout, typed_stored

    # Made-up rows in the capitalised JSON key layout.
    lines = [
        '{"ID":"11","Type":"PushEvent","Repo":"alder/kiln","created_at":"2021-01-02T00:00:00Z","User":"alder","Size":"1"}',
        '{"ID":"12","Type":"WatchEvent","Repo":"birch/loom","created_at":"2021-01-03T00:00:00Z","User":"birch"}',
        "{}",
    ]
    (tmp_path / "part-0.json").write_text("\n".join(lines) + "\n")
    df = typed_stored(read_ingest_layout(spark, str(tmp_path), "events"), "events")
    rows = [tuple(r) for r in df.orderBy("id").collect()]
    assert rows[1:] == [
        ("11", "PushEvent", "alder", "alder/kiln", 1, dt.datetime(2021, 1, 2)),
        ("12", "WatchEvent", "birch", "birch/loom", None, dt.datetime(2021, 1, 3)),
    ]
    assert all(v is None for v in rows[0])
