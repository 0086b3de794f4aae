"""Periodic runs against a plain search for every period. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa

from forgepulse.llm.word_runs import _slice, collapse_runs, run_report


def plain_runs(words):
    """Every run, found by comparing all words for each period."""
    best = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                best.setdefault((i, j + q - i), q)
            i = max(i + 1, j)
    return sorted((*place, q) for place, q in best.items())


def without_repeats(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_text(rnd):
    words = [rnd.choice("abc"[: rnd.choice([1, 2, 3])]) for _ in range(rnd.choice([0, 1, 5, 6, 20, 60, 300]))]
    while words and rnd.random() < 0.6:
        at, period = rnd.randrange(len(words)), rnd.randrange(1, 12)
        part = words[at : at + period]
        words[at : at + 80] = (part * 80)[: rnd.randrange(80)]
    return words


def test_runs_equal_a_plain_search():
    rnd = random.Random(11)
    for _ in range(150):
        texts = [made_up_text(rnd) for _ in range(rnd.randrange(1, 10))]
        spaced = [rnd.choice(["", "\n "]) + rnd.choice([" ", "\t\v"]).join(w) + rnd.choice(["", " "]) for w in texts]
        runs, collapsed = _slice(pa.array([*spaced, None], pa.string()))
        for words, found, text in zip([*texts, []], runs.to_pylist(), collapsed.to_pylist()):
            want = plain_runs(words)
            assert [(r["start"], r["length"], r["period"]) for r in found] == want
            assert text == without_repeats(words, want)


def test_report_and_odd_rows(spark):
    many = "x " * 30_000 + "end"
    texts = {1: "a b " * 6, 2: None, 3: "", 4: "A a A a A a A a", 5: "a A", 6: "p p p p p p q q q q q q", 7: many, None: "é é é é é é"}
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()] + [(1, texts[1], 1, "x")], "doc_id int, text string, id int, runs string")
    rows = run_report(docs).collect()
    assert len(rows) == 9 and rows[0] == rows[8]
    got = {r.doc_id: r for r in rows}
    none = hashlib.sha256(b"").hexdigest()
    assert tuple(got[1])[1:] == (1, 0, 12, 2, 6000, hashlib.sha256(b"0,12,2\n").hexdigest(), hashlib.sha256(b"a b").hexdigest())
    assert tuple(got[2])[1:] == tuple(got[3])[1:] == (0, None, None, None, None, none, none)
    assert (got[4].n_runs, got[4].period, got[5].n_runs) == (1, 2, 0)
    assert (got[6].n_runs, got[6].start, got[6].exponent_milli) == (2, 0, 6000)
    assert (got[7].n_runs, got[7].length, got[7].collapsed_sha256) == (1, 30_000, hashlib.sha256(b"x end").hexdigest())
    assert got[None].collapsed_sha256 == hashlib.sha256("é".encode()).hexdigest()
    assert collapse_runs(docs.where("false")).collect() == []
