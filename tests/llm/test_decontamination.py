"""Benchmark passages against a search word by word. All texts are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from forgepulse.llm.decontamination import benchmark_passages, contamination_report, without_benchmark

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower())


def plain_search(text, items, window=10):
    doc, hit, found = words(text), set(), set()
    for item, other in items:
        passage = words(other)
        n = min(window, len(passage))
        for a in range(len(passage) - n + 1) if n else ():
            for b in range(len(doc) - n + 1):
                if doc[b : b + n] == passage[a : a + n]:
                    hit.update(range(b, b + n))
                    found.add(item)
    return len(doc), hit, found


def made_up(rnd):
    few = ["a", "B", "b", "é", "x1"][: rnd.choice([1, 2, 5])]
    return rnd.choice([None, "", " - "] + 9 * [rnd.choice([" ", "; "]).join(rnd.choice(few) for _ in range(rnd.choice([1, 3, 9, 10, 12, 40])))])


@pytest.mark.parametrize("block", [10**6, 200])
def test_passages_equal_a_plain_search(spark, block):
    rnd = random.Random(block)
    items = [(k, made_up(rnd)) for k in range(30)] + [(3, "one more item with the same id")]
    texts = [made_up(rnd) for _ in range(60)] + [f"b {t} b" for _, t in items]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id bigint, text string, items string")
    got = benchmark_passages(docs, spark.createDataFrame(items, "item_id bigint, text string"), block_characters=block)
    rows = {r.doc_id: r for r in got.collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        n, hit, found = plain_search(text, items)
        assert (rows[k].n_words, set(rows[k]["items"]), len(rows[k]["items"])) == (n, found, len(found))
        places = [i for p in rows[k].passages for i in range(p.start, p.end)]
        assert sorted(hit) == places


def test_report_and_clean_documents(spark, tmp_path):
    passage = "the quick brown fox jumps over the lazy dog again and again"
    docs = [(1, f"It said: {passage.upper()}!"), (2, passage.replace("fox", "cat")), (3, None), (4, "Short one"), (5, "short  ONE here " * 5000)]
    items = [(10, passage), (9, "short one"), (2, passage + " today"), (7, None), (8, ""), (None, "short one")]
    tables = {"documents": spark.createDataFrame(docs, "doc_id bigint, text string"),
              "benchmark": spark.createDataFrame(items, "item_id bigint, text string")}
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r.doc_id: tuple(r)[1:4] + (r.contaminated,) for r in contamination_report(spark, str(tmp_path)).collect()}
    assert got == {1: (14, 12, 2, True), 2: (12, 0, 0, False), 3: (0, 0, 0, False), 4: (2, 2, 1, True), 5: (15000, 10000, 1, True)}
    clean = without_benchmark(tables["documents"], tables["benchmark"])
    assert sorted(map(tuple, clean.collect())) == [docs[1], docs[2]]
    assert benchmark_passages(tables["documents"], tables["benchmark"].where("false")).where("size(passages) > 0").collect() == []
    assert benchmark_passages(tables["documents"].where("false"), tables["benchmark"]).collect() == []
