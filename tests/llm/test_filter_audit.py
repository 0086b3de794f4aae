"""The effect of filters against applying them in every order. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from forgepulse.llm.filter_audit import AUDIT, audit_orders, count_failures, removal_intervals


def failed(text, copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
             re.search(r"[#$%&*|]", text), copy)
    return "".join(letter for letter, f in zip("ABCDE", fails) if f)


def apply_all(docs):
    """All rows of the audit by removing documents filter by filter. ``docs`` are part,
    failed filters, good and toxic."""
    want = {}
    for part in {d[0] for d in docs}:
        mine, removed_in_all = [d for d in docs if d[0] == part], Counter()
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                removed_in_all[f] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in d[1] for d in mine) - len(gone), sum(d[1] == f for d in mine),
                    sum(d[2] for d in gone), sum(d[3] for d in gone)]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(removed_in_all[order[step - 1]])
    return want


def test_audit_equals_applying_the_filters(spark):
    rnd = random.Random(2)
    long = " ".join(f"w{i}" for i in range(60))
    texts = ["", None, long, long + " $", "Short TEXT", "same " * 70, "SAME " * 70 + "|", long.upper(), "x y " * 60]
    docs = [(i, rnd.choice(texts), rnd.choice(["web", "", None, "Web"]), "x") for i in rnd.sample(range(1000), 120)] + [(None, long, "web", "x")]
    labels = [(i, rnd.choice([0, 1, None]), rnd.choice([0, 1, None])) for i, *_ in docs[:90] if i] * 2 + [(None, 1, 1)]
    first, rows = {}, []
    marks = {i: (q == 1, t == 1) for i, q, t in labels if i is not None}
    for i, text, *_ in sorted(docs, key=lambda d: (d[0] is None, d[0])):
        first.setdefault(text or "", i)
    for i, text, source, _ in docs:
        rows.append((source or "", failed(text or "", first[text or ""] != i), *marks.get(i, (False, False))))
    failures = count_failures(spark.createDataFrame(docs, "doc_id bigint, text string, source string, good string"),
                              spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    got = audit_orders(failures)
    assert {tuple(r)[:3]: list(r)[3:] for r in got.collect()} == apply_all(rows)
    assert got.schema.simpleString() == spark.createDataFrame([], AUDIT).schema.simpleString()
    assert audit_orders(failures.where("false")).collect() == []


def test_intervals_cover_each_order_once():
    for filters in (1, 3, 5):
        orders = list(permutations(range(filters)))
        seen = Counter()
        for mask, step, start, end in removal_intervals(filters):
            for rank in range(start, end):
                seen[mask, rank] += 1
                assert next(k for k, f in enumerate(orders[rank]) if mask >> f & 1) == step
        assert set(seen.values()) == {1} and len(seen) == len(orders) * (2**filters - 1)
