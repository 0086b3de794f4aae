"""Corpus operators against brute force, round trips and held-out texts.

All texts, pages and vectors are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forgepulse.llm import byte_bpe, html_text, language, minhash, packing, quality, spots, vectors, warc, word_model

ODD = [None, "", " ", "a", "  a  b\n ", "\x00\x1c \x85", "word " * 3000, "x" * 3000, "you\u2019re 12 \U0001f600", "The\tcat, it's"]


def docs(spark, texts, **more):
    """A table of texts with a column whose name operators use themselves."""
    rows = [(i, t, "n", *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id bigint", "text string", "id string", *(f"{c} string" for c in more)]))


def prose(seed: int, words: list[str], n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(n))


EN = "the house is on hill and we walk to river with them every morning because water cold".split()
DE = "das haus steht auf dem berg und wir gehen jeden morgen zum fluss weil wasser kalt".split()


def test_encoding_equals_tiktoken_and_decodes_to_the_text(spark):
    ranks = byte_bpe.read_ranks(byte_bpe.tokenizer_file(byte_bpe.RANKS))
    known = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice(" \n\t\xa0a'.,st1\xe9") for _ in range(40)) for _ in range(300)]
    ids = docs(spark, texts).select("doc_id", "text", byte_bpe.encoder(spark)("text").alias("ids"))
    for r in ids.withColumn("back", byte_bpe.decoder(spark)("ids")).collect():
        assert r.ids == known.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()


def test_packing_keeps_every_token_once(spark):
    texts = ODD + [prose(i, EN, 300) for i in range(30)]
    source = [None if i % 5 == 0 else f"s{i % 3 and 1}" for i in range(len(texts))]
    found = packing.pack(docs(spark, texts, source=source), length=256, window_sequences=2, shard_windows=4).collect()
    tokenizer = Tokenizer.from_file(byte_bpe.tokenizer_file(packing.TOKENIZER))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END]
        own = sorted(pieces[i], key=lambda r: r.start)
        assert [x for r in own for x in np.frombuffer(bytes(r.ids), "<u4")] == want
        assert all(r.doc_tokens == len(want) for r in own) and own[0].start == 0
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows] == [sum(x.length for x in rows[:k]) for k in range(len(rows))]
        assert sum(r.length for r in rows) <= 256
    assert packing.pack(docs(spark, [], source=[])).count() == 0


def test_packing_mixes_sources_in_their_shares(spark):
    texts = [prose(i, EN, 50) for i in range(400)]
    source = ["big" if i % 4 else "small" for i in range(400)]
    rows = packing.pack(docs(spark, texts, source=source), length=128, window_sequences=16, shard_windows=2).orderBy("sequence_id", "offset").collect()
    first = rows[: len(rows) // 3]
    part = sum(r.length for r in first if source[r.doc_id] == "small") / sum(r.length for r in first)
    assert 0.18 < part < 0.32


def test_a_long_document_keeps_the_proportions(spark):
    texts = [prose(i, EN, 50) for i in range(400)] + [prose(1, EN, 9000)]
    source = ["small"] * 400 + ["long"]
    rows = packing.pack(docs(spark, texts, source=source), length=128, window_sequences=16, shard_windows=1).collect()
    total, long = defaultdict(int), defaultdict(int)
    for r in rows:
        window = r.sequence_id >> 24
        total[window] += r.length
        long[window] += r.length * (source[r.doc_id] == "long")
    whole = sum(long.values()) / sum(total.values())
    full = [w for w in total if total[w] > 1900]
    assert len(full) >= len(total) - 1 > 5
    assert all(abs(long[w] / total[w] - whole) < 0.01 for w in full)


ARTICLE = "".join(f"<p>{prose(i, EN, 30)}</p>" for i in range(3))


@pytest.mark.parametrize("page", [
    f"<nav><a href=/>Home</a></nav><article><h1>Hi &amp; ho</h1>{ARTICLE}<p>End.</article><footer>&copy; us</footer>",
    f"<div class='top-menu'><a href=/>Home</a></div><div><h1>Hi &#38; ho</h1>{ARTICLE}<p>End.</div><div class=comments><p>{prose(9, EN, 60)}</div>",
    f"<script>var a='<p>'</script><main><h1>Hi\n &amp;  ho</h1>{ARTICLE}<aside>{prose(8, EN, 40)}</aside><p>En<b>d</b>.</main><form>Name</form>",
])
def test_main_text_of_pages(page):
    assert html_text.main_text(page) == "\n".join(["Hi & ho", *(prose(i, EN, 30) for i in range(3)), "End."])


@pytest.mark.parametrize("page", [
    "<article>{0}<img class=social>{1}</article>",
    "<article>{0}<p class=notice>Please <b>log</b> in{1}</article>",
    "<html><head><title>x</title><meta name=a><body><div>{0}{1}</div>",
    "<head><title>x</title>{0}{1}",
    "<article>{0}<ul><li class=ad>Buy</ul>{1}</article>",
    "<div><div>{0}<span class=ad>Buy</div>{1}</div>",
    "<article>{0}<table><tr><td class=ad>Buy<tr class=ad><td>Buy</table>{1}</article>",
])
def test_skipped_elements_without_end_tag(page):
    parts = ARTICLE, ARTICLE.replace("</p>", "")
    assert html_text.main_text(page.format(*parts)).split("\n") == [prose(i, EN, 30) for i in (0, 1, 2) * 2]


@pytest.mark.parametrize("page", [
    "<article class='post has-comments'>{}</article>",
    "<article class='comments'>{}</article>",
    "<div class='content with-sidebar'>{}</div>",
    "<div class=sidebar><div class=widget>{}</div></div>",
    "<div class=sidebar><article>{}</article></div><div class=comments><p>" + prose(7, EN, 200) + "</div>",
])
def test_labels_alone_do_not_drop_the_article(page):
    header = "<header class=entry-header><h1>Title</h1></header>" if "<article" in page else "<h1>Title</h1>"
    assert html_text.main_text(page.format(header + ARTICLE)).split("\n") == ["Title", *(prose(i, EN, 30) for i in range(3))]


@pytest.mark.parametrize("label", ["comments", "post-comments", "site-footer", "related-posts"])
def test_labelled_asides_are_dropped(label):
    page = f"<div>{ARTICLE}<div class='x {label}'><article><p>{prose(7, EN, 40)}</article></div></div>"
    assert html_text.main_text(page).split("\n") == [prose(i, EN, 30) for i in range(3)]


@pytest.mark.parametrize("label", ["comments", "sidebar", "related-posts"])
@pytest.mark.parametrize("page", ["<article>{}</article>{}", "<div>{}</div>{}", "<article>{}{}</article>", "<main><div>{}</div>{}</main>"])
def test_asides_longer_than_the_article(label, page):
    aside = f"<div class={label}>" + "".join(f"<p>{prose(50 + i, EN, 60)}</p>" for i in range(9)) + "</div>"
    assert html_text.main_text(page.format(ARTICLE, aside)).split("\n") == [prose(i, EN, 30) for i in range(3)]


def test_articles_inside_one_another():
    inner = f"<article><p>{prose(60, EN, 200)}</p></article>"
    found = [prose(0, EN, 30), prose(1, EN, 30), prose(2, EN, 30), prose(60, EN, 200), "End."]
    for outer in ("article", "main"):
        assert html_text.main_text(f"<{outer}>{ARTICLE}{inner}<p>End.</p></{outer}>").split("\n") == found


def test_pages_without_text(spark):
    pages = docs(spark, [None, "", "<p", "<nav>x</nav>", "plain"])
    assert [r[0] for r in pages.orderBy("doc_id").select(html_text.extract_main_text("text")).collect()] == ["", "", "", "", "plain"]


def test_language_of_unseen_texts(spark):
    texts = [prose(i, (EN, DE)[i % 2], 5 + i) for i in range(80)]
    model = language.fit_languages(docs(spark, texts, lang=["en" if i % 2 == 0 else "de" for i in range(80)]))
    new = docs(spark, [prose(1000, EN, 20), prose(1001, DE, 20), "123 !", None, "", "\u043f\u0440\u0438\u0432\u0435\u0442 " * 9])
    found = [r[0] for r in new.orderBy("doc_id").select(language.identify(spark, model, F.col("text"))).collect()]
    assert [f.lang for f in found[:5]] == ["en", "de", "und", "und", "und"]
    assert [f.accepted for f in found] == [True, True, False, False, False, False]
    nothing = language.fit_languages(docs(spark, ["a"], lang=[None]))
    assert new.limit(1).select(language.identify(spark, nothing, F.col("text"))["lang"]).first()[0] == "und"


def test_learning_word_vectors_takes_no_more_memory_for_more_texts():
    def peak(n: int) -> int:
        texts = pa.array(["some words of a text " * 100] * n)
        tracemalloc.start()
        quality._word_vectors(texts, np.random.default_rng(0))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(4000) < 1.1 * peak(1000)


def test_quality_of_unseen_texts(spark):
    def text(i):
        good = prose(i, EN, 40)
        return good if i % 2 else " | ".join(good.split())

    rows = docs(spark, [text(i) for i in range(300)])
    labels = rows.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    model = quality.fit_quality(rows, labels)
    new = docs(spark, [text(i) for i in range(1000, 1040)] + [None, ""])
    scores = [r[0] for r in new.orderBy("doc_id").select(quality.quality(spark, model, F.col("text"))).collect()]
    assert all((s >= quality.GOOD) == bool(i % 2) for i, s in enumerate(scores[:40]))
    assert scores[40] == scores[41] and 0 <= scores[40] <= 1
    assert quality.fit_quality(rows, labels.where("false")).predict(pa.array(["x"]))[0] == pytest.approx(0.5)


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    size = min(5, len(words))
    counts = Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1)) if words else {}
    return {(s, i) for s, n in counts.items() for i in range(n)}


def similar_groups(texts):
    """The smallest index each text is linked to, by comparing all with all."""
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            same = len(one & other) >= 0.8 * len(one | other) if one and other else (texts[a] or "") == (texts[b] or "")
            if same:
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return [top(i) for i in range(len(texts))]


def edited(text, changes, rng):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_near_copies_match_brute_force(spark):
    rng = random.Random(5)
    base = [prose(i, [f"w{k}" for k in range(500)], 120) for i in range(12)]
    texts = base + [edited(b, changes, rng) for b in base for changes in (0, 1, 2, 4, 8)]
    texts += [None, "", "...", "one two", "One  two!"]
    found = {r.doc_id: r for r in minhash.near_duplicates(docs(spark, texts)).collect()}
    assert [found[i].group_id for i in range(len(texts))] == similar_groups(texts)
    assert all(r.kept == (r.doc_id == r.group_id) for r in found.values())


def test_near_copies_that_only_link_to_few_of_a_large_group(spark):
    rng = random.Random(6)
    base = prose(1, [f"w{k}" for k in range(500)], 150)
    texts = [edited(base, 5, rng) for _ in range(150)]
    texts = [edited(texts[0], 8, rng), *texts, edited(texts[1], 8, rng)]  # seldom similar to the ends of a band
    texts[1:1] = [edited(t, 3, rng) for t in texts[1:100:3]]
    found = {r.doc_id: r.group_id for r in minhash.near_duplicates(docs(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == similar_groups(texts)


def test_near_copies_in_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 7)
    rng = random.Random(8)
    base = prose(1, [f"w{k}" for k in range(500)], 150)
    texts = [edited(base, changes, rng) for changes in (1, 2, 3, 4) for _ in range(25)]
    texts += [edited(t, 3, rng) for t in texts[50::2]]
    found = {r.doc_id: r.group_id for r in minhash.near_duplicates(docs(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == similar_groups(texts)


def test_near_copies_far_apart_in_a_band_are_linked():
    texts = [prose(i, [f"w{k}" for k in range(500)], 60) for i in range(100)]
    texts.append(edited(texts[0], 1, random.Random(9)))
    ids = pa.array(range(len(texts)), pa.int64())
    rows = pa.record_batch([ids, pa.array(texts)], names=["id", "text"])
    marks, regions = next(minhash._marks(iter([rows]))), next(minhash._regions(iter([rows])))
    none = pa.array([0] * len(texts), pa.int64())
    columns = {"id": ids, "part": ids, "block": none, "one": none, "two": none, "sketch": marks["sketch"], "regions": regions["regions"]}
    assert minhash._joining(0.8)(pa.table(columns)).to_pylist() == [{"a": 0, "b": 100}]


def test_near_copies_of_no_documents(spark):
    assert minhash.near_duplicates(docs(spark, [])).count() == 0


def test_signatures_estimate_similarity():
    regions = np.random.default_rng(0).integers(0, 2**63, 600).astype(np.uint64)
    a, b = minhash.signature(regions[:400], 4000), minhash.signature(regions[100:], 4000)
    assert (a == b).mean() == pytest.approx(300 / 600, abs=0.04)


def test_word_scores_match_counting(spark):
    texts = [*ODD, *(prose(i, EN + ["River", "r\xc9x"], 30) for i in range(40))]
    rows = docs(spark, texts)
    learn = rows.where("doc_id % 3 != 0")
    found = {r.doc_id: r for r in word_model.score_texts(rows, learn).collect()}
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)), None] for t in texts]
    counts = Counter(w for i, ws in enumerate(tokens) if i % 3 for w in ws)
    total = sum(counts.values())
    for i, ws in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws)
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_word_scores_with_a_word_of_one_letter_before_the_next_text(spark):
    learn = docs(spark, ["a", "b"]).coalesce(1).union(docs(spark, ["a b"]))
    (found,) = word_model.score_texts(docs(spark, ["a b"]), learn).collect()
    assert (found.n_tokens, found.n_known, found.train_tokens) == (3, 3, 7)
    assert found.base_score == pytest.approx(math.log10(2.5 * 2.5 * 3.5 / (7 + 0.5 * 4) ** 3))


def test_word_scores_without_training_text(spark):
    texts = docs(spark, ["a b", None, " A\n"])
    rows = word_model.score_texts(texts, texts.where("false")).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == [(3, 0, 0, 0.0, 0.0), (1, 0, 0, 0.0, 0.0), (2, 0, 0, 0.0, 0.0)]


def test_class_probabilities_sum_to_one():
    weights = np.random.default_rng(0).normal(size=(1 << word_model.BITS, word_model.CLASSES))
    assert np.exp(word_model.log_probabilities(weights, np.arange(50))).sum(1) == pytest.approx(1)


def test_class_scores_of_many_contexts():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(1 << word_model.BITS, word_model.CLASSES)).astype(np.float32)
    contexts, classes = rng.integers(0, word_model.CLASSES**3, 20_000), rng.integers(0, word_model.CLASSES, 20_000)
    found = word_model.class_scores(weights, contexts, classes)
    assert found == pytest.approx(word_model.log_probabilities(weights, contexts)[np.arange(20_000), classes])


def test_the_word_model_gets_few_texts_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    with word_model._small_batches(spark):
        found = spark.range(0, 5000, 1, 1).mapInArrow(sizes, "n bigint").collect()
    assert [r.n for r in found] == [word_model.SLICE_TEXTS] * 5


def test_word_probabilities_sum_to_one_in_each_class():
    forks = word_model.plant(np.arange(1.0, 41), np.arange(40) % 3)
    weights = np.random.default_rng(0).normal(size=1 << 16)
    before = (5 << 2 * word_model.ID_BITS) + (7 << word_model.ID_BITS)
    gained = np.exp(word_model.gains(forks, weights, before + np.arange(40)))
    for c in range(3):
        mass = np.arange(1.0, 41)[c::3]
        assert (mass / mass.sum() * gained[c::3]).sum() == pytest.approx(1)


def test_word_scores_depend_on_the_words_before(spark):
    rng = random.Random(2)
    nouns = [f"wa{k}" for k in range(60)]  # all of one class
    learn = [" ".join(x for k in rng.choices(range(30), k=40) for x in (nouns[k], nouns[k + 30])) for _ in range(100)]
    right = " ".join(f"{nouns[k]} {nouns[k + 30]}" for k in range(20, 30))
    swapped = " ".join(f"{nouns[k]} {nouns[79 - k]}" for k in range(20, 30))
    found = {r.doc_id: r for r in word_model.score_texts(docs(spark, [right, swapped]), docs(spark, learn)).collect()}
    assert found[0].base_score == pytest.approx(found[1].base_score)
    assert found[0].score > found[1].score + 5


def test_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LIST_SIZE", 20)
    monkeypatch.setattr(vectors, "BLOCK", 15)
    rng = np.random.default_rng(3)
    x = np.repeat(rng.normal(size=(30, 16)), 5, 0) + rng.normal(size=(150, 16)) * 0.25
    x[10:20] = x[10]
    rows = [(i, [float(v) for v in r], i % 2, 0) for i, r in enumerate(x)]
    rows += [(200, None, 0, 0), (201, [0.0] * 16, 0, 0), (202, [float("nan")] + [1.0] * 15, 0, 0), (203, rows[0][1], None, 0), (204, [1.0], 0, 0)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, id int")
    found = {r.vec_id: r for r in vectors.near_vectors(table).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= vectors.SIMILAR) & (np.arange(150)[:, None] % 2 == np.arange(150) % 2)
    lead = vectors._forest(*np.nonzero(near), 150)
    assert [found[i].n_links for i in range(150)] == (near.sum(1) - 1).tolist()
    assert [found[i].component_id for i in range(150)] == lead.tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(200, 205))
    assert vectors.near_vectors(table.where("false")).count() == 0


def test_vectors_of_several_lengths(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0, 0.0]), (4, [0.0, 1.0, 0.0]), (5, [0.0, 3.0, 0.1]), (6, [5.0]), (7, [])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id bigint, embedding array<double>, label string")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(table).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (0, 6), 7: (0, 7)}


def test_fingerprints_follow_the_text(spark):
    texts = [prose(i, EN + [f"w{k}" for k in range(90)], 400) for i in range(6)]
    texts += [texts[0], None, "", texts[1] + " the end"]
    rows = spots.with_next(docs(spark, texts).withColumn("s", spots.signatures(F.col("text"))), "doc_id", ["text", "s"])
    found = {r.doc_id: r for r in rows.withColumn("like", spots.likeness(F.col("s"), F.col("next_s"))).collect()}
    assert all(found[i].next_text == texts[i - 1] for i in range(len(texts)))
    assert found[0].s == found[6].s and found[7].s == found[8].s and found[1].s != found[2].s
    for r in found.values():
        a, b = set(r.s), set(r.next_s)
        assert r.like == pytest.approx(len(a & b) / len(a | b))
    assert len(set(found[1].s) & set(found[9].s)) > 0.8 * len(found[1].s)


@pytest.mark.parametrize("least", [0.3, 0.8, 1.0])
def test_similar_pairs_match_brute_force(spark, monkeypatch, least):
    monkeypatch.setattr(spots, "HOT", 7)
    rng = random.Random(4)
    sets = [sorted(rng.sample(range(60), rng.randrange(1, 25))) for _ in range(60)]
    sets += [sorted({*s, *rng.sample(range(60, 90), k)} - {*s[:k]}) for s in sets for k in (0, 1, 2)]
    sets += [list(range(k, 15 + k)) for k in range(5)] + [list(range(12)), list(range(15))]  # exactly 0.8 alike
    rows = spark.createDataFrame(list(enumerate(sets)), "id int, chains array<int>")
    first = {}
    for i, s in enumerate(sets):
        first.setdefault(tuple(s), i)
    want = {(first[tuple(s)], i): 1.0 for i, s in enumerate(sets) if first[tuple(s)] != i}
    for s, a in first.items():
        for t, b in first.items():
            like = len({*s} & {*t}) / len({*s} | {*t})
            if a < b and like >= least:
                want[a, b] = like
    found = spots.similar_pairs(rows, "id", "chains", least).collect()
    assert len(found) == len(want) and {(r.a, r.b): r.likeness for r in found} == pytest.approx(want)


def test_archive_records_refer_to_their_response(spark):
    page = "<title>A &amp; b</title><body><a href='/x?a=1&amp;b=2'>go</a><p>Text \xe9</p>"
    rows = [("urn:1", "http://a/", "2026-03-01T00:00:00Z", "HTTP/1.1 200 OK", page, "sha1:X"), ("urn:2", None, None, None, None, None)]
    names = ["record_id", "target_uri", "date", "http_headers", "payload", "payload_digest"]
    found = warc.derived_records(spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))).collect()
    metadata, text = (r for r in found if r.refers_to == "urn:1")
    assert metadata.block == "title: A & b\r\ntext-length: 9\r\nhttp-header: HTTP/1.1 200 OK\r\noutlink: /x?a=1&b=2\r\n"
    assert text.block == "go\nText \xe9"
    assert text.content_length == len(text.block.encode()) and text.block_digest == warc.digest(text.block.encode())
    assert "WARC-Refers-To: <urn:1>" in text.header and text.source_digest == "sha1:X"
    assert len({r.record_id for r in found}) == 4
