"""Documents that hold passages of a benchmark, found through suffix arrays.

Each task takes its documents in shards and sorts the places of a shard by the words
that follow them. Every suffix of a benchmark item that is long enough to count is
then looked up by binary search, which gives all places in the shard where its first
words occur verbatim. The places are sorted only as deep as a search looks.

Documents are read once and not shuffled. The benchmark is sent to the tasks in
blocks of bounded size, so it may be of any size; each block reads the documents again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.words import WORDS, text_buffer, word_hashes

WINDOW = 10  # words
SHARD_BYTES = 6_000_000
BLOCK_CHARACTERS = 5_000_000
#: Stands between documents and sorts before all words; no word has this hash but by chance.
BORDER = np.uint64(0)
FOUND = "n_words bigint, passages array<struct<start: bigint, end: bigint>>, items array<{item}>"


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The places of ``text`` sorted by the ``depth`` words from each on.

    Places are sorted by one word first and then by three times as many in each round,
    through the ranks of the places that follow. Only places that are still tied are
    sorted again. The end of the text sorts before everything.
    """
    order = np.argsort(text, kind="stable")
    change = np.concatenate([[True], text[order][1:] != text[order][:-1]])
    known = 1
    while True:
        rank = np.zeros(len(text) + 2 * known, np.int64)
        rank[order] = np.maximum.accumulate(np.where(change, np.arange(1, len(text) + 1), 0))
        tied = ~change
        tied[:-1] |= ~change[1:]
        if known >= depth or not tied.any():
            return order
        slots = np.flatnonzero(tied)
        at = order[slots]
        # Tied places share a rank, so it is enough to sort within it.
        second, third = rank[at + known], rank[at + 2 * known]
        by = np.lexsort((third, second, rank[at]))
        at, second, third = at[by], second[by], third[by]
        order[slots] = at
        first = rank[at]
        fresh = np.ones(len(at), bool)
        fresh[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1]) | (third[1:] != third[:-1])
        change[slots] = fresh
        known *= 3


def search(text: np.ndarray, order: np.ndarray, words: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``starts`` in ``words`` the range of ``order`` whose places have the
    same ``length`` words."""
    padded = np.concatenate([text, np.full(length, BORDER)])

    def bound(after: bool) -> np.ndarray:
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(order))
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            place, want = order[middle], starts[open_]
            right = np.full(len(open_), after)  # equal in all words
            todo = np.arange(len(open_))
            for k in range(length):
                a, b = padded[place[todo] + k], words[want[todo] + k]
                right[todo[a != b]] = (a < b)[a != b]
                todo = todo[a == b]
                if not len(todo):
                    break
            low[open_[right]] = middle[right] + 1
            high[open_[~right]] = middle[~right]
        return low

    return bound(False), bound(True)


class Benchmark:
    """The distinct windows of a block of items and which items hold each of them.

    ``windows`` has for each length its windows' starts in ``words`` and the set of
    items that each belongs to; ``sets`` holds these sets, each once.
    """

    def __init__(self, texts: pa.Array, window: int) -> None:
        data, at = text_buffer(texts)
        self.words, first = word_hashes(data, at, WORDS)
        owners: dict[bytes, tuple[int, int, set[int]]] = {}
        for item, (a, b) in enumerate(zip(first, first[1:])):
            size = min(window, b - a)
            for start in range(a, b - size + 1) if size else ():
                owners.setdefault(self.words[start : start + size].tobytes(), (start, size, set()))[2].add(item)
        numbers: dict[tuple[int, ...], int] = {}
        by_size: dict[int, list[tuple[int, int]]] = {}
        for start, size, items in owners.values():
            by_size.setdefault(int(size), []).append((start, numbers.setdefault(tuple(sorted(items)), len(numbers))))
        self.sets = [np.array(s) for s in numbers]
        self.windows = {size: np.array(found).T for size, found in by_size.items()}


def _shard(texts: pa.Array, bench: Benchmark) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Per text its number of words and passages, and pairs of a text and an item in it."""
    data, at = text_buffer(texts)
    words, first = word_hashes(data, at, WORDS)
    n = len(at) - 1
    begin = first + np.arange(n + 1)  # with a border behind each text
    text = np.full(len(words) + n, BORDER)
    text[np.arange(len(words)) + np.repeat(np.arange(n), np.diff(first))] = words
    order = suffix_array(text, max(bench.windows, default=0)) if len(bench.windows) and len(text) else text[:0].astype(np.int64)
    change, pairs = np.zeros(len(text) + 1, np.int64), [np.zeros(0, np.int64)]
    for length, (starts, sets) in bench.windows.items():
        low, high = search(text, order, bench.words, starts, length)
        count = high - low
        # Ranges of different windows never overlap, so there are no more places than words.
        place = order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
        np.add.at(change, place, 1)
        np.add.at(change, place + length, -1)
        owner = np.searchsorted(begin, place, "right") - 1
        pairs.append(np.unique(owner * len(bench.sets) + np.repeat(sets, count)))
    owner, which = np.divmod(np.unique(np.concatenate(pairs)), max(1, len(bench.sets)))
    items = [bench.sets[s] for s in which]
    owner = np.repeat(owner, [len(s) for s in items])
    pairs = np.unique(np.stack([owner, np.concatenate([np.zeros(0, np.int64), *items])], 1).astype(np.int64), axis=0)

    hit = np.concatenate([[0], np.cumsum(change) > 0, [0]]).astype(np.int8)
    start, end = np.flatnonzero(np.diff(hit) > 0), np.flatnonzero(np.diff(hit) < 0)
    owner = np.searchsorted(begin, start, "right") - 1
    fields = [pa.array(start - begin[owner]), pa.array(end - begin[owner])]
    passages = pa.StructArray.from_arrays(fields, names=["start", "end"])
    passages = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)), passages)
    return np.diff(first), passages, pairs[:, 0], pairs[:, 1]


def _finder(bench: object, ids: pa.Array):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)) // SHARD_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(size)) + 1), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    part = batch.slice(a, b - a)
                    n_words, passages, owner, item = _shard(part["text"], bench.value)
                    ends = np.searchsorted(owner, np.arange(b - a + 1)).astype(np.int32)
                    items = pa.ListArray.from_arrays(pa.array(ends), ids.take(pa.array(item)))
                    yield pa.RecordBatch.from_arrays([part["id"], pa.array(n_words), passages, items], names=["id", "n_words", "passages", "items"])

    return find


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
    item_text: str = "text", window: int = WINDOW, block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``passages`` (the stretches of words
    that are in a benchmark item too, ``start`` to the word before ``end``, counted
    from 0) and ``items``, the ids of the items they come from, in no order.

    A passage is made of windows: ``window`` words in a row, or all words of an item
    that has fewer. Words are runs of letters, digits and non-ASCII characters without
    regard to ASCII case. Null texts and those without a word hold and match nothing.
    Ids of documents must not repeat; items without an id are left out, and items that
    repeat are named once.
    """
    spark = docs.sparkSession
    kind, item_kind = (d.schema[c].dataType.simpleString() for d, c in ((docs, doc_id), (benchmark, item_id)))
    items = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).dropna()
    blocks = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_characters))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    found = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).toArrow()
        ids = block["id"].combine_chunks()
        bench = spark.sparkContext.broadcast(Benchmark(block["text"], window))
        found.append(texts.mapInArrow(_finder(bench, ids), f"id {kind}, {FOUND.format(item=item_kind)}"))
    if blocks > 1:
        both = reduce(DataFrame.unionByName, found).groupBy("id").agg(
            F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("passages"))).alias("passages"),
            F.flatten(F.collect_list("items")).alias("items"),
        )
        found = [both.withColumn("passages", F.expr(MERGED))]
    return found[0].withColumn("items", F.array_distinct("items")).withColumnRenamed("id", doc_id)


#: Sorted passages, with those that touch or overlap joined.
MERGED = """aggregate(passages, cast(array() as array<struct<start: bigint, end: bigint>>), (done, p) ->
    if(size(done) > 0 and element_at(done, -1).end >= p.start,
       concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, p.end)))),
       concat(done, array(p))))"""


def without_benchmark(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", **options: object) -> DataFrame:
    """The documents that hold no passage of the benchmark; see ``benchmark_passages``."""
    affected = benchmark_passages(docs, benchmark, doc_id, **options).where(F.size("passages") > 0)
    return docs.join(affected.select(doc_id), doc_id, "left_anti").select(docs.columns)


def contamination_report(spark, sf_dir: str) -> DataFrame:
    """Per document how many of its words are benchmark passages, and of which items."""
    docs, benchmark = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    found = benchmark_passages(docs, benchmark)
    hits = F.aggregate("passages", F.lit(0).cast("bigint"), lambda n, p: n + p["end"] - p["start"])
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"),
    )
