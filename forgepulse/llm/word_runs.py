"""Runs of words that repeat with a period, and texts without the repeats.

A run is a stretch of words with a smallest period that repeats at least
``REPEATS`` times and that neither neighbour continues. Every stretch of that length
holds ``REPEATS`` places in a row whose numbers are multiples of the period, so for
each period only these places are compared; where all agree, a run may lie. Over all
periods the places are a harmonic series.

How far a run reaches is the longest common extension of two places that lie one
period apart, to the right and to the left. It is read from a grammar of the text
that is made by recompression: blocks of one symbol, then pairs of symbols, are
replaced by new symbols, again and again, the same ones everywhere. Equal stretches
therefore have the same symbols but for a few at their ends, and a comparison climbs
from symbol to symbol instead of going word by word. A block is passed in one step
however long it is, and a periodic text soon becomes one.

Words and symbols are known by 64-bit hashes. A text takes about 30 times its size
in memory while it is searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.words import SPACES, byte_table, find_words, mix, text_buffer

REPEATS = 4
SHORTEST = 6  # words
SLICE_BYTES = 1 << 21
EXACT = byte_table(SPACES, lower=False)
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
BLOCK, PAIR, BORDER = (np.uint64(x) for x in (0x9FB21C651E98DF25, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F))


class Grammar:
    """The symbols of all levels of a recompressed text, numbered level by level.

    The first symbols are the text itself. ``parent`` is the symbol that took a
    symbol's place in the next level, ``ends`` are a symbol's first and last part in
    the level before, and ``block`` tells whether its parent is a block.
    """

    def __init__(self, text: np.ndarray) -> None:
        none = np.full(len(text), -1, np.int32)
        symbols, parents, firsts, lasts, blocks, below = [text], [], [none], [none], [], 0
        while (n := len(now := symbols[-1])) > 1:
            level = len(parents)
            if level % 2:
                low = (mix(now + np.uint64(level)) & np.uint64(1)) == 0
                joined = low[:-1] & ~low[1:]
            else:
                joined = now[1:] == now[:-1]
            start = np.flatnonzero(np.concatenate([[True], ~joined]))
            end = np.append(start[1:], n) - 1
            size, new = end - start + 1, now[start]
            many = np.flatnonzero(size > 1)
            second = mix(now[end[many]]) if level % 2 else size[many].astype(np.uint64) * BLOCK
            new[many] = mix(new[many] * PAIR + second)
            parents.append((np.repeat(np.arange(len(start)), size) + below + n).astype(np.int32))
            blocks.append(np.full(n, not level % 2))
            symbols.append(new)
            firsts.append((start + below).astype(np.int32))
            lasts.append((end + below).astype(np.int32))
            below += n
        parents.append(np.full(len(symbols[-1]), -1, np.int32))
        blocks.append(np.zeros(len(symbols[-1]), bool))
        self.symbol, self.parent, self.block = map(np.concatenate, (symbols, parents, blocks))
        self.ends = np.concatenate(firsts), np.concatenate(lasts)

    def common(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many words are equal from the places ``a`` and ``b`` on, to the right
        (``step`` 1) or to the left (-1). Each pair must come upon a difference."""
        near, far = self.ends[::step]
        x, y, todo = a.copy(), b.copy(), np.arange(len(a))
        while len(todo):
            i, j = x[todo], y[todo]
            up, over = self.parent[i], self.parent[j]
            same = self.symbol[i] == self.symbol[j]
            climb = same & (up >= 0) & (over >= 0) & (near[up] == i) & (near[over] == j) & (self.symbol[up] == self.symbol[over])
            left = np.where(self.block[i], np.minimum(np.abs(far[up] - i), np.abs(far[over] - j)), 0) + 1
            x[todo] = np.where(climb, up, np.where(same, i + step * left, near[i]))
            y[todo] = np.where(climb, over, np.where(same, j + step * left, near[j]))
            ended = ~same & (near[i] < 0)
            x[todo[ended]] = i[ended]
            todo = todo[~ended]
        return np.abs(x - a)


def _candidates(text: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places from which ``REPEATS`` words, each a period apart, are equal, and the
    period. ``text`` holds texts in order of their ``size``, each closed by a border."""
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for period in range(1, int(size[-1]) // REPEATS + 1):
        long_enough = np.searchsorted(size, max(SHORTEST, REPEATS * period))
        if long_enough == len(size):
            break
        grid = text[begin[long_enough] :: period]
        same = grid[1:] == grid[:-1]
        tries = len(same) - REPEATS + 2
        found = np.flatnonzero(np.logical_and.reduce([same[k : k + tries] for k in range(REPEATS - 1)]))
        places.append(begin[long_enough] + found * period)
        periods.append(np.full(len(found), period))
    return np.concatenate(places), np.concatenate(periods)


def _extents(text: np.ndarray, places: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Rows ``start, end, period`` of the stretches around candidates, each once with
    its smallest period."""
    grammar, found = Grammar(text), [np.zeros((0, 3), np.int64)]
    while len(places):
        # Neighbours on the grid mostly lie in one run, so one of them is extended at first.
        fresh = np.concatenate([[True], (periods[1:] != periods[:-1]) | (places[1:] - places[:-1] != periods[1:])])
        i, q = places[fresh], periods[fresh]
        start = i - grammar.common(i - 1, i - 1 + q, -1)
        end = i + q + grammar.common(i, i + q, 1)
        found.append(np.stack([start, end, q], 1))
        rest = ~fresh & (places + (REPEATS - 1) * periods >= end[np.cumsum(fresh) - 1])
        places, periods = places[rest], periods[rest]
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] - runs[:, 0] >= np.maximum(SHORTEST, REPEATS * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = np.zeros(len(runs), bool)
    again[1:] = (runs[1:, :2] == runs[:-1, :2]).all(1)
    return runs[~again]


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs of texts, given as hashed ``words`` and where each text begins in them
    (one more entry than texts): rows ``text, start, end, period``, in order. Starts
    and ends count the words of all texts; an end is the word after a run."""
    size = np.diff(first)
    order = np.argsort(size, kind="stable")
    size = size[order]
    if not len(size) or size[-1] < SHORTEST:
        return np.zeros((0, 4), np.int64)
    # One border before all texts and one behind each; no two are equal.
    begin = np.concatenate([[0], np.cumsum(size + 1)[:-1]]) + 1
    text = np.empty(len(words) + len(size) + 1, np.uint64)
    text[np.append(0, begin + size)] = mix(np.arange(len(size) + 1, dtype=np.uint64) + BORDER)
    home = np.repeat(first[order] - begin, size)
    inside = np.ones(len(text), bool)
    inside[np.append(0, begin + size)] = False
    at = np.flatnonzero(inside)
    text[at] = words[at + home]

    places, periods = _candidates(text, begin, size)
    owner = np.searchsorted(begin, places, "right") - 1
    # The grammar is made of the texts that have candidates only.
    used = np.zeros(len(size), bool)
    used[owner] = True
    keep = np.concatenate([[True], np.repeat(used, size + 1)])
    moved = np.cumsum(keep) - 1
    runs = _extents(text[keep], moved[places], periods)
    back = np.flatnonzero(keep)
    start = back[runs[:, 0]]
    owner = np.searchsorted(begin, start, "right") - 1
    shift = first[order][owner] - begin[owner]
    rows = np.stack([order[owner], start + shift, start + shift + runs[:, 1] - runs[:, 0], runs[:, 2]], 1)
    return rows[np.lexsort((rows[:, 3], rows[:, 1]))]


def _joined(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> pa.Array:
    """Texts of the given words with one space between them."""
    width = lengths + 1
    width[first[1:][np.diff(first) > 0] - 1] -= 1  # none behind the last word
    ends = np.concatenate([[0], np.cumsum(width)])
    spaced = np.append(np.where(EXACT[data] == 0, 32, data).astype(np.uint8), np.uint8(32))
    out = spaced[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], width)]
    offsets = ends[first].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets), pa.py_buffer(out))


def _slice(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    data, at = text_buffer(texts)
    words, starts = find_words(data, at, EXACT)
    first = np.searchsorted(starts, at)
    # A word ends where the next separator is, or where its text does.
    border = np.zeros(len(data) + 1, bool)
    border[at] = True
    border[:-1] |= EXACT[data] == 0
    stops = np.flatnonzero(border)
    lengths = stops[np.searchsorted(stops, starts, "right")] - starts

    runs = find_runs(words, first)
    text, start, end, period = runs.T
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    kept = np.cumsum(change)[:-1] == 0
    left = np.concatenate([[0], np.cumsum(kept)])[first]
    fields = [pa.array(x) for x in (start - first[text], end - start, period)]
    rows = pa.StructArray.from_arrays(fields, names=["start", "length", "period"])
    found = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(at))).astype(np.int32)), rows)
    return found, _joined(data, starts[kept], lengths[kept], left)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"]
        size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(size)) + 1), len(texts)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                runs, collapsed = _slice(texts.slice(a, b - a))
                yield pa.RecordBatch.from_arrays([batch["id"].slice(a, b - a), runs, collapsed.cast(pa.string())], names=["id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``runs`` (all runs by start, then period, with
    ``start`` counted in words from 0, ``length`` and ``period``) and ``collapsed``, the
    words joined by one space, without those that repeat what is a period before them.

    Words are anything between ASCII white space, with regard to case. A null text has
    no words. Ids are passed on as they are; other columns are not read.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    found = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(
        _search, f"id {kind}, runs {RUNS}, collapsed string"
    )
    return found.withColumnRenamed("id", doc_id)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the one that repeats most often and
    checksums of all runs and of the collapsed text.

    Of runs that repeat equally often the first counts, then the one with the
    smallest period; without a run its four columns are NULL.
    """
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")
    )))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = collapse_runs(docs).withColumn("most", most)
    return best.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("most.start")).alias("start"), F.col("most.length").alias("length"), (-F.col("most.period")).alias("period"),
        F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
