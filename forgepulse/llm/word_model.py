"""Language-model scores from a hashed maximum-entropy model.

The probability of a word is that of its class after the words before it, times
that of the word within its class. The most frequent words are classes of their
own, all others are grouped by their first letters, so a class follows from the
word alone. Classes are predicted by a maximum-entropy model whose features are
hashed n-grams and skip-grams of the preceding classes.

Within a class the words are the leaves of a binary tree, frequent ones near its
root. At each fork a maximum-entropy model chooses the side, from how often the
words on each side occur and from hashed n-grams and skip-grams of the preceding
words. So the probabilities of a class's words sum to one without a sum over all.

The corpus is counted for words, class sequences and word sequences. The models are
then trained on those counts: in each update every task sums the gradient over
its part of them. Each class has weights of its own for its words, and the word
sequences are kept by class, so a task sums and sends few classes' weights. Every
word sequence is used in one of the updates. Scores are computed in batches. Words outside the bounded table
of frequent ones are looked up in the full counts by a join.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.words import TOKENS, find_words, mix, text_buffer
from forgepulse.sources.shared import fresh_dir

CLASSES, SINGLE = 48, 16  # SINGLE classes hold one word each; the first is the end of a text
BITS = 13  # hashed features: 8,192
FREQUENT = 1 << 17  # words whose counts every task holds
UPDATES = 20
TASKS = 6  # that share each update
SLICE_TEXTS = 1000
END = np.uint64(1)
ID_BITS = 18  # a word's number in a counted sequence
LEAST_CELLS, MOST_CELLS = 16, 22  # bits of the weights of word features, which grow with the counted sequences
FORK_UPDATES = 4  # each with its own share of the word sequences
PRIOR = 1.0  # pulls the weights of seldom seen features to 0
AREA_BITS = 5  # each class of several words has its own area of the weights
PART = 1 << 22  # word sequences of one class that are kept together
BLOCK = 64  # of them in one row
#: Which of the three preceding classes (nearest first) each feature looks at.
TEMPLATES = ((), (0,), (1,), (2,), (0, 1), (0, 2))


def _first_letters(data: np.ndarray, at: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The first two bytes of each word as one number. A word of one byte has no
    second, whatever the next text begins with."""
    after = np.append(TOKENS[data[1:]], np.zeros(2, TOKENS.dtype))
    after[at[1:] - 1] = 0
    return (TOKENS[data[starts]].astype(np.int64) << 9) + after[starts]


def text_tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For successive groups of texts: hashed tokens with an end after each text,
    the tokens' first two bytes, and where each text begins."""
    for k in range(0, len(texts), SLICE_TEXTS):
        data, at = text_buffer(texts.slice(k, SLICE_TEXTS))
        hashes, starts = find_words(data, at)
        begin = np.searchsorted(starts, at)
        prefix = np.insert(_first_letters(data, at, starts), begin[1:], 0)
        yield np.insert(hashes, begin[1:], END), prefix, begin + np.arange(len(begin))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words, prefix, _ in text_tokens(batch["text"]):
            word, at, n = np.unique(words, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(prefix[at]), pa.array(n)], names=["word", "prefix", "n"])


@dataclass
class Forks:
    """The way to each leaf: the forks passed, the side taken (1 or -1) and how
    much the words' counts alone speak for that side. For each leaf also the area of
    its weights, and the natural logarithm of its share in its class."""

    at: np.ndarray
    fork: np.ndarray
    side: np.ndarray
    prior: np.ndarray
    area: np.ndarray
    share: np.ndarray

    def cells(self, grams: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """For each fork on the way to the last word of each sequence: the sequence,
        the place in this table, and the features' weights to use."""
        leaf = grams & ((1 << ID_BITS) - 1)
        steps = self.at[leaf + 1] - self.at[leaf]
        row = np.repeat(np.arange(len(grams)), steps)
        place = np.arange(len(row)) + np.repeat(self.at[leaf] - np.cumsum(steps) + steps, steps)
        fork = self.fork[place].astype(np.uint32) * np.uint32(0x9E3779B9)
        size = bits - AREA_BITS
        area = (self.area[leaf] << size).astype(np.uint32)[row]
        before = (grams >> ID_BITS).astype(np.uint64)
        one, two = before & np.uint64((1 << ID_BITS) - 1), before >> np.uint64(ID_BITS)
        features = one + np.uint64(1 << 40), two + np.uint64(2 << 40), before + np.uint64(3 << 40)
        halves = ((mix(f) >> np.uint64(32)).astype(np.uint32)[row] for f in features)
        spread, shift = np.uint32(0xD6E8FEB9), np.uint32(32 - size)
        return row, place, [((((h ^ fork) * spread) >> shift) | area).astype(np.int64) for h in halves]


def plant(mass: np.ndarray, classes: np.ndarray) -> Forks:
    """A Huffman tree for each class over its leaves' masses."""
    n = len(mass)
    up, side, total = np.full(2 * n, -1), np.zeros(2 * n, np.int8), np.append(mass, np.zeros(n))
    new = n
    order = np.argsort(classes, kind="stable")
    for leaves in np.split(order, np.flatnonzero(np.diff(classes[order])) + 1):
        heap = [(m, i) for m, i in zip(mass[leaves].tolist(), leaves.tolist(), strict=True)]
        heapq.heapify(heap)
        while len(heap) > 1:
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            up[left] = up[right] = new
            side[left], side[right], total[new] = 1, -1, a + b
            heapq.heappush(heap, (a + b, new))
            new += 1
    ways, node, leaf = [], np.arange(n), np.arange(n)
    while len(node):
        on = up[node] >= 0
        node, leaf = node[on], leaf[on]
        prior = np.log(total[node] / (total[up[node]] - total[node]))
        ways.append((leaf.astype(np.int32), (up[node] - n).astype(np.int32), side[node], prior.astype(np.float32)))
        node = up[node]
    leaf, fork, taken, prior = (np.concatenate(x) for x in zip(*ways, strict=True))
    order = np.argsort(leaf, kind="stable")
    at = np.searchsorted(leaf[order], np.arange(n + 1))
    share = np.log(mass / np.bincount(classes, mass)[classes])
    return Forks(at, fork[order], taken[order], prior[order], classes % (1 << AREA_BITS), share)


@dataclass
class Vocabulary:
    """Counts of frequent words, the classes, and what a word's share in its class
    is divided by."""

    words: np.ndarray
    counts: np.ndarray
    single: np.ndarray
    of_prefix: np.ndarray
    size: np.ndarray
    forks: Forks | None = None

    def classes(self, words: np.ndarray, prefix: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.single, words), len(self.single) - 1)
        return np.where(self.single[at] == words, at, self.of_prefix[prefix])

    def known(self, words: np.ndarray) -> np.ndarray:
        """The counts of frequent words, 0 for others."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.counts[at], 0)

    def grams(self, words: np.ndarray, classes: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Each word with the two before it as one number; before a text there are
        ends. A word outside the table is hashed where it comes before others; as the
        last word it is the leaf that such words of its class share."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        frequent = self.words[at] == words
        rest = (1 << ID_BITS) - FREQUENT - 1
        context = np.where(frequent, at, FREQUENT + 1 + (words % np.uint64(rest)).astype(np.int64))
        code = np.where(frequent, at, len(self.words) + classes)
        place = np.arange(len(words)) - np.repeat(begin[:-1], np.diff(begin))
        for back in (1, 2):
            before = np.full(len(words), np.searchsorted(self.words, END))
            before[back:] = context[:-back]
            code += np.where(place >= back, before, np.searchsorted(self.words, END)) << (ID_BITS * back)
        return code


def _vocabulary(counts: DataFrame) -> Vocabulary:
    """Everything gathered here is bounded: prefixes by their two bytes, words by
    a least count that no more than ``FREQUENT`` reach."""
    steps = counts.groupBy("n").count().orderBy(F.desc("n")).limit(FREQUENT).toArrow().to_pandas()
    few = steps[steps["count"].cumsum() <= FREQUENT]
    least = int(few["n"].min()) if len(few) else 1 << 62
    top = counts.where((F.col("n") >= least) | (F.col("word") == int(END))).toArrow().to_pandas()
    top["word"] = top["word"].to_numpy().view(np.uint64)
    order = top.sort_values(["n", "word"], ascending=False)
    single = np.sort(np.append(order[order["word"] != END]["word"].to_numpy()[: SINGLE - 1], END))
    alone = top[top["word"].isin(single)]
    top = top.sort_values("word")

    groups = counts.groupBy("prefix").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow().to_pandas()
    less = alone.groupby("prefix").agg(n=("n", "sum"), words=("n", "size"))
    groups = groups.set_index("prefix").sub(less, fill_value=0).sort_values("n", ascending=False)
    # The largest groups take turns with the smallest, so classes are of similar size.
    target = SINGLE + np.arange(len(groups)) % (CLASSES - SINGLE)
    of_prefix = SINGLE + np.arange(1 << 18) % (CLASSES - SINGLE)
    of_prefix[groups.index.to_numpy(int)] = target
    size = np.bincount(target, groups["n"] + 0.5 * groups["words"], CLASSES) + 0.5
    found = alone.set_index("word")["n"].reindex(single).fillna(0).to_numpy()
    size[: len(single)] = found + 0.5
    out = Vocabulary(top["word"].to_numpy(), top["n"].to_numpy(), single, of_prefix, size)
    if not len(top):
        return out
    classes, mass = out.classes(out.words, top["prefix"].to_numpy()), out.counts + 0.5
    others = np.maximum(size - np.bincount(classes, mass, CLASSES), 0.5)
    alone = np.arange(CLASSES) < SINGLE  # one word has no fork
    out.forks = plant(np.append(mass, others), np.append(classes, np.where(alone, CLASSES + np.arange(CLASSES), np.arange(CLASSES))))
    return out


def _contexts(classes: np.ndarray, begin: np.ndarray, end: int) -> np.ndarray:
    """The three classes before each token as one number; before a text there are
    ends."""
    place = np.arange(len(classes)) - np.repeat(begin[:-1], np.diff(begin))
    code = np.zeros(len(classes), np.int64)
    for back in (3, 2, 1):
        before = np.full(len(classes), end)
        before[back:] = classes[:-back]
        code = code * CLASSES + np.where(place >= back, before, end)
    return code


def _sequences(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary: Vocabulary = shared.value
        end = int(np.searchsorted(vocabulary.single, END))
        seen = np.zeros(CLASSES**4, np.int64)
        for batch in batches:
            for words, prefix, begin in text_tokens(batch["text"]):
                classes = vocabulary.classes(words, prefix)
                np.add.at(seen, _contexts(classes, begin, end) * CLASSES + classes, 1)
        found = np.flatnonzero(seen)
        for k in range(0, len(found), 1 << 17):
            code = found[k : k + (1 << 17)]
            columns = [pa.array(x) for x in (code // CLASSES, code % CLASSES, seen[code])]
            yield pa.RecordBatch.from_arrays(columns, names=["context", "class", "n"])

    return run


def features(context: np.ndarray) -> np.ndarray:
    """The hashed features of each context, one column per template."""
    before = [context % CLASSES, context // CLASSES % CLASSES, context // CLASSES**2]
    out = []
    for number, template in enumerate(TEMPLATES):
        code = np.full(len(context), number, np.uint64)
        for k in template:
            code = code * np.uint64(CLASSES) + before[k].astype(np.uint64)
        out.append(mix(code + np.uint64(number << 32)) >> np.uint64(64 - BITS))
    return np.stack(out, 1).astype(np.int64)


def log_probabilities(weights: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Natural logarithms of every class's probability after each context."""
    total = sum(weights[f] for f in features(context).T)
    total -= total.max(1, keepdims=True)
    return total - np.log(np.exp(total).sum(1, keepdims=True))


def _by_feature(context: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums the values of contexts, a column per class, over their features."""
    out = np.zeros((1 << BITS, CLASSES))
    for f in features(context).T:
        for c in range(CLASSES):
            out[:, c] += np.bincount(f, values[:, c], 1 << BITS)
    return out


def _sums(shared):
    """One row per task: how often each feature and class come together in its part
    of the counted sequences, or if there are weights, how often the model expects
    them to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << BITS, CLASSES))
        for rows in batches:
            context = rows["context"].to_numpy()
            at = np.repeat(np.arange(len(context)), np.diff(rows["classes"].offsets.to_numpy()))
            cell = at * CLASSES + rows["classes"].flatten().to_numpy()
            n = np.bincount(cell, rows["counts"].flatten().to_numpy(), len(context) * CLASSES).reshape(-1, CLASSES)
            if shared.value is not None:
                n = np.exp(log_probabilities(shared.value, context)) * n.sum(1, keepdims=True)
            total += _by_feature(context, n)
        yield pa.RecordBatch.from_pydict({"total": [total.astype(np.float32).tobytes()]})

    return run


def _train(sequences: DataFrame) -> np.ndarray:
    """Weights by gradient ascent: the gradient is what was seen less what the model
    expects, and each step is scaled by the feature's counts.

    ``sequences`` has one row per context with the classes that follow it and their
    counts. There are at most ``CLASSES`` ** 3 contexts, so both the table and the
    number of tasks that report sums are bounded.
    """

    def summed(weights: np.ndarray | None) -> np.ndarray:
        shared = sequences.sparkSession.sparkContext.broadcast(weights)
        rows = sequences.mapInArrow(_sums(shared), "total binary").collect()
        shared.destroy()
        return sum((np.frombuffer(r.total, np.float32).astype(float) for r in rows), np.zeros(CLASSES << BITS)).reshape(-1, CLASSES)

    seen, weights = summed(None), np.zeros((1 << BITS, CLASSES), np.float32)
    for _ in range(UPDATES):
        expected = summed(weights)
        weights = (weights + 2 / len(TEMPLATES) * (seen - expected) / (seen + expected + 1)).astype(np.float32)
    return weights


def _word_sequences(shared):
    """Counted word sequences in rows of up to ``BLOCK``, all of one class and for the
    same update: Spark moves far fewer rows than sequences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary: Vocabulary = shared.value
        parts = np.maximum(1, np.ceil(vocabulary.size / PART)).astype(np.int64)
        for batch in batches:
            for words, prefix, begin in text_tokens(batch["text"]):
                classes = vocabulary.classes(words, prefix)
                gram, at, n = np.unique(vocabulary.grams(words, classes, begin)[classes >= SINGLE], return_index=True, return_counts=True)
                of = classes[classes >= SINGLE][at]
                spread = (mix(gram.view(np.uint64)) >> np.uint64(8)).view(np.int64)
                key = (of + CLASSES * (spread % parts[of])) * FORK_UPDATES + (spread >> 32) % FORK_UPDATES
                order = np.argsort(key.astype(np.min_scalar_type(key.max(initial=0))), kind="stable")
                key, gram, n = key[order], gram[order], n[order].astype(np.uint32)
                cuts = np.union1d(np.flatnonzero(np.diff(key)) + 1, np.arange(0, len(key), BLOCK))
                for k in range(0, len(cuts), 1 << 12):
                    start = cuts[k : k + (1 << 12)]
                    ends = np.append(start[1:], cuts[k + (1 << 12)] if k + (1 << 12) < len(cuts) else len(key))
                    blocks = [pa.array([x[a:b].tobytes() for a, b in zip(start.tolist(), ends.tolist(), strict=True)], pa.binary()) for x in (gram, n)]
                    part, turn = np.divmod(key[start], FORK_UPDATES)
                    yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(turn), *blocks], names=["part", "turn", "grams", "counts"])

    return run


def gains(forks: Forks, weights: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """By how much the words before it raise the natural logarithm of the last
    word's probability in its class, for each sequence."""
    row, place, (a, b, c) = forks.cells(grams, len(weights).bit_length() - 1)
    now = forks.prior[place] + forks.side[place] * (weights[a] + weights[b] + weights[c])
    return -np.bincount(row, np.log(1 + np.exp(-now)), len(grams)) - forks.share[grams & ((1 << ID_BITS) - 1)]


def _fork_sums(shared):
    """The gradient and curvature of the weights over a task's sequences, a row for
    each class among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forks, weights = shared.value
        sums = np.zeros(len(weights), np.complex128)  # both at once, as one number
        met = np.zeros(1 << AREA_BITS, bool)
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                columns = zip(batch.slice(k, 256).columns, (np.int64, np.uint32), strict=True)
                grams, n = (np.frombuffer(b"".join(c.to_pylist()), t) for c, t in columns)
                met[forks.area[grams & ((1 << ID_BITS) - 1)]] = True
                row, place, cells = forks.cells(grams, len(weights).bit_length() - 1)
                side = forks.side[place]
                miss = 1 / (1 + np.exp(forks.prior[place] + side * sum(weights[c] for c in cells)))
                both = np.empty(len(row), np.complex128)
                both.real, both.imag = n[row] * side * miss, n[row] * miss * (1 - miss)
                for c in cells:
                    np.add.at(sums, c, both)
        for k in np.flatnonzero(met):
            area = sums.reshape(len(met), -1)[k]
            parts = [pa.array([x.astype(np.float32).tobytes()], pa.binary()) for x in (area.real, area.imag)]
            yield pa.RecordBatch.from_arrays([pa.array([k]), *parts], names=["area", "slope", "bend"])

    return run


def _step(shared):
    """One damped Newton step for a class's weights. The curvature of the sequences
    used before comes as a row without a slope."""

    def run(table: pa.Table) -> pa.Table:
        slope, bend = (sum(np.frombuffer(x.as_py(), np.float32).astype(float) for x in table[c].drop_null()) for c in ("slope", "bend"))
        k = table["area"][0].as_py()
        old = shared.value[1].reshape(1 << AREA_BITS, -1)[k]
        new = old + slope / (bend + PRIOR) / 3  # three features share each step
        columns = [pa.array([x.astype(np.float32).tobytes()], pa.binary()) for x in (new, bend)]
        return pa.table([pa.array([k]), *columns], names=["area", "weights", "bend"])

    return run


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Queries begun inside run with this setting."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _brief_shuffles(spark: SparkSession):
    """Shuffle files of queries begun inside are removed by Spark as each ends, so
    repeated updates do not pile them up."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def _small_batches(spark: SparkSession):
    """Tasks get no more texts at once than they work on at once: both Spark and the
    Python worker hold a whole batch, each more than once."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(name))
    return _setting(spark, name, str(now if 0 < now < SLICE_TEXTS else SLICE_TEXTS))


def _train_forks(grams: DataFrame, forks: Forks | None, work: str) -> np.ndarray:
    """Weights of the word features by damped Newton steps, each over its own share
    of the counted word sequences. Steps are written to folders under ``work``."""
    spark = grams.sparkSession
    size = grams.agg(F.sum(F.octet_length("grams"))).first()[0] or 0
    bits = min(MOST_CELLS, max(LEAST_CELLS, (size // 8).bit_length()))
    weights, steps = np.zeros(1 << bits, np.float32), None
    for update in range(FORK_UPDATES if forks else 0):
        shared = spark.sparkContext.broadcast((forks, weights))
        share = grams.where(F.col("turn") == update).select("grams", "counts")
        sums = share.mapInArrow(_fork_sums(shared), "area bigint, slope binary, bend binary")
        if steps is not None:
            sums = sums.union(steps.select("area", F.lit(None).cast("binary"), "bend"))
        sums.groupBy("area").applyInArrow(_step(shared), "area bigint, weights binary, bend binary").write.parquet(f"{work}/{update}")
        shared.destroy()
        steps = spark.read.parquet(f"{work}/{update}")
        for r in steps.select("area", "weights").collect():
            weights.reshape(1 << AREA_BITS, -1)[r.area] = np.frombuffer(r.weights, np.float32)
    return weights


def class_scores(weights: np.ndarray, contexts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The natural logarithm of each class's probability after its context. All
    classes' probabilities are held for a few contexts at a time."""
    context, at = np.unique(contexts, return_inverse=True)
    order, out = np.argsort(at, kind="stable"), np.empty(len(classes), weights.dtype)
    for k in range(0, len(context), 8192):
        here = order[slice(*np.searchsorted(at, (k, k + 8192), sorter=order))]
        out[here] = log_probabilities(weights, context[k : k + 8192])[at[here] - k, classes[here]]
    return out


def _scores(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights, fork_weights = shared.value
        end = int(np.searchsorted(vocabulary.single, END))
        for batch in batches:
            done = 0
            for words, prefix, begin in text_tokens(batch["text"]):
                classes = vocabulary.classes(words, prefix)
                model = class_scores(weights, _contexts(classes, begin, end), classes) / np.log(10) - np.log10(vocabulary.size)[classes]
                if vocabulary.forks:
                    inner = np.argsort(classes.astype(np.int8), kind="stable")  # a class's weights lie together
                    inner = inner[np.count_nonzero(classes < SINGLE) :]
                    grams = vocabulary.grams(words, classes, begin)[inner]
                    for k in range(0, len(inner), 1 << 14):
                        model[inner[k : k + (1 << 14)]] += gains(vocabulary.forks, fork_weights, grams[k : k + (1 << 14)]) / np.log(10)
                n = vocabulary.known(words)
                share = np.where(n > 0, np.log10(n + 0.5), 0)
                rare = np.flatnonzero(n == 0)
                sums = [np.add.reduceat(x, begin[:-1]) for x in (n > 0, share, model)]
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, begin).astype(np.int32)), pa.array(words[rare].view(np.int64)))
                ids = batch["id"].slice(done, len(begin) - 1)
                done += len(begin) - 1
                columns = [ids, pa.array(np.diff(begin)), *(pa.array(x.astype(t)) for x, t in zip(sums, (np.int64, float, float), strict=True)), lists]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n_tokens", "known", "share", "model", "rare"])

    return run


def score_texts(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores all ``docs`` with a model learned from all ``training`` texts.

    One row per document: ``doc_id``, ``n_tokens`` (with the end of the text),
    ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score``
    (from smoothed word counts alone) and ``score`` (from the model), both base-10
    logarithms of the text's probability. Tokens are separated by ASCII white
    space and compared without ASCII case. A null text is empty: its end alone.
    Ids must not repeat. Without any training text all tokens are unknown and all
    scores are 0.
    """
    spark = docs.sparkSession
    work = fresh_dir(spark, "scores")

    def written(df: DataFrame, name: str) -> DataFrame:
        with _small_batches(spark):
            df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    learn = training.select(F.col(text).alias("text"))
    parts = learn.mapInArrow(_word_counts, "word bigint, prefix bigint, n bigint")
    counts = written(parts.groupBy("word", "prefix").agg(F.sum("n").alias("n")), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    if not total:
        words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
        none, zero = F.lit(0).cast("bigint"), F.lit(0.0)
        return docs.select(
            F.col(doc_id).alias("doc_id"), (F.size(words) + 1).cast("bigint").alias("n_tokens"), none.alias("n_known"),
            none.alias("train_tokens"), zero.alias("base_score"), zero.alias("score"),
        )
    vocabulary = _vocabulary(counts)
    shared = spark.sparkContext.broadcast(vocabulary)
    sequences = learn.mapInArrow(_sequences(shared), "context bigint, class bigint, n bigint")
    sequences = sequences.groupBy("context", "class").agg(F.sum("n").alias("n")).repartition(TASKS, "context")
    sequences = sequences.groupBy("context").agg(F.collect_list("class").alias("classes"), F.collect_list("n").alias("counts"))
    weights = _train(written(sequences, "sequences").coalesce(TASKS))
    with _brief_shuffles(spark):
        grams = learn.mapInArrow(_word_sequences(shared), "part bigint, turn bigint, grams binary, counts binary").repartition("part")
        fork_weights = _train_forks(written(grams.drop("part"), "grams"), vocabulary.forks, f"{work}/steps")
    shared.destroy()

    shared = spark.sparkContext.broadcast((vocabulary, weights, fork_weights))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    scored = written(texts.mapInArrow(_scores(shared), f"id {kind}, n_tokens bigint, known bigint, share double, model double, rare array<bigint>"), "scored")
    shared.destroy()
    rare = scored.select("id", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    rare = rare.groupBy("id").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rest"))
    share = F.col("share") + F.coalesce("rest", F.lit(0.0))
    return scored.drop("rare").join(rare, "id", "left").select(
        F.col("id").alias("doc_id"), "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (share - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"),
        (share + F.col("model")).alias("score"),
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents, learned from four fifths of them; the others are
    marked as held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    apart = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = score_texts(docs, docs.where(~apart))
    return scored.select("doc_id", apart.alias("held_out"), *[c for c in scored.columns if c != "doc_id"])
