"""Near-duplicate documents by DartMinHash signatures.

A document is a weighted set of word shingles; a shingle that occurs three
times has weight three. Every unit of weight is a region of a board at which
hashed darts are thrown in the course of time, the same for all documents. The
signature keeps, for each of its coordinates, the earliest dart that hits a
region of the document, so two documents agree in a coordinate with the
probability of their weighted Jaccard similarity. Only as many darts are thrown
as it takes to hit all coordinates, so a long signature costs little more than a
short one.

Signatures are cut into bands, and documents that share a band are candidates.
First each is compared with two of the band's members, its smallest and its largest
id, which settles nearly all groups. Where a band's members are still in several
groups, every member is compared with all those of other groups. A large band is cut
into blocks for that, and each task compares two of them. It reports only as many links
as it takes to join the groups, so pairs are never written out, however many there are.
Two blocks of the band's largest group need not meet.

A few bits of each coordinate tell how similar two documents are, but for a small
error; only pairs that may be similar enough are compared exactly, by all their
shingles. Documents with the same words stand for one another from the start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.words import WORDS, mix, text_buffer, word_hashes
from forgepulse.operators.components import link_components
from forgepulse.sources.shared import fresh_dir

SHINGLE = 5  # words
SIMILAR = 0.8
BANDS, ROWS = 36, 8  # at a similarity of 0.8, 0.1 % of pairs share no band
SLICE_TEXTS = 1000
#: The sketch of a signature has this many bits of each coordinate, packed into 64-bit numbers.
BITS = 4
PER_NUMBER = 64 // BITS
LOWEST = int(("0" * (BITS - 1) + "1") * PER_NUMBER, 2)  # of each coordinate's bits
#: How far below ``similar`` the estimate from sketches may be; 4 times its standard error.
MARGIN = 0.1
#: About how many of a band's members are in a block.
BLOCK = 512
TIME = np.uint64(0xD1B54A32D192ED03)
AIM = np.uint64(0x8CB92BA72F3D8DD7)


def weighted_shingles(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """The regions of a text given its hashed words: one number for each unit of
    weight. A text shorter than a shingle has one, of all its words."""
    size = min(size, len(words))
    if not size:
        return words
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : len(words) - size + 1 + k]
    out = np.sort(mix(out))
    first = np.concatenate([[True], out[1:] != out[:-1]])
    nth = np.arange(len(out)) - np.maximum.accumulate(np.where(first, np.arange(len(out)), 0))
    return np.where(first, out, mix(out + nth.astype(np.uint64)))


def signature(regions: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """For each coordinate the earliest dart that hits one of ``regions``."""
    until = (size * np.log(size) + 4 * size) / len(regions)  # hits all coordinates in 98 of 100 texts
    while True:
        alive, clock, thrown, block = regions, np.zeros(len(regions)), 1, max(1, int(until))
        times, darts = [], []
        while len(alive):
            number = np.arange(thrown, thrown + block, dtype=np.uint64)
            chance = ((mix(alive[:, None] + number * TIME) >> np.uint64(11)) + np.uint64(1)) * 2.0**-53
            when = clock[:, None] - np.cumsum(np.log(chance), 1)
            r, c = np.nonzero(when <= until)
            times.append(when[r, c])
            darts.append(mix(alive[r] ^ (number[c] * AIM)))
            more = when[:, -1] <= until
            alive, clock, thrown = alive[more], when[more, -1], thrown + block
        latest_first = np.argsort(np.concatenate(times))[::-1]
        darts = np.concatenate(darts)[latest_first]
        out, hit = np.zeros(size, np.uint64), np.zeros(size, bool)
        at = (darts % np.uint64(size)).astype(np.int64)
        out[at], hit[at] = darts, True  # the earliest dart is written last
        if hit.all():
            return out
        until *= 2


def _lists(rows: list[np.ndarray], kind: type) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, kind), *rows]).astype(kind)))


def _text_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, bytes]]:
    """The hashed words and the bytes of each text."""
    for k in range(0, len(texts), SLICE_TEXTS):
        data, at = text_buffer(texts.slice(k, SLICE_TEXTS))
        words, begin = word_hashes(data, at, WORDS)
        for i in range(len(at) - 1):
            yield words[begin[i] : begin[i + 1]], data[at[i] : at[i + 1]].tobytes()


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    salt = np.arange(BANDS, dtype=np.uint64) * TIME
    for batch in batches:
        same, bands, sketches = [], [], []
        for words, text in _text_words(batch["text"]):
            same.append(hashlib.blake2b(words.tobytes() or text, digest_size=16).digest())
            keys = salt.copy() if len(words) else salt[:0]
            sketch = salt[:0]
            if len(words):
                coordinates = signature(weighted_shingles(words))
                for row in coordinates.reshape(ROWS, BANDS):
                    keys = mix(keys ^ row)
                # The highest bits, since the lowest depend on the coordinate.
                bits = (coordinates >> np.uint64(64 - BITS)).reshape(-1, PER_NUMBER)
                sketch = np.bitwise_or.reduce(bits << np.arange(0, 64, BITS, dtype=np.uint64), 1)
            bands.append(keys.view(np.int64))
            sketches.append(sketch.view(np.int64))
        columns = [batch["id"], pa.array(same, pa.binary()), _lists(bands, np.int64), _lists(sketches, np.int64)]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "same", "bands", "sketch"])


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [np.unique((weighted_shingles(w) >> np.uint64(32)).astype(np.uint32)).view(np.int32) for w, _ in _text_words(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["id"], _lists(rows, np.int32)], names=["id", "regions"])


def _ordered(pairs: DataFrame) -> DataFrame:
    """Each pair once, the larger id first."""
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _least_equal(similar: float) -> float:
    """In how many coordinates sketches agree at least if texts may be ``similar``."""
    lowest = similar - MARGIN
    return BANDS * ROWS * (lowest + (1 - lowest) * 2.0**-BITS)


def _joining(similar: float):
    """Pairs of groups that similar texts of two blocks link, as many as it takes to
    join them. All texts of different groups are compared."""

    def compare(table: pa.Table) -> pa.Table:
        ids, block, group = (table[c].to_numpy() for c in ("id", "block", "part"))
        sketch = np.concatenate([c.flatten().to_numpy() for c in table["sketch"].chunks]).reshape(len(ids), -1)
        size = np.concatenate([c.value_lengths().to_numpy() for c in table["regions"].chunks])
        codes = np.unique(np.concatenate([c.flatten().to_numpy() for c in table["regions"].chunks]), return_inverse=True)[1]
        texts, held = np.split(codes, np.cumsum(size)[:-1]), np.zeros(len(codes), bool)
        one, two = (np.flatnonzero(block == table[c][0].as_py()) for c in ("one", "two"))
        now, found = group.copy(), [np.zeros((0, 2), np.int64)]
        for i in one:
            near = two[(now[two] != now[i]) & ((block[two] != block[i]) | (ids[two] > ids[i]))]
            bits = sketch[near] ^ sketch[i]
            bits |= bits >> 2
            apart = np.bitwise_count((bits | bits >> 1) & LOWEST).sum(1)
            near = near[BANDS * ROWS - apart >= _least_equal(similar)]
            held[texts[i]] = True
            common = np.array([np.count_nonzero(held[texts[j]]) for j in near], np.int64)
            held[texts[i]] = False
            for j in near[common >= similar * (size[i] + size[near] - common)]:
                if now[j] != now[i]:
                    found.append(np.array([[group[i], group[j]]]))
                    now[now == now[j]] = now[i]
        return pa.table([pa.array(x) for x in np.concatenate(found).T], names=["a", "b"])

    return compare


def _blocks(placed: DataFrame, split: DataFrame) -> DataFrame:
    """The members of bands that are ``split`` among several groups, once for each pair
    of blocks ``one`` and ``two`` that they are compared in.

    A large band has ``mains`` blocks of its largest group, which meet only the
    ``others``.
    """
    large = F.col("n") > BLOCK
    main = large & (F.col("part") == F.col("main"))
    mains = F.when(large, F.ceil(F.col("most") / BLOCK)).otherwise(0)
    others = F.ceil(F.when(large, F.col("n") - F.col("most")).otherwise(F.col("n")) / BLOCK)
    block = F.when(main, 0).otherwise(mains) + F.pmod(F.xxhash64("id"), F.when(main, mains).otherwise(others))
    meets = F.explode(F.sequence(F.when(main, mains).otherwise(0), mains + others - 1))
    rows = placed.join(split, "band").select("band", "id", "part", block.alias("block"), meets.alias("meets"))
    return rows.select("band", "id", "part", "block", F.least("block", "meets").alias("one"), F.greatest("block", "meets").alias("two"))


def _maybe_similar(pairs: DataFrame, sketches: DataFrame, similar: float) -> DataFrame:
    """The pairs whose sketches agree in so many coordinates that they may be similar."""
    def different(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        return F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(LOWEST)))

    both = pairs.join(sketches.select(F.col("id").alias("a"), F.col("sketch").alias("x")), "a").join(
        sketches.select(F.col("id").alias("b"), F.col("sketch").alias("y")), "b"
    )
    apart = F.aggregate(F.zip_with("x", "y", different), F.lit(0), lambda n, m: n + m)
    return both.where(BANDS * ROWS - apart >= _least_equal(similar)).select("a", "b")


def _links(pairs: DataFrame, regions: DataFrame, similar: float) -> DataFrame:
    """The pairs whose texts are similar, by all their regions."""
    both = pairs.join(regions.select(F.col("id").alias("a"), F.col("regions").alias("x")), "a").join(
        regions.select(F.col("id").alias("b"), F.col("regions").alias("y")), "b"
    )
    common = F.size(F.array_intersect("x", "y"))
    return both.where(common >= similar * (F.size("x") + F.size("y") - common)).select("a", "b")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similar: float = SIMILAR) -> DataFrame:
    """One row per document: ``doc_id``, ``group_id`` (the smallest id among the
    documents it is linked to, directly or through others) and ``kept`` (whether
    it is that document itself).

    Words are runs of letters and digits without regard to ASCII case. Texts with
    the same words are always in one group; texts without a word, null and empty
    ones among them, only if they are equal. Different texts are linked if their
    weighted Jaccard similarity is at least ``similar``. Ids must be integers and
    not repeat.
    """
    spark = docs.sparkSession
    work = fresh_dir(spark, "minhash")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    texts = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    marks = written(texts.mapInArrow(_marks, "id bigint, same binary, bands array<bigint>, sketch array<bigint>"), "marks")
    first = written(marks.groupBy("same").agg(F.min("id").alias("id")), "first")
    sketches = marks.join(first, ["same", "id"]).select("id", "bands", "sketch")
    sketches = written(sketches, "sketches")
    banded = sketches.select("id", F.explode("bands").alias("band"))
    ends = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n"))
    banded = written(banded.join(written(ends.where("low < high"), "ends"), "band"), "banded")

    star = F.explode(F.array("low", "high")).alias("b")
    pairs = _ordered(banded.select(F.col("id").alias("a"), star).where("a != b"))
    tried = written(_maybe_similar(pairs, sketches, similar), "pairs-0")
    # Three members are all compared by now, so only larger bands may hold more links.
    members = written(banded.where("n > 3").select("band", "id"), "members")
    # The ids compared grow with the corpus, so their texts are fetched by a shuffle whatever its size.
    compared = tried.select(F.explode(F.array("a", "b")).alias("id")).union(members.select("id")).distinct().hint("merge")
    regions = texts.join(compared, "id", "left_semi").mapInArrow(_regions, "id bigint, regions array<int>")
    regions = written(regions, "regions")
    links = written(_links(tried, regions, similar), "links-0")
    joined = link_components(links).withColumnRenamed("component", "part")
    parts = written(first.select("id").join(joined, "id", "left").select("id", F.coalesce("part", "id").alias("part")), "parts")

    placed = written(members.join(parts, "id"), "placed")
    split = placed.groupBy("band", "part").count().groupBy("band").agg(
        F.sum("count").alias("n"), F.max("count").alias("most"), F.max_by("part", "count").alias("main")
    )
    blocks = _blocks(placed, written(split.where("most < n"), "split")).join(sketches.select("id", "sketch"), "id").join(regions, "id")
    more = blocks.groupBy("band", "one", "two").applyInArrow(_joining(similar), "a bigint, b bigint")
    joined = link_components(more).select(F.col("id").alias("part"), F.col("component").alias("into"))
    parts = parts.join(joined, "part", "left").select("id", F.coalesce("into", "part").alias("part"))

    groups = first.join(parts, "id").select("same", F.col("part").alias("group_id"))
    return marks.select("id", "same").join(written(groups, "groups"), "same").select(
        F.col("id").alias("doc_id"), "group_id", (F.col("id") == F.col("group_id")).alias("kept")
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
