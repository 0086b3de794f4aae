"""Byte-level BPE encoding and decoding with given merge ranks.

Texts are cut into chunks at single spaces, which no token crosses except as
its first character. Each worker keeps the ids of the chunks it has met, so a
frequent word is encoded once. The chunks of many texts are hashed and looked up
together in the buffer that holds the texts, and their bytes are compared with those
of the chunks found, so no Python string is made of a known chunk. New chunks are
split by the tokenizer's pattern and encoded together: pieces of similar length form the rows of a padded
matrix, every row merges its leftmost pair of lowest rank in each round (the
pairs' ranks come from a hash table), and rows without a mergeable pair leave.
Pieces too long for a matrix follow the same merge order with a heap.
"""

from __future__ import annotations

import base64
import heapq
import os
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forgepulse.llm.words import byte_table, find_words, mix, text_buffer

#: How texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACED = byte_table(b" ", lower=False)
HEAD = np.uint64(0x632BE59BD9B4E019)
NONE = np.int32(2**31 - 1)  # the rank of a pair that does not merge
RANKS = "byte_bpe_50k.tiktoken"
MATRIX_BYTES = 256  # longer pieces take the heap
SLICE_TEXTS = 500  # encoded at once
KNOWN_CHUNKS = 1_000_000  # a worker forgets its newest chunks beyond this number, down to a half


class Chunks(dict):
    """Numbers chunks in the order they are met. A key is the text after a
    space, or a tuple of one text that no space precedes. A text that has white
    space beside the cut gets -1: there only the pattern can tell where to split."""

    def __missing__(self, key: str | tuple[str]) -> int:
        if type(key) is str and (not key or key[0].isspace() or key[-1].isspace()):
            return -1
        self[key] = len(self)
        return len(self) - 1


class KnownWords:
    """Numbers of words by their hashes, for whole arrays of words: an
    open-addressing hash table with room for twice ``KNOWN_CHUNKS``."""

    def __init__(self) -> None:
        self.bits = (4 * KNOWN_CHUNKS).bit_length()
        self.keys, self.numbers = np.zeros(1 << self.bits, np.uint64), np.full(1 << self.bits, -1, np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The words' numbers, -1 for unknown ones."""
        slots = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        out = self.numbers[slots]
        todo = np.flatnonzero((self.keys[slots] != hashes) & (out >= 0))
        while len(todo):
            slots[todo] = (slots[todo] + 1) & (len(self.keys) - 1)
            out[todo] = self.numbers[slots[todo]]
            todo = todo[(self.keys[slots[todo]] != hashes[todo]) & (out[todo] >= 0)]
        return out

    def add(self, hashes: np.ndarray, numbers: np.ndarray) -> None:
        """Takes in words, none of which is known or occurs twice."""
        slots, todo = (hashes >> np.uint64(64 - self.bits)).astype(np.int64), np.arange(len(hashes))
        while len(todo):
            free = todo[self.numbers[slots[todo]] < 0]
            self.keys[slots[free]], self.numbers[slots[free]] = hashes[free], numbers[free]
            todo = todo[self.numbers[slots[todo]] != numbers[todo]]
            slots[todo] = (slots[todo] + 1) & (len(self.keys) - 1)


class WordIds:
    """The ids of known words and the bytes each word was made of. ``odd`` marks words
    that cannot be encoded on their own, since white space stands beside the cut."""

    def __init__(self) -> None:
        self.table, self.hashes = KnownWords(), np.zeros(0, np.uint64)
        self.ids, self.at = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.text, self.text_at = np.zeros(0, np.uint8), np.zeros(1, np.int64)
        self.odd = np.zeros(0, bool)

    def add(self, hashes: np.ndarray, ids: np.ndarray, at: np.ndarray, words: list[bytes], odd: list[bool]) -> None:
        self.table.add(hashes, np.arange(len(self.hashes), len(self.hashes) + len(hashes), dtype=np.int32))
        self.hashes = np.concatenate([self.hashes, hashes])
        self.ids, self.at = np.concatenate([self.ids, ids]), np.concatenate([self.at, self.at[-1] + at[1:]])
        self.text = np.concatenate([self.text, np.frombuffer(b"".join(words), np.uint8)])
        self.text_at = np.concatenate([self.text_at, self.text_at[-1] + np.cumsum([len(w) for w in words], dtype=np.int64)])
        self.odd = np.concatenate([self.odd, odd])

    def first(self, n: int) -> WordIds:
        """Only the first ``n`` words."""
        kept = WordIds()
        kept.table.add(self.hashes[:n], np.arange(n, dtype=np.int32))
        kept.hashes, kept.odd, kept.at, kept.text_at = self.hashes[:n], self.odd[:n], self.at[: n + 1], self.text_at[: n + 1]
        kept.ids, kept.text = self.ids[: kept.at[-1]], self.text[: kept.text_at[-1]]
        return kept


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, in a row."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + count, count)


class PairRanks:
    """Which id two neighbouring ids merge into: an open-addressing hash table
    that answers for whole arrays of pairs."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = np.uint64(int(2 * len(left) + 2).bit_length() + 1)
        self.keys = np.full(1 << int(self.bits), -1, np.int64)
        self.ids = np.full(1 << int(self.bits), NONE, np.int32)
        keys = (left.astype(np.int64) << 32) | right
        slots, todo = self._slot(keys), np.arange(len(keys))
        while len(todo):
            free = todo[self.keys[slots[todo]] == -1]
            self.keys[slots[free]] = keys[free]
            todo = todo[self.keys[slots[todo]] != keys[todo]]
            slots[todo] = (slots[todo] + 1) & (len(self.keys) - 1)
        self.ids[slots] = merged

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64)) >> (np.uint64(64) - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged ids, NONE where a pair does not merge (negative ids pad)."""
        keys = ((left.astype(np.int64) << 32) | right).ravel()
        slots = self._slot(keys)
        out = np.where(self.keys[slots] == keys, self.ids[slots], NONE)
        todo = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1))
        while len(todo):
            slots[todo] = (slots[todo] + 1) & (len(self.keys) - 1)
            found = self.keys[slots[todo]]
            hit = found == keys[todo]
            out[todo[hit]] = self.ids[slots[todo[hit]]]
            todo = todo[~hit & (found != -1)]
        return out.reshape(left.shape)


class ByteBPE:
    """Encoder and decoder for ``ranks``: the bytes of every token and its id,
    where a lower id merges first."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.split = regex.compile(pattern).findall
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_of[i] = token
        self.first = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (ranks[t[:k]], ranks[t[k:]], i)
            for t, i in ranks.items()
            for k in range(1, len(t))
            if t[:k] in ranks and t[k:] in ranks
        ]
        self.merge = PairRanks(*(np.array(x, np.int64) for x in zip(*pairs, strict=True)))
        self.words = WordIds()
        self.known = Chunks()
        self.pool, self.at = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _rows(self, row: np.ndarray, ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merges a matrix of ids padded with -1, whose rows are numbered ``row``:
        the numbers and ids of the rows done in each round."""
        out = []
        to = self.merge(ids[:, :-1], ids[:, 1:])
        while len(row):
            best = to.argmin(1)
            rank = to[np.arange(len(row)), best]
            over = rank == NONE
            if over.any():
                out.append((row[over], ids[over]))
                row, ids, to, best, rank = (x[~over] for x in (row, ids, to, best, rank))
                if not len(row):
                    break
            n, cols = np.arange(len(row)), np.arange(ids.shape[1] - 1)
            ids[n, best] = rank
            ids = np.take_along_axis(ids, cols + (cols > best[:, None]), 1)
            ids = np.pad(ids, ((0, 0), (0, 1)), constant_values=-1)
            to = np.take_along_axis(to, np.minimum(cols + (cols > best[:, None]), to.shape[1] - 1), 1)
            to[:, -1] = NONE
            to[n, best] = self.merge(ids[n, best], ids[n, best + 1])
            left = np.maximum(best - 1, 0)
            to[n, left] = self.merge(ids[n, left], ids[n, left + 1])
            used = int((ids >= 0).sum(1).max())
            ids, to = ids[:, : max(used, 2)], to[:, : max(used, 2) - 1]
        return out

    def _long(self, piece: bytes) -> np.ndarray:
        """One long piece: the same merges in the same order, from a heap."""
        ids = self.first[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))

        def rank(left: list[int], right: list[int]) -> list[int]:
            return self.merge(np.array(left), np.array(right)).tolist()

        heap = [(r, k, ids[k], ids[k + 1]) for k, r in enumerate(rank(ids[:-1], ids[1:])) if r != NONE]
        heapq.heapify(heap)
        known: dict[tuple[int, int], int] = {}
        while heap:
            r, k, a, b = heapq.heappop(heap)
            j = after[k]
            if ids[k] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[k], ids[j], after[k] = r, -1, after[j]
            if after[k] < len(ids):
                before[after[k]] = k
            for x, y in ((before[k], k), (k, after[k])):
                if x >= 0 and y < len(ids):
                    pair = (ids[x], ids[y])
                    if pair not in known:
                        known[pair] = rank([pair[0]], [pair[1]])[0]
                    if known[pair] != NONE:
                        heapq.heappush(heap, (known[pair], x, *pair))
        return np.array([i for i in ids if i >= 0], np.int32)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, each merged on its own, and where each begins
        (one more entry than pieces)."""
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        done = [(np.array([i]), self._long(pieces[i])[None]) for i in np.flatnonzero(size > MATRIX_BYTES)]
        low = 0
        for width in (4, 8, 12, 16, 24, 32, 64, 128, MATRIX_BYTES):
            bucket = np.flatnonzero((size > low) & (size <= width))
            low = width
            for part in np.array_split(bucket, max(1, len(bucket) * width // 500_000)):
                raw = np.frombuffer(b"".join([pieces[i].ljust(width, b"\0") for i in part.tolist()]), np.uint8)
                ids = self.first[raw.reshape(-1, width)]
                ids[np.arange(width) >= size[part, None]] = -1
                done += self._rows(part, ids)
        at = np.zeros(len(pieces) + 1, np.int64)
        for row, ids in done:
            at[row + 1] = (ids >= 0).sum(1)
        at = np.cumsum(at)
        out = np.empty(at[-1], np.int32)
        for row, ids in done:
            r, c = np.nonzero(ids >= 0)
            out[at[row[r]] + c] = ids[r, c]
        return out, at

    def _learn(self) -> None:
        new = list(islice(reversed(self.known), len(self.known) - len(self.at) + 1))[::-1]
        pieces = [self.split(" " + c if type(c) is str else c[0]) for c in new]
        ids, at = self.encode_pieces([p.encode() for ps in pieces for p in ps])
        self.at = np.concatenate([self.at, len(self.pool) + at[np.cumsum([len(ps) for ps in pieces])]])
        self.pool = np.concatenate([self.pool, ids])

    def _forget(self) -> None:
        """Drop the chunks met last; frequent ones were met early."""
        while len(self.known) > KNOWN_CHUNKS // 2:
            self.known.popitem()
        self.at = self.at[: len(self.known) + 1]
        self.pool = self.pool[: self.at[-1]]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin (one
        more entry than texts). A null text has none."""
        if len(self.known) > KNOWN_CHUNKS:
            self._forget()
        chunk = self.known.__getitem__
        found, sizes = [], [0]
        for text in texts:
            if text:
                head, *rest = text.split(" ")
                index = [chunk((head,)) if head and not head[-1].isspace() else -1, *map(chunk, rest)]
                if -1 in index:
                    index = [chunk((piece,)) for piece in self.split(text)]
                found += index
            sizes.append(len(found))
        if len(self.known) >= len(self.at):
            self._learn()
        index = np.array(found, np.int64)
        start, count = self.at[index], self.at[index + 1] - self.at[index]
        ends = np.concatenate([[0], np.cumsum(count)])
        ids = self.pool[np.repeat(start - ends[:-1], count) + np.arange(ends[-1])]
        return ids, ends[sizes]

    def _meet(self, data: np.ndarray, hashes: np.ndarray, start: np.ndarray, end: np.ndarray, head: np.ndarray) -> None:
        """Learns words; ``head`` marks those that no space precedes."""
        if len(self.words.hashes) > KNOWN_CHUNKS:
            self.words = self.words.first(KNOWN_CHUNKS // 2)
        for k in range(0, len(hashes), KNOWN_CHUNKS):
            part = slice(k, k + KNOWN_CHUNKS)
            words = [data[a:b].tobytes() for a, b in zip(start[part].tolist(), end[part].tolist(), strict=True)]
            texts, heads = [w.decode() for w in words], head[part].tolist()
            odd = [t[-1].isspace() or (not h and t[0].isspace()) for t, h in zip(texts, heads, strict=True)]
            pieces = [self.split(t if h else " " + t) for t, h in zip(texts, heads, strict=True)]
            ids, at = self.encode_pieces([p.encode() for ps in pieces for p in ps])
            self.words.add(hashes[part], ids, at[np.cumsum([0, *map(len, pieces)])], words, odd)

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin (one more
        entry than texts). A null text has none."""
        data, at = text_buffer(texts)
        hashes, start = find_words(data, at, SPACED)
        first = np.searchsorted(start, at)
        n = np.diff(first)
        spaces = np.concatenate([[0], np.cumsum(data == 32)])
        plain = n == np.diff(spaces[at]) + 1  # every space stands between two words
        heads = first[:-1][n > 0]
        hashes[heads] = mix(hashes[heads] ^ HEAD)
        end = np.append(start[1:] - 1, len(data))
        end[first[1:][n > 0] - 1] = at[1:][n > 0]
        owner = np.repeat(np.arange(len(n)), n)
        use = plain[owner]
        hashes, start, end, owner = hashes[use], start[use], end[use], owner[use]

        found = self.words.table.find(hashes)
        new = np.flatnonzero(found < 0)
        if len(new):
            _, at_first = np.unique(hashes[new], return_index=True)
            new = np.sort(new[at_first])
            self._meet(data, hashes[new], start[new], end[new], (start == at[owner])[new])
            found = self.words.table.find(hashes)
        known = self.words
        length = end - start
        good = (found >= 0) & (known.text_at[found + 1] - known.text_at[found] == length) & ~known.odd[found]
        plain[owner[~good]] = False
        use = plain[owner]
        found, start, length, owner = found[use], start[use], length[use], owner[use]
        differ = known.text[_ranges(known.text_at[found], length)] != data[_ranges(start, length)]
        if differ.any():  # another word with the same hash
            plain[np.unique(np.repeat(owner, length)[differ])] = False
            found, owner = found[plain[owner]], owner[plain[owner]]

        count = known.at[found + 1] - known.at[found]
        ids = known.ids[_ranges(known.at[found], count)]
        size = np.bincount(owner, count, len(n)).astype(np.int64)
        others = np.flatnonzero(~plain & (np.diff(at) > 0))
        if len(others):
            # Texts with white space beside a cut are split by the pattern as a whole.
            more, ends = self.encode(texts.take(pa.array(others)).to_pylist())
            before = np.concatenate([[0], np.cumsum(size)])[others]
            size[others] = np.diff(ends)
            ids = np.insert(ids, np.repeat(before, np.diff(ends)), more)
        return ids, np.concatenate([[0], np.cumsum(size)])

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.bytes_of.__getitem__, ids))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that the environment
    variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file of lines ``<base64 of the token> <id>``."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(i) for token, i in map(bytes.split, f)}


def read_tokenizer(path: str) -> dict[bytes, int]:
    """Ranks from a byte-level tokenizer's JSON file, without special tokens.

    That format writes each byte as a character: printable ones as themselves,
    the others as the characters from 256 on.
    """
    tokenizer = Tokenizer.from_file(path)
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte = {chr(b): b for b in plain}
    byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = set(tokenizer.get_added_tokens_decoder())
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    return {bytes(map(byte.__getitem__, t)): i for t, i in vocabulary.items() if i not in special}


@lru_cache(maxsize=1)
def worker_coder(ranks) -> ByteBPE:
    """The encoder for broadcast ranks, built once in each worker."""
    return ByteBPE(ranks.value)


def _lists(ids: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids))


def encoder(spark: SparkSession, ranks_path: str | None = None):
    """A function from a text column to its token ids (``array<int>``).

    The whole text is encoded as ordinary text, without special tokens; a null
    or empty text has no ids. The driver reads the rank file once.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path or tokenizer_file(RANKS)))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        parts = [texts.slice(k, SLICE_TEXTS) for k in range(0, max(1, len(texts)), SLICE_TEXTS)]
        return pa.concat_arrays([_lists(*worker_coder(ranks).encode_texts(part)) for part in parts])

    return encode


def decoder(spark: SparkSession, ranks_path: str | None = None):
    """A function from a column of token ids to the bytes they stand for
    (``binary``); null gives null. An id outside the vocabulary is an error."""
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path or tokenizer_file(RANKS)))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        coder = worker_coder(ranks)
        flat, at, valid = ids.values.to_numpy(), ids.offsets.to_numpy(), ids.is_valid().to_pylist()
        return pa.array([coder.decode(flat[a:b].tolist()) if v else None for a, b, v in zip(at[:-1], at[1:], valid, strict=True)], pa.binary())

    return decode


def id_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by one space, in lower-case hex."""
    return F.sha2(F.array_join(ids.cast("array<string>"), " "), 256)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encodes every document and decodes its ids again: how many there are, and
    digests of the ids and of the decoded bytes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    coded = docs.select("doc_id", encoder(spark)("text").alias("ids"))
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), id_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2(decoder(spark)("ids"), 256).alias("decoded_sha256"),
    )
