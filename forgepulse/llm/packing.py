"""Packing token streams into fixed-length sequences with a controlled mixture.

Each source is a queue of documents. In every window a source may send its
share of the window's tokens, and what a share leaves over of a whole token stays
as a deficit for the next window (deficit round-robin). A document that reaches
beyond its queue's turn is cut there and goes on in the next window, so a long one
neither delays its source nor overfills a window. Where a document lies in its
queue follows from a running sum, and no task has to walk through the windows in
turn: sums within the parts of the token table, plus the small table of the parts'
totals, carry deficits across all partitions.

Some consecutive windows form a shard, which one task lays out back to back and
cuts into sequences. A shard's size is bounded by its windows whatever the
sources' sizes, and only its last sequence can be padded.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.llm.byte_bpe import SLICE_TEXTS, read_tokenizer, tokenizer_file, worker_coder
from forgepulse.sources.shared import fresh_dir

END = 0  # the id after each document
TOKENIZER = "byte_bpe_50k.json"

QUEUED = "doc_id bigint, queue string, part int, before bigint, n bigint, ids binary"
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def _queues(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, sent = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for k in range(0, batch.num_rows, SLICE_TEXTS):
                doc, text, queue = batch.slice(k, SLICE_TEXTS).columns
                ids, at = worker_coder(ranks).encode_texts(text)
                at_end = at + np.arange(len(at))
                ids = np.insert(ids, at[1:], END)
                n, before, names = np.diff(at_end), [], queue.to_pylist()
                for name, size in zip(names, n.tolist(), strict=True):
                    before.append(sent[name])
                    sent[name] += size
                kind = np.dtype("<u2" if len(worker_coder(ranks).bytes_of) <= 1 << 16 else "<u4")
                buffers = [None, pa.py_buffer((at_end * kind.itemsize).astype(np.int32)), pa.py_buffer(ids.astype(kind))]
                ids = pa.Array.from_buffers(pa.binary(), len(n), buffers)
                parts = pa.array(np.full(len(n), part, np.int32))
                yield pa.RecordBatch.from_arrays(
                    [doc, queue, parts, pa.array(before, pa.int64()), pa.array(n), ids],
                    names=["doc_id", "queue", "part", "before", "n", "ids"],
                )

    return run


def _cut(length: int, per_shard: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("window", "queue", "from", "doc_id")]).combine_chunks()
        n = table["n"].to_numpy()
        raw = b"".join(table["ids"].to_pylist())
        ids = np.frombuffer(raw, f"<u{len(raw) // n.sum()}").astype("<u4")
        begin = np.concatenate([[0], np.cumsum(n)])
        cuts = np.union1d(begin, np.arange(0, begin[-1], length))
        start, size = cuts[:-1], np.diff(cuts)
        doc = np.searchsorted(begin, start, "right") - 1
        skipped, doc_tokens = table["skipped"].to_numpy(), table["doc_tokens"].to_numpy()
        pieces = [ids[a : a + s].tobytes() for a, s in zip(start, size, strict=True)]
        columns = [
            table["doc_id"].to_numpy()[doc], skipped[doc] + start - begin[doc], size, pa.array(pieces, pa.binary()), doc_tokens[doc],
            table["shard"][0].as_py() * per_shard + start // length, start % length,
        ]
        return pa.table(dict(zip((x.split()[0] for x in PIECES.split(", ")), columns, strict=True)))

    return run


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    length: int = 1024,
    mixture: Mapping[str, float] | None = None,
    window_sequences: int = 64,
    shard_windows: int = 8,
) -> DataFrame:
    """Every document's tokens, ended by id 0, cut into sequences of ``length``.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence, gapless from 0. A null or
    empty text is its end id alone; a null source is a queue of its own; rows
    that repeat a document are packed as often as they occur.

    ``tokenizer_path`` is a byte-level tokenizer's JSON file, by default
    ``TOKENIZER`` in the folder that TOKENIZER_DIR names.

    ``mixture`` gives sources' weights, by default their share of all tokens,
    so that all queues last to the end. A source it does not name weighs as
    much as its share; when a source runs out, the others go on alone. Weights
    must be positive. Sequence ids are unique, not consecutive.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path or tokenizer_file(TOKENIZER)))
    path = fresh_dir(spark, "tokens")
    queue = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("queue")
    queued = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"), queue)
    queued.mapInArrow(_queues(ranks), QUEUED).write.parquet(path)
    tokens = spark.read.parquet(path)

    totals = tokens.groupBy("queue", "part").agg(F.sum("n").alias("sent"))
    whole = totals.groupBy("queue").agg(F.sum("sent").alias("all"))
    share = F.col("all") / totals.agg(F.sum("sent").alias("every")).select("every").scalar()
    if mixture:
        weights = F.create_map(*[x for k, w in mixture.items() for x in (F.lit(f"={k}"), F.lit(float(w)))])
        share = F.coalesce(F.element_at(weights, F.col("queue")), share)
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        totals.withColumn("earlier", F.coalesce(F.sum("sent").over(earlier), F.lit(0)))
        .join(whole.select("queue", (share * (length * window_sequences)).alias("quantum")), "queue")
        .select("queue", "part", "earlier", "quantum")
    )
    # As a written table its size is known in advance, so the tokens are not shuffled in vain for the join.
    offsets.write.parquet(f"{path}-offsets")
    offsets = spark.read.parquet(f"{path}-offsets")

    placed = tokens.join(offsets, ["queue", "part"]).withColumn("start", F.col("earlier") + F.col("before"))
    end, quantum = F.col("start") + F.col("n"), F.col("quantum")
    # One row more than needed at either end, so that rounding loses no token.
    windows = F.sequence(F.greatest(F.floor(F.col("start") / quantum) - 1, F.lit(0)), F.floor(end / quantum) + 1)
    turn = F.col("window")
    parts = placed.withColumn("window", F.explode(windows)).select(
        "*", F.greatest("start", F.ceil(turn * quantum)).alias("from"), F.least(end, F.ceil((turn + 1) * quantum)).alias("to")
    ).where(F.col("from") < F.col("to"))
    width, skipped = F.floor(F.octet_length("ids") / F.col("n")), F.col("from") - F.col("start")
    size = F.col("to") - F.col("from")
    parts = parts.select(
        "doc_id", "queue", "from", "window", size.alias("n"), skipped.alias("skipped"), F.col("n").alias("doc_tokens"),
        F.substring("ids", (skipped * width + 1).cast("int"), (size * width).cast("int")).alias("ids"),
        F.floor(turn / shard_windows).alias("shard"),
    )
    return parts.groupBy("shard").applyInArrow(_cut(length, 1 << 24), PIECES)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pieces of all documents with a checksum in place of their ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    pieces = pack(docs).withColumn("ids", F.crc32("ids"))
    return pieces.withColumnRenamed("ids", "ids_crc32")
