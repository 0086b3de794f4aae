"""Moving raw lines between dumps, topics and archives.

Publishing sends every dump line unchanged (bytes as given, trailing newline
included), keyless, to its topic; malformed and repeated lines are sent too.
Publishing is at-least-once towards Kafka (a retried task may send a line
again); towards a file topic each delivery is written to its own folder and
replaced on retry, so it is exactly-once.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgepulse.operators.parse import payload_text
from forgepulse.sources.shared import hadoop_fs
from forgepulse.sources.topics import ANY_AGE, FileTopic, Transport
from forgepulse.streaming.runtime import run_until_drained


LINE = ["value", "_metadata.file_path", "_metadata.file_size", "_metadata.file_block_start"]
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
#: Where Spark names the streaming query that a batch belongs to.
QUERY_ID = "sql.streaming.queryId"
#: Endings of the names of files that Spark's text reader decompresses.
COMPRESSED = r"\.(gz|bz2|deflate|lz4|snappy|zst|zstd)$"


def _starts_with_mark(spark: SparkSession, path: str) -> bool:
    """Whether a compressed file begins with a byte-order mark; reads its first bytes."""
    fs, p = hadoop_fs(spark, unquote(path))
    codecs = spark.sparkContext._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf())
    stream = codecs.getCodec(p).createInputStream(fs.open(p))
    try:
        return all(stream.read() == b for b in BYTE_ORDER_MARK)
    finally:
        stream.close()


def _compressed_files(files: DataFrame) -> DataFrame:
    """For each compressed file ``marked`` and ``open``, as ``whole_lines`` needs them.

    The size of a compressed file does not tell how much text it holds, so the text
    is measured a second time, cut at another character. A cut at the very end of a
    file leaves no line behind it, so the two sums differ by whether the text ends
    in a newline. JSON lines hold that character often, so the pieces stay short.
    """
    spark = files.sparkSession
    names = [r.file_path for r in files.where(F.col("file_path").rlike(COMPRESSED)).select("file_path").collect()]
    marks = spark.createDataFrame([(n, _starts_with_mark(spark, n)) for n in names], "file_path string, marked boolean")
    if not names:
        return marks.withColumn("open", F.lit(False))
    pieces = spark.read.option("lineSep", "}").text([unquote(n) for n in names]).select("value", "_metadata.file_path")
    sizes = pieces.groupBy("file_path").agg(F.sum(F.octet_length("value") + 1).alias("other"))
    return files.join(sizes, "file_path").join(marks, "file_path").select(
        "file_path", "marked", (F.col("size") >= F.col("other")).alias("open")
    )


def whole_lines(lines: DataFrame) -> DataFrame:
    """Lines of text files, read with ``LINE`` columns, byte for byte as ``value``.

    The text reader drops each line's newline and a byte-order mark at the start of
    a file. Every line gets its newline back but for the last of a file that does
    not end in one. How many bytes a file has more than its lines tells which of the
    two it has. A file that holds nothing but a byte-order mark has no lines.
    """
    rows = lines.withColumn("row", F.struct("file_block_start", F.monotonically_increasing_id()))
    files = rows.groupBy("file_path").agg(
        F.min("row").alias("first"), F.max("row").alias("last"),
        F.sum(F.octet_length("value") + 1).alias("size"), F.max("file_size").alias("file_size"),
    )
    over = F.col("size") - F.col("file_size")
    plain = files.where(~F.col("file_path").rlike(COMPRESSED)).select(
        "file_path", over.isin(-3, -2).alias("marked"), over.isin(-2, 1).alias("open")
    )
    known = files.select("file_path", "first", "last").join(plain.unionByName(_compressed_files(files)), "file_path")
    no = F.lit(False)
    start = F.struct(F.col("first").alias("row"), "marked", no.alias("open"))
    end = F.struct(F.col("last").alias("row"), no.alias("marked"), "open")
    odd = known.select("file_path", F.explode(F.array(start, end)).alias("e")).select("file_path", "e.*")
    odd = odd.where("marked or open").groupBy("file_path", "row").agg(F.max("marked").alias("marked"), F.max("open").alias("open"))
    empty = F.lit(b"")
    return rows.join(odd, ["file_path", "row"], "left").select(
        F.concat(
            F.when(F.col("marked"), F.lit(BYTE_ORDER_MARK)).otherwise(empty),
            F.col("value").cast("binary"),
            F.when(F.col("open"), empty).otherwise(F.lit(b"\n")),
        ).alias("value")
    )


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """The lines of JSON-lines text dumps as ``value``, their bytes unchanged."""
    return whole_lines(spark.read.option("lineSep", "\n").text(path).select(*LINE))


@dataclass(frozen=True)
class TextDumps:
    """A folder of JSON-lines text dumps, to be published as files arrive."""

    folder: str

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """The lines of all files, with what ``whole_lines`` needs."""
        options = {"lineSep": "\n", "maxFileAge": ANY_AGE, "recursiveFileLookup": "true"}
        return spark.readStream.options(**options).text(self.folder).select(*LINE)


def publish_dumps(
    spark: SparkSession,
    dumps: Mapping[str, DataFrame],
    transports: Mapping[str, Transport],
    delivery: str | None = None,
) -> DataFrame:
    """Publish each dump's lines to its topic; return ``(topic, n)`` lines sent.

    Each call is a delivery of its own. To retry one that may have been sent, name
    it: a file topic takes a named delivery once, and a repeated one counts 0.

    The counts are observed while the lines are written (one pass, no
    re-read); only the per-topic numbers reach the driver.
    """
    counts = []
    delivery = delivery or f"dump-{uuid.uuid4().hex}"
    for topic, dump in dumps.items():
        obs = Observation(f"publish_{topic}")
        lines = dump.select(F.col("value").cast("binary").alias("value"))
        sent = transports[topic].publish(lines.observe(obs, F.count(F.lit(1)).alias("n")), delivery)
        counts.append((topic, int(obs.get.get("n", 0)) if sent else 0))
    return spark.createDataFrame(counts, "topic string, n bigint")


def start_publish_increment(
    spark: SparkSession,
    dump_folder: FileTopic | TextDumps,
    transport: Transport,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish the lines of dump files not published before.

    The dump folder is read as a file stream: the query's checkpoint records
    which files were taken, so each run sends only files that arrived since.
    Deliveries are named after the query, whose id Spark keeps in the checkpoint. So
    several publishers can share a topic, a repeated batch is sent once, and a new
    checkpoint starts a new publisher that sends every file, wherever it lies.
    """
    text = isinstance(dump_folder, TextDumps)
    lines = dump_folder.read_stream(spark)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        lines = whole_lines(batch) if text else batch.select("value")
        publisher = spark.sparkContext.getLocalProperty(QUERY_ID)
        transport.publish(lines, f"increment-{publisher}-{batch_id:08d}")

    w = lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if trigger is None:
        return run_until_drained(w)
    return w.trigger(**trigger).start()


def start_archive(
    spark: SparkSession,
    sources: Mapping[str, Transport],
    archive: str,
    checkpoint: str,
    names: Mapping[str, str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append every message of the given topics, unparsed, to one archive per
    topic (the ``topic=<name>`` folders of ``archive``), creating an archive
    when absent. The topics are read as one stream; topics not named in
    ``names`` are ignored.

    The archive is Parquet rather than text: a text sink would split a
    payload at its newlines, while a Parquet value keeps it byte for byte,
    trailing newline included. The file sink's commit log makes the archive
    exactly-once across restarts.
    """
    names = dict(names or {t: t for t in sources})
    streams = [
        t.read_stream(spark).select(F.lit(topic).alias("_topic"), F.col("value"))
        for topic, t in sources.items()
    ]
    u = streams[0]
    for s in streams[1:]:
        u = u.unionByName(s)
    mapping = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    rows = u.where(F.col("_topic").isin(list(names))).select(
        payload_text(u).alias("value"), F.element_at(mapping, F.col("_topic")).alias("topic")
    )
    from forgepulse.streaming.ingest import append_sink

    return append_sink(rows, archive, checkpoint, "parquet", trigger, partition_by=("topic",))
