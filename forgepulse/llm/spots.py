"""Document fingerprints from the content words around common words (SpotSigs).

Common words and sentence marks are the anchors: they stand everywhere in running
text, but hardly in menus. Each anchor starts a chain of the content words up
to the third next anchor, and the hashed chains of a text are its signature set.
Two texts are as alike as the Jaccard similarity of their sets, which cannot
exceed the ratio of the sets' sizes, so sets of too different sizes are never
compared. All similar pairs of a corpus are found through their rare chains.
Everything is a built-in column expression.
"""

from __future__ import annotations

from itertools import groupby
from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.sources.shared import fresh_dir

#: Frequent function words of English, German, French and Spanish.
COMMON = (
    "a al all an and are as at au aux avec be but by con dans das de del dem den der des die du ein eine el en er es est et for from "
    "had has have he her his ich il im in is ist it la las le les lo los mit nicht no not of on or para par pas por pour que qui se sein "
    "she sich sie son su sur that the their they this to un una und une von was we were which with y you zu"
).split()
CHAIN = 3  # stretches between anchors in a chain
NEIGHBOURHOOD = 2000  # documents per group when each is paired with the next
MOST_GROUPS = 100_000
HOT = 1000  # sets that share a chain and are compared in one place


def _anchors() -> str:
    """The common words as a pattern that branches on the first letter."""
    by_letter = (f"{first}(?:{'|'.join(w[1:] for w in words)})" for first, words in groupby(sorted(COMMON), lambda w: w[0]))
    return rf"(?<!\p{{L}})(?:{'|'.join(by_letter)})(?!\p{{L}})|[.!?|\n]+"


def signatures(text: Column) -> Column:
    """The sorted, distinct hashed chains of a text (``array<int>``). White space
    and ASCII case matter only inside content. A null text counts as empty; a text
    without an anchor is one chain."""
    stretches = F.transform(F.split(F.lower(F.coalesce(text, F.lit(""))), _anchors()), lambda s: F.hash(F.trim(s)))

    def chains(all_: Column) -> Column:
        return F.transform(all_, lambda one, i: F.hash(one, *(F.get(all_, i + k) for k in range(1, CHAIN))))

    # Binding the stretches as a variable splits each text once, not once per chain.
    return F.array_sort(F.array_distinct(F.get(F.transform(F.array(stretches), chains), F.lit(0))))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """The Jaccard similarity of two signature sets. Sets whose sizes alone keep
    them below ``least`` are not compared and give 0."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return F.when(small / large < least, 0.0).otherwise(common / (F.size(a) + F.size(b) - common))


def similar_pairs(docs: DataFrame, key: str, signature: str, least: float = 0.8) -> DataFrame:
    """All pairs of documents whose signature sets are at least ``least`` alike
    (above 0, at most 1): ``a``, ``b`` and ``likeness``.

    Documents with equal sets are merged first: each is paired with the one of the
    smallest key, which alone is paired with others. Keys must not repeat.

    Two sets that are alike share one of their rarest chains, so only these are
    joined, and only between neighbouring ranges of set sizes. Sets that share a
    frequent chain are spread over several places.
    """
    path = fresh_dir(docs.sparkSession, "spots")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return docs.sparkSession.read.parquet(f"{path}/{name}")

    every = docs.select(F.col(key).alias("id"), F.col(signature).alias("chains"))
    sets = written(every.groupBy("chains").agg(F.min("id").alias("id")), "sets")
    copies = every.withColumnRenamed("id", "b").join(sets.withColumnRenamed("id", "a"), "chains").where("a != b").select("a", "b", F.lit(1.0).alias("likeness"))

    places = sets.select("id", F.size("chains").alias("n"), F.explode("chains").alias("chain"))
    often = places.groupBy("chain").agg(F.count("*").alias("often"))
    ranked = places.join(often, "chain").groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("often", "chain"))).alias("order"))
    needed = F.col("n") - F.ceil(F.col("n") * least - 1e-9).cast("int") + 1
    sizes = F.floor(F.log(F.col("n").cast("double")) / (1e-6 - log(least))).alias("sizes")
    rare = ranked.select("id", "n", sizes, F.explode(F.slice("order", F.lit(1), needed)).alias("place")).where("place.often > 1")
    rare = written(rare.select("id", "n", "sizes", "place.chain"), "rare")

    hot = rare.groupBy("chain", "sizes").agg(F.ceil(F.count("*") / HOT).alias("spread")).where("spread > 1")

    def spread(df: DataFrame) -> DataFrame:
        return df.join(hot, ["chain", "sizes"], "left").withColumn("spread", F.coalesce("spread", F.lit(1)))

    larger = spread(rare).select("chain", "sizes", F.pmod(F.xxhash64("id"), "spread").alias("part"), F.col("id").alias("b"), F.col("n").alias("n_b"))
    smaller = spread(rare.withColumn("sizes", F.explode(F.array("sizes", F.col("sizes") + 1))))
    smaller = smaller.select("chain", "sizes", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("spread") - 1)).alias("part"), F.col("id").alias("a"), F.col("n").alias("n_a"))
    ordered = (F.struct("n_a", "a") < F.struct("n_b", "b")) & (F.col("n_a") / F.col("n_b") >= least)
    met = larger.join(smaller, ["chain", "sizes", "part"]).where(ordered).select("a", "b").distinct()

    one, other = (sets.select(F.col("id").alias(c), F.col("chains").alias(f"chains_{c}")) for c in "ab")
    found = met.join(one, "a").join(other, "b").withColumn("likeness", likeness(F.col("chains_a"), F.col("chains_b"), least))
    pairs = found.where(F.col("likeness") >= least).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "likeness")
    return pairs.unionByName(copies)


def fingerprint(signature: Column) -> Column:
    """A signature set as text."""
    return F.array_join(signature.cast("array<string>"), " ")


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Adds ``next_<column>``: the values of the row with the next smaller ``key``,
    or of the largest one after the smallest. Keys are integers and do not repeat.

    Rows are grouped by ranges of the key. The largest row of a range is copied to
    the range above, where it follows the smallest; only these rows' keys, at most
    ``MOST_GROUPS``, are sent to all tasks.
    """
    low, high, n = docs.agg(F.min(key), F.max(key), F.count("*")).first()
    if not n:
        return docs.select("*", *(F.col(c).alias(f"next_{c}") for c in columns))
    groups = min(MOST_GROUPS, -(-n // NEIGHBOURHOOD))
    group = F.floor((F.col(key).cast("decimal(38,0)") - low) / (-(-(high - low + 1) // groups))).cast("bigint")
    tops = docs.groupBy(group.alias("_group")).agg(F.max(key).alias("_top"))
    order = Window.orderBy("_group")
    first = F.first("_group").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    above = tops.select(F.col("_top"), F.coalesce(F.lead("_group").over(order), first).alias("_above"))
    rows = docs.withColumn("_group", group).join(F.broadcast(above), F.col(key) == F.col("_top"), "left")
    copies = F.array_compact(F.array(F.struct(F.col("_group"), F.lit(False).alias("copy")), F.when(F.col("_above").isNotNull(), F.struct(F.col("_above").alias("_group"), F.lit(True).alias("copy")))))
    rows = rows.withColumn("_place", F.explode(copies)).drop("_group", "_top", "_above")
    inside = Window.partitionBy("_place._group").orderBy("_place.copy", F.desc(key))
    rows = rows.select("*", *(F.lead(c).over(inside).alias(f"next_{c}") for c in columns))
    return rows.where(~F.col("_place.copy")).drop("_place")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the fingerprint of every document reacts when the second half of its
    text is exchanged for the beginning of the next document's."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(docs.withColumn("signature", signatures(F.col("text"))), "doc_id", ["text", "signature"])
    rows = rows.withColumn("n_chars", F.length("text").cast("bigint"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", "n_chars", "signature", "next_signature", edited.alias("edited"))
    rows = rows.withColumn("edited_signature", signatures(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("signature")).alias("fingerprint"), fingerprint(F.col("edited_signature")).alias("edited_fingerprint"),
        likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        likeness(F.col("signature"), F.col("next_signature")).alias("near_next"),
    )
