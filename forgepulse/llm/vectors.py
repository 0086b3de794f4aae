"""Near-duplicate vectors by product quantisation.

Vectors are scaled to unit length and assigned to the nearest of several coarse
centres; what is left of a vector is coded by subspaces, each with its own small
codebook. A vector is compared with the lists that can hold a partner: a partner
in another list lies beyond the plane half-way between both centres, so lists
whose plane is farther away than the limit are left out. Within a list, distances
come from table look-ups per subspace; each code also carries its own error, so
nothing within the limit is missed, and what remains is settled by the exact
cosine in double precision.

Equal vectors stand for one another. Lists and their visitors are cut into blocks
that are compared block by block, so a crowded list is spread over many tasks.
Each task reports, besides the number of partners of each vector, only as many
links as connect what it has found.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.operators.components import link_components
from forgepulse.sources.shared import fresh_dir

SIMILAR = 0.93
LIST_SIZE = 1000  # vectors in a coarse list, on average, while there are fewer than MOST_LISTS lists
MOST_LISTS = 1024
SAMPLE = 40_000  # vectors the centres and codebooks are fitted on
SUBSPACES, CODES = 8, 64
BLOCK = 2000  # vectors compared with as many others by one task


def _means(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        near = _nearest(x, centres)
        total = np.stack([np.bincount(near, x[:, d], len(centres)) for d in range(x.shape[1])], 1)
        count = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(count > 0, total / np.maximum(count, 1), centres)
    return centres


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [(x[i : i + 4096] @ centres.T * 2 - (centres**2).sum(1)).argmax(1) for i in range(0, len(x), 4096)]
        or [np.zeros(0, int)]
    )


@dataclass
class Quantiser:
    """Coarse centres and the codebook of every subspace."""

    centres: np.ndarray
    books: list[np.ndarray]

    def parts(self, x: np.ndarray) -> list[np.ndarray]:
        return np.array_split(x, len(self.books), axis=1)

    def codes(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes of residuals and how far each lies from what they stand for."""
        codes = np.stack([_nearest(p, b) for p, b in zip(self.parts(rest), self.books, strict=True)])
        near = np.hstack([b[c] for b, c in zip(self.books, codes, strict=True)])
        return codes, np.linalg.norm(rest - near, axis=1)

    def distances(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distances of residuals to coded ones, summed from tables."""
        total = np.zeros((len(rest), codes.shape[1]))
        for p, b, c in zip(self.parts(rest), self.books, codes, strict=True):
            total += ((p**2).sum(1)[:, None] - 2 * p @ b.T + (b**2).sum(1))[:, c]
        return np.sqrt(np.maximum(total, 0))


def fit_quantiser(sample: np.ndarray, lists: int) -> Quantiser:
    """Fits centres and codebooks on unit vectors."""
    rng = np.random.default_rng(0)
    centres = _means(sample, lists, rng)
    rest = sample - centres[_nearest(sample, centres)]
    return Quantiser(centres, [_means(p, CODES, rng) for p in np.array_split(rest, min(SUBSPACES, rest.shape[1]), axis=1)])


def _units(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _visits(shared, reach: float):
    """Each vector with its own list and with those that can hold a partner. Of
    two lists only the later one is visited, so each pair meets once."""

    def run(batches):
        for rows in (part for batch in batches for _, part in batch.groupby(batch["vector"].str.len())):
            centres = shared.value[len(rows["vector"].iloc[0])].centres
            square = (centres**2).sum(1)
            for k in range(0, len(rows), 2048):
                part = rows.iloc[k : k + 2048]
                x = _units(part["vector"])
                own = _nearest(x, centres)
                far = square - 2 * x @ centres.T
                apart = np.sqrt(np.maximum(square[own][:, None] + square - 2 * centres[own] @ centres.T, 1e-18))
                plane = (far - far[np.arange(len(x)), own][:, None]) / (2 * apart)
                r, c = np.nonzero((plane <= reach + 1e-6) & (np.arange(len(centres)) >= own[:, None]))
                yield part.iloc[r].assign(list=c.astype(np.int32), home=c == own[r])

    return run


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that the links ``a``-``b`` reach."""
    label = np.arange(n)
    while True:
        low, new = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(shared, similar: float, reach: float):
    """Partners between the residents and the guests of one block."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        model: Quantiser = shared.value[len(rows["vector"].iloc[0])]
        rows = rows.sort_values(["guest", "id"], ignore_index=True)
        split = int((~rows["guest"]).sum())
        if split in (0, len(rows)):
            return pd.DataFrame({"a": [], "b": [], "n": []}, dtype="int64")
        unit, ids, copies = _units(rows["vector"]), rows["id"].to_numpy(), rows["copies"].to_numpy()
        centre, home = model.centres[rows["list"].iloc[0]], rows["home"].to_numpy()
        codes, error = model.codes(unit[:split] - centre)
        found = [np.zeros((2, 0), int)]
        for k in range(split, len(rows), 256):
            g, h = np.nonzero(model.distances(unit[k : k + 256] - centre, codes) <= reach + error + 1e-6)
            g += k
            once = ~home[g] | (ids[g] > ids[h])  # two residents of the list meet both ways round
            g, h = g[once], h[once]
            for i in range(0, len(g), 50_000):
                x, y = g[i : i + 50_000], h[i : i + 50_000]
                near = np.einsum("ij,ij->i", unit[x], unit[y]) >= similar
                found.append(np.stack([x[near], y[near]]))
        g, h = np.hstack(found)
        n = np.bincount(g, copies[h], len(rows)) + np.bincount(h, copies[g], len(rows))
        lead = ids[_forest(g, h, len(rows))]
        return pd.DataFrame({"a": ids, "b": lead, "n": n.astype("int64")})[n > 0]

    return run


def near_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", similar: float = SIMILAR
) -> DataFrame:
    """Links vectors of one label whose cosine is at least ``similar``.

    One row per vector: ``vec_id``, ``n_links`` (how many others it is linked to
    directly), ``component_id`` (the smallest id that links lead to, its own
    included) and ``kept`` (whether that is its own). Vectors that are null, zero
    or hold null or non-finite values link with nothing, nor do those without a
    label. Vectors of different lengths never link. Ids must be integers and not repeat.

    Each length has a quantiser of its own. All are fitted on about ``SAMPLE`` vectors
    together, and every vector is indexed.
    """
    spark = vectors.sparkSession
    work = fresh_dir(spark, "vectors")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    every = vectors.select(
        F.col(vec_id).cast("bigint").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = every.where(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    sizes = usable.groupBy("label", F.size("vector").alias("size")).count().groupBy("size").agg(
        F.sum("count").alias("n"), F.max("count").alias("most")
    )
    sizes = {r["size"]: r for r in sizes.collect()}
    if not sizes:
        return every.select(F.col("id").alias("vec_id"), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    unique = written(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "unique")

    part = 1e6 * SAMPLE / sum(r["n"] for r in sizes.values())
    some = unique.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < part).select("vector")
    one_each = unique.groupBy(F.size("vector").alias("size")).agg(F.min_by("vector", "id").alias("vector")).select("vector")
    sample = some.unionByName(one_each).toPandas()["vector"]
    models = {}
    for size, same in sample.groupby(sample.str.len()):
        lists = min(MOST_LISTS, max(1, sizes[size]["most"] // LIST_SIZE))
        models[size] = fit_quantiser(_units(same), lists)
    shared = spark.sparkContext.broadcast(models)
    reach = float(np.sqrt(2 - 2 * similar))

    shape = "id bigint, label string, copies bigint, vector array<double>"
    rows = unique.select("id", F.concat(F.size("vector"), F.lit(" "), F.col("label").cast("string")).alias("label"), "copies", "vector")
    visits = written(rows.mapInPandas(_visits(shared, reach), f"{shape}, list int, home boolean"), "visits")
    blocks = visits.groupBy("label", "list").agg(
        F.ceil(F.count_if("home") / BLOCK).alias("residents"), F.ceil(F.count("*") / BLOCK).alias("guests")
    )
    
    def spread(n: str):
        return F.pmod(F.xxhash64("id"), F.col(n))

    def cells(n: str):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))

    placed = visits.join(written(blocks.where("residents > 0"), "blocks"), ["label", "list"])
    as_guest = placed.select("*", F.lit(True).alias("guest"), cells("residents").alias("r"), spread("guests").alias("g"))
    as_resident = placed.where("home").select("*", F.lit(False).alias("guest"), spread("residents").alias("r"), cells("guests").alias("g"))
    met = as_guest.unionByName(as_resident).select("id", "copies", "vector", "home", "guest", "label", "list", "r", "g")
    found = written(met.groupBy("label", "list", "r", "g").applyInPandas(_compare(shared, similar, reach), "a bigint, b bigint, n bigint"), "found")

    partners = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = unique.join(partners, "id", "left").join(link_components(found), "id", "left").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    return every.join(written(groups, "groups"), ["label", "vector"], "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"), (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate links and group of every stored embedding."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
