"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by a pseudo-random rotation and hashed to the axis it then lies closest
to. Near vectors often share that axis. Several rotations together name a bucket, and
several tables of buckets give each close pair many chances to meet. Every vector also
enters the bucket of the axis that came second where the choice was closest. All vectors
that meet are compared exactly, so hashing decides only what is looked at.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotelpulse.llm.components import group_heads
from hotelpulse.llm.storage import stored, table

MIN_COSINE = 0.9
RECALL = 0.99
#: Larger buckets are compared part by part, in as many tasks as it takes.
PART_ROWS = 2000


def rotated(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Flip signs and apply the fast Hadamard transform, once for each row of ``signs``."""
    n, size = vectors.shape
    for flips in signs:
        vectors = vectors * flips
        step = 1
        while step < size:
            pairs = vectors.reshape(n, -1, 2, step)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
            step *= 2
    return vectors


def bucket_keys(vectors: np.ndarray, tables: int, hashes: int, seed: int = 0) -> np.ndarray:
    """The two buckets of each vector in each table: shape (vectors, tables, 2)."""
    n, dims = vectors.shape
    size = 1 << max(1, (dims - 1).bit_length())
    padded = np.pad(vectors, ((0, 0), (0, size - dims)))
    rng, rows = np.random.default_rng([seed, size, hashes]), np.arange(n)
    keys = np.empty((n, tables, 2), np.int64)
    for t in range(tables):
        best, second, margin = (np.empty((hashes, n), kind) for kind in (np.int64, np.int64, float))
        for h in range(hashes):
            turned = rotated(padded, rng.choice([-1.0, 1.0], (3, size)))
            strength = np.abs(turned)
            order = np.argpartition(strength, -2, axis=1)[:, -2:]
            order = np.take_along_axis(order, np.argsort(strength[rows[:, None], order], axis=1), axis=1)
            low, high = order.T
            axis = lambda i: 2 * i + (turned[rows, i] < 0)
            best[h], second[h], margin[h] = axis(high), axis(low), strength[rows, high] - strength[rows, low]
        base = (2 * size) ** np.arange(hashes)[:, None]
        closest = margin.argmin(axis=0)
        main = (best * base).sum(axis=0)
        keys[:, t, 0] = main
        keys[:, t, 1] = main + (second[closest, rows] - best[closest, rows]) * base[closest, 0]
        keys[:, t] += t * (2 * size) ** hashes
    return keys


@lru_cache
def tables_needed(dims: int, hashes: int, min_cosine: float, recall: float) -> int:
    """Tables that let pairs at exactly ``min_cosine`` meet with probability ``recall``."""
    rng = np.random.default_rng(0)
    one, other = rng.standard_normal((2, 1000, dims))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-12)
    near = min_cosine * one + (1 - min_cosine ** 2) ** 0.5 * other
    a, b = bucket_keys(one, 8, hashes), bucket_keys(near, 8, hashes)
    meet = (a[..., :, None] == b[..., None, :]).any(axis=(2, 3)).mean()
    return max(1, ceil(log(1 - recall) / log(1 - min(max(meet, 0.001), 0.999))))


def usable(embedding: np.ndarray | None) -> bool:
    return embedding is not None and len(embedding) > 0 and bool(np.isfinite(v := np.asarray(embedding, float)).all() and v.any())


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``row``, ``vec_id``, ``dims`` and the ``vector`` of length 1 as bytes, null if it can't have links."""

    def scaled(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            units = []
            for v in rows.pop("embedding"):
                if not usable(v):
                    units.append(None)
                    continue
                unit = np.asarray(v, float)
                unit = unit / np.abs(unit).max()  # squares of very small or large numbers would be lost
                units.append((unit / np.linalg.norm(unit)).tobytes())
            yield rows.assign(dims=[len(u) // 8 if u else 0 for u in units], vector=units)

    rows = vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", "embedding")
    return rows.mapInPandas(scaled, "row bigint, vec_id bigint, dims int, vector binary")


def hashed_vectors(distinct: DataFrame, min_cosine: float, recall: float) -> DataFrame:
    """Add the bucket ``keys`` of each ``vector``.

    With more vectors more rotations name a bucket, so that buckets don't fill up.
    """
    total = max(distinct.count(), 2)

    def hashed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        needed: dict[int, tuple[int, int]] = {}
        for rows in batches:
            for dims, same in rows.groupby("dims"):
                if dims not in needed:
                    hashes = max(1, round(log(total) / log(2 << max(1, (dims - 1).bit_length()))))
                    needed[dims] = tables_needed(dims, hashes, min_cosine, recall), hashes
                units = np.frombuffer(b"".join(same["vector"]), float).reshape(-1, dims)
                yield same.assign(keys=list(bucket_keys(units, *needed[dims]).reshape(len(units), -1)))

    return distinct.select("row", "copies", "dims", "vector").mapInPandas(
        hashed, "row bigint, copies bigint, dims int, vector binary, keys array<bigint>")


def compared_cells(hashed: DataFrame, part_rows: int) -> DataFrame:
    """Vectors dealt to cells, in which all that share a bucket meet.

    A bucket is one cell, but for large ones. Their vectors are dealt to parts, and each
    pair of parts meets in a cell of its own, so no task gets a whole crowded bucket.
    """
    placed = hashed.withColumn("bucket", F.explode("keys"))
    busy = stored(placed.groupBy("dims", "bucket").count().filter("count > 1")
                  .select("dims", "bucket", F.ceil(F.col("count") / part_rows).cast("int").alias("parts")), "buckets")
    part = F.pmod(F.xxhash64("row"), F.col("parts")).cast("int")
    meets = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    dealt = placed.join(busy, ["dims", "bucket"]).withColumn("part", part).select("*", meets)
    return dealt.select("dims", "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "row", "copies", "vector", "keys")


def groups_of(batches: Iterable[pd.DataFrame], by: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of two rows or more in rows that come sorted by ``by``."""
    rest = None
    for rows in batches:
        rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
        names = rows[by].to_numpy()
        starts = np.flatnonzero(np.r_[True, (names[1:] != names[:-1]).any(axis=1)]) if len(rows) else np.array([0])
        for start, end in zip(starts[:-1], starts[1:]):
            if end - start > 1:
                yield rows.iloc[start:end]
        rest = rows.iloc[starts[-1]:]
    if rest is not None and len(rest) > 1:
        yield rest


def links_of(cell: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """For each vector of a cell with a link, ``links`` to count here and a ``peer`` it hangs together with.

    A vector that stands for several copies is a link to each of them. A pair that meets in
    several buckets is counted in the first alone. Peers say which
    vectors are connected, one line each, without a line for every pair.
    """
    units = np.frombuffer(b"".join(cell["vector"]), float).reshape(len(cell), -1)
    row, part, copies = (cell[n].to_numpy() for n in ("row", "part", "copies"))
    near = units @ units.T >= min_cosine
    near &= (part[:, None] != part) if cell["low"].iloc[0] != cell["high"].iloc[0] else row[:, None] != row
    if not near.any():
        return pd.DataFrame({"row": [], "links": [], "peer": []}).astype("int64")
    keys = np.stack(cell["keys"]).reshape(len(cell), -1, 2)
    one, other = np.nonzero(np.triu(near))
    links = np.zeros(len(cell), np.int64)
    for i in range(0, len(one), 100_000):
        a, b = one[i:i + 100_000], other[i:i + 100_000]
        first = np.full(len(a), np.iinfo(np.int64).max)
        for x in (0, 1):
            for y in (0, 1):
                shared = np.where(keys[a, :, x] == keys[b, :, y], keys[a, :, x], np.iinfo(np.int64).max)
                first = np.minimum(first, shared.min(axis=1))
        here = first == cell["bucket"].iloc[0]
        np.add.at(links, a[here], copies[b[here]])
        np.add.at(links, b[here], copies[a[here]])
    peer, before = row.copy(), None
    while before is None or (peer != before).any():
        before = peer.copy()
        np.minimum.at(peer, one, before[other])
        np.minimum.at(peer, other, before[one])
    linked = near.any(axis=1)
    return pd.DataFrame({"row": row[linked], "links": links[linked], "peer": peer[linked]})


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL, part_rows: int = PART_ROWS) -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine`` and group what links connect.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Returns a row per input
    row: ``vec_id``, ``n_links``, ``component_id`` (smallest vec_id of the group) and
    ``kept`` (vec_id equals component_id). At least ``recall`` of the pairs at the threshold
    are expected to be found, and more of closer ones; none below it is linked. Vectors
    that are null, empty or zero, or hold a null, NaN or infinity, link with nothing, nor do
    vectors of different length. Rows that repeat a vec_id are vectors of their own. An
    empty table gives an empty result.

    Equal vectors are searched once and their number added up, so a mass of copies costs
    no more than one vector.
    """
    units = stored(unit_vectors(vectors), "vectors")
    same = ["dims", "vector"]
    distinct = stored(units.filter("vector is not null").groupBy(*same).agg(F.min("row").alias("row"), F.count("*").alias("copies")), "distinct-vectors")
    members = stored(units.join(distinct.withColumnRenamed("row", "shown_by"), same, "left").select(
        "vec_id", F.coalesce("shown_by", "row").alias("node"), (F.coalesce("copies", F.lit(1)) - 1).alias("others")), "members")
    hashed = stored(hashed_vectors(distinct, min_cosine, recall), "hashed-vectors")
    cell = ["dims", "bucket", "low", "high"]

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for group in groups_of(batches, cell):
            found.append(links_of(group, min_cosine))
            if len(found) >= 1000:
                yield pd.concat(found)
                found = []
        if found:
            yield pd.concat(found)

    cells = compared_cells(hashed, part_rows).repartition(*cell).sortWithinPartitions(*cell)
    found = stored(cells.mapInPandas(compare, "row bigint, links bigint, peer bigint"), "vector-links")
    counts = found.groupBy(F.col("row").alias("node")).agg(F.sum("links").alias("links"))
    nodes = members.groupBy("node").agg(F.min(F.struct(F.col("vec_id").isNull(), "vec_id")).alias("first"))
    heads = group_heads(nodes, found.filter("row <> peer").select(F.col("row").alias("a"), F.col("peer").alias("b")))
    return (members.join(heads.join(counts, "node", "left"), "node")
            .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("others")).alias("n_links"), F.col("head.vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_groups(spark, tables_dir: str) -> DataFrame:
    """All embeddings with their number of near-duplicates and the group they belong to."""
    return near_vectors(table(spark, tables_dir, "embeddings"))
