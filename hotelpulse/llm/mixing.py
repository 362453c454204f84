"""Mixing of sources to target weights by repeating each document a random number of times.

A source that should weigh more than its text gives is repeated, one that should weigh
less is thinned out. The number of copies of a document follows a Poisson distribution
whose mean is its source's repetition rate. It is read off the distribution at a point
hashed from the document, so a repeated run or task gives the same mixture.
"""

from __future__ import annotations

from functools import lru_cache
from math import lgamma

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hotelpulse.llm.storage import stored, table

SMOOTHING = 0.7
#: Documents with more copies than this are dealt to many tasks before they are copied.
COPIES_IN_A_TASK = 1000


@lru_cache(16)
def poisson_steps(rate: float) -> tuple[int, np.ndarray]:
    """A number k that is hardly ever undercut, and P(at most k), P(at most k + 1), ... up to where double precision ends."""
    least = max(0, int(rate - 12 * rate ** 0.5))
    k = np.arange(least, int(rate + 12 * rate ** 0.5) + 30)
    logs = k * np.log(rate) - rate - np.array([lgamma(i + 1) for i in k]) if rate > 0 else np.where(k, -np.inf, 0.0)
    return least, np.minimum(np.cumsum(np.exp(logs)), 1)


@F.pandas_udf(LongType())
def copies_at(rate: pd.Series, point: pd.Series) -> pd.Series:
    """The number of copies where the Poisson distribution with mean ``rate`` reaches ``point``."""
    times = np.zeros(len(rate), np.int64)
    for r in rate.unique():
        same = (rate == r).to_numpy()
        least, steps = poisson_steps(float(r))
        times[same] = least + np.searchsorted(steps, point[same], side="right")
    return pd.Series(times)


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None, epochs: float, smoothing: float) -> DataFrame:
    """Per ``source``: its characters, target share and repetition ``rate``."""
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("chars"))
    if weights is None:
        wanted = F.pow("chars", F.lit(smoothing))
    else:
        pairs = [F.lit(x) for pair in weights.items() for x in pair]
        wanted = F.coalesce(F.element_at(F.create_map(*pairs), F.col("source")), F.lit(0.0))
    sizes = stored(sizes.withColumn("wanted", wanted.cast("double")), "source-sizes")
    total = sizes.agg(F.sum("chars"), F.sum(F.when(F.col("chars") > 0, F.col("wanted")))).first()
    share = F.col("wanted") / F.lit(total[1] or 1.0)
    rate = F.when(F.col("chars") > 0, share * F.lit(epochs * (total[0] or 0)) / F.col("chars")).otherwise(F.lit(float(epochs)))

    return stored(sizes.select("source", "chars", share.alias("share"), rate.alias("rate")), "source-rates")


def copied(rated: DataFrame, spread: bool = False) -> DataFrame:
    """``row`` and ``point`` for each ``copy``; with ``spread`` the copies of one row come from many tasks."""
    counted = rated.select("row", "point", copies_at("rate", "point").alias("times")).filter("times > 0")
    size = F.lit(COPIES_IN_A_TASK)
    ranges = counted.select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), "times", size.cast("bigint"))).alias("first"))
    if spread:
        ranges = ranges.repartition("point", "first")
    return ranges.select("row", "point", F.explode(F.sequence("first", F.least("times", F.col("first") + size - 1)).cast("array<int>")).alias("copy"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0,
                smoothing: float = SMOOTHING, seed: int = 0) -> DataFrame:
    """Repeat documents so that each source has its share of the text, in random order.

    ``weights`` gives the shares by source (those not named get none). Without it a source
    weighs as its characters to the power ``smoothing``, which lifts small sources without
    starving large ones. The mixture has ``epochs`` times the characters of the input.

    Takes ``doc_id``, ``text`` and ``source`` and returns all columns of ``docs`` and a
    ``copy`` number from 1, unless ``docs`` has that column itself. Null is a source like
    any other. Sources without any text keep their documents ``epochs`` times on average.
    Repeated rows get equal numbers of copies. An empty table gives an empty result.
    """
    rates = repetition_rates(docs, weights, epochs, smoothing).select(F.col("source").alias("of"), "rate")
    point = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    rows = docs.select(F.struct(*[docs[f"`{n}`"] for n in docs.columns]).alias("row"), F.col("source").alias("from"), point.alias("point"))
    rated = rows.join(rates, F.col("from").eqNullSafe(F.col("of")))
    often = F.col("rate") > COPIES_IN_A_TASK / 2
    copies = copied(rated.filter(~often))
    if not rates.filter(often).isEmpty():
        copies = copies.union(copied(rated.filter(often), spread=True))
    # rows go to random partitions and are put in random order there
    shuffled = copies.withColumn("place", F.xxhash64("copy", "point", F.lit(seed))).repartition("place").sortWithinPartitions("place")
    own = [F.col("row").getField(n).alias(n) for n in docs.columns]
    return shuffled.select(*own, *([] if "copy" in docs.columns else ["copy"]))


def mixed_documents(spark, tables_dir: str) -> DataFrame:
    """The documents mixed so that small sources are heard beside large ones."""
    return mix_sources(table(spark, tables_dir, "documents"))
