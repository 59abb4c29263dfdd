"""Mixing documents to target weights: iterative proportional fitting, then sampling.

A corpus should hold given shares of tokens by source, by language and by topic, but its own
shares differ. Raking scales the token weights of all (source, language, topic) cells to one
marginal after another until all hold. Each cell's factor is the probability with which its
documents are kept.

The sample is the largest without repeats whose expected weights meet every target. Where scarce
values would make that less than a least part of the corpus, it has that size instead: cells that
would need more than they hold are kept whole, the others fill up, and ``shares_reached`` tells
how near the mix comes to its targets.

Languages and topics are few. Sources may be many, so they stay a table: given the factors of
languages and topics, each source's own follows from its row.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.storage import stored

#: Up to so many sources are raked in the driver and sent to all tasks.
SOURCES_HERE = 100_000
TINY = 1e-6


@dataclass(frozen=True)
class Targets:
    """Wanted shares of tokens. They count in proportion to each other.

    Languages and topics that are not named keep their present share, and so do NULL ones. Named
    ``sources`` share the mix as given, and others are left out; without it, each source has a share in
    proportion to the root of its tokens. Topics stand in ``topic_column``; without one, the kind of text,
    told by its length, takes their place. The mix holds at least the part ``least`` of all tokens, even
    if it then misses targets; 0 lets it shrink until all are met.
    """

    languages: Mapping[str, float] = field(default_factory=lambda: {"en": 0.55, "de": 0.17, "fr": 0.16, "es": 0.12})
    topics: Mapping[str, float] = field(default_factory=lambda: {"note": 0.03, "article": 0.65, "reference": 0.32})
    sources: Mapping[str, float] | None = None
    topic_column: str | None = None
    least: float = 0.5


def word_count(text: Column) -> Column:
    """Words between white space; the token weight of a document. NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def rake(weights: np.ndarray, shares: Sequence[np.ndarray], sweeps: int = 1000) -> np.ndarray:
    """Factors that bring an array of cell weights to target shares along each of its axes.

    Shares of values without any weight go to the others of their axis.
    """
    factors = (weights > 0).astype(float)
    for _ in range(sweeps):
        moved = 0.0
        for axis, share in enumerate(shares):
            others = tuple(i for i in range(weights.ndim) if i != axis)
            now = (weights * factors).sum(axis=others)
            wanted = np.where(now > 0, share, 0.0)
            if now.sum() == 0 or wanted.sum() == 0:
                return factors
            step = np.divide(wanted / wanted.sum() * now.sum(), now, out=np.zeros_like(now), where=now > 0)
            factors = factors * np.expand_dims(step, others)
            moved = max(moved, float(np.abs(step[now > 0] - 1).max()))
        if moved < 1e-9:
            break
    return factors


def _each(sources: DataFrame | list[pa.RecordBatch], run: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """One row of ``run(cells, unnamed, aim)`` per batch of sources, made here or where the batches are."""
    def read(batch: pa.RecordBatch) -> np.ndarray:
        unnamed = batch.column("source").is_null().to_numpy(zero_copy_only=False)
        return run(batch.column("cells").flatten().to_numpy().reshape(len(unnamed), -1), unnamed, batch.column("aim").to_numpy())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([read(batch).tolist()], pa.list_(pa.float64()))], ["found"])

    if isinstance(sources, list):
        return np.array([read(batch) for batch in sources if batch.num_rows])
    return np.array([row["found"] for row in sources.mapInArrow(rows, "found array<double>").collect()])


def _filled(holds: np.ndarray, shares: np.ndarray, size: float) -> np.ndarray:
    """``size`` dealt out by shares. Values that hold less than that stay whole, and the others fill up."""
    whole = (shares <= 0) | (holds <= 0)
    while True:
        left = max(size - holds[whole].sum(), 0.0)
        wanted = np.where(whole, holds, shares * left / max(shares[~whole].sum(), 1e-300))
        if not (wanted > holds).any():
            return wanted
        whole |= wanted > holds


@dataclass
class Mix:
    """Rates of all cells: a source's own factor times that of its language and topic, at most 1."""

    factors: np.ndarray   # by language and topic
    level: float          # sources keep this multiple of their aim, or all
    part: float           # what documents without a source keep

    def own(self, cells: np.ndarray, unnamed: np.ndarray, aim: np.ndarray) -> np.ndarray:
        """The factor with which each source keeps its wanted weight."""
        weight = cells.sum(axis=1)
        wanted = np.where(unnamed, self.part * weight, np.minimum(weight, self.level * aim))
        order = np.argsort(-self.factors.ravel())
        cells, factors = cells[:, order], self.factors.ravel()[order]
        # As a source's factor grows, its cells become whole in this order.
        whole = np.cumsum(cells, axis=1) - cells
        rest = np.cumsum((cells * factors)[:, ::-1], axis=1)[:, ::-1]
        at = np.minimum((whole + rest / factors < wanted[:, None]).sum(axis=1), len(factors) - 1)
        row = np.arange(len(cells))
        found = np.divide(wanted - whole[row, at], rest[row, at], out=1 / factors[at], where=rest[row, at] > 0)
        return np.minimum(found, 1 / factors[-1])

    def rates(self, cells: np.ndarray, unnamed: np.ndarray, aim: np.ndarray) -> np.ndarray:
        return np.minimum(self.own(cells, unnamed, aim)[:, None] * self.factors.ravel(), 1.0)


def fit(sources: DataFrame | list[pa.RecordBatch], weights: np.ndarray, shares: Sequence[np.ndarray], size: float,
        sweeps: int = 200) -> Mix:
    """Rake to a sample of ``size`` tokens. Every source has a target, however many there are."""
    mix = Mix(np.ones(weights.shape), 0.0, size / weights.sum())
    low, high = mix.part / 2, 2 * np.sqrt(weights.sum())
    for _ in range(6):
        levels = np.geomspace(low, high, 64)

        def kept(cells: np.ndarray, unnamed: np.ndarray, aim: np.ndarray) -> np.ndarray:
            weight = cells.sum(axis=1)
            named, aim, rest = weight[~unnamed], aim[~unnamed], weight[unnamed].sum()
            return np.array([np.minimum(named, level * aim).sum() + mix.part * rest for level in levels])

        at = int(np.clip(np.searchsorted(_each(sources, kept).sum(axis=0), size), 1, 63))
        low, high = levels[at - 1], levels[at]
    mix.level = high
    wanted = [_filled(weights.sum(axis=1 - axis), share, size) for axis, share in enumerate(shares)]
    for _ in range(sweeps):
        now = _each(sources, lambda cells, *source: (cells * mix.rates(cells, *source)).sum(axis=0)).sum(axis=0)
        now = now.reshape(weights.shape)
        step = np.where(now > 0, rake(now, [own / own.sum() for own in wanted]), 1.0)
        mix.factors = np.clip(mix.factors * step, 1e-6, 1e6)
        if np.abs(step - 1).max() < 1e-6:
            return mix
    warnings.warn(f"raking stopped after {sweeps} sweeps with a cell still {np.abs(step - 1).max():.2%} from its target; see shares_reached")
    return mix


def _cell(targets: Targets) -> Column:
    """The number of a document's cell of language and topic; unnamed values come last."""
    place = [F.coalesce(*(F.when(F.col(column) == value, F.lit(i)) for i, value in enumerate(values)), F.lit(len(values)))
             for column, values in (("lang", targets.languages), ("topic", targets.topics))]
    return place[0] * (len(targets.topics) + 1) + place[1]


def with_rates(documents: DataFrame, weighed: DataFrame, targets: Targets) -> DataFrame:
    """Add each document's ``rate``, and ``sampled``: whether its draw, a hash of its id, is below it."""
    shape = len(targets.languages) + 1, len(targets.topics) + 1
    sums = [F.sum(F.when(F.col("cell") == i, F.col("tokens")).otherwise(0)).cast("double") for i in range(np.prod(shape))]
    profile = weighed.withColumn("cell", _cell(targets)).groupBy("source").agg(F.array(*sums).alias("cells"), F.sqrt(F.sum("tokens")).alias("aim"))
    if targets.sources is not None:
        wanted = weighed.sparkSession.createDataFrame([(name, float(share)) for name, share in targets.sources.items()], "source string, share double")
        tokens = F.aggregate("cells", F.lit(0.0), lambda total, x: total + x)
        profile = (profile.join(F.broadcast(wanted), "source", "left").crossJoin(F.broadcast(weighed.agg(F.sum("tokens").alias("all"))))
                          .select("source", "cells", F.when(tokens > 0, F.coalesce("share", F.lit(0.0)) * F.col("all")).otherwise(0.0).alias("aim")))
    profile = stored(profile, "source-weights")
    few = profile.count() <= SOURCES_HERE
    sources = profile.toArrow().to_batches() if few else profile
    weights = _each(sources, lambda cells, *_: cells.sum(axis=0)).reshape(-1, np.prod(shape)).sum(axis=0).reshape(shape)
    mix, most, total = Mix(np.ones(shape), np.inf, 1.0), 1.0, weights.sum()
    if total:
        shares = []
        for axis, wanted in enumerate((targets.languages, targets.topics)):
            rest = weights.sum(axis=1 - axis)[-1] / total
            named = np.array(list(wanted.values()), float)
            shares.append(np.append(named / named.sum() * (1 - rest), rest))
        # In a tiny sample no cell runs short. Its highest rate tells how far it can grow.
        mix = fit(sources, weights, shares, total * TINY)
        most = _each(sources, lambda cells, *source: np.array([(mix.rates(cells, *source) * (cells > 0)).max()])).max()
        if TINY / most < targets.least:
            mix, most = fit(sources, weights, shares, total * targets.least), 1.0

    def factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = mix.own(batch.column("cells").flatten().to_numpy().reshape(batch.num_rows, -1),
                          batch.column("source").is_null().to_numpy(zero_copy_only=False), batch.column("aim").to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("source"), pa.array(own)], ["of_source", "own"])

    own = profile.mapInArrow(factors, "of_source string, own double")
    rate = F.least(F.col("own") * F.element_at(F.array(*(F.lit(float(f)) for f in mix.factors.ravel())), _cell(targets) + 1) / float(most),
                   F.lit(1.0))
    draw = (F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    return (documents.join(F.broadcast(own) if few else own, F.col("source").eqNullSafe(F.col("of_source")), "left")
                     .withColumn("rate", F.when(rate > 1 - 1e-6, 1.0).otherwise(rate)).drop("of_source", "own")
                     .withColumn("sampled", draw < F.col("rate")))


def shares_reached(mixed: DataFrame, column: str) -> DataFrame:
    """Per value of ``source``, ``lang`` or ``topic``: its tokens, and its expected ``share`` of the mix."""
    kept = F.sum(F.col("tokens") * F.col("rate"))
    total = mixed.agg(kept.alias("total"))
    return (mixed.groupBy(column).agg(F.sum("tokens").alias("tokens"), kept.alias("kept")).crossJoin(F.broadcast(total))
                 .select(column, "tokens", (F.col("kept") / F.col("total")).alias("share")))


def _weighed(documents: DataFrame, targets: Targets) -> DataFrame:
    """What mixing needs of the documents, and ``document`` with all their columns."""
    rows = documents.select("doc_id", F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"),
                            word_count(F.col("text")).alias("tokens"),
                            (F.col(targets.topic_column).cast("string") if targets.topic_column else F.lit(None)).alias("topic"),
                            F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("document"))
    if targets.topic_column:
        return rows
    return rows.withColumn("topic", F.when(F.col("tokens") < 100, "note").when(F.col("tokens") < 1000, "article").otherwise("reference"))


def mix_documents(documents: DataFrame, targets: Targets = Targets()) -> DataFrame:
    """Sample documents to target shares of sources, languages and topics.

    ``documents`` has ``doc_id``, ``text``, ``source`` and ``lang``; other columns pass through, but for
    ``tokens``, ``topic``, ``rate`` and ``sampled``, which are replaced. One row per input row, with those
    four: a ``sampled`` document belongs to the mix. NULL sources keep their present share. Texts
    without words weigh nothing but are drawn like the others of their cell. Rows with the same doc_id
    and cell are drawn together. An empty table gives an empty result.
    """
    rows = _weighed(documents, targets)
    weighed = stored(rows.select("source", "lang", "topic", "tokens"), "token-weights")
    added = ["tokens", "topic", "rate", "sampled"]
    return with_rates(rows, weighed, targets).select(
        *(F.col("document")[name].alias(name) for name in documents.columns if name not in added), *added)


def run_mix_documents(spark, data_dir: str) -> DataFrame:
    """Every document with its token weight, its sampling probability and whether it is drawn."""
    return (mix_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
            .select("doc_id", "source", "lang", "topic", "tokens", "rate", "sampled"))
