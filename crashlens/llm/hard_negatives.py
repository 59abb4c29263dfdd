"""Hard negatives: rows of another label that resemble an anchor almost as much as its positives do.

The search is exact. Candidates, brought to one norm by an additional component, lie on a sphere
where the angle to an anchor orders the inner products. They form a cover tree: every node has a
centre and a radius that covers its rows, and each level is narrower than the one above. By the
triangle inequality, a node's radius bounds the products of all its rows. The top level is a column
of regions that Spark deals out; an anchor is sent only to regions that can hold an answer. Below
it, each task has a tree of its own, leaves out nodes outside the wanted window, goes into the most
promising leaf first, and compares the rows of the leaves it reaches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.storage import stored
from crashlens.llm.vectors import extent, finite, first_k, lift, matrix, meet, one_row_per_id

LEAF_ROWS = 512
#: Queries that go through a tree at a time.
QUERIES = 4096
#: Nodes below one node, and how much narrower they are.
BRANCHES, NARROWER = 16, 0.75
#: Regions of the top level, at most, and rows that each should have.
REGIONS, REGION_ROWS = 4096, 20_000
#: Added to radii (in radians), as computed angles are inexact.
SLACK = 1e-6


def _angles(units: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(units @ centres.T, -1.0, 1.0))


def product_bounds(queries: np.ndarray, centres: np.ndarray, radii: np.ndarray, norm: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product that each query can have with a row of each node."""
    length = np.sqrt((queries * queries).sum(axis=1))[:, None]
    angle = _angles(queries / np.where(length > 0, length, 1.0), centres[:, :-1])
    scale, radii = length * norm, radii + SLACK
    return scale * np.cos(np.minimum(angle + radii, np.pi)), scale * np.cos(np.maximum(angle - radii, 0.0))


class CoverTree:
    """A cover tree over the rows of one task. Each node's rows stand next to each other in ``order``."""

    def __init__(self, vectors: np.ndarray, norm: float):
        units = lift(vectors, norm)
        self.norm, self.order = norm, np.arange(len(units))
        self.first, self.last, self.children, centres, radii = [0], [len(units)], [], [0], [np.pi]
        node = 0
        while node < len(self.first):
            first, last, radius = self.first[node], self.last[node], radii[node]
            self.children.append(range(0))
            if last - first > LEAF_ROWS and radius > SLACK:
                parts = self._cover(units, self.order[first:last], radius * NARROWER)
                self.children[node] = range(len(self.first), len(self.first) + len(parts))
                for centre, rows, width in parts:
                    self.order[first:first + len(rows)] = rows
                    self.first.append(first)
                    first += len(rows)
                    self.last.append(first)
                    centres.append(centre)
                    radii.append(width)
            node += 1
        self.centres, self.radii = units[centres], np.array(radii)
        self.vectors = vectors[self.order]

    @staticmethod
    def _cover(units: np.ndarray, rows: np.ndarray, radius: float) -> list[tuple[int, np.ndarray, float]]:
        """Split rows into (centre, rows, radius), with centres further apart than ``radius``.

        Rows that ``BRANCHES`` centres leave uncovered join the nearest, whose measured radius grows.
        """
        centres, left = [], rows
        while len(left) and len(centres) < BRANCHES:
            centres.append(left[0])
            left = left[_angles(units[left], units[left[:1]])[:, 0] > radius]
        angles = _angles(units[rows], units[centres])
        nearest = angles.argmin(axis=1)
        return [(centre, rows[nearest == i], float(angles[nearest == i, i].max())) for i, centre in enumerate(centres)]

    def leaves(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """(query, leaf, greatest possible product) of all leaves that can hold a product from ``low`` to ``high``."""
        found, open_nodes = [], [(0, np.arange(len(queries)), np.full(len(queries), np.inf))]
        while open_nodes:
            node, asking, most = open_nodes.pop()
            below = self.children[node]
            if not below:
                found.append((asking, np.full(len(asking), node), most))
                continue
            nodes = slice(below.start, below.stop)
            least, most = product_bounds(queries[asking], self.centres[nodes], self.radii[nodes], self.norm)
            inside = (most >= low[asking, None]) & (least <= high[asking, None])
            open_nodes.extend((child, asking[inside[:, i]], most[inside[:, i], i]) for i, child in enumerate(below))
        return tuple(np.concatenate(column) for column in zip(*found))

    def best(self, queries: np.ndarray, owner: np.ndarray, low: np.ndarray, high: np.ndarray,
             allowed: Callable[[np.ndarray, np.ndarray], np.ndarray], ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """(window, row, product) of the ``k`` greatest products in each window, ties to the smaller id.

        Window i belongs to query ``owner[i]`` (ascending, each query has one at least) and reaches from
        ``low[i]`` to ``high[i]``. ``allowed`` tells which pairs of query and row count. Rows are in the
        tree's order. Each query goes into its most promising leaf first, and on until no leaf left can
        hold a better row than those found.
        """
        floor, first_window = low.copy(), np.searchsorted(owner, np.arange(len(queries) + 1))
        windows, first_window = np.diff(first_window), first_window[:-1]
        lowest, highest = np.minimum.reduceat(low, first_window), np.maximum.reduceat(high, first_window)
        query, leaf, most = self.leaves(queries, lowest, highest)
        order = np.lexsort((-most, query))
        query, leaf, most = query[order], leaf[order], most[order]
        turn = np.arange(len(query)) - np.searchsorted(query, query)
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for number in range(turn.max(initial=-1) + 1):
            now = np.flatnonzero((turn == number) & (most >= lowest[query]))
            hits = [best]
            for node in np.unique(leaf[now]):
                first, last, asking = self.first[node], self.last[node], query[now[leaf[now] == node]]
                products = queries[asking] @ self.vectors[first:last].T
                pair, row = np.nonzero((products >= lowest[asking, None]) & (products <= highest[asking, None]))
                keep = allowed(asking[pair], row + first)
                pair, row = pair[keep], row[keep]
                # A pair counts in each window of its query that it falls into.
                times = windows[asking[pair]]
                entry = np.repeat(np.arange(len(pair)), times)
                window = first_window[asking[pair]][entry] + np.arange(len(entry)) - np.repeat(np.cumsum(times) - times, times)
                product = products[pair, row][entry]
                fits = (product >= floor[window]) & (product <= high[window])
                hits.append((window[fits], (row + first)[entry[fits]], product[fits]))
            best = first_k(*(np.concatenate(column) for column in zip(*hits)), ids, k)
            full = np.flatnonzero(np.bincount(best[0], minlength=len(low)) == k)
            floor[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
            lowest = np.minimum.reduceat(floor, first_window)
        return best


def _search(index: DataFrame, queries: DataFrame, same_label: bool, k: int, width: int, norm: float) -> DataFrame:
    """The ``k`` best rows for each window of each query, over all cells that the query was sent to.

    Queries have ``cell``, ``vec_id``, ``vector``, ``label`` and the arrays ``tag``, ``low`` and ``high``:
    one entry for each window. Result: ``anchor_id``, ``tag``, ``vec_id``, ``score``.
    """
    def run(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0),)]
        if len(rows) and len(asked):
            tree = CoverTree(matrix(rows.column("vector"), width), norm)
            ids, labels = (rows.column(name).to_numpy()[tree.order] for name in ("vec_id", "label"))
            for part in (asked.slice(first, QUERIES) for first in range(0, len(asked), QUERIES)):
                anchors, wanted = (part.column(name).to_numpy() for name in ("vec_id", "label"))
                tag, low, high = (part.column(name).combine_chunks() for name in ("tag", "low", "high"))
                owner = np.repeat(np.arange(len(part)), tag.value_lengths().to_numpy())

                def allowed(query: np.ndarray, row: np.ndarray) -> np.ndarray:
                    same = labels[row] == wanted[query]
                    return same & (ids[row] != anchors[query]) if same_label else ~same

                window, row, product = tree.best(matrix(part.column("vector"), width), owner, low.flatten().to_numpy(),
                                                 high.flatten().to_numpy(), allowed, ids, k)
                out.append((anchors[owner[window]], tag.flatten().to_numpy()[window], ids[row], product))
        return pa.table([np.concatenate(column) for column in zip(*out)], ["anchor_id", "tag", "vec_id", "score"])

    return best_rows(meet(index, queries, run, "anchor_id long, tag long, vec_id long, score double", width), k)


def best_rows(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "tag").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


class Regions:
    """The top level of the tree: at most a few thousand centres, taken from the rows, and their radii."""

    def __init__(self, rows: DataFrame, count: int, width: int, norm: float):
        self.width, self.norm = width, norm
        wanted = min(REGIONS, max(count // REGION_ROWS, rows.sparkSession.sparkContext.defaultParallelism))
        chosen = rows.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).toArrow()
        self.centres = lift(matrix(chosen.column("vector"), width), norm)
        self.radii = np.zeros(len(self.centres))

    def assign(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the nearest region as ``cell``, stored; then the regions know how wide they are."""
        centres, width, norm = self.centres, self.width, self.norm

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in (batch.slice(first, 1024) for first in range(0, batch.num_rows, 1024)):
                    angles = _angles(lift(matrix(part.column(1), width), norm), centres)
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(angles.argmin(axis=1)), pa.array(angles.min(axis=1))],
                        ["vec_id", "vector", "label", "cell", "angle"])

        dealt = stored(rows.select("vec_id", "vector", "label").mapInArrow(
            run, "vec_id long, vector array<double>, label long, cell long, angle double"), "regions")
        for cell, radius in dealt.groupBy("cell").agg(F.max("angle")).collect():     # one row per region
            self.radii[cell] = radius
        return dealt.drop("angle")

    def send(self, queries: DataFrame, elsewhere: bool) -> DataFrame:
        """One row per query and region that can hold an answer; ``elsewhere`` leaves out the query's own region."""
        centres, radii, width, norm = self.centres, self.radii, self.width, self.norm
        names = ["vec_id", "vector", "label", "tag", "low", "high", "cell"]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in (batch.slice(first, 1024) for first in range(0, batch.num_rows, 1024)):
                    least, most = product_bounds(matrix(part.column(1), width), centres, radii, norm)
                    low, high = (np.array([edge(x) for x in part.column(i).to_pylist()]) for edge, i in ((min, 4), (max, 5)))
                    wanted = (most >= low[:, None]) & (least <= high[:, None])
                    if elsewhere:
                        wanted[np.arange(len(wanted)), part.column(6).to_numpy()] = False
                    offsets = np.concatenate(([0], np.cumsum(wanted.sum(axis=1)))).astype(np.int32)
                    cells = pa.ListArray.from_arrays(offsets, np.nonzero(wanted)[1])
                    yield pa.RecordBatch.from_arrays([*part.columns[:6], cells], [*names[:6], "cells"])

        sent = queries.select(names).mapInArrow(
            run, "vec_id long, vector array<double>, label long, tag array<long>, low array<double>, high array<double>, "
                 "cells array<long>")
        return sent.withColumn("cell", F.explode("cells")).drop("cells")


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, least: int = 50,
                   most: int = 95) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the hardest rows of another label.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label`` (a whole number); other columns are ignored.
    ``is_anchor`` is a SQL condition on ``vec_id``. Components are rounded down to 256ths, and scores are
    inner products of these whole numbers (exact up to 2**53). An anchor's ``positives`` nearest other rows
    of its label are its positives. Negatives are the ``negatives`` highest-scoring rows of other labels
    whose score is ``least`` to ``most`` per cent of the positive's. Ties go to the smaller ``vec_id``.

    Result: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``,
    ``negative_score``. Rows with a NULL id, label or vector, or a component that is NULL or not finite,
    take no part. Of rows that share a ``vec_id`` one counts. Vectors may differ in length: missing
    components count as 0. A positive with a negative score has no negatives. An empty table gives an
    empty result.
    """
    rows = (vectors.where(finite("embedding") & F.col("label").isNotNull())
                   .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"),
                           F.col("label").cast("long").alias("label")))
    rows = stored(one_row_per_id(rows), "vectors")
    count, width, norm = extent(rows)
    regions = Regions(rows, count, width, norm)
    index = regions.assign(rows)
    bound = F.lit(float("inf"))
    anchors = index.where(is_anchor).withColumns({"tag": F.array("vec_id"), "low": F.array(-bound), "high": F.array(bound)})

    # The own region first: its answers tell which other regions can hold better ones.
    near = stored(_search(index, anchors, True, positives, width, norm), "near_positives")
    floors = near.where(F.col("place") == positives).select(F.col("anchor_id").alias("vec_id"), F.col("score").alias("floor"))
    others = anchors.join(floors, "vec_id", "left").withColumn("low", F.array(F.coalesce("floor", -bound))).drop("floor")
    far = _search(index, regions.send(others, elsewhere=True), True, positives, width, norm)
    pairs = stored(best_rows(near.unionByName(far).drop("place"), positives), "positives").select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))

    edges = pairs.select(F.col("anchor_id").alias("vec_id"), F.col("positive_id").alias("tag"),
                         F.ceil(F.col("positive_score") * least / 100).cast("double").alias("low"),
                         F.floor(F.col("positive_score") * most / 100).cast("double").alias("high")).where("low <= high")
    windows = edges.groupBy("vec_id").agg(F.collect_list(F.struct("tag", "low", "high")).alias("w"))
    asked = anchors.drop("tag", "low", "high").join(windows, "vec_id").select("*", "w.tag", "w.low", "w.high")
    found = _search(index, regions.send(asked, elsewhere=False), False, negatives, width, norm)
    return (found.withColumnRenamed("tag", "positive_id").join(pairs, ["anchor_id", "positive_id"])
                 .select("anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"),
                         F.col("positive_score").cast("long"), F.col("score").cast("long").alias("negative_score")))
