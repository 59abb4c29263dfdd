"""Groups of near copies: an exact Jaccard join of shingle sets in metric space.

The Jaccard distance d(x, y) = 1 - |x & y| / |x | y| is a metric, so distances to a pivot p
bound the distance of two documents: d(x, y) >= |d(x, p) - d(y, p)|. The join works so:

1. Documents with equal shingle sets are one representative from here on.
2. A document that may lose at most m shingles and still have a partner needs fewer than m + 1
   shingles that no other document has. One count over a fixed quarter of all shingle hashes
   shows most documents to be alone. Only the others go on.
3. In the space of all texts nearly every distance is 1 and tells nothing. So space is first
   divided by rare shingles: of two linked documents, both have their first common shingle
   among their m + 1 rarest. The documents that share such a shingle form a region.
4. Each region elects pivots and measures its documents against them. Those within reach of a
   pivot join its Voronoi cell. Where a region still has several cells, it is joined again with
   more pivots: documents of other cells are compared with a new pivot only if the triangle
   inequality, their sizes and the places of the common shingle leave room for a link. A
   pivot that has met its whole region leaves it, so the recursion ends when each region is
   one cell or has no documents left to compare.

No step builds all pairs of a group of copies: a cell needs one link per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.storage import stored
from crashlens.llm.words import WHITE_SPACE, join_keys, shingle_sets, slices, split_words
from crashlens.operators.graph import bipartite_components

#: Largest bitmap of the documents that need their whole sets, in bits.
BITMAP_BITS = 1 << 28
#: So many pairs of four ids are sent to all tasks, to spare a shuffle of all sets.
BROADCAST_PAIRS = 500_000
#: So many documents are compared with one copy of a pivot's shingles.
MEMBERS_PER_COPY = 256
#: Shingles below this hash (a quarter of all) decide whether a document may have a partner.
PROBED_BELOW = 1 << 62


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _id_bitmap(ids: DataFrame) -> tuple[int, np.ndarray]:
    """A bitmap of hashed ids: its number of bits, 64 an id up to ``BITMAP_BITS``, and its bytes."""
    width = 32768
    bits = min(max(ids.count() * 64 // width, 1) * width, BITMAP_BITS)
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(bits)) + 1
    pages = (ids.groupBy(F.bitmap_bucket_number(bit).alias("page"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    data = np.zeros((bits // width, width // 8), np.uint8)
    for row in pages:
        data[row["page"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits, data.ravel()


def _shingled(documents: DataFrame, words: int, probed_only: bool, only: DataFrame | None = None) -> DataFrame:
    """(doc_id, size, print_a, print_b, shingles): shingle sets, or only their probed part.

    With ``only``, a table of doc_ids, nearly all other documents are left out. A bitmap tells
    them in the tasks that read the texts, so that texts need no shuffle.
    """
    bits, data = _id_bitmap(only) if only is not None else (1, np.ones(1, np.uint8))
    bitmap = documents.sparkSession.sparkContext.broadcast(data)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((bitmap.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1))
            for part in slices(batch.column(1)):
                sets = list(shingle_sets(split_words(part, WHITE_SPACE), words))
                kept = ([s[:np.searchsorted(s, np.uint64(PROBED_BELOW))] for s in sets]
                        if probed_only else sets)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.first_row, part.rows),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([join_keys(s, 1).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    _lists(kept)], ["doc_id", "size", "print_a", "print_b", "shingles"])

    return documents.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(bits)).alias("bit")).mapInArrow(
        run, "doc_id long, size long, print_a long, print_b long, shingles array<long>")


def _reach(size: Column, percent: int) -> Column:
    """How many of its rarest shingles a document must show to meet every partner."""
    return F.floor(size * (100 - percent) / 100).cast("long") + 1


def _near(common: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return common * 100 >= (size_a + size_b - common) * percent


def near_copy_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    ``documents`` has ``doc_id`` (long) and ``text``; other columns are ignored. A document's
    set holds its distinct ``words``-word shingles in ASCII lower case (the whole sequence if
    it has fewer words). Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest doc_id reachable over any number of links. NULL, empty and
    wordless texts have no shingles and are alone. Rows that repeat a doc_id keep their own
    sizes and share a group. An empty table gives an empty result.
    """
    probed = stored(_shingled(documents, words, probed_only=True), "shingles-probed")
    same = ["size", "print_a", "print_b"]
    classes = stored(probed.where("size > 0").groupBy(*same).agg(F.min("doc_id").alias("rep")),
                     "shingle-classes")

    # A shingle seen in one class only cannot be shared with a partner.
    own = (probed.select("doc_id", "print_a", F.explode("shingles").alias("shingle"))
                 .groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.min("print_a").alias("print_a"),
                                         F.max("print_a").alias("other"))
                 .where("print_a = other")
                 .groupBy("doc_id", "print_a").agg(F.count(F.lit(1)).alias("own")))
    rivals = stored(classes.withColumnRenamed("rep", "doc_id").join(own, ["doc_id", "print_a"], "left")
                          .where(F.coalesce("own", F.lit(0)) < _reach(F.col("size"), percent))
                          .select("doc_id").distinct(), "rival-documents")
    sets = _shingled(documents, words, probed_only=False, only=rivals).select("doc_id", "print_a", "size", "shingles")
    if rivals.count() * 8 > BITMAP_BITS:    # the bitmap is too full to leave out much
        sets = sets.join(rivals, "doc_id", "left_semi")
    sets = stored(sets, "shingle-sets")

    labelled = classes.withColumn("label", F.col("rep"))
    for merged in _merges(sets, percent):
        labelled = _relabelled(labelled, merged)
    return (probed.select("doc_id", *same).join(labelled, same, "left")
                  .select("doc_id", F.col("size").alias("n_shingles"),
                          F.coalesce("label", "doc_id").alias("component_id")))


def _relabelled(rows: DataFrame, merged: DataFrame) -> DataFrame:
    return (rows.join(merged, "label", "left").withColumn("label", F.coalesce("component_id", "label"))
                .drop("component_id"))


def _regions(sets: DataFrame, percent: int) -> DataFrame:
    """One row per document and rare shingle that it shares with others.

    ``place`` counts the document's rarer shingles and ``own`` those that nobody shares.
    """
    shingles = sets.select("doc_id", "print_a", "size", F.explode("shingles").alias("shingle"))
    shared = (shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"))
                      .where("holders > 1"))
    document = Window.partitionBy("doc_id", "print_a")
    return (shingles.join(shared, "shingle", "left")
                    .withColumn("place", F.dense_rank().over(    # repeated rows rank alike
                        document.orderBy(F.col("holders").asc_nulls_first(), "shingle")) - 1)
                    .withColumn("own", F.count_if(F.col("holders").isNull()).over(document))
                    .where((F.col("place") < _reach(F.col("size"), percent)) & F.col("holders").isNotNull())
                    .select("shingle", "doc_id", "size", "place", "own"))


def _merges(sets: DataFrame, percent: int) -> Iterator[DataFrame]:
    """Tables (label, component_id) that, applied one after another, lead from ids to groups."""
    members = stored(_regions(sets, percent).withColumn("label", F.col("doc_id"))
                     .withColumn("gap", F.lit(None).cast("double")), "regions")
    pivots = 1
    while not members.isEmpty():
        # Of several pivots, each is the most typical document of its share of the region.
        elected = stored(members.groupBy("shingle", F.pmod(F.hash("doc_id"), F.lit(pivots)).alias("share"))
                         .agg(F.min(F.struct("own", "doc_id", "size", "place", "label", "gap")).alias("pivot"))
                         .select("shingle", "pivot"), "pivots")
        pivot, room = F.col("pivot"), F.least(F.col("size") - F.col("place"),
                                              F.col("pivot.size") - F.col("pivot.place"))
        within = F.lit(1 - percent / 100 + 1e-9)
        pairs = (members.join(elected, "shingle")
                        .where((F.col("label") != pivot["label"])
                               & _near(room, F.col("size"), pivot["size"], percent)
                               & F.coalesce(F.abs(F.col("gap") - pivot["gap"]) <= within, F.lit(True)))
                        .select("doc_id", "label", pivot["doc_id"].alias("pivot"),
                                pivot["label"].alias("pivot_label")).distinct())
        measured = stored(_measured(pairs, sets), "pivot-distances")

        # Pivots have met their whole region and leave it.
        gone = elected.select("shingle", pivot["doc_id"].alias("doc_id"))
        left = members.join(gone, ["shingle", "doc_id"], "left_anti")
        if pivots == 1:
            distance = 1 - F.col("common") / (F.col("size") + F.col("pivot_size") - F.col("common"))
            first = measured.select("doc_id", "pivot", distance.alias("gap"))
            left = (left.drop("gap").join(elected.select("shingle", pivot["doc_id"].alias("pivot")), "shingle")
                        .join(first, ["doc_id", "pivot"], "left").drop("pivot"))
        near = measured.where(_near(F.col("common"), F.col("size"), F.col("pivot_size"), percent))
        if not near.isEmpty():
            ends = near.select(F.explode(F.array("label", "pivot_label")).alias("label"), "pivot_label")
            merged = bipartite_components(ends, "label", "pivot_label")
            left = _relabelled(left, merged)
            yield merged

        # Regions that are one cell by now are done.
        mixed = (left.groupBy("shingle").agg(F.min("label").alias("least"), F.max("label").alias("most"))
                     .where("least < most").select("shingle"))
        members = stored(left.join(mixed, "shingle", "left_semi")
                             .select("shingle", "doc_id", "size", "place", "own", "label", "gap"), "regions")
        pivots *= 32


def _measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add both sizes and the number of common shingles to pairs of a document and a pivot.

    A pivot's shingles travel once for every ``MEMBERS_PER_COPY`` documents or so, not once for each;
    large regions are thereby split over tasks.
    """
    pairs = stored(pairs, "pivot-pairs")
    copies = pairs.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / MEMBERS_PER_COPY).cast("int").alias("copies"))
    few = pairs.count() <= BROADCAST_PAIRS
    if few:
        copies = F.broadcast(copies)
    spread = pairs.join(copies, "pivot").withColumn("copy", F.pmod(F.hash("doc_id"), "copies")).drop("copies")
    pivots = (sets.select(F.col("doc_id").alias("pivot"), F.col("size").alias("pivot_size"),
                          F.col("shingles").alias("pivot_shingles"))
                  .join(copies, "pivot")
                  .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).drop("copies"))
    return (sets.join(F.broadcast(spread) if few else spread, "doc_id").join(pivots, ["pivot", "copy"])
                .select("doc_id", "label", "pivot", "pivot_label", "size", "pivot_size",
                        F.size(F.array_intersect("shingles", "pivot_shingles")).alias("common")))


def run_near_copy_groups(spark, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 four-word shingles."""
    return near_copy_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4, percent=85)
