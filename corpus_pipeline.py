"""From raw documents to training shards: the corpus pipeline.

Each stage takes what the one before it kept. Between stages the documents are written to the
shared checkpoint folder and read back, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.decontamination import benchmark_matches
from crashlens.llm.language import identify_language, train_language_model
from crashlens.llm.mixing import mix_documents
from crashlens.llm.near_copies import near_copy_groups
from crashlens.llm.shards import rendezvous_shard
from crashlens.llm.storage import stored

SHARDS = 24
BROADCAST_IDS = 1_000_000


def _key() -> Column:
    """Tells a document from all others, also where ids are missing or shared."""
    return F.xxhash64("doc_id", "text")


def _keyed(docs: DataFrame) -> DataFrame:
    """The texts under their keys, for operators that tell documents apart by ``doc_id``."""
    return docs.select(_key().alias("doc_id"), "text")


def _without(docs: DataFrame, found: DataFrame, key: Column | None = None) -> DataFrame:
    """The documents whose ``key`` is not the doc_id of ``found``. Up to ``BROADCAST_IDS`` keys go to all tasks, which
    spares a shuffle of the texts; more are joined as Spark sees fit."""
    keys = stored(found.select(F.col("doc_id").alias("_left_out")).distinct(), "left-out")
    return docs.join(F.broadcast(keys) if keys.count() <= BROADCAST_IDS else keys,
                     (_key() if key is None else key) == F.col("_left_out"), "left_anti")


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is told with confidence. NULL texts and texts without letters go.

    Repeated rows share their fate. All columns stay as they are.
    """
    found = identify_language(_keyed(docs), train_language_model(docs.select("doc_id", "text", "lang")))
    return _without(docs, found.where("rejected"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies. NULL and wordless texts are nobody's copies.

    Of rows with equal id and text one stays. All columns stay as they are. A document that alone has its
    id is known by it here, as ids take far less room than hashes in the shuffles of this stage.
    """
    shared = stored(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
                        .select(F.col("doc_id").alias("_shared")), "shared-ids")
    shared = F.broadcast(shared) if shared.count() <= BROADCAST_IDS else shared
    alone = F.col("doc_id").isNotNull() & F.col("_shared").isNull()
    keyed = (docs.join(shared, F.col("doc_id") == F.col("_shared"), "left")
                 .withColumns({"_alone": alone, "_key": F.when(alone, F.col("doc_id")).otherwise(_key())}).drop("_shared"))
    groups = near_copy_groups(keyed.select(F.col("_key").alias("doc_id"), "text"))
    kept = _without(keyed, groups.where("doc_id <> component_id"), F.col("_key"))
    return kept.where("_alone").unionByName(kept.where("NOT _alone").dropDuplicates(["_key"])).select(docs.columns)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of ten words of the benchmark; shorter items are too common to tell.

    NULL texts stay, and repeated rows share their fate. All columns stay as they are.
    """
    found = benchmark_matches(_keyed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=10, least_words=10)
    return _without(docs, found.where(F.size("hits") > 0))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample of the documents that has the wanted shares of sources, languages and topics.

    NULL sources and languages keep their share, NULL texts are drawn like notes, and repeated rows are
    drawn together. All columns stay as they are.
    """
    rows = docs.select(_key().alias("doc_id"), "text", "source", "lang", F.struct(*docs.columns).alias("_document"))
    return mix_documents(rows).where("sampled").select("_document.*")


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the number of their shard, in a last column ``shard``.

    NULL ids are one key like any other. If the documents have a column of that name, it stays and the new
    one is called ``corpus_shard``.
    """
    name = "corpus_shard" if "shard" in docs.columns else "shard"
    return docs.withColumn(name, rendezvous_shard(F.col("doc_id"), [1.0] * SHARDS))


STAGES = [("language", identified), ("near copies", distinct_texts), ("decontamination", decontaminated),
          ("mixing", mixed), ("sharding", sharded)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the sharded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
