"""Token totals by source, language and tokenizer version, kept up to date by deltas.

Changes arrive in batches of signed rows: +1 for a text that is now in the corpus, -1 for one
that no longer is; a revised text is both. Each batch is reduced to sums per group, which are
appended to a table of deltas; totals are the sum of all deltas, so old texts are never read
again. A batch counts once a row in the table of commits names the attempt that wrote its
deltas. Replayed batches are skipped, and deltas of an attempt that died are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the byte-pair vocabularies in rank files split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_DELTAS = "batch string, attempt string, source string, lang string, tokenizer string, documents long, tokens long"
_COMMITS = "batch string, attempt string, committed timestamp"
_encodings: dict = {}


class Tokenizer:
    """A byte-pair vocabulary from a rank file; its version is the digest of the file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = file.read()
        self.version = hashlib.sha256(self.ranks).hexdigest()[:12]

    def encoding(self):
        """The encoder, built once per Python process."""
        import tiktoken
        if self.version not in _encodings:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.ranks.splitlines())}
            _encodings[self.version] = tiktoken.Encoding(self.version, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                                         special_tokens={})
        return _encodings[self.version]


def count_tokens(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace the column ``text`` by ``tokens``, the number of its tokens; NULL has none."""
    shared = texts.sparkSession.sparkContext.broadcast(tokenizer)
    others = [f for f in texts.schema.fields if f.name not in ("text", "tokens")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encoding().encode_ordinary
        for batch in batches:
            counts = [len(encode(text.as_py() or "")) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(counts, pa.int64())],
                                             [*batch.schema.names[1:], "tokens"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "tokens long"])
    return texts.select("text", *(f"`{f.name}`" for f in others)).mapInArrow(run, schema)


class TokenRollup:
    """The tables of deltas and commits in one folder. One writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        for name, schema in (("deltas", _DELTAS), ("commits", _COMMITS)):
            spark.createDataFrame([], schema).write.mode("append").parquet(f"{self.folder}/{name}")

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def commit(self, batch: str, changes: DataFrame, tokenizer: Tokenizer) -> bool:
        """Apply a batch of changes; False if it was applied before.

        ``changes`` has ``sign`` (1 or -1), ``source``, ``lang`` and ``text``; other columns are
        ignored. NULL sources and languages are groups of their own. NULL texts count as
        documents without tokens. An empty batch is committed and changes nothing.
        """
        if not self._table("commits", _COMMITS).where(F.col("batch") == batch).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        (count_tokens(changes.select("text", "source", "lang", "sign"), tokenizer)
         .groupBy("source", "lang").agg(F.sum("sign").cast("long").alias("documents"),
                                        F.sum(F.col("sign") * F.col("tokens")).cast("long").alias("tokens"))
         .select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), "source", "lang",
                 F.lit(tokenizer.version).alias("tokenizer"), "documents", "tokens")
         .write.mode("append").parquet(f"{self.folder}/deltas"))
        (self.spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"),
                                    F.current_timestamp().alias("committed"))
         .write.mode("append").parquet(f"{self.folder}/commits"))
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens per source, language and tokenizer version, over all commits."""
        counted = (self._table("commits", _COMMITS).groupBy("batch")
                       .agg(F.min_by("attempt", F.struct("committed", "attempt")).alias("attempt")))
        return (self._table("deltas", _DELTAS).join(counted, ["batch", "attempt"], "left_semi")
                    .groupBy("source", "lang", "tokenizer")
                    .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                    .where("documents <> 0 OR tokens <> 0"))
