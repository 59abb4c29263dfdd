"""Language identification: averaged hashed subword embeddings under a linear softmax.

Every three- and four-byte piece of a text, in ASCII lower case, has a bucket of a hash table;
each bucket has an embedding. A text is the average of its pieces' embeddings, and a linear
softmax gives the probability of each language. The model is trained by stochastic gradient
descent in numpy on a sample of labelled texts, of which tasks only send piece counts. After
training, embeddings and softmax collapse into one small table of scores per bucket, which is
what the scan of all texts reads.

A part of the sample is kept out of training. It sets the temperature that turns scores into
honest probabilities, and the probability below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.words import _LOWER, PUNCTUATION, slices

BUCKET_BITS = 14
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Scores per bucket and language, and how to read them."""

    languages: list[str]
    scores: np.ndarray       # buckets x languages
    bias: np.ndarray
    temperature: float
    reject_below: float

    def probabilities(self, averages: np.ndarray) -> np.ndarray:
        """Calibrated probabilities from averaged bucket scores, one row per text."""
        return _softmax((averages + self.bias) / self.temperature)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _pieces(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, byte position) of every piece that has a letter in its middle.

    Punctuation and white space look alike to the model, so that layout does not matter.
    """
    data = np.where(PUNCTUATION[_LOWER[data]], np.uint8(32), _LOWER[data]).astype(np.uint32)
    if len(data) < 4:
        data = np.concatenate([data, np.full(4, 32, np.uint32)])
    inner = np.ones(len(data), bool)
    inner[borders[borders < len(data)]] = False    # no piece reaches into the next text
    three = (data[:-2] * np.uint32(0x9E3779B1)) ^ (data[1:-1] * np.uint32(0x85EBCA77)) ^ (data[2:] * np.uint32(0xC2B2AE3D))
    four = three[:-1] ^ (data[3:] * np.uint32(0x27D4EB2F)) ^ np.uint32(0x165667B1)
    at3 = np.flatnonzero((data[1:-1] != 32) & inner[1:-1] & inner[2:])
    at4 = np.flatnonzero((data[1:-2] != 32) & (data[2:-1] != 32) & inner[1:-2] & inner[2:-1] & inner[3:])
    hashes = np.concatenate([three[at3], four[at4]]) * np.uint32(0x2C1B3C6D)
    return (hashes >> np.uint32(32 - BUCKET_BITS)).astype(np.int32), np.concatenate([at3, at4])


def _sample(labelled: DataFrame, per_language: int, most_texts: int) -> DataFrame:
    """(lang, buckets, counts, held) for about ``per_language`` texts of each language, ``most_texts`` in all.

    Texts are drawn by a hash of their id, so the same ones come back in every run.
    """
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    # One row per language.
    wanted = sizes.crossJoin(sizes.agg(F.least(F.lit(float(per_language)), most_texts / F.count(F.lit(1))).alias("each")))
    drawn = (labelled.join(F.broadcast(wanted), "lang").where(draw < F.col("each") / F.col("texts"))
                     .select("lang", "text", (F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(4)) == 0).alias("held")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, counts = [], []
            for part in slices(batch.column(1)):
                for first, last in zip(part.offsets[:-1], part.offsets[1:]):
                    bucket, number = np.unique(_pieces(part.data[first:last], np.zeros(0, int))[0], return_counts=True)
                    buckets.append(bucket)
                    counts.append(number)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(buckets, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64())),
                 batch.column(2)], ["lang", "buckets", "counts", "held"])

    return drawn.mapInArrow(run, "lang string, buckets array<int>, counts array<long>, held boolean")


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each list starts among all values, and the values."""
    offsets = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy())))
    return offsets, pc.list_flatten(lists).to_numpy()


def train_language_model(labelled: DataFrame, per_language: int = 1000, most_texts: int = 8000, width: int = 16, steps: int = 1200,
                         rate: float = 0.5, lost: float = 0.002, seed: int = 7) -> LanguageModel:
    """Learn from documents with ``doc_id``, ``text`` and a non-null ``lang``.

    About ``per_language`` texts of each language are used, but not many more than ``most_texts`` in
    all, however large the table is; this bounds what reaches the driver, since a text sends at most
    one count per bucket. The same rows give the same model, however they are stored. A language of which no text is drawn is not learned. ``lost``
    is the largest share of right predictions that rejection may cost.
    """
    sample = _sample(labelled.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text IS NOT NULL"),
                     per_language, most_texts).orderBy("lang", "buckets", "counts", "held").toArrow().combine_chunks()
    languages = sorted(set(sample.column("lang").to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0), 1.0, 0.0)
    first, buckets = _flat(sample.column("buckets"))
    _, counts = _flat(sample.column("counts"))

    def shares(rows: np.ndarray) -> np.ndarray:
        """How a text's pieces spread over the buckets, one row per text."""
        x = np.zeros((len(rows), 1 << BUCKET_BITS), np.float32)
        for i, row in enumerate(rows):
            own = slice(first[row], first[row + 1])
            x[i, buckets[own]] = counts[own] / max(counts[own].sum(), 1)
        return x

    y = np.array([languages.index(name) for name in sample.column("lang").to_pylist()])
    held = sample.column("held").to_numpy()
    if held.all():
        held = ~held
    random = np.random.default_rng(seed)
    table = random.normal(0, 0.1, (1 << BUCKET_BITS, width)).astype(np.float32)
    layer, bias = np.zeros((width, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    train = np.flatnonzero(~held)
    epochs = -(-steps // max(len(train) // 32, 1))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for own in np.array_split(random.permutation(train), max(len(train) // 32, 1)):
            x = shares(own)
            hidden = x @ table
            error = _softmax(hidden @ layer + bias)
            error[np.arange(len(own)), y[own]] -= 1
            error /= len(own)
            back = error @ layer.T
            layer -= step * 4 * (hidden.T @ error)
            bias -= step * 0.1 * error.sum(axis=0)
            used = np.flatnonzero(x.any(axis=0))
            table[used] -= step * 400 * (x[:, used].T @ back)
    scores = (table @ layer).astype(np.float32)
    check = np.flatnonzero(held) if held.any() else train
    logits = np.concatenate([shares(rows) @ scores + bias for rows in np.array_split(check, len(check) // 64 + 1)])

    def loss(temperature: float) -> float:
        return -np.log(_softmax(logits / temperature)[np.arange(len(check)), y[check]] + 1e-12).mean()

    temperature = min(np.geomspace(0.05, 20, 60), key=loss)
    best = _softmax(logits / temperature)
    right = best.max(axis=1)[best.argmax(axis=1) == y[check]]
    reject = min(float(np.quantile(right, lost)), 0.5) if len(right) else 0.0
    return LanguageModel(languages, scores, bias, float(temperature), reject)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. One row per input row:
    ``doc_id``, ``lang_pred``, ``score`` (calibrated probability, 0 to 1) and ``rejected``. A NULL
    text, a text without a letter, or a model that has learned no language gives ``und``, score 0,
    rejected. An empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    size = len(model.languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        names = np.array([*learned.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for part in slices(batch.column(1)):
                bucket, at = _pieces(part.data, part.offsets[1:-1])
                text_of = np.searchsorted(part.offsets[1:], at, side="right")
                number = np.bincount(text_of, minlength=part.rows)[:part.rows]
                sums = np.stack([np.bincount(text_of, learned.scores[bucket, i], part.rows)[:part.rows]
                                 for i in range(size)], axis=1)
                chances = learned.probabilities(sums / np.maximum(number, 1)[:, None])
                yield pa.RecordBatch.from_arrays([
                    *(column.slice(part.first_row, part.rows) for column in (batch.column(0), batch.column(2))),
                    pa.array(names[chances.argmax(axis=1)], pa.string()), pa.array(chances.max(axis=1).astype(float))],
                    ["doc_id", "lettered", "lang_pred", "score"])

    texts = documents.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    if size:
        found = texts.mapInArrow(run, "doc_id long, lettered boolean, lang_pred string, score double")
    else:
        found = texts.select("doc_id", F.lit(False).alias("lettered"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return found.select("doc_id", F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"),
                        (~F.col("lettered") | (F.col("score") < model.reject_below)).alias("rejected"))


def _fold(doc_id: str, folds: int) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def run_identify_language(spark, data_dir: str) -> DataFrame:
    """Languages predicted for all documents by a model that has not seen every fourth of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = _fold("doc_id", 4) == 2
    found = identify_language(documents, train_language_model(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
