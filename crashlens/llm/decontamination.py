"""Benchmark passages in documents: a prefix-filtered join of word windows.

A window is a run of ``window`` consecutive words of a benchmark item (a shorter item is one
window). To contain a window, a document must contain each of its shingles, hence also the
rarest. So only the rarest shingle of each window is looked up in the documents. A hit fixes where
the window would have to start; if it fits there (its length and place in the text), all its
words are compared.

Benchmarks are small beside a corpus and are sent to all tasks. Their size is checked: a larger
benchmark is cut into blocks, and the documents pass one block after another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.words import PUNCTUATION, Words, join_keys, slices, split_words

#: Largest text of a block of items, in bytes.
BLOCK_BYTES = 16 << 20
SHINGLE = 3
_PROBE_BITS = 20


@dataclass
class WindowTable:
    """All different windows of one length, to be found by one shingle each."""

    length: int
    shingle: int             # words in a shingle
    token: np.ndarray        # each window's rarest shingle, ascending
    place: np.ndarray        # where in the window it stands
    words: np.ndarray        # the window's word hashes, one row per window
    first_item: np.ndarray   # items of window i: item[first_item[i]:first_item[i + 1]]
    item: np.ndarray
    probe: np.ndarray        # which low bits occur among the tokens

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(start word, window) of every occurrence in the texts of a slice."""
        tokens = join_keys(words.key, self.shingle)
        at = np.flatnonzero(self.probe[tokens & np.uint64(len(self.probe) - 1)])
        low, high = (np.searchsorted(self.token, tokens[at], side) for side in ("left", "right"))
        at, low, number = at[high > low], low[high > low], (high - low)[high > low]
        window = np.repeat(low - np.concatenate(([0], np.cumsum(number)[:-1])), number) + np.arange(number.sum())
        start = np.repeat(at, number) - self.place[window]
        text_of = words.text_of()
        fits = (start >= 0) & (start + self.length <= len(words.key))
        start, window = start[fits], window[fits]
        fits = text_of[start] == text_of[start + self.length - 1]
        start, window = start[fits], window[fits]
        for step in range(self.length):
            same = words.key[start + step] == self.words[window, step]
            start, window = start[same], window[same]
        return start, window


def _window_tables(texts: list[str | None], window: int, least_words: int) -> list[WindowTable]:
    """Tables of the windows of a block of items, one for each window length that occurs."""
    found: dict[int, list[tuple[int, np.ndarray]]] = {}
    for part in slices(pa.array(texts, pa.large_string())):
        words = split_words(part, PUNCTUATION)
        for row in range(part.rows):
            keys = words.key[words.first[row]:words.first[row + 1]]
            if len(keys) >= least_words:
                length = min(window, len(keys))
                runs = np.lib.stride_tricks.sliding_window_view(keys, length)
                found.setdefault(length, []).append((part.first_row + row, runs))
    tables = []
    for length, items in found.items():
        rows = np.concatenate([runs for _, runs in items])
        item = np.repeat([i for i, _ in items], [len(runs) for _, runs in items])
        # Equal windows have equal hashes of all their words.
        _, one, group = np.unique(join_keys(rows.ravel(), length)[::length], return_index=True, return_inverse=True)
        rows = rows[one]
        pairs = np.unique(np.stack([group, item], axis=1), axis=0)
        shingle = min(SHINGLE, length)
        starts = np.arange(len(rows))[:, None] * length + np.arange(length - shingle + 1)
        tokens = join_keys(rows.ravel(), shingle)[starts]
        every, place_of, count = np.unique(tokens, return_inverse=True, return_counts=True)
        place = np.argmin(count[place_of.reshape(tokens.shape)], axis=1)
        token = tokens[np.arange(len(rows)), place]
        order = np.argsort(token, kind="stable")
        pairs = pairs[np.lexsort((pairs[:, 1], np.argsort(order)[pairs[:, 0]]))]
        sizes = np.bincount(np.argsort(order)[pairs[:, 0]], minlength=len(rows))
        probe = np.zeros(1 << _PROBE_BITS, bool)
        probe[token & np.uint64(len(probe) - 1)] = True
        tables.append(WindowTable(length, shingle, token[order], place[order], rows[order],
                                  np.concatenate(([0], np.cumsum(sizes))), pairs[:, 1], probe))
    return tables


def _search(documents: DataFrame, items: list, window: int, least_words: int, last: bool) -> DataFrame:
    """Add a block's hits to the columns ``hits`` and ``items`` of the documents."""
    spark = documents.sparkSession
    ids = np.array([str(row["item_id"]) for row in items] or [""], dtype=object)
    block = spark.sparkContext.broadcast((ids, _window_tables([row["text"] for row in items], window, least_words)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, tables = block.value
        for batch in batches:
            for part in slices(batch.column(1)):
                words = split_words(part, PUNCTUATION)
                text_of = words.text_of()
                edges = np.zeros(len(words.key) + 1, np.int64)
                pairs = [np.zeros((0, 2), np.int64)]
                for table in tables:
                    start, found = table.matches(words)
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + table.length, -1)
                    number = table.first_item[found + 1] - table.first_item[found]
                    item = np.concatenate([table.item[table.first_item[i]:table.first_item[i + 1]] for i in found]
                                          or [np.zeros(0, np.int64)])
                    pairs.append(np.stack([np.repeat(text_of[start], number), item], axis=1))
                pairs = np.unique(np.concatenate(pairs), axis=0)
                hit = np.flatnonzero(np.cumsum(edges)[:-1] > 0)
                hits = [[] for _ in range(part.rows)]
                matched = [[] for _ in range(part.rows)]
                for text in np.unique(text_of[hit]):
                    own = hit[np.searchsorted(hit, words.first[text]):np.searchsorted(hit, words.first[text + 1])]
                    hits[text] = (own - words.first[text]).tolist()
                for text, item in pairs.tolist():
                    matched[text].append(names[item])
                rows = slice(part.first_row, part.first_row + part.rows)
                before = zip(batch.column(3)[rows].to_pylist(), batch.column(4)[rows].to_pylist())
                for text, (old_hits, old_items) in enumerate(before):
                    if old_hits:
                        hits[text] = sorted({*hits[text], *old_hits})
                        matched[text] = sorted({*matched[text], *old_items})
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[rows], pa.nulls(part.rows, pa.string()) if last else batch.column(1)[rows],
                    pa.array(words.counts), pa.array(hits, pa.list_(pa.int32())),
                    pa.array(matched, pa.list_(pa.string()))], ["doc_id", "text", "n_words", "hits", "items"])

    return documents.mapInArrow(
        run, "doc_id long, text string, n_words long, hits array<int>, items array<string>")


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = 10, least_words: int = 1,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find every benchmark window in every document.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored. Words are runs of ASCII letters, digits and non-ASCII characters, in
    ASCII lower case. One row per document row: ``doc_id``, ``n_words``, ``hits`` (positions of
    the words inside any occurrence of a window) and ``items`` (ids, as strings, of the items with
    a window in the text). NULL, empty and wordless texts match nothing, on either side;
    repeated items count once per id. Items with fewer than ``least_words`` words are not looked for. An empty benchmark leaves all documents without hits.
    """
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = documents.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                             F.array().cast("array<int>").alias("hits"),
                             F.array().cast("array<string>").alias("items"))
    for number in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
        found = _search(found, own.collect(), window, least_words, last=number == blocks - 1)
    return found.select("doc_id", "n_words", "hits", F.array_distinct("items").alias("items"))


def run_benchmark_matches(spark, data_dir: str) -> DataFrame:
    """Per document: how many of its words stand in benchmark passages, and a digest of the items."""
    found = benchmark_matches(spark.read.parquet(f"{data_dir}/documents.parquet"),
                              spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))
