"""Quality rules that measure how much of a text repeats itself.

Templates, broken extractions and generated spam repeat word runs and lines. For several run
lengths, a rolling hash gives the keys of all runs of a text; words inside runs that repeat an earlier run are marked,
and their characters are counted. A run can only repeat if the shorter run at the same place
does, so each longer length looks at few places.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.words import (WHITE_SPACE, Slice, Words, mix, rolled_keys, rolling_sums, run_fits, slices,
                                 split_words)

#: Largest share of a text's word characters in runs that repeat an earlier one, by run length in words.
RUN_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a text's word characters on lines that repeat an earlier line.
LINE_LIMIT = 0.20

BASE_RUN = 3
_NEW_LINE = np.arange(256) == ord("\n")
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _repeated(keys: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more in their text, and which of those are not the first."""
    own = mix(keys + text_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    often, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    often[order[1:][same]] = True
    often[order[:-1][same]] = True
    return often, later


def _covered(starts: np.ndarray, length: int, words: int) -> np.ndarray:
    """Whether each word lies in one of the runs of ``length`` words at ``starts``."""
    edges = np.bincount(starts, minlength=words + 1) - np.bincount(starts + length, minlength=words + 1)
    return np.cumsum(edges)[:words] > 0


def _measure(part: Slice, run_lengths: list[int]) -> dict[str, np.ndarray]:
    words = split_words(part, WHITE_SPACE, lower=False)
    count, text_of = len(words.key), words.text_of()
    letters = np.concatenate(([0], np.cumsum(((part.data & 0xC0) != 0x80) & ~WHITE_SPACE[part.data], dtype=np.int64)))
    chars = letters[words.end] - letters[words.start]

    def per_text(values: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return total[words.first[1:]] - total[words.first[:-1]]

    lines: Words = split_words(part, _NEW_LINE, lower=False)
    line_chars = letters[lines.end] - letters[lines.start]
    line_text = lines.text_of()
    written = line_chars > 0
    _, again = _repeated(lines.key[written], line_text[written])
    line_text, line_chars = line_text[written][again], line_chars[written][again]

    found = {"n_words": words.counts, "word_chars": per_text(chars),
             "n_symbols": part.per_text(_SYMBOLS[part.data]),
             "n_dup_lines": np.bincount(line_text, minlength=part.rows),
             "dup_line_chars": np.bincount(line_text, line_chars, part.rows).astype(np.int64)}
    sums = rolling_sums(words.key)
    starts = np.flatnonzero(run_fits(words, BASE_RUN))
    for length in [BASE_RUN, *run_lengths]:
        starts = starts[run_fits(words, length)[starts[starts <= count - length]].nonzero()[0]]
        often, later = _repeated(rolled_keys(sums, starts, length), text_of[starts])
        if length == BASE_RUN:
            found["n_repeat_words"] = per_text(_covered(starts[often], length, count))
        else:
            found[f"dup_{length}_chars"] = per_text(np.where(_covered(starts[later], length, count), chars, 0))
        starts = starts[often]
    return found


def repetition_rules(documents: DataFrame, run_limits: Mapping[int, float] = RUN_LIMITS,
                     line_limit: float = LINE_LIMIT, min_words: int = 50) -> DataFrame:
    """Measure repetition in every text and say which documents to keep.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. One row per input
    row: ``doc_id``; ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier line), ``n_repeat_words`` (words in three-word
    runs that occur twice or more); ``base_failed`` for texts of under ``min_words`` words or
    with more than half of their words in such runs; ``kept``; then the characters on repeated
    lines and in runs of each length that repeat an earlier one, on which ``kept`` rests. NULL and
    empty texts have no words, hence fail. An empty table gives an empty result.
    """
    lengths = sorted(run_limits)
    if lengths and lengths[0] <= BASE_RUN:
        raise ValueError(f"run lengths must exceed {BASE_RUN}")
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars",
                *(f"dup_{length}_chars" for length in lengths)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                found = _measure(part, lengths)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first_row, part.rows),
                     *(pa.array(found[name].astype(np.int64)) for name in measures)], ["doc_id", *measures])

    measured = documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, " + ", ".join(f"{name} long" for name in measures))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    fine = F.col("dup_line_chars") <= F.col("word_chars") * line_limit
    for length in lengths:
        fine &= F.col(f"dup_{length}_chars") <= F.col("word_chars") * run_limits[length]
    return measured.select("doc_id", *measures[:5], failed.alias("base_failed"),
                           (~failed & fine).alias("kept"), *measures[5:])


def run_repetition_rules(spark, data_dir: str) -> DataFrame:
    """The repetition measures and verdict of every document."""
    return repetition_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
