"""The invented texts as a table."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from made_up import made_up_texts


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with columns whose names clash with those of results."""
    rows = [(i, text, None if i % 9 == 0 else "en" if i % 2 else "de", None if i % 11 == 0 else f"s{i % 3}", 0.5, "x", 7)
            for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, shard string, "
                                       "label int").repartition(4).cache()
