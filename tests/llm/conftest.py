import datetime as dt
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from llm_samples import made_up_texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, shard string, n date"


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


@pytest.fixture(scope="session")
def documents(spark, texts):
    """One row per text, with columns whose names clash with those of results."""
    rows = [(i * 3, t, "en", None if i % 7 == 0 else f"s{i % 5}", None, 0.5, "x", dt.date(2020, 1, 1)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def untidy(spark):
    """Repeated rows, repeated ids and rows without an id."""
    long = " ".join(f"v{i}" for i in range(60))
    rows = [(1, long), (1, long), (1, "other words"), (None, long), (None, None), (None, "x"), (2, long + " end"), (3, None), (3, "")]
    return spark.createDataFrame([(i, t, None, None, None, None, None, None) for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
