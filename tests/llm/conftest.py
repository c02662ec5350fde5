"""Documents with odd rows, made up for the tests, and a work folder."""

from __future__ import annotations

import random

import pytest

from flightwx.llm.tables import Workspace

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start int, copies string"
WORDS = "amber basil cedar dune ember fjord grove heath islet jetty knoll ledge marsh notch oasis".split()


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture
def work(spark):
    return Workspace(spark, "test")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null ids, texts and sources, empty and long texts, repeated rows and clashing column names."""
    rows = [(i, sentence(i, 60), "en", f"s{i % 3}", 1, 5, "x") for i in range(12)]
    rows += [(20, None, None, None, None, None, None), (21, "", "en", "s0", 0, 1, "y"),
             (None, "no id here", "en", None, 10, 1, "y"), (22, sentence(99, 30_000), "en", "s1", 1, 1, "z"),
             (23, " \n\t ", "en", "", 4, 1, "z"), rows[3], rows[3]]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
