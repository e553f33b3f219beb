"""Small tables with odd rows for the tests of the training-data operations."""

from __future__ import annotations

import random

import pytest

# Made-up words for these tests.
WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll ledge marsh north ocean plain quarry ridge slope tarn".split()
ODD_TEXTS = [None, "", " ", "a", "  two  blanks \n\n and lines ", "café 日本語 \U0001f600 12 3.5", "it's <|endoftext|> here", "x" * 5000, "a b " * 3000]


def draw_prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(n))


@pytest.fixture(scope="session")
def prose():
    return draw_prose


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return [*ODD_TEXTS, *[draw_prose(i, 60 + i) for i in range(30)], *[draw_prose(1, 61)] * 3, draw_prose(2, 62) + " end", "start " + draw_prose(3, 400), draw_prose(3, 400)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Documents with an extra column whose name operations use themselves."""
    return spark.createDataFrame([(i * 3, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n string").repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")
