"""Documents made up for the tests, with the odd cases every corpus job must stand."""

from __future__ import annotations

import random

import pytest


def invented(seed: int, words: int) -> str:
    """A text of random syllables; rare words make shared passages recognisable."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "ten", "sur", "ba"], k=rng.randint(1, 4))) for _ in range(words))


def edited(text: str, seed: int, share: float) -> str:
    """The text with a share of its words replaced."""
    rng = random.Random(seed)
    return " ".join(f"x{rng.randrange(10**9)}" if rng.random() < share else w for w in text.split(" "))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Id and text: NULL, empty, repeated, very long, near copies of every closeness, and a shared passage."""
    base = invented(1, 120)
    rows = [(1, None), (2, ""), (3, "  \n "), (4, "a"), (5, "One two"), (6, "one  TWO"), (7, "一 \U0001f600 ß" * 40), (8, "12 " * 3000)]
    rows += [(20 + i, edited(base, i, i * 0.0015)) for i in range(90)]
    rows += [(200 + i, invented(50 + i, 60) + " " + invented(2, 50) + " " + invented(90 + i, 40)) for i in range(4)]
    return rows + [(300, invented(3, 20000)), (301, base), (301, base), (302, "ab" * 400)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the jobs use themselves."""
    rows = [(i, t, "n", 1.0, 7) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id bigint, text string, hub string, score double, row int")
