"""Small documents, made up for the tests, with the odd rows a corpus has."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "se", "to") for b in ("den", "fil", "gor", "han", "jas", "kum", "lep", "mir")]


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> dict:
    """Texts by id: ordinary ones, copies, near copies, shared lines, and odd cases."""
    texts = {i: "\n".join(prose(100 * i + k, 30) for k in range(3)) for i in range(40)}
    shared = "This line of forty characters and more is shared by all."
    for i in range(10, 18):
        texts[i] += "\n  " + (shared.upper() if i % 2 else shared) + "\t\n" + prose(i, 12)
    texts |= {40: texts[3], 41: texts[3], 42: texts[4].replace("baden", "xyz", 1), 43: None, 44: "", 45: " \t\n ", 46: "one", 47: "two words",
              48: prose(7, 30_000), 49: "é中文 ß́ İ \x1c a b 12 'll <|endoftext|>", 50: "\n\n", 51: "na " * 300}
    return texts


@pytest.fixture(scope="session")
def docs(spark, odd_texts):
    """The texts with a column whose name the operators might use themselves."""
    return spark.createDataFrame([(i, t, "x", i) for i, t in odd_texts.items()], "doc_id long, text string, word string, n long").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("doc_id < 0")
