import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, length string, hash string"


def prose(seed: int, words: int) -> str:
    """Invented sentences for the tests."""
    pick = random.Random(seed)
    out = []
    for i in range(words):
        word = "".join(pick.choice("abdeilmnorstu") for _ in range(pick.randint(2, 8)))
        out.append(word + ("." if i % 9 == 8 else ""))
    return " ".join(out)


@pytest.fixture(scope="session")
def texts():
    """Odd and ordinary texts, made up for the tests: none, empty, blank, very long, copies, near copies."""
    base = prose(1, 300)
    return [None, "", " \n\t", "one", "Zwei  Wörter", base, base, base.replace("a", "ä", 1), base + " end", prose(2, 40_000),
            prose(3, 60).replace(" ", "\n"), "The same line here.\n" * 12, "a b   c\n\n\nd", "𝄞 clef " * 30,
            *(prose(s, 20 + 13 * s) for s in range(4, 40))]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as documents, with a repeated row and columns whose names operators use themselves."""
    rows = [(i * 3, t, "en" if i % 3 else None, f"s{i % 4}", len(t or ""), "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], rows[0]], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
