"""Small document tables, invented for the tests, with odd rows among them."""

import random

import pytest

#: Extra columns whose names clash with those that the operators use inside.
CLASHING = {"size": 1, "part": "x", "key": 2, "row": 3, "block": 4}


def invented_texts(n: int, seed: int = 0) -> list[str | None]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéßñ", k=rng.randint(1, 7))) for _ in range(400)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "A B c d", "double  spaces\n\n and <|endoftext|> 漢字 🙂", "x" * 3000]
    for i in range(n - len(texts)):
        words = rng.choices(vocabulary, k=rng.choice([1, 5, 12, 13, 14, 60, 200, 900]))
        texts.append(rng.choice([" ", " ", "\n"]).join(words) + rng.choice(["", ".", "?!", "\n"]))
        if i % 9 == 0:
            texts[-1] = texts[rng.randrange(len(texts))]
    return texts


@pytest.fixture(scope="session")
def texts():
    return invented_texts(120)


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Ids out of order, a null source, and clashing extra columns."""
    rows = [((i * 37) % 1000 + 5, t, None if i % 11 == 0 else f"src{i % 3}", *CLASHING.values()) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, source string, size int, part string, key int, row int, block int"
    return spark.createDataFrame(rows, schema).repartition(5)
