import random

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented texts with nulls, empty and blank texts, a very long one, repeated rows, and columns whose names clash."""
    chance = random.Random(5)
    words = [a + b for a in ("ba", "ko", "ri", "tu", "me", "sa") for b in ("n", "la", "to", "x", "é", "ning")]
    texts = [" ".join(chance.choices(words, k=chance.randint(1, 120))) for _ in range(40)]
    texts += [None, "", " \n\t ", " ".join(chance.choices(words, k=60_000)), texts[0], texts[0]]
    rows = [(i, t, "en", "s", len(t or ""), "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, key string, score int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
