import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_words string, kept string, size string, run string"


def _rows() -> list[tuple]:
    """Invented texts: plain, copied, nearly copied, with repeats, odd white space, and missing parts."""
    rng = random.Random(3)
    vocabulary = [f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{i}" for i in range(400)]

    def words(n: int) -> list[str]:
        return [rng.choice(vocabulary) for _ in range(n)]

    shared = " ".join(words(30))
    texts: list[str | None] = []
    for i in range(40):
        base = words(rng.randrange(20, 160))
        texts.append(" ".join(base))
        if i % 4 == 0:
            texts += ["  ".join(base), " ".join(base).upper(), " ".join([*base[:8], "new", *base[9:]])]
        if i % 5 == 0:
            texts.append(" ".join(words(20)) + "\n" + shared + "\nfooter of all\n" + " ".join(words(5)))
    texts += [None, "", " \t\n\x0b", "one", "one", "One", "one two three", "x\x1cy z", "é ß İ Σ <|endoftext|> \U0001f600 日本",
              "a b c " * 40, "line\nline\n\nline ", " ".join(words(6000)), "***" * 30, shared]
    rows = [(i * 3 % 997, t, "en" if i % 3 else None, f"s{i % 11}" if i % 12 else None, "x", "y", "z", "r")
            for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="session")
def rows():
    return _rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows with columns whose names operators use for their results; one row is there twice."""
    return spark.createDataFrame([*rows, rows[0]], COLUMNS).repartition(5)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)
