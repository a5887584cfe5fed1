import random

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_words string, kept string"


@pytest.fixture(scope="session")
def made_up_docs(spark):
    """Small made-up texts: copies, edited copies, shared passages and odd rows.

    The columns n_words and kept clash with names that the operators use.
    """
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "KAtomélis" for b in ("ra", "Nu", "vi", "so", "1", "ß")]
    texts = [" ".join(rng.choices(words, k=rng.choice((3, 12, 60, 150)))) for _ in range(40)]
    for i in range(0, 30, 3):
        edited = texts[i].split(" ")
        edited[len(edited) // 2] = "other"
        texts += [texts[i], " ".join(edited), texts[i + 1][:90] + "\n" + texts[i + 2]]
    texts += [None, "", " \t\n", "a", "a b", "A B", "x" * 40_000, "same words " * 3_000, "é" * 60, "one line\n" * 60]
    rows = [(i, t, ("en", "fr", None)[i % 3], ("s1", "s1", "s2", None)[i % 4], "?", "?") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC_SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOC_SCHEMA)
