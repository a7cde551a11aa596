import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, row string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, empty texts, copies, repeated rows, a long text, and columns named like internal ones."""
    words = [f"w{i * 7919 % 1009}" for i in range(30_000)]
    rows = [
        (1, "one two three four five six seven eight", "en", "a"),
        (2, "one  two three\tfour five six seven eight", "en", "a"),
        (3, None, None, None),
        (4, "", "en", "b"),
        (5, "   \n ", "en", "b"),
        (6, " ".join(words), "en", "a"),
        (7, " ".join(words[:-3] + ["x", "y", "z"]), None, "b"),
        (8, "Two words", "de", None),
        (8, "Two words", "de", None),
        (None, "no id here at all", "en", "a"),
        (9, "ein Wort 日本語 😀 it's <|endoftext|>", "de", "c"),
    ]
    return spark.createDataFrame([(*r, 0, "d", "r") for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
