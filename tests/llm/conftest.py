import pytest

# Made up for the tests: odd rows that every text operator has to take.
ODD_TEXTS = [
    None, "", " \n\t ", "word", "\n\n", "a b c d e f g h i j k l", "a b c d e f g h i j k l",
    "Ünïcode “quotes” 世界 🙂 <|endoftext|> | pipe", "x" * 3000, "long text. " * 4000, "\x1c odd\x85spaces here",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts, a repeated row, a null id and columns whose names clash with the operators' own."""
    rows = [(i, t, "en" if i % 2 else None, 1.5, "s") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[5], (None, "no id here", None, None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score double, shard string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
