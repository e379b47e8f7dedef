import os

import pytest


# Texts made up for the tests: nothing here is real licence, benchmark or user data.
BASE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from a tall old oak tree tonight"
ODD_TEXTS = [
    None, "", " ", "\n\n\t", "a", "É é Ünder_the MIT-license!", "UNDER THE MIT LICENSE under the mit license",
    "licensed under cc by-nc 4.0.", "12 34 !! ??", "日本語 テキスト with mixed words", "x" * 3000, "a " * 2000,
    BASE, BASE, BASE.upper(), f"{BASE}. {BASE}", f"start {BASE} end", BASE.replace("fox", "cat"),
    "tab\there  double  spaces \r\n line", "<|endoftext|> inside <s> text </s>", "▁▁ under▁score",
    "one two three", "one two", "same line\nsame line\n \nsame line\nother", "*** $$$ ### word",
    "\x00 null and \x1c separators \x85 here", "word " * 30 + BASE, " ".join(f"w{i}" for i in range(500)),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with missing, empty, long and repeated texts, a repeated row, and columns named like results."""
    rows = [(i, t, ("en", "fr", None)[i % 3], "n_words", 7) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[12]], "doc_id long, text string, lang string, score string, size int"
                                 ).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]
