import pytest

#: Rows that every operator must take: NULL, empty, white space only, copies, repeated rows, a very
#: long text, and columns named like ones that operators add. The texts are made up for the tests.
LONG = "word of a very long text " * 8_000
TEXTS = [
    (1, "A shared line of the whole corpus\nfirst own line"),
    (2, "a SHARED line of the whole corpus \nsecond own line, a bit longer"),
    (3, "x\n\tA shared line of the whole corpus\r\nA shared line of the whole corpus"),
    (4, None),
    (5, ""),
    (6, " \n\t"),
    (7, LONG),
    (8, LONG),
    (9, "one two three"),
    (9, "one two three"),
    (10, "Ünïcode 😀 text\nwith Größe and ÉTÉ"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, None, "n", 7) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words string, n_lines int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
