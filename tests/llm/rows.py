"""Small document tables that the tests build."""

SCHEMA = "doc_id bigint, text string, lang string, source string, n_tokens string, spans string, ids string"
LONG = " ".join(f"word{i % 977} and{i}" for i in range(30_000))
ODD_TEXTS = [
    None,
    "",
    "   \n \t",
    "one",
    "ΑΣ É é ß 日本語 🤷🏽‍♀️\x00\x0b\x1c",
    "a  b   c \n\n d",
    "▁a▁ <s> </s> <|endoftext|> <0x0A>",
    LONG,
]


def documents(spark, texts, lang=None, source="s"):
    """A row per text, with further columns named like those that operators make; ids count from 0."""
    rows = [(i, t, lang, source, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Odd texts, a repeated row and rows whose every column is null."""
    docs = documents(spark, ODD_TEXTS)
    nulls = spark.createDataFrame([(None,) * 7, (None, "no id", None, None, None, None, None)], SCHEMA)
    return docs.union(docs.filter("doc_id = 3")).union(nulls)


def empty_documents(spark):
    return spark.createDataFrame([], SCHEMA)
