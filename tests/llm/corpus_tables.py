"""Small document tables for the tests."""

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, source="a", first=0):
    """Documents numbered from ``first``; an entry is a text or a pair of text and source."""
    pairs = [t if isinstance(t, tuple) else (t, source) for t in texts]
    rows = [(first + i, text, "en", own, len(text or "")) for i, (text, own) in enumerate(pairs)]
    return spark.createDataFrame(rows, DOCUMENT)


def odd_documents(spark):
    """Nulls in every column, empty and very long texts, repeated rows and ids, clashing names."""
    rows = [
        (None, None, None, None, None),
        (None, "no id at all", "en", None, 12),
        (1, "", "en", "a", 0),
        (2, None, "en", "b", 0),
        (3, "one two three four five six", "en", "a", 27),
        (3, "one two three four five six", "en", "a", 27),
        (4, "word " * 50_000, "en", "a", 250_000),
        (5, " \t\r\n\x0b\x0c", "en", "b", 6),
        (5, "same id, other text", "en", "b", 19),
        (6, "ünïcödé \U0001f600 text\nand a second line", None, "b", 33),
    ]
    names = "shard slot row item key quality leaks toxicity found spans copy tokens weight Block source_ fingerprint size".split()
    wide = spark.createDataFrame(rows, DOCUMENT)
    return wide.selectExpr("*", *(f"'kept' as {name}" for name in names))


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}
