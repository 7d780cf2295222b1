"""Small document tables for tests."""

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def docs_frame(spark, rows):
    """A documents table from (doc_id, text) pairs, in several partitions."""
    full = [(i, t, "en", "web", None if t is None else len(t)) for i, t in rows]
    return spark.createDataFrame(full, DOCS).repartition(3)
