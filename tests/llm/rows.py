"""Small document tables that the tests make up, with odd rows among them."""

from __future__ import annotations

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, length long, component string, _piece int"


def documents(spark, texts):
    """A documents table with extra columns whose names the operators use inside."""
    rows = [(i, t, None, "made-up", len(t or ""), 7, "x", None) for i, t in (texts.items() if isinstance(texts, dict) else enumerate(texts))]
    return spark.createDataFrame(rows, DOCUMENTS)
