"""Replace the texts of a table of documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def revise_texts(docs: DataFrame, revise: Callable[[DataFrame, str, str], DataFrame], revised: str) -> DataFrame:
    """``docs`` with the same columns and new texts; ``n_chars``, if there is one, follows the text.

    ``revise`` gets the documents and the names of their number and text, and adds the column
    ``revised``. It sees positions as column names, so that none of ``docs`` can clash with its own.
    """
    names = docs.columns
    places = [f"in{i}" for i in range(len(names))]
    found = revise(docs.toDF(*places), places[names.index("doc_id")], places[names.index("text")])
    new = {"text": F.col(revised), "n_chars": F.length(revised).cast("long")}
    return found.select(*(new.get(name, F.col(place)).alias(name) for name, place in zip(names, places)))
