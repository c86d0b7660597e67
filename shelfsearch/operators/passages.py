"""Long texts as overlapping passages, so that a search finds the part that answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsearch.functions.text import UNICODE_SPACE

PASSAGE_WORDS = 200
#: Words from the start of one passage to the start of the next.
STEP_WORDS = 160


def words(text: Column) -> Column:
    """Runs of characters that aren't Unicode white space; null for null."""
    return F.filter(F.split(text, f"[{UNICODE_SPACE}]+"), lambda w: w != "")


def split_passages(docs: DataFrame, text: str = "text", size: int = PASSAGE_WORDS, step: int = STEP_WORDS) -> DataFrame:
    """One row per passage: the columns but ``text``, then ``passage`` (from 0) and the passage's ``text``.

    Every word lies in at least one passage, the last one ends with the text,
    and null and blank texts have none.
    """
    if not 0 < step <= size:
        raise ValueError("passages must overlap or touch")
    others = [c for c in docs.columns if c != text]
    split = docs.select(*others, words(F.col(text)).alias("_words")).where(F.size("_words") > 0)
    last = F.ceil(F.greatest(F.size("_words") - size, F.lit(0)) / step).cast("int")
    cut = F.transform(F.sequence(F.lit(0), last), lambda p: F.array_join(F.slice("_words", p * step + 1, F.lit(size)), " "))
    return split.select(*others, F.posexplode(cut).alias("passage", "text"))
