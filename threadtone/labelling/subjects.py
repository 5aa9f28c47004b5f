"""Keyword-based tagging of the products and product aspects mentioned in a text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.operators.word_list import WordList

PRODUCT, ASPECT = "product", "aspect"


class Subjects:
    """Tags texts with subjects from a keyword lookup table, optionally filtered to one ``kind``."""

    def __init__(self, subject_words: DataFrame, kind: str | None = None):
        self._words = WordList(
            subject_words.where(F.col("kind") == kind) if kind else subject_words,
            "subject",
        )

    def tag(self, df: DataFrame, words: Column, output_col: str) -> DataFrame:
        """Add ``output_col``, a sorted array of the distinct subjects matched by an array of lowercase words."""
        return self._words.match(df, words, output_col).withColumn(
            output_col, F.sort_array(F.array_distinct(output_col))
        )
