"""Match texts against a word list, such as a lexicon."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from threadtone.functions.text import WORD_PATTERN
from threadtone.operators.joins import lookup_join

MAX_INLINE_WORDS = 20_000
MAX_INLINE_VALUES = 64

# Spam and empty comments make some texts hot keys. The join is salted by the first of these columns in the input.
_ROW_KEYS = ("comment_id", "post_id", "seq")


def _build_in_predicate(words: list[str]) -> str:
    # The words contain only letters, digits and '_', so they need no escaping.
    return "word IN ({})".format(", ".join(f"'{word}'" for word in words))


class WordList:
    """A lookup table with a ``word`` column and a value for each word.

    A small list is inlined into the query plan as hash-set lookups, so matching needs no shuffle. A larger
    one stays distributed and is joined to the exploded words of the texts. Both strategies give the same values.
    """

    def __init__(
        self,
        entries: DataFrame,
        value: Column | str,
        max_inline_words: int = MAX_INLINE_WORDS,
    ):
        is_valid_word = F.col("word").rlike(rf"\A{WORD_PATTERN}\z")
        self._entries = (
            entries.where(is_valid_word).select("word", value).toDF("word", "value")
        )
        head = self._entries.limit(max_inline_words + 1).collect()
        self._words_by_value = defaultdict(list)
        for entry in head:
            self._words_by_value[entry.value].append(entry.word)
        self._is_inline = (
            0 < len(head) <= max_inline_words
            and len(self._words_by_value) <= MAX_INLINE_VALUES
        )

    def match(self, df: DataFrame, words: Column, output: str) -> DataFrame:
        """Add the array column ``output`` with the value of each element of ``words`` found in the list, in any order."""
        match_fn = self._match_inline if self._is_inline else self._match_joined
        return match_fn(df.withColumn("_words", words), output).drop("_words")

    def _match_inline(self, df: DataFrame, output: str) -> DataFrame:
        groups = list(self._words_by_value.values())
        in_predicate = _build_in_predicate([word for group in groups for word in group])
        when_clauses = " ".join(
            f"WHEN {_build_in_predicate(group)} THEN {index}"
            for index, group in enumerate(groups)
        )
        value_indices = F.expr(
            f"transform(filter(_words, word -> {in_predicate}), word -> CASE {when_clauses} END)"
        )
        values = F.lit(list(self._words_by_value))
        return df.withColumn(
            output, F.transform(value_indices, lambda index: F.get(values, index))
        )

    def _match_joined(self, df: DataFrame, output: str) -> DataFrame:
        hashed_df = df.withColumn("_digest", F.sha2(F.array_join("_words", " "), 256))
        occurrences = hashed_df.dropDuplicates(["_digest"]).select(
            "_digest", F.explode("_words").alias("word")
        )
        matches = lookup_join(
            occurrences, self._entries, ["word"], "inner", salt_by="_digest"
        )
        values_per_text = matches.groupBy("_digest").agg(
            F.collect_list("value").alias("_values")
        )
        empty_array = F.array().cast(ArrayType(self._entries.schema["value"].dataType))
        salt_col = next((name for name in _ROW_KEYS if name in df.columns), None)
        joined_df = lookup_join(
            hashed_df, values_per_text, ["_digest"], salt_by=salt_col
        )
        return joined_df.withColumn(output, F.coalesce("_values", empty_array)).drop(
            "_digest", "_values"
        )
