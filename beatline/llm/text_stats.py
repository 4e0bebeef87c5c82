"""Counts that tell prose from junk, taken over a whole text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\v\f\r"
LONG = 5000  # words

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MORE = ["n_lines", "n_distinct_words", "n_letters"]


def repeated_in_long(words: list[bytes]) -> int:
    """How many words lie in three words in a row that ``words`` has more than once, counted on numbers.

    Tuples of the words of a very long text would take several times its memory.
    """
    numbers: dict[bytes, int] = {}
    at = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    two = np.unique(at[:-1] * len(numbers) + at[1:], return_inverse=True)[1]
    _, which, count = np.unique(two[:-1] * len(numbers) + at[2:], return_inverse=True, return_counts=True)
    start = np.pad(count[which] > 1, 2)
    return int((start[2:] | start[1:-1] | start[:-2]).sum())


def text_counts(text: str) -> tuple[int, ...]:
    """The COUNTS and MORE of one text.

    Words are parted by ASCII white space.  A line counts as a repeat if it has a word
    and equals an earlier line; a word, if it lies in three words in a row that the text
    has more than once.
    """
    words = text.encode().split()  # of bytes: parts at ASCII white space only
    seen, repeated = (), 0
    if len(words) > LONG:
        repeated = repeated_in_long(words)
    else:
        seen = Counter(zip(words, words[1:], words[2:]))
    if seen and len(seen) < len(words) - 2:
        covered = -1
        for at, three in enumerate(zip(words, words[1:], words[2:])):
            if seen[three] > 1:
                repeated += at + 2 - max(covered, at - 1)
                covered = at + 2
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return (len(words), len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines), len(set(words)),
            sum(map(str.isalpha, text)))


def with_text_counts(df: DataFrame, text: str = "text", out: str = "counts") -> DataFrame:
    """Add the struct ``out`` with the COUNTS and MORE of ``text``; a null text has none of anything."""
    names = [*COUNTS, *MORE]

    @F.pandas_udf(", ".join(f"{name} long" for name in names))
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_counts(t) for t in texts], columns=names, dtype="int64")

    return df.withColumn(out, counts(F.coalesce(F.col(text), F.lit(""))))
