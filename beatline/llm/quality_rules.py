"""Quality rules learned from labelled documents as a decision list.

Sequential covering: a rule that rejects documents grows condition by condition on two
thirds of the labelled rows, is pruned on the last third, and is kept if it is precise
there; the rows it covers are taken away and the next rule is grown.  What comes out is
short, can be read, and becomes one conditional expression that Spark evaluates.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.llm.common import read
from beatline.llm.text_stats import with_text_counts

#: What the rules look at, from the text counts: sizes that don't grow with the text.
FEATURES = {
    "word_length": "counts.word_chars / counts.n_words",
    "symbols_per_word": "counts.n_symbols / counts.n_words",
    "repeated_lines": "counts.n_dup_lines / counts.n_lines",
    "repeated_words": "counts.n_repeat_words / counts.n_words",
    "distinct_words": "counts.n_distinct_words / counts.n_words",
    "letters": "counts.n_letters / counts.word_chars",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def covers(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(table) for c in rule))


def grow(table: dict[str, np.ndarray], bad: np.ndarray, longest: int, steps: int) -> Rule:
    """Add the condition with the largest information gain until no good row is covered."""
    rule, held = (), np.ones(len(bad), bool)
    while len(rule) < longest and (held & ~bad).any():
        before = np.log2((held & bad).sum() / held.sum())
        best = (0.0, None, held)
        for feature, values in table.items():
            for cut in np.unique(np.quantile(values[held], np.linspace(0, 1, steps))):
                for above in (True, False):
                    now = held & ((values > cut) if above else (values <= cut))
                    hit = (now & bad).sum()
                    gain = hit * (np.log2(hit / now.sum()) - before) if hit else 0.0
                    if gain > best[0] + 1e-9:
                        best = (gain, Condition(feature, above, float(cut)), now)
        if best[1] is None:
            break
        rule, held = (*rule, best[1]), best[2]
    return rule


def learn(table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9,
          smallest: int = 5, longest: int = 4, steps: int = 33) -> list[Rule]:
    """Rules for ``bad`` rows, most useful first; rows count by position for the split.

    A rule stays if, among the rows held back from growing, it covers at least
    ``smallest`` and at least the share ``precision`` of them are bad.  Without bad or
    without good rows there is nothing to learn and the list is empty.
    """
    rules: list[Rule] = []
    held_back = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), bool)
    while (left & bad & ~held_back).any() and (left & ~bad & ~held_back).any():
        part = left & ~held_back
        rule = grow({k: v[part] for k, v in table.items()}, bad[part], longest, steps)

        def worth(rule: Rule) -> float:
            hit = covers(rule, table) & left & held_back
            return (2 * (hit & bad).sum() - hit.sum()) / max(hit.sum(), 1)

        if not rule:
            break
        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=worth)
        hit = covers(rule, table) & left & held_back
        if hit.sum() < smallest or (hit & bad).sum() < precision * hit.sum():
            break
        rules.append(rule)
        left &= ~covers(rule, table)
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for rows that no rule rejects; features that are null reject nothing."""
    kept = F.lit(True)
    for rule in reversed(rules):
        kept = F.when(reduce(Column.__and__, (c.column() for c in rule)), False).otherwise(kept)
    return kept


def with_features(df: DataFrame) -> DataFrame:
    """Add the FEATURES; they are null where there is nothing to divide by."""
    return df.withColumns({name: F.try_divide(*(F.col(part).cast("double")
                                                for part in ratio.split(" / ")))
                           for name, ratio in FEATURES.items()})


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated runs of three."""
    return (F.col("counts.n_words") < 50) | (
        100 * F.col("counts.n_repeat_words") > 50 * F.col("counts.n_words"))


def learn_rules(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> list[Rule]:
    """Rules from the labelled documents that pass the base rules.

    At most ``sample`` labels are used, those whose ids have the smallest hashes.  Labels
    without an id or a quality, or whose document is missing, teach nothing.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(sample))
    rows = with_features(with_text_counts(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")))
    # Sorted here: a sort in Spark would count the words twice, once to find its ranges.
    table = (rows.where(~base_failed()).select(F.xxhash64("doc_id").alias("place"), "quality", *FEATURES)
             .na.fill(0.0).toPandas().sort_values(["place", "quality", *FEATURES]))
    return learn({name: table[name].to_numpy(float) for name in FEATURES},
                 table["quality"].to_numpy() == 0)


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``counts``, ``base_failed`` and ``kept`` to every row."""
    judged = with_features(with_text_counts(docs)).withColumn("base_failed", base_failed())
    return judged.withColumn("kept", ~F.col("base_failed") & verdict(rules)).drop(*FEATURES)


def judged_documents(spark: SparkSession, base: str) -> DataFrame:
    """Text counts and verdict of every document, with rules learned from the labels."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    return judge(docs, learn_rules(docs, read(spark, base, "labels"))).select(
        "doc_id", "counts.n_words", "counts.word_chars", "counts.n_symbols", "counts.n_dup_lines",
        "counts.n_repeat_words", "base_failed", "kept")
