"""Fill-in-the-middle training texts, cut and put together in Arrow's compute functions.

Each batch of texts is split into lists of lines.  The lists are flattened with the number
of the text that each line belongs to; a line's ordinal tells whether it is in the prefix,
the middle or the suffix; the lines of each role are filtered, made into lists again and
joined.  No line is handled in Python itself.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.llm.common import read

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
PARTS = "n long, form string, prefix string, middle string, suffix string"


def draws(key: str, seed: int, n: int = 4) -> list[Column]:
    """``n`` unsigned 32-bit numbers that depend on ``seed`` and the row's key alone; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(n)]


def joined(lines: pa.Array, parent: pa.Array, n: int) -> pa.Array:
    """The lines of each of ``n`` texts as one string; ``parent`` rises and says whose a line is."""
    ends = np.cumsum(np.bincount(parent.to_numpy(zero_copy_only=False), minlength=n))
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), lines)
    return pc.binary_join(lists, "")


def remainder(number: pa.Array, by: pa.Array) -> pa.Array:
    return pc.subtract(number, pc.multiply(pc.divide(number, by), by))


def cut_lines(text: pa.Array, first: pa.Array, second: pa.Array) -> tuple[pa.Array, list[pa.Array]]:
    """Number of lines of each text, and its prefix, middle and suffix.

    The two draws choose the places of the cuts among the n + 1 places around the lines.
    A line keeps its line feed; the text after the last line feed is a line unless empty.
    """
    split = pc.split_pattern(text, "\n")
    parent, line = pc.list_parent_indices(split), pc.list_flatten(split)
    size = pc.list_value_length(split).cast(pa.int64())
    starts = pa.array(np.cumsum(size.to_numpy()) - size.to_numpy())
    ordinal = pc.subtract(pa.array(np.arange(len(line))), starts.take(parent))
    last = pc.equal(ordinal, pc.subtract(size.take(parent), 1))
    whole = pc.or_(pc.equal(pc.binary_length(text), 0), pc.ends_with(text, "\n"))  # nothing after the last line
    n = pc.subtract(size, whole.cast(pa.int64()))
    line = pc.binary_join_element_wise(line, pc.if_else(last, "", "\n"), "")
    places = pc.add(n, 1)
    a, b = remainder(first, places), remainder(second, places)
    start, end = pc.min_element_wise(a, b).take(parent), pc.max_element_wise(a, b).take(parent)
    before, after = pc.less(ordinal, start), pc.greater_equal(ordinal, end)
    middle = pc.invert(pc.or_(before, after))
    return n, [joined(line.filter(role), parent.filter(role), len(text)) for role in (before, middle, after)]


def check_marks(marks: Sequence[str]) -> None:
    """Refuse marks that could show up where a mark meets text, as the text couldn't be rebuilt then."""
    for a in marks:
        for b in marks:
            if not a or any(a[-k:] == b[:k] for k in range(1, min(len(a), len(b)) + (a != b))):
                raise ValueError(f"the marks {a!r} and {b!r} can overlap")


def fill_in_middle(df: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 7,
                   percent: int = 100, suffix_first_percent: int = 50,
                   marks: Sequence[str] = MARKS, out: str = "fim") -> DataFrame:
    """Add the struct ``out``: n, form, prefix, middle, suffix and output of each text.

    ``percent`` of the texts are rearranged, ``suffix_first_percent`` of these as suffix,
    prefix, middle (form ``spm``), the others as prefix, suffix, middle (``psm``).  The form
    is ``plain`` and the output the text itself for other texts, for empty ones and for those
    that hold a mark; they have no parts.  The draws depend on ``seed`` and ``key``, so rows with
    the same key and text get the same output.  A null text counts as empty, a null key as ''.
    Other columns come through; one that is called like ``out`` is replaced.
    """
    check_marks(marks)

    @F.arrow_udf(PARTS)
    def parts(text: pa.Array, first: pa.Array, second: pa.Array, turn: pa.Array, order: pa.Array) -> pa.Array:
        n, pieces = cut_lines(text, first, second)
        plain = pc.greater_equal(remainder(turn, 100), percent)
        plain = pc.or_(plain, pc.equal(pc.binary_length(text), 0))
        for mark in marks:
            plain = pc.or_(plain, pc.match_substring(text, mark))
        spm = pc.less(remainder(order, 100), suffix_first_percent)
        form = pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm"))
        pieces = [pc.if_else(plain, pa.scalar(None, pa.string()), p) for p in pieces]
        return pa.StructArray.from_arrays([n, form, *pieces], ["n", "form", "prefix", "middle", "suffix"])

    found, (p, s, m) = F.col(out), map(F.lit, marks)
    prefix, middle, suffix = (found[name] for name in ("prefix", "middle", "suffix"))
    whole = F.coalesce(F.col(text), F.lit(""))
    output = (F.when(found["form"] == "psm", F.concat(p, prefix, s, suffix, m, middle))
              .when(found["form"] == "spm", F.concat(s, suffix, p, prefix, m, middle)).otherwise(whole))
    return df.withColumn(out, parts(whole, *draws(key, seed))).withColumn(out, found.withField("output", output))


def restored(output: Column, form: Column, marks: Sequence[str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` made ``output`` of."""
    pieces = F.split(output, "|".join(map(re.escape, marks)), -1)
    first, second, middle = (F.get(pieces, F.lit(i)) for i in (1, 2, 3))
    return (F.when(form == "psm", F.concat(first, middle, second))
            .when(form == "spm", F.concat(second, middle, first)).otherwise(output))


def rearranged_documents(spark: SparkSession, base: str) -> DataFrame:
    """Form, lengths and digests of every document's training text, and of the text rebuilt from it."""
    docs = fill_in_middle(read(spark, base, "documents").select("doc_id", "text"))
    fim = docs["fim"]
    return docs.select(
        "doc_id", fim["n"].alias("n"), fim["form"].alias("form"),
        F.length(fim["prefix"]).cast("long").alias("prefix_chars"),
        F.length(fim["middle"]).cast("long").alias("middle_chars"),
        F.sha2(fim["output"], 256).alias("output_sha256"),
        F.sha2(restored(fim["output"], fim["form"]), 256).alias("restored_sha256"))
