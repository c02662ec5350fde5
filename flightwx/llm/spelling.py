"""Group the spelling variants of a corpus's words.

Method.  A permuterm index holds every rotation of a word and an end mark, so a pattern
with one gap becomes a prefix: the letters after the gap, the mark, the letters before it.
Words that differ by one replaced letter share the rotation whose last letter is that one,
up to the letter; a word with a letter less has that prefix as a whole rotation of its
own.  Sorted rotations are scanned group by group, and every word takes from its group the
number of its neighbours and the commonest of them, so no pairs are listed.

A prefix is held as the place of its gap, its length and a 62-bit fingerprint from prefix
sums, so a word of any length costs a few numbers per letter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightwx.llm.tables import Workspace
from flightwx.llm.tokens import lower_ascii, text_slices

NO_LETTERS = r"[^a-z\x{C0}-\x{FF}]+"
SHORTEST = 7
FEWEST = 2
FORM_RATIO = 10

PRIME = (1 << 31) - 1
BASES = (911_382_323, 972_663_749)
WHOLE, REPEATED, FRESH = 0, 1, 2  # a whole rotation; one less its last letter, by kind of letter


def count_words(docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """Words of all whole texts of ``docs`` (text) with at least ``shortest`` letters and
    ``fewest`` uses: word, n.

    A word is a run of Latin letters up to U+00FF, with A-Z in lower case.  A null text has
    none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                texts = lower_ascii(pc.fill_null(rows.column("text").cast(pa.large_string()), ""))
                spaced = pc.replace_substring_regex(texts, NO_LETTERS, " ")
                words, n = pc.list_flatten(pc.split_pattern(spaced, " ")).value_counts().flatten()
                long = pc.greater_equal(pc.utf8_length(words), shortest)
                yield pa.record_batch({"word": words.filter(long).cast(pa.string()), "n": n.filter(long)})

    counts = docs.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def gapped_rotations(words: list[str]) -> tuple[np.ndarray, ...]:
    """Prefixes that the words' rotations are grouped by: word index, slot (length and place
    of the gap), fingerprint and kind.

    Leaving out any of equal letters side by side gives the same word; only the first counts
    as ``FRESH``, so that a neighbour is met there once."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    starts = np.cumsum(sizes) - sizes
    of = np.repeat(np.arange(len(words)), sizes)
    at = np.arange(len(letters)) - starts[of]
    fresh = np.ones(len(letters), dtype=bool)
    fresh[1:] = (letters[1:] != letters[:-1]) | (at[1:] == 0)

    of_gap = np.repeat(np.arange(len(words)), sizes + 1)
    gap = np.arange(len(of_gap)) - np.repeat(starts + np.arange(len(words)), sizes + 1)
    own, other = np.zeros(len(of), np.uint64), np.zeros(len(of_gap), np.uint64)
    for base in BASES:
        power = np.ones(int(sizes.max(initial=0)) + 1, dtype=np.uint64)
        for i in range(1, len(power)):
            power[i] = int(power[i - 1]) * base % PRIME
        value = letters * power[at] % PRIME
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value)])
        total = sums[starts + sizes] - sums[starts]
        before = sums[starts[of_gap] + gap] - sums[starts[of_gap]]
        after = (total[of_gap] - before) % PRIME * np.uint64(base) % PRIME
        own = own << np.uint64(31) | (total[of] - value) % PRIME
        other = other << np.uint64(31) | (before + after) % PRIME
    slot = np.concatenate([sizes[of] << 32 | at, sizes[of_gap] + 1 << 32 | gap])
    kind = np.concatenate([np.where(fresh, FRESH, REPEATED), np.full(len(of_gap), WHOLE)])
    return np.concatenate([of, of_gap]), slot, np.concatenate([own, other]).view(np.int64), kind


def nearest_words(words: DataFrame) -> DataFrame:
    """Of ``words`` (word, position), those with neighbours: position, n_near and nearest,
    the smallest position among them."""

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "word", 1 << 18):
                of, slot, mark, kind = gapped_rotations(rows.column("word").to_pylist())
                position = rows.column("position").to_numpy()[of]
                yield pa.record_batch({"slot": slot, "mark": mark, "member": position << 2 | kind})

    rotations = words.select("word", "position").mapInArrow(rotate, "slot long, mark long, member long")
    group = Window.partitionBy("slot", "mark")
    by_position = group.orderBy("member")
    kind, position = F.col("member").bitwiseAND(3), F.shiftright("member", 2)
    fresh = F.count_if(kind == FRESH).over(group)
    whole = F.count_if(kind == WHOLE).over(group)
    first = F.first("member").over(by_position)
    scanned = rotations.select(
        position.alias("position"),
        F.when(kind == WHOLE, fresh).otherwise(
            F.count("*").over(group) - whole - 1 + F.when(kind == FRESH, whole).otherwise(0)).alias("near"),
        F.shiftright(F.when(F.col("member") == first, F.lead("member").over(by_position)).otherwise(first), 2)
        .alias("nearest"))
    return scanned.where("nearest is not null").groupBy("position").agg(
        F.sum("near").alias("n_near"), F.min("nearest").alias("nearest"))


def spelling_variants(work: Workspace, docs: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Each word of ``docs`` (text), as ``count_words`` finds them, with the word it is a
    variant of.

    Words are near if they differ by one inserted, deleted or replaced letter.  A word's
    ``form`` is its commonest near word (of equal ones the first by code point), if that is
    used at least ``ratio`` times as often.  Returns word, form (or null), root (the last
    word reached from form to form, or the word itself), n, n_near (near words) and form_n.
    Repeated documents count each time, other columns are ignored, and an empty table gives
    no rows.
    """
    words = work.number_rows(count_words(docs), F.desc("n"), "word")
    words = work.store(words, "words")
    near = nearest_words(words)
    forms = words.select(F.col("position").alias("nearest"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    known = words.join(near, "position", "left").join(forms, "nearest", "left")
    is_form = F.col("form_n") >= ratio * F.col("n")
    known = work.store(known.select(
        "word", "n", "position", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *(F.when(is_form, F.col(name)).alias(name) for name in ("form", "form_n")),
        F.when(is_form, F.col("nearest")).alias("root")), "forms")

    # A form has ``ratio`` times the uses, so chains are no longer than counts have digits.
    roots = known.where("root is not null").select("position", "root")
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(1 + math.log(most, ratio)))):
        further = roots.select(F.col("position").alias("root"), F.col("root").alias("next"))
        roots = work.store(roots.join(further, "root", "left").select(
            "position", F.coalesce("next", "root").alias("root")), "roots")
    roots = roots.join(words.select(F.col("position").alias("root"), F.col("word").alias("root_word")), "root")
    return known.drop("root").join(roots.drop("root"), "position", "left").select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
