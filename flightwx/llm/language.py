"""Identify the language of texts and of the spans in mixed-language texts.

Method.  Each word gets a score per language: the log probability of its letter
trigrams, learnt from labelled documents.  The script of a word (by code point ranges)
first narrows the languages to those written in it.  Viterbi then finds the most
likely language of every word, where each switch of language costs a penalty, so a
single odd word doesn't make a span.  The document's language is the one with most
letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightwx.llm.tables import read_table
from flightwx.llm.tokens import text_slices

UNDETERMINED = "und"
TRIGRAM_BUCKETS = 1 << 16
SWITCH_PENALTY = 10.0
SCRIPT_SHARE = 0.01
SLICE_BYTES = 4 << 20
# First code point of each range of letters in one script, and the script's name.
SCRIPT_RANGES = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"),
    (0x0590, "Hebrew"), (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "other"),
    (0x0E00, "Thai"), (0x0E80, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"),
    (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"),
    (0xFB00, "other"), (0x20000, "Han"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})


class Model(NamedTuple):
    """Languages, log probabilities (trigram bucket x language) and whether a language is
    written in a script (script x language)."""

    languages: list[str]
    scores: np.ndarray
    written: np.ndarray


@lru_cache(maxsize=1)
def letter_scripts() -> np.ndarray:
    """For each code point, its script's number, or -1 if it is no letter."""
    points = np.arange(0x110000)
    letter = np.fromiter((chr(p).isalpha() for p in range(0x110000)), dtype=bool, count=0x110000)
    at = np.searchsorted([start for start, _ in SCRIPT_RANGES], points, side="right") - 1
    numbers = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES], dtype=np.int8)
    return np.where(letter, numbers[at], -1).astype(np.int8)


class Words(NamedTuple):
    """The words of some texts: each text's range in ``index``, which points to distinct
    words; for these their trigrams (word, bucket), letters, script and length."""

    bounds: np.ndarray
    index: np.ndarray
    trigram_word: np.ndarray
    trigram: np.ndarray
    letters: np.ndarray
    script: np.ndarray
    length: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Words between spaces; a null text has none."""
    parts = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), " ")
    words = parts.values.dictionary_encode()
    distinct = words.dictionary
    length = pc.utf8_length(distinct).to_numpy(zero_copy_only=False).astype(np.int64)
    lower = pc.utf8_lower(distinct)
    size = pc.utf8_length(lower).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    points = np.frombuffer((" ".join(lower.to_pylist()) + " ").encode("utf-32-le"), dtype=np.uint32)
    script = letter_scripts()[points]
    letter = script >= 0
    kept = np.where(letter, points, 0).astype(np.uint64)
    mixed = (np.roll(kept, 1) * np.uint64(0x9E3779B97F4A7C15) ^ kept * np.uint64(0xC2B2AE3D27D4EB4F)
             ^ np.roll(kept, -1) * np.uint64(0x165667B19E3779F9)) * np.uint64(0xD6E8FEB86659FD93)
    at = np.flatnonzero(letter)
    owner = np.repeat(np.arange(len(distinct)), size)[at]
    letters = np.bincount(owner, minlength=len(distinct))
    first = np.full(len(distinct), -1, dtype=np.int64)
    first[owner[::-1]] = script[at][::-1]
    return Words(parts.offsets.to_numpy().astype(np.int64), words.indices.to_numpy(zero_copy_only=False),
                 owner, (mixed[at] >> np.uint64(48)).astype(np.int64), letters, first, length)


def count_trigrams(docs: DataFrame) -> DataFrame:
    """Trigram counts (bucket from 0) and letters per script (below 0) by language, over all
    ``docs`` (text, lang); tasks add up what they read before anything is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows in text_slices(batch, max_bytes=SLICE_BYTES):
                words = split_words(rows.column("text"))
                langs = rows.column("lang").dictionary_encode()
                of = np.repeat(langs.indices.to_numpy(zero_copy_only=False), np.diff(words.bounds))
                for i, lang in enumerate(langs.dictionary.to_pylist()):
                    times = np.bincount(words.index[of == i], minlength=len(words.letters))
                    total = totals.setdefault(lang, np.zeros(TRIGRAM_BUCKETS + len(SCRIPTS)))
                    total[:TRIGRAM_BUCKETS] += np.bincount(
                        words.trigram, times[words.trigram_word], TRIGRAM_BUCKETS)
                    total[TRIGRAM_BUCKETS:] += np.bincount(
                        words.script + 1, times * words.letters, len(SCRIPTS) + 1)[1:]
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([lang] * len(at), pa.string()),
                                   "feature": pa.array(at), "n": pa.array(total[at])})

    return (docs.select("text", "lang").where("lang is not null")
            .mapInArrow(count, "lang string, feature long, n double")
            .groupBy("lang", "feature").agg(F.sum("n").alias("n")))


def train(docs: DataFrame) -> Model:
    """Learn from all of ``docs`` (text, lang).  What reaches the driver is at most one
    count per language and trigram bucket, whatever the number of documents."""
    counts = count_trigrams(docs).toArrow()
    languages = sorted(set(counts["lang"].to_pylist()))
    table = np.zeros((TRIGRAM_BUCKETS + len(SCRIPTS), len(languages)))
    at = pc.index_in(counts["lang"], pa.array(languages, pa.string())).to_numpy()
    table[counts["feature"].to_numpy(), at] = counts["n"].to_numpy()
    seen = table[:TRIGRAM_BUCKETS] + 0.5
    letters = table[TRIGRAM_BUCKETS:]
    return Model(languages, np.log(seen / seen.sum(axis=0)).astype(np.float32),
                 letters >= SCRIPT_SHARE * np.maximum(letters.sum(axis=0), 1))


def word_scores(words: Words, model: Model) -> np.ndarray:
    """Score of each distinct word in each language; languages not written in its script
    are out, unless that leaves none."""
    scores = np.stack([np.bincount(words.trigram_word, column[words.trigram], len(words.letters))
                       for column in model.scores.T], axis=1)
    written = model.written[words.script]
    return np.where(written | ~written.any(axis=1, keepdims=True), scores, -1e9)


def best_path(scores: np.ndarray, index: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
              penalty: float) -> np.ndarray:
    """Most likely language of every word, by Viterbi over all texts side by side.

    Text ``i`` is ``index[starts[i]:starts[i] + lengths[i]]``; a step handles one word of
    every text that is long enough."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    value = np.zeros((len(lengths), scores.shape[1]))
    came = np.empty((len(index), scores.shape[1]), dtype=np.int16)
    stay = np.arange(scores.shape[1], dtype=np.int16)
    for t in range(steps):
        at, v = starts[:active[t]] + t, value[:active[t]]
        top = v.argmax(axis=1)
        switched = v[np.arange(len(v)), top][:, None] - penalty
        came[at] = np.where(v >= switched, stay, top[:, None])
        np.maximum(v, switched, out=v)
        v += scores[index[at]]
    path = np.empty(len(index), dtype=np.int16)
    now = value.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        at, n = starts[:active[t]] + t, now[:active[t]]
        path[at] = n
        now[:active[t]] = came[at, n]
    return path


class Labels(NamedTuple):
    """Language and score of each text, and its spans."""

    lang: pa.Array
    score: pa.Array
    spans: pa.Array


def label_texts(texts: pa.Array, model: Model, penalty: float) -> Labels:
    """Label whole texts; see ``identify_languages``."""
    names = pa.array([*model.languages, UNDETERMINED], pa.string())
    words, count, rows = split_words(texts), len(model.languages), len(texts)
    text = np.repeat(np.arange(rows), np.diff(words.bounds))
    ends = np.cumsum(words.length[words.index] + 1)
    base = np.concatenate([[0], ends])[words.bounds[:-1]]
    used = np.flatnonzero(words.letters[words.index] * bool(count))
    text, index = text[used], words.index[used]
    lengths = np.bincount(text, minlength=rows)
    path = best_path(word_scores(words, model), index, np.cumsum(lengths) - lengths, lengths,
                     penalty) if count else np.zeros(0, dtype=np.int16)
    letters = np.bincount(text * max(count, 1) + path, words.letters[index],
                          rows * max(count, 1)).reshape(rows, -1)
    total = letters.sum(axis=1)
    best = np.where(total > 0, letters.argmax(axis=1), count)

    stop = ends[used] - 1 - base[text]
    begin = stop - words.length[index]
    new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(path, prepend=-1) != 0))
    last = np.append(new[1:], len(text))[:len(new)] - 1
    spans = pa.StructArray.from_arrays(
        [names.take(pa.array(path[new])), pa.array(begin[new].astype(np.int32)),
         pa.array(stop[last].astype(np.int32))], names=["lang", "start", "end"])
    offsets = np.searchsorted(text[new], np.arange(rows + 1)).astype(np.int32)
    return Labels(names.take(pa.array(best)), pa.array(letters.max(axis=1) / np.maximum(total, 1)),
                  pa.ListArray.from_arrays(pa.array(offsets), spans))


def identify_languages(docs: DataFrame, model: Model, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Language of every whole text of ``docs`` (doc_id, text) and of its spans.

    Returns doc_id, lang, score (share of the letters in that language's spans) and spans
    (lang, start and end in characters; the end is exclusive).  A text that is null or has
    no letters, or any text if nothing was learnt, is ``und`` with score 0 and no spans.
    Ties go to the language first in code point order.  Repeated rows give repeated
    results; other columns are ignored; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, max_bytes=SLICE_BYTES):
                labels = label_texts(rows.column("text"), shared.value, penalty)
                yield pa.record_batch({"doc_id": rows.column("doc_id"), **labels._asdict()})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        identify, "doc_id long, lang string, score double, "
                  "spans array<struct<lang: string, start: int, end: int>>")


def has_letters(texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter; a null text has none."""
    words = split_words(texts)
    before = np.concatenate([[0], np.cumsum(words.letters[words.index])])
    return np.diff(before[words.bounds]) > 0


def keep_identified(docs: DataFrame, model: Model, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The rows of ``docs`` whose text is in some language, with all their columns.

    If nothing was learnt, every text with a letter counts as such."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, max_bytes=SLICE_BYTES):
                if shared.value.languages:
                    lang = label_texts(rows.column("text"), shared.value, penalty).lang
                    yield rows.filter(pc.not_equal(lang, UNDETERMINED))
                else:
                    yield rows.filter(pa.array(has_letters(rows.column("text"))))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: one in five, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from those not held out."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(~held_out()))
    return identify_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")
