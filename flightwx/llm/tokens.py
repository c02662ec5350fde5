"""Token ids of whole texts, computed per Arrow batch inside Spark tasks.

Texts repeat their words, so a batch is split at spaces and line breaks, each distinct word is
encoded once by the tokenizers library and remembered for later batches, and the
texts' ids are put together from the words' ids.  Pre-tokenizers that cut before a space or line break give the same
ids this way as for the whole text, except within longer runs of white space and around
special tokens written out in the text; texts holding either are encoded whole.

A Spark executor runs several workers beside its JVM, so a worker's scratch arrays and
remembered words are kept to a few tens of megabytes each.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
SEPARATOR = "~"
LINE = "\x01"  # stands for the line break before a word
WORDS_PER_CALL = 4096
SLICE_BYTES = 2 << 20
KNOWN_WORDS = 600_000
GATHER_VALUES = 1 << 18
CALL_LETTERS = 1 << 17


def load_tokenizer(path: str):
    """The tokenizer in ``path``, running in this thread alone."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_slices(batch: pa.RecordBatch, column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``max_bytes`` of text each (a longer
    text makes a run of its own)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def lower_ascii(texts: pa.Array) -> pa.Array:
    """``texts`` with A-Z in lower case.  They are copied first, because Arrow lower-cases a
    slice of an array with wrong offsets."""
    return pc.ascii_lower(texts.take(pa.array(np.arange(len(texts)))))


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[start:start + length]`` over all pairs.

    The index arrays cover about ``GATHER_VALUES`` values at a time (a longer pair is
    copied alone)."""
    ends = np.cumsum(lengths)
    out = np.empty(int(ends[-1]) if len(ends) else 0, dtype=values.dtype)
    first, done = 0, 0
    while first < len(lengths):
        last = max(first + 1, int(np.searchsorted(ends, done + GATHER_VALUES, side="right")))
        size = int(ends[last - 1]) - done
        if last == first + 1:
            out[done:done + size] = values[starts[first]:starts[first] + size]
        else:
            many = lengths[first:last]
            shift = np.repeat(starts[first:last] - (ends[first:last] - many - done), many)
            out[done:done + size] = values[shift + np.arange(size)]
        first, done = last, done + size
    return out


def _joined(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter((len(p) for p in parts), dtype=np.int64, count=len(parts))
    return np.concatenate([*parts, np.zeros(0, dtype=np.uint32)]), sizes


def _encode_each(tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after another, and how many each has.  The tokenizer's results
    take many times the room of the ids, so it gets about ``CALL_LETTERS`` at a time."""
    parts, first = [], 0
    ends = np.cumsum(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)))
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + CALL_LETTERS, side="right")))
        parts += [np.asarray(e.ids, dtype=np.uint32) for e in
                  tokenizer.encode_batch_fast(texts[first:last], add_special_tokens=False)]
        first = last
    return _joined(parts)


def _encode_plain(tokenizer, words: list[str], mark: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``_encode_each``, many words at a time: the single id of the separator written
    after each marks where it ends."""
    texts = [f" {SEPARATOR}".join([*words[at:at + WORDS_PER_CALL], ""])
             for at in range(0, len(words), WORDS_PER_CALL)]
    ids, _ = _encode_each(tokenizer, texts)
    ends = np.flatnonzero(ids == mark)
    return ids[ids != mark], np.diff(ends, prepend=-1) - 1


class TextEncoder:
    """Encodes texts with one tokenizer, keeping the ids of up to ``known_words``
    words between calls; beyond that, words not met again are forgotten first."""

    def __init__(self, path: str, end_id: int, known_words: int = KNOWN_WORDS):
        self.tokenizer = load_tokenizer(path)
        self.end = np.asarray([end_id], dtype=np.uint32)
        self.known_words = known_words
        self.mark = self.tokenizer.encode(" " + SEPARATOR, add_special_tokens=False).ids
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = "|".join(re.escape(content) for content in special)
        self.words = pa.array([], pa.large_string())
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.edges, self.met = np.zeros((0, 2), bool), np.zeros(0, bool)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode new words, each with the space or line break before it, and return their
        places among the known ones.  ``edges`` says if a word is empty or has white space
        at its start, and at its end."""
        bare = pc.utf8_ltrim(words, characters=LINE)
        spaced = pc.match_substring_regex(bare, f"{SPACES}|^$").to_numpy(zero_copy_only=False)
        plain = ~(spaced | pc.match_substring(words, SEPARATOR).to_numpy(zero_copy_only=False))
        plain &= len(self.mark) == 1
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        before = pc.if_else(pc.starts_with(words, LINE), "\n", " ").cast(pa.large_string())
        texts = pc.binary_join_element_wise(before, bare, pa.scalar("", pa.large_string())).take(pa.array(order)).to_pylist()
        count = int(plain.sum())
        encoded = [_encode_plain(self.tokenizer, texts[:count], self.mark[0]),
                   _encode_each(self.tokenizer, texts[count:])]
        edges = np.zeros((len(words), 2), dtype=bool)
        some = bare.filter(pa.array(spaced))
        for side, pattern in enumerate((f"^({SPACES}|$)", f"(^|{SPACES})$")):
            edges[spaced, side] = pc.match_substring_regex(some, pattern)
        place = np.empty(len(words), dtype=np.int64)
        place[order] = len(self.words) + np.arange(len(words))
        self.words = pa.concat_arrays([self.words, words.take(pa.array(order))])
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in encoded)])
        self.sizes = np.concatenate([self.sizes, *(n for _, n in encoded)])
        self.edges = np.concatenate([self.edges, edges[order]])
        self.met = np.concatenate([self.met, np.zeros(len(words), bool)])
        return place

    def _forget(self) -> None:
        """Drop the words not met again since they were learnt, or all if most were."""
        keep = self.met & (2 * self.met.sum() < self.known_words)
        self.words = self.words.filter(pa.array(keep))
        self.ids = gather(self.ids, (np.cumsum(self.sizes) - self.sizes)[keep], self.sizes[keep])
        self.sizes, self.edges = self.sizes[keep], self.edges[keep]
        self.met = np.zeros(len(self.sizes), bool)

    def _places(self, distinct: pa.Array) -> np.ndarray:
        """Places of the words among the known ones; those not known are learnt."""
        if len(self.words) + len(distinct) > self.known_words:
            self._forget()
        found = pc.index_in(distinct, self.words)
        new = found.is_null().to_numpy(zero_copy_only=False)
        place = pc.fill_null(found, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        self.met[place[~new]] = True
        if new.any():
            place[new] = self._learn(distinct.filter(pa.array(new)))
        return place

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, each followed by the end id, and the
        offsets of the texts in them (one more than texts).  A null text is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        marked = pc.match_substring(texts, LINE)
        if self.special:
            marked = pc.or_(marked, pc.match_substring_regex(texts, self.special))
        parts = pc.split_pattern(pc.if_else(marked, "", pc.replace_substring(texts, "\n", " " + LINE)), " ")
        bounds = parts.offsets.to_numpy().astype(np.int64)
        first = bounds[:-1]
        words = parts.values.dictionary_encode()
        index = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        heads = words.dictionary.take(pa.array(index[first])).to_pylist()
        place = self._places(words.dictionary)
        edges, known = self.edges[place], self.sizes[place]
        known_ids = gather(self.ids, (np.cumsum(self.sizes) - self.sizes)[place], known)

        # white space on both sides of a space or line break: such texts are encoded whole
        before, after = edges[index, 1], edges[index, 0]
        before[first] &= np.fromiter((h != "" for h in heads), dtype=bool, count=len(heads))
        after[first] = False
        cut = np.flatnonzero(before[:-1] & after[1:]) + 1
        whole = np.union1d(np.searchsorted(bounds, cut, side="right") - 1,
                           np.flatnonzero(marked.to_numpy(zero_copy_only=False)))
        nothing = len(known) + len(heads)
        for i in whole:
            heads[i] = texts[int(i)].as_py()
            index[bounds[i]:bounds[i + 1]] = nothing

        head_ids, head_sizes = _encode_each(self.tokenizer, heads)
        values = np.concatenate([known_ids, head_ids, self.end])
        sizes = np.concatenate([known, head_sizes, [0, 1]])
        starts = np.cumsum(sizes) - sizes
        index[first] = len(known) + np.arange(len(heads))
        index = np.insert(index, bounds[1:], nothing + 1)
        lengths = sizes[index]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return gather(values, starts[index], lengths), ends[bounds + np.arange(len(bounds))]


@lru_cache(maxsize=1)
def text_encoder(path: str, end_id: int) -> TextEncoder:
    """This Python worker's encoder, kept from task to task."""
    return TextEncoder(path, end_id)
