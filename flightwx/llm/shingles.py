"""Sets of word shingles as 64-bit hashes, for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SHINGLE_WORDS = 5


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that all their bits depend on all bits given."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text: text number and hash, sorted by both.

    Words lie between white space, and case doesn't count.  A text with fewer than
    ``size`` words has one shingle, all of its words; a null text or one without words
    has none."""
    trimmed = pc.utf8_trim_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    parts = pc.utf8_split_whitespace(trimmed)
    words = parts.values.dictionary_encode()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w.lower()) for w in words.dictionary.to_pylist()),
                         dtype=np.uint64, count=len(words.dictionary))
    bounds = parts.offsets.to_numpy().astype(np.int64)
    lengths = np.where(pc.equal(trimmed, "").to_numpy(zero_copy_only=False), 0, np.diff(bounds))
    word = np.concatenate([hashes[words.indices.to_numpy(zero_copy_only=False)],
                           np.zeros(size, dtype=np.uint64)])
    count = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    text = np.repeat(np.arange(len(lengths)), count)
    at = np.repeat(bounds[:-1] - (np.cumsum(count) - count), count) + np.arange(len(text))
    left = (bounds[:-1] + lengths)[text] - at
    total = np.zeros(len(text), dtype=np.uint64)
    for i in range(size):
        total = mix(total + np.where(i < left, word[at + i], 0).astype(np.uint64) + np.uint64(i + 1))
    order = np.lexsort((total, text))
    text, total = text[order], total[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (total[1:] != total[:-1])
    return text[new], total[new]
