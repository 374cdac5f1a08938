"""Hashed words and word windows of a batch of texts, computed over the batch's
UTF-8 bytes at once. Words are runs of characters other than ASCII white space."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SPACE = b" \t\n\x0b\x0c\r"
WINDOW = 5                      # words in a shingle
_BYTE = np.random.default_rng(7).integers(1, 2 ** 63, 256, dtype=np.uint64) | U64(1)
_STEP = np.random.default_rng(8).integers(1, 2 ** 63, 64, dtype=np.uint64) | U64(1)


class Words(NamedTuple):
    hashes: np.ndarray          # uint64 per word
    first: np.ndarray           # int64: index of each text's first word; one more at the end
    begin: np.ndarray           # int64: byte where each word begins in ``data``
    end: np.ndarray
    data: np.ndarray            # uint8: all texts, one after another
    offsets: np.ndarray         # int64: byte where each text begins; one more at the end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def small_batches(batches: Iterable[pa.RecordBatch], column: int,
                  limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text at most, so that the
    arrays beside the text stay small. A longer text is a batch of its own."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(size, dtype=np.int64) // limit)
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def among(data: np.ndarray, characters: bytes) -> np.ndarray:
    """Which bytes are one of these ASCII characters."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table[data]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes and where each begins; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    return data, at - at[0]


def segment_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray,
                   inside: np.ndarray) -> np.ndarray:
    """One hash per segment ``data[begin:end]``. Segments follow each other without
    overlap, and ``inside`` marks their bytes."""
    n, length = len(data), end - begin
    if not len(begin):
        return np.zeros(0, U64)
    # byte value times a power of its place in the segment, summed per segment
    place = np.zeros(n, np.int64)
    place[begin[0]:] = np.arange(begin[0], n) - np.repeat(begin, np.diff(begin, append=n))
    powers = np.cumprod(np.full(int(length.max()) + 1, 0x9E3779B97F4A7C15, U64))
    value = _BYTE[data] * powers[np.minimum(place, len(powers) - 1)]
    value[~inside] = 0
    # one more byte, so that an empty segment at the very end has a place to begin
    total = np.add.reduceat(np.append(value, U64(0)), begin)
    total[length == 0] = 0
    return mix(total + length.astype(U64))


def split_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """The words of each text. ``fold_case`` lower-cases A-Z before hashing."""
    data, offsets = text_bytes(texts)
    n = len(data)
    if fold_case:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    solid = ~among(data, SPACE)
    edge = np.zeros(n + 1, bool)        # a text begins here
    edge[offsets] = True
    before = np.concatenate(([False], solid[:-1])) if n else solid
    after = np.concatenate((solid[1:], [False])) if n else solid
    begin = np.flatnonzero(solid & (~before | edge[:-1]))
    end = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return Words(segment_hashes(data, begin, end, solid), np.searchsorted(begin, offsets),
                 begin, end, data, offsets)


class Lines(NamedTuple):
    hashes: np.ndarray          # uint64 per line
    text: np.ndarray            # int64: index of the line's text
    begin: np.ndarray           # int64: byte where each line begins
    end: np.ndarray


def split_lines(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """The lines of each text: what lies between line feeds, so an empty text has one."""
    feed = data == 10
    feeds = np.flatnonzero(feed)
    begin = np.sort(np.concatenate((offsets[:-1], feeds + 1)), kind="stable")
    # a text's lines: its feeds and one more
    count = np.diff(np.searchsorted(feeds, offsets)) + 1
    text = np.repeat(np.arange(len(offsets) - 1), count)
    last = np.cumsum(count) - 1
    end = np.append(begin[1:], len(data)) - 1
    end[last] = offsets[1:]
    return Lines(segment_hashes(data, begin, end, ~feed), text, begin, end)


def in_order(h: np.ndarray) -> np.ndarray:
    """The places of hashes, so that equal ones lie together but for rare strangers that
    share their leading bits. Much faster than a full sort of the places."""
    low = U64((1 << max(1, len(h)).bit_length()) - 1)
    packed = (h & ~low) | np.arange(len(h), dtype=U64)
    packed.sort()
    return (packed & low).astype(np.int64)


def repeats(group: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per item, whether its hash occurs elsewhere in its group, and whether it occurs
    earlier in it."""
    key = mix(hashes + group.astype(U64) * _STEP[-1])
    ranked = np.sort(key)
    several = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    later = np.zeros(len(key), bool)
    if not len(several):
        return later, later.copy()
    twice = several[np.minimum(np.searchsorted(several, key), len(several) - 1)] == key
    at = np.flatnonzero(twice)
    at = at[np.argsort(key[at], kind="stable")]
    later[at[1:]] = key[at[1:]] == key[at[:-1]]
    return twice, later


def windows(words: Words, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word windows and, per window, its first word's index.
    Windows stay within a text; a text with fewer words has none."""
    h, n = words.hashes, len(words.hashes)
    if n < size:
        return np.zeros(0, U64), np.zeros(0, np.int64)
    total = np.zeros(n - size + 1, U64)
    for k in range(size):
        total += h[k:n - size + 1 + k] * _STEP[k]
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    inside = np.flatnonzero(text[:n - size + 1] == text[size - 1:])
    return mix(total[inside]), inside


def shingles(words: Words, size: int = WINDOW,
             key: Callable[[np.ndarray], np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text: (text index, hash), sorted by both. A text
    with fewer words than ``size`` has its whole sequence as one; without words, none.
    ``key`` turns hashes into other 64-bit keys to sort and return."""
    h, at = windows(words, size)
    text = np.searchsorted(words.first, at, side="right") - 1
    count = np.diff(words.first)
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        if len(short):
            total = np.full(len(short), n, U64)
            for k in range(n):
                total += words.hashes[words.first[short] + k] * _STEP[size + k]
            h, text = np.concatenate((h, mix(total))), np.concatenate((text, short))
    h = key(h) if key else h
    order = np.lexsort((h, text))
    h, text = h[order], text[order]
    if len(h):
        new = np.concatenate(([True], (h[1:] != h[:-1]) | (text[1:] != text[:-1])))
        h, text = h[new], text[new]
    return text, h
