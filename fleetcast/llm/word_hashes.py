"""Words of many texts at once as 64-bit hashes, found with array operations.

A word is a run of ASCII letters, ASCII digits and characters beyond ASCII. Upper-case
ASCII letters count as lower case; no other letter is changed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes looked at together, so that long texts need little memory.
PIECE = 1 << 20
STEP = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Each number with its bits scattered over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values() -> np.ndarray:
    """A number for each byte of a word, 0 for all other bytes."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(STEP)) | np.uint64(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    kept = np.zeros(256, bool)
    for first, last in ("09", "AZ", "az"):
        kept[ord(first):ord(last) + 1] = True
    kept[128:] = True
    return np.where(kept, values, np.uint64(0))


def _words_of_piece(value: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first byte, hash) of each word; a word also ends at a border between texts."""
    inside = value != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[borders] = inside[borders]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(value))
    place = np.arange(starts[0], len(value)) - np.repeat(starts, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), STEP, np.uint64))
    return starts, mixed(np.add.reduceat(value[starts[0]:] * powers[place], starts - starts[0]))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and the number of the first word of each text,
    with the number of all words at the end. NULL has no words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data, offsets = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]
    values, starts, hashes, at = byte_values(), [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(data):
        end, piece = at, np.zeros(0, np.uint64)
        while end < len(data):  # a piece ends behind a byte that belongs to no word
            more = values[data[end:end + PIECE]]
            end += len(more)
            gaps = np.flatnonzero(more == 0)
            if end < len(data) and len(gaps):
                end -= len(more) - int(gaps[-1]) - 1
                more = more[:int(gaps[-1]) + 1]
            piece = np.concatenate([piece, more]) if len(piece) else more
            if len(gaps):
                break
        inner = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at
        found, hashed = _words_of_piece(piece, inner)
        starts.append(found + at)
        hashes.append(hashed)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)
