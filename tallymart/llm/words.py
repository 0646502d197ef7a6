"""Vectorised text normalisation, tokenisation and shingling, processed in chunks.

A word is a sequence of letters, combining marks and digits, compared in lower case. Task memory
scales with the chunk size or the longest text, whichever is larger.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymart.llm.arrays import Ragged, generate_salts, splitmix64

# Sentinel that replaces the non-word characters before, between and after the words of a text.
WORD_SEPARATOR = 0


def iter_text_chunks(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = 2**18
) -> Iterator[list[str]]:
    """Yield consecutive chunks of texts without splitting any text. Nulls become empty strings."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    boundaries = np.flatnonzero(np.diff(chunk_ids)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield [text or "" for text in texts[start:end].to_pylist()]


def normalise(texts: Sequence[str], categories: str = "LMN") -> Ragged:
    """Return lower-case code points, with one ``WORD_SEPARATOR`` before, between and after words.

    ``categories`` holds the initials of the Unicode categories that count as word characters.
    """
    joined = "".join(f" {text} " for text in texts)
    code_points = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32).astype(
        np.intp
    )
    char_map = np.full(code_points.max(initial=0) + 1, WORD_SEPARATOR, dtype=np.uint32)
    for character in map(chr, np.flatnonzero(np.bincount(code_points)).tolist()):
        if unicodedata.category(character)[0] in categories:
            char_map[ord(character)] = ord(character.lower()[0])
    padded = Ragged.of_lengths(
        char_map[code_points], np.array([len(text) + 2 for text in texts])
    )
    in_word = padded.values != WORD_SEPARATOR
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[padded.offsets[:-1]] = True
    return padded.where(keep_mask)


def hash_words(texts: Sequence[str]) -> Ragged:
    """Return a 32-bit hash of each word in each text."""
    characters = normalise(texts)
    boundaries = np.flatnonzero(characters.values == WORD_SEPARATOR)
    words = Ragged(characters.values, np.append(boundaries, len(characters.values)))
    salts = generate_salts(words.lengths().max(initial=0))
    hashes = splitmix64(
        np.add.reduceat(words.values * salts[words.places()], boundaries)
    )
    by_text = Ragged(
        hashes.astype(np.uint32), np.searchsorted(boundaries, characters.offsets)
    )
    return by_text.where(words.lengths() > 1)


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Return a 64-bit hash of each shingle of ``width`` words, in text order.

    A shorter text produces one shingle of all its words, with the same hash as if ``width`` were
    its word count. A text without words produces no shingles.
    """
    lengths = words.lengths()
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    values = np.insert(
        words.values.view(np.uint32), np.repeat(words.offsets[1:], padding), 0
    )
    padded = Ragged.of_lengths(values.astype(np.uint64), lengths + padding)
    sums = np.zeros(len(values), dtype=np.uint64)
    is_complete = np.ones(len(values), dtype=bool)
    end_offsets = padded.offsets[1:][lengths > 0]
    for shift, salt in enumerate(generate_salts(width)):
        sums[: len(sums) - shift] += padded.values[shift:] * salt
        if shift:
            is_complete[end_offsets - shift] = False
    return padded.with_values(splitmix64(sums)).where(is_complete)
