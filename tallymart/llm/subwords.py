"""Bag-of-subwords features: the character n-grams of each word, including word boundaries."""

from collections.abc import Iterator, Sequence

import numpy as np

from tallymart.llm.arrays import HashLookup, Ragged, generate_salts
from tallymart.llm.words import WORD_SEPARATOR, normalise

SHORTEST, LONGEST = 3, 6
# Pseudocount of neutral subwords (about thirty words' worth) added to each bag's size.
# Without it, a single chance subword would dominate a three-word text.
_SMOOTHING_COUNT = 500
# Frequencies saturate at this value, roughly that of a subword occurring in every thirtieth word.
# Without it, a harmless word would dominate a text through repetition.
_MAX_SUBWORD_FREQUENCY = 1 / 500


def hash_subwords(texts: Sequence[str]) -> Iterator[Ragged]:
    """Yield the 64-bit hashes of each text's subwords, one n-gram length at a time."""
    characters = normalise(texts)
    char_count = len(characters.values)
    code_points = np.append(
        characters.values, np.full(LONGEST, WORD_SEPARATOR, dtype=np.uint64)
    )
    hashes = np.ones(char_count, dtype=np.uint64)
    within_word = np.ones(char_count, dtype=bool)
    for offset, salt in enumerate(generate_salts(LONGEST)):
        hashes += code_points[offset : offset + char_count]
        hashes *= salt
        if offset >= 2:
            within_word &= (
                code_points[offset - 1 : offset - 1 + char_count] != WORD_SEPARATOR
            )
        if offset + 1 >= SHORTEST:
            yield characters.with_values(hashes).where(within_word)


def build_subword_bags(
    texts: Sequence[str], vocabulary: HashLookup
) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct vocabulary indices and their smoothed frequencies."""
    bag_sizes, packed_keys = np.zeros(len(texts)), []
    for subwords in hash_subwords(texts):
        bag_sizes += subwords.lengths()
        positions, vocab_idx = vocabulary.find(subwords.values)
        text_idx = np.searchsorted(subwords.offsets, positions, side="right") - 1
        packed_keys.append(text_idx << 32 | vocab_idx)
    distinct_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    text_idx, vocab_idx = np.divmod(distinct_keys, 2**32)
    bags = Ragged.of_lengths(vocab_idx, np.bincount(text_idx, minlength=len(texts)))
    return bags, _smoothed_frequencies(counts, bag_sizes[text_idx])


def iter_subword_frequencies(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct subwords and smoothed frequencies, one n-gram length at a time."""
    bag_sizes = sum(subwords.lengths() for subwords in hash_subwords(texts))
    for subwords in hash_subwords(texts):
        distinct, counts = subwords.counted()
        yield distinct.values, _smoothed_frequencies(
            counts, bag_sizes[distinct.owners()]
        )


def _smoothed_frequencies(counts: np.ndarray, bag_sizes: np.ndarray) -> np.ndarray:
    return counts / (bag_sizes + _SMOOTHING_COUNT + counts / _MAX_SUBWORD_FREQUENCY)
