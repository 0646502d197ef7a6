"""Synthetic text generators and pure-Python reference versions of the vectorized operators."""

import re
from collections import Counter
from random import Random

from tallymart.llm.frames import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"


def random_words(seed, count):
    rng = Random(seed)
    return [
        "".join(rng.choices("aeioubdgklmnpr", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def replace_random_words(words, seed, count):
    """Return a copy of ``words`` with ``count`` randomly chosen words replaced."""
    edited_words = list(words)
    for index, word in zip(
        Random(seed).sample(range(len(words)), count), random_words(f"e{seed}", count)
    ):
        edited_words[index] = word
    return edited_words


def documents(spark, texts):
    return create_local_dataframe(spark, DOCUMENTS_SCHEMA, list(enumerate(texts)))


def shingles_of(text, width=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return Counter(tuple(words[start : start + width]) for start in starts)


def reference_connected_components(nodes, edges):
    """Compute connected components by minimum label propagation."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in mismatched_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
