"""Brute-force reference implementations of the distributed operators."""

from __future__ import annotations

import string
from fractions import Fraction
from itertools import combinations

from tests.llm.samples import split_words

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def connected_components(ids, edges) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {id_: {id_} for id_ in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {id_: min(members) for id_, members in components.items()}


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(_ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def jaccard_groups(
    texts: dict[int, str | None], width: int, threshold: float
) -> list[tuple[int, int, int]]:
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    min_similarity = Fraction(str(threshold))
    edges = (
        (i, j)
        for (i, a), (j, b) in combinations(sets.items(), 2)
        if not a.isdisjoint(b) and len(a & b) >= min_similarity * len(a | b)
    )
    return sorted(
        (doc_id, len(sets[doc_id]), root)
        for doc_id, root in connected_components(sets, edges).items()
    )
