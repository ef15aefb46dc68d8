"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    components = {node: node for node in ids}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if components[src] != components[dst]:
                components[src] = components[dst] = min(
                    components[src], components[dst]
                )
                changed = True
    return components


def near_duplicates(texts):
    """Return sorted (id, shingle count, component id, kept) tuples for a dict of texts keyed by id."""
    shingles = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in tokenize(text)]
        shingles[doc_id] = {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        } - {()}
    non_empty_ids = [doc_id for doc_id in shingles if shingles[doc_id]]
    edges = [
        (a, b)
        for a, b in combinations(non_empty_ids, 2)
        if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
    ]
    return sorted(
        (node, len(shingles[node]), component_id, node == component_id)
        for node, component_id in find_connected_components(shingles, edges).items()
    )


def find_repeated_positions(words, ngram_size):
    """Return the word positions covered by n-grams that occur more than once."""
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(ngram_size)
    }


def pack_first_fit(lengths, capacity):
    """Return the (bin, offset) of each length under first-fit bin packing, in input order."""
    bin_loads, placements = [], []
    for length in lengths:
        bin_index = next(
            (i for i, load in enumerate(bin_loads) if load + length <= capacity),
            len(bin_loads),
        )
        bin_loads += [0] * (bin_index == len(bin_loads))
        placements.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    return placements
