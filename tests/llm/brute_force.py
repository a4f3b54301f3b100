"""Brute-force reference implementations of the deduplication operators, without any indexing."""

import numpy as np
import xxhash

from tests.llm.support import split_words


def reference_simhash(text):
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def near_duplicate_components(fingerprints, max_distance=3):
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return connected_components(fingerprints, edges)


def find_repeated_bytes(docs, window_size):
    """Map each ``doc_id`` to its text bytes and a mask of those in a previously seen window."""
    seen, results = set(), {}
    for row in sorted(docs, key=lambda row: row["doc_id"]):
        data = (row["text"] or "").encode()
        is_repeated = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                is_repeated[start : start + window_size] = True
            seen.add(window)
        results[row["doc_id"]] = np.frombuffer(data, np.uint8), is_repeated
    return results
