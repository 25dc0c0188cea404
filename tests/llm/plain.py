"""Plain versions of the operators' results, computed by comparing everything with everything."""

from __future__ import annotations

import itertools


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def near_duplicate_groups(docs: dict[int, str | None], length: int, percent: int = 80) -> dict[int, tuple[int, int]]:
    """For each document: shingles and the least document reachable over links."""
    sets = {}
    for doc_id, text in docs.items():
        w = [x.lower() for x in words(text)]
        runs = {tuple(w[i:i + length]) for i in range(len(w) - length + 1)}
        sets[doc_id] = runs or ({tuple(w)} if w else set())
    group = {d: d for d in docs}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    for a, b in itertools.combinations(sorted(docs), 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
            both = len(x & y)
            if 100 * both >= percent * (len(x) + len(y) - both):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {d: (len(sets[d]), root(d)) for d in docs}


def without_repeats(docs: dict[int, str | None], window: int) -> dict[int, tuple[int, int, str]]:
    """For each document: words, removed words and the text left."""
    first: dict[tuple, int] = {}
    for doc_id in sorted(docs):
        w = words(docs[doc_id])
        for i in range(len(w) - window + 1):
            first.setdefault(tuple(w[i:i + window]), doc_id)
    out = {}
    for doc_id, text in docs.items():
        w = words(text)
        gone = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i:i + window])] < doc_id:
                gone.update(range(i, i + window))
        out[doc_id] = len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()
    return out
