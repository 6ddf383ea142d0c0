"""Plain versions of the near-duplicate rules, and made-up documents to try them on."""

from __future__ import annotations

import random
import re


def shingles(text: str | None, words: int) -> frozenset:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return frozenset(tuple(found[i:i + words]) for i in range(max(len(found) - words + 1, min(1, len(found)))))


def components(docs: list[tuple[int, str | None]], words: int, percent: int = 80) -> dict[int, tuple[int, int]]:
    """doc_id -> (set size, smallest doc_id reachable), by comparing all pairs."""
    sets = [(doc_id, shingles(text, words)) for doc_id, text in docs]
    label = {doc_id: doc_id for doc_id, _ in sets}
    for i, (one, a) in enumerate(sets):
        for two, b in sets[:i]:
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[one] != label[two]:
                low, high = sorted((label[one], label[two]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {doc_id: (len(s), label[doc_id]) for doc_id, s in sets}


def made_up_documents(seed: int = 5) -> list[tuple[int, str | None]]:
    """Invented texts: groups of edited copies around the threshold, repeats and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(500)]
    docs: list[str | None] = []
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([5, 9, 40, 150, 400]))
        for _ in range(rng.choice([1, 2, 6, 14])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(copy) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            docs.append(rng.choice([" ", "\n", " \t"]).join(copy))
    docs += [None, "", " \n ", "one", "ONE", "one two", "one two", "One\vTwo", "É é", "é é", docs[0], docs[0].upper(),
             " ".join(rng.choices(vocabulary, k=60_000)), "x" * 100_000]
    rng.shuffle(docs)
    return [(i * 3 + 1, text) for i, text in enumerate(docs)]
