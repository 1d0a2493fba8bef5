"""Slow, direct versions of the corpus operators, for comparison."""

from __future__ import annotations

import base64
import hashlib
import re

SPACES = re.compile(r"[^\x20\x09-\x0D]+")
ASSIGN = re.compile(
    r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def words_of(text, fold=False):
    words = SPACES.findall(text or "")
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words] if fold else words


def secrets(text):
    """(start, kind number, end) of the known forms."""
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def kept_words(docs: dict) -> dict:
    """id -> (words, words kept) after removing windows of smaller ids."""
    first: dict[tuple, int] = {}
    for i in sorted(docs):
        w = words_of(docs[i])
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    out = {}
    for i, text in docs.items():
        w = words_of(text)
        gone = set()
        for k in range(len(w) - 12):
            if first[tuple(w[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        out[i] = (w, [x for k, x in enumerate(w) if k not in gone])
    return out


def shingles(text, length: int = 5) -> set:
    w = words_of(text, fold=True)
    return {tuple(w[k : k + length]) for k in range(len(w) - length + 1)} if len(w) >= length else ({tuple(w)} if w else set())


def similar_groups(docs: dict, length: int = 5, percent: int = 75) -> dict:
    """id -> (set size, smallest id reachable)."""
    sets = {i: shingles(t, length) for i, t in docs.items()}
    holders: dict[tuple, list] = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    root = {i: i for i in docs}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in docs:
        shared: dict[int, int] = {}
        for x in sets[i]:
            for j in holders[x]:
                if j < i:
                    shared[j] = shared.get(j, 0) + 1
        for j, n in shared.items():
            if 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in docs}


def contained(docs: dict, items: dict) -> set:
    """(id, item) where at least 75 % of the item's five-word shingles occur, or
    all words of a shorter item in a row."""
    found = set()
    for j, text in items.items():
        length = min(len(words_of(text)), 5)
        own = shingles(text, length) if length else set()
        found |= {(i, j) for i, t in docs.items() if own and len(own & (shingles(t, length) if len(words_of(t)) >= length else set())) >= 0.75 * len(own)}
    return found


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
