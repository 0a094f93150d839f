"""Byte-pair vocabularies and the merge loop that token counting and encoding share."""

from __future__ import annotations

import heapq
import json


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code points from
    256 up, in byte order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Vocabulary:
    """A byte-pair vocabulary read from a ``tokenizer.json`` file.

    ``merges`` maps a pair of symbol ids to (rank, id of the joined symbol); ``special``
    maps the strings of added tokens to their ids. The file has a fixed size, so a
    vocabulary can be broadcast.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.special: dict[str, int] = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.merges[self.ids[left], self.ids[right]] = (rank, self.ids[left + right])
        characters = byte_characters()
        self.inner = [self.ids.get(characters[b]) for b in range(256)]
        self.last = [self.ids.get(characters[b] + self.word_end) for b in range(256)]

    def symbols(self, word: str) -> list[int]:
        """Ids of the word's bytes before any merge; bytes without an entry are left out."""
        data = word.encode("utf-8")
        ids = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        return [i for i in ids if i is not None]


def merge_pairs(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> int:
    """Join adjacent symbols in place, lowest rank first, and return the number of merges.

    The queue holds (rank, position, pair); neighbours are kept as a doubly linked list.
    A joined symbol replaces its left part, and its right part becomes -1, so an entry
    whose pair no longer stands at its position is stale and is skipped.
    """
    size = len(symbols)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    queue = [(merges[pair][0], at, pair) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
    heapq.heapify(queue)
    merged = 0
    while queue:
        _, at, pair = heapq.heappop(queue)
        right = after[at]
        if right >= size or symbols[at] != pair[0] or symbols[right] != pair[1]:
            continue
        symbols[at], symbols[right] = merges[pair][1], -1
        after[at] = follower = after[right]
        merged += 1
        if follower < size:
            before[follower] = at
            if (new := (symbols[at], symbols[follower])) in merges:
                heapq.heappush(queue, (merges[new][0], at, new))
        if (leader := before[at]) >= 0 and (new := (symbols[leader], symbols[at])) in merges:
            heapq.heappush(queue, (merges[new][0], leader, new))
    return merged


class WordCache(dict):
    """Remembers ``compute(word)`` for the first ``bound`` words; later ones are recomputed.

    Frequent words come early, so they are the ones kept.
    """

    def __init__(self, compute, bound: int = 100_000):
        super().__init__()
        self.compute, self.bound = compute, bound

    def __missing__(self, word):
        value = self.compute(word)
        if len(self) < self.bound:
            self[word] = value
        return value
