"""A minimal acyclic automaton that maps words to token ids, packed for memory mapping.

Words that share an ending share states, so the automaton is far smaller than a table of words. Each
arc carries the number of words that sort before those it leads to; their sum along a word's path is
the word's rank, which points to its ids.
"""

from __future__ import annotations

import mmap
import tempfile
from array import array
from bisect import bisect_left


def compile_lexicon(entries: dict[bytes, bytes]) -> bytes:
    """Pack ``entries`` (word to packed ids): section sizes, then arcs, states and ids."""
    words = sorted(entries)
    # A state is (is a word, ((byte, state number), ...)); equal states are kept once.
    known: dict[tuple, int] = {}
    reach: list[int] = []  # words that can be completed from each state
    states: list[tuple] = []

    def number(final: bool, arcs: list[tuple[int, int]]) -> int:
        key = (final, tuple(arcs))
        if key not in known:
            known[key] = len(states)
            states.append(key)
            reach.append(final + sum(reach[target] for _, target in arcs))
        return known[key]

    # ``open_states`` follows the last word; whatever the next word leaves behind is complete.
    open_states: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]
    last = b""

    def close(depth: int) -> None:
        while len(open_states) > depth + 1:
            final, arcs = open_states.pop()
            open_states[-1][1].append((last[len(open_states) - 1], number(final, arcs)))

    for word in words:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        close(shared)
        open_states += [(False, []) for _ in word[shared:]]
        open_states[-1] = (True, open_states[-1][1])
        last = word
    close(0)
    root = number(*open_states[0])

    first, labels, targets, before = array("I"), bytearray(), array("I"), array("I")
    finals = bytearray()
    for final, arcs in states:
        first.append(len(labels))
        finals.append(final)
        rank = int(final)
        for label, target in arcs:
            labels.append(label)
            targets.append(target)
            before.append(rank)
            rank += reach[target]
    first.append(len(labels))
    starts, ids = array("I", [0]), bytearray()
    for word in words:
        ids += entries[word]
        starts.append(len(ids))
    header = array("I", [root, len(states), len(labels), len(words)])
    return b"".join([header.tobytes(), first.tobytes(), targets.tobytes(), before.tobytes(), starts.tobytes(),
                     bytes(finals), bytes(labels), bytes(ids)])


class Lexicon:
    """Looks words up in a packed automaton, mapped from an unnamed temporary file."""

    def __init__(self, packed: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(packed)
            file.flush()
            view = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
        self.root, states, arcs, words = view[:16].cast("I")
        at = 16

        def numbers(count: int) -> memoryview:
            nonlocal at
            part, at = view[at:at + 4 * count].cast("I"), at + 4 * count
            return part

        self.first, self.targets, self.before = numbers(states + 1), numbers(arcs), numbers(arcs)
        self.starts = numbers(words + 1)
        self.finals, self.labels = view[at:at + states], view[at + states:at + states + arcs]
        self.ids = view[at + states + arcs:]

    def find(self, word: bytes) -> bytes | None:
        """The packed ids of ``word``, or None if the lexicon lacks it."""
        state, rank = self.root, 0
        for byte in word:
            end = self.first[state + 1]
            arc = bisect_left(self.labels, byte, self.first[state], end)
            if arc == end or self.labels[arc] != byte:
                return None
            rank += self.before[arc]
            state = self.targets[arc]
        return bytes(self.ids[self.starts[rank]:self.starts[rank + 1]]) if self.finals[state] else None
