"""Suffix sorting by induction, with common-prefix lengths, in bulk steps and with queues on disk.

Suffixes are of type S if smaller than the next suffix, else L.  Only S suffixes that follow an L
suffix (LMS suffixes, at most half) are sorted by comparing text; one pass in ascending order
then induces all L suffixes from them, and one in descending order all S suffixes.  Each pass
serves one first byte after the other.  What it induces waits in that byte's queue, so a queue is
read in order once and may lie on disk; each entry is a suffix and the length of the prefix it
shares with the entry before it.
"""

from __future__ import annotations

import tempfile

import numpy as np

#: Entries that the queues of one pass hold in memory; older ones go to disk.
IN_MEMORY = 8_000_000
BYTES = 256


class Queues:
    """One first-in, first-out queue of (suffix, shared prefix) arrays per first byte."""

    def __init__(self, in_memory: int = IN_MEMORY):
        self.waiting: list[list] = [[] for _ in range(BYTES)]
        self.held, self.in_memory, self.file = 0, in_memory, None

    def push(self, byte: int, suffixes: np.ndarray, shared: np.ndarray) -> None:
        self.waiting[byte].append((suffixes, shared))
        self.held += len(suffixes)
        if self.held > self.in_memory:
            self.spill()

    def spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for queue in self.waiting:
            for k, entry in enumerate(queue):
                if len(entry) == 2:
                    at = self.file.tell()
                    self.file.write(entry[0].astype(np.int64).tobytes() + entry[1].tobytes())
                    queue[k] = (at, len(entry[0]), None)
        self.held = 0

    def pop(self, byte: int) -> tuple[np.ndarray, np.ndarray] | None:
        """All entries that wait for this byte now, in order."""
        queue, self.waiting[byte] = self.waiting[byte], []
        read = []
        for entry in queue:
            if len(entry) == 3:
                self.file.seek(entry[0])
                read.append((np.frombuffer(self.file.read(8 * entry[1]), np.int64), np.frombuffer(self.file.read(entry[1]), np.uint8)))
            else:
                self.held -= len(entry[0])
                read.append(entry)
        return (np.concatenate([x[0] for x in read]), np.concatenate([x[1] for x in read])) if read else None


def shared_prefix(text: np.ndarray, a: int, b: int, depth: int) -> int:
    n = min(depth, len(text) - max(a, b))
    differ = np.flatnonzero(text[a : a + n] != text[b : b + n])
    return int(differ[0]) if len(differ) else n


def suffix_types(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is of type S; the last one is of type L."""
    n = len(text)
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    rises = np.append(text[change[:-1]] < text[change[:-1] + 1], False)
    return np.repeat(rises, np.diff(change, prepend=-1))


def sorted_lms(text: np.ndarray, is_s: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The LMS suffixes in order of their first ``depth`` bytes, and the prefix each shares with the one before.

    The pieces of text between them are named in order.  The sequence of names is a text at most
    half as long, whose suffixes are ranked by doubling the number of names compared.
    """
    lms = np.flatnonzero(is_s[1:] & ~is_s[:-1]) + 1
    if not len(lms):
        return lms, np.zeros(0, np.uint8)
    ends = np.append(lms[1:], len(text) - 1)
    # With their types, no piece is the beginning of another.  A byte and its type take 10 bits: 6 fit in a word.
    typed = np.concatenate([text.astype(np.uint64) * 2 + is_s + 1, np.zeros(8, np.uint64)])
    names, tied = np.zeros(len(lms), np.int64), np.arange(len(lms))
    for first in range(0, min(depth, int((ends - lms).max()) + 1), 6):
        word = np.zeros(len(tied), np.uint64)
        for k in range(first, first + 6):
            at = lms[tied] + k
            word = word << np.uint64(10) | np.where(at <= ends[tied], typed[np.minimum(at, len(text))], np.uint64(0))
        tied = _refine(names, tied, word if not first else np.unique(word, return_inverse=True)[1].astype(np.uint64))
        if not len(tied):
            break
    compared = 1
    while compared <= depth // 2 and len(tied):
        later = np.where(tied + compared < len(lms), names[np.minimum(tied + compared, len(lms) - 1)] + 1, 0)
        tied = _refine(names, tied, later.astype(np.uint64))
        compared *= 2
    order = lms[np.argsort(names, kind="stable")]
    return order, neighbours_share(text, order, depth)


def _refine(names: np.ndarray, tied: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Tells items with the same name apart by ``by``, and returns those that still share one.

    An item's name is the number of items with smaller names, so names can be refined in place.
    Unless all items are tied, ``by`` must be below 2 ** 32.
    """
    whole = len(tied) == len(names) and not names.any()
    key = by if whole else names[tied].astype(np.uint64) << np.uint64(32) | by
    order = np.argsort(key)
    key = key[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    place = np.arange(len(key))
    first = np.maximum.accumulate(np.where(new, place, 0))
    name = names[tied[order]]
    group = np.maximum.accumulate(np.where(np.concatenate([[True], name[1:] != name[:-1]]), place, 0))
    names[tied[order]] = name + first - group
    alone = new & np.append(new[1:], True)
    return np.sort(tied[order[~alone]])


def neighbours_share(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """The prefix, up to ``depth``, that each suffix shares with the one before it."""
    words = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    for half in (1, 2, 4):  # eight bytes from each place on, the first one lowest
        words = words[:-half] | words[half:] << np.uint64(8 * half)
    shared, on = np.zeros(len(order), np.int64), np.arange(1, len(order))
    for done in range(0, depth, 8):
        a, b = order[on] + done, order[on - 1] + done
        differ = words[np.minimum(a, len(text))] ^ words[np.minimum(b, len(text))]
        alike = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)).astype(np.int64) // 8
        alike = np.minimum(alike, len(text) - np.maximum(a, b))
        shared[on] += alike
        on = on[alike == 8]
    return np.minimum(shared, depth).astype(np.uint8)


class _Minima:
    """Smallest value of any range of a batch, from minima over ranges of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))
        self.size = np.array([len(x) for x in self.levels])
        self.start = np.cumsum(self.size) - self.size
        self.all = np.concatenate(self.levels)

    def over(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Minima over [first, end), none of them empty."""
        level = np.frexp((end - first).astype(float))[1] - 1
        return np.minimum(self.all[self.start[level] + first], self.all[self.start[level] + end - (1 << level)])


def _induce(text, is_s, seeds, want_s: bool, depth: int, in_memory: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """One pass.  seeds[byte]: (suffixes, shared) that stand after the induced ones of that byte, in the pass's order."""
    queues, done = Queues(in_memory), []
    # The shortest prefix shared by all suffixes read since the last one that induced into each byte's queue.
    since = np.zeros(BYTES, np.uint8)

    def read(suffixes, shared):
        minima = _Minima(shared)
        before = suffixes - 1
        useful = np.flatnonzero((before >= 0) & (is_s[before] == want_s))
        bytes_ = text[before[useful]]
        order = np.argsort(bytes_, kind="stable")
        at, bytes_ = useful[order], bytes_[order]
        total = shared.min()
        if not len(at):
            np.minimum(since, total, out=since)
            return
        new = np.concatenate([[True], bytes_[1:] != bytes_[:-1]])
        low = np.where(new, 0, np.concatenate([[0], at[:-1] + 1]))
        common = minima.over(low, at + 1)
        common[new] = np.minimum(common[new], since[bytes_[new]])
        common = np.minimum(common, depth - 1) + 1
        begins = np.append(np.flatnonzero(new), len(at))
        np.minimum(since, total, out=since)
        after = at[begins[1:] - 1] + 1
        since[bytes_[begins[:-1]]] = np.where(after < len(shared), minima.over(np.minimum(after, len(shared) - 1), np.full(len(after), len(shared))), 255)
        for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
            queues.push(int(bytes_[a]), before[at[a:b]], common[a:b].astype(np.uint8))

    if not want_s:  # the last suffix is smaller than all others that begin with its byte
        queues.push(int(text[-1]), np.array([len(text) - 1]), np.zeros(1, np.uint8))
        since[text[-1]] = 255
    started = np.zeros(BYTES, bool)
    for byte in range(BYTES - 1, -1, -1) if want_s else range(BYTES):
        own = []
        while (found := queues.pop(byte)) is not None:
            suffixes, shared = found[0], found[1].copy()
            if not started[byte]:
                shared[0], started[byte] = 0, True
            own.append((suffixes, shared))
            read(suffixes, shared)
        done.append((np.concatenate([x[0] for x in own]), np.concatenate([x[1] for x in own])) if own else (np.zeros(0, np.int64), np.zeros(0, np.uint8)))
        suffixes, shared = seeds[byte]
        if len(suffixes):
            shared = shared.copy()
            shared[0] = shared_prefix(text, int(done[-1][0][-1]), int(suffixes[0]), depth) if own else 0
            read(suffixes, shared)
    return done[::-1] if want_s else done


def suffix_array(text: np.ndarray, depth: int, in_memory: int = IN_MEMORY) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of ``text`` (bytes) in order of their first ``depth`` bytes, and the prefix each shares with the one before.

    Prefix lengths stop at depth (at most 255).  Suffixes alike in that many bytes are neighbours,
    in any order.
    """
    if not len(text):
        return np.zeros(0, np.int64), np.zeros(0, np.uint8)
    is_s = suffix_types(text)
    lms, shared = sorted_lms(text, is_s, depth)
    bounds = np.searchsorted(text[lms], np.arange(BYTES + 1))
    seeds = [(lms[a:b], shared[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    larger = _induce(text, is_s, seeds, False, depth, in_memory)
    back = [(s[::-1], np.append(np.zeros(min(len(s), 1), np.uint8), h[:0:-1])) for s, h in larger]
    smaller = _induce(text, is_s, back, True, depth, in_memory)
    suffixes, lengths = [], []
    for (l, lh), (s, sh) in zip(larger, smaller):
        s, sh = s[::-1], np.append(np.zeros(min(len(s), 1), np.uint8), sh[:0:-1])
        if len(l) and len(s):
            sh[0] = shared_prefix(text, int(l[-1]), int(s[0]), depth)
        suffixes += [l, s]
        lengths += [lh, sh]
    return np.concatenate(suffixes), np.concatenate(lengths)
