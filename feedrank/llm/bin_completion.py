"""Fewest bins for pieces of known lengths: branch-and-bound over fillings around the largest piece.

Pieces of one length are alike, so everything here works on counts by length.  A *filling* is a
tuple of (length, copies) pairs, and a packing is a list of (repeats, filling): the work and the
result depend on how many lengths there are, not on how many pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

Filling = tuple[tuple[int, int], ...]
Packing = list[tuple[int, Filling]]


def fewest_bins(counts: dict[int, int], size: int, steps: int = 20_000) -> Packing:
    """Packs ``counts`` (pieces by length, 1 to size) into as few bins as the search finds.

    Best-fit packing gives the first solution.  If it needs more bins than the lower bound, bins are
    completed one kind after another: the largest piece left gets a filling that no other filling
    dominates, the one with the least waste first.  A branch ends once its waste rules out a better
    solution.  ``steps`` bounds the number of fillings looked at; without reaching it, the result is optimal.
    """
    counts = {length: n for length, n in counts.items() if n}
    best = best_fit(counts, size)
    least, bins, total = lower_bound(counts, size), _bins(best), sum(length * n for length, n in counts.items())
    if bins == least:
        return best
    left, chosen, wasted = dict(counts), [], 0
    branches = [_branches(left, size, (bins - 1) * size - total)]
    while branches and steps > 0:
        if len(chosen) == len(branches):  # back from the branch below: undo it
            repeats, filling, waste = chosen.pop()
            wasted -= repeats * waste
            for length, copies in filling:
                left[length] = left.get(length, 0) + repeats * copies
        steps -= 1
        branch = next(branches[-1], None)
        if branch is None:
            branches.pop()
            continue
        repeats, filling, waste = branch
        spare = (bins - 1) * size - total - wasted - repeats * waste
        if filling is None or spare < 0:  # a dominated filling, or a better solution was found meanwhile
            continue
        chosen.append(branch)
        wasted += repeats * waste
        for length, copies in filling:
            left[length] -= repeats * copies
            if not left[length]:
                del left[length]
        if left:
            branches.append(_branches(left, size, spare))
            continue
        best = [(repeats, filling) for repeats, filling, _ in chosen]
        bins = _bins(best)
        if bins == least:
            break
        branches.append(iter(()))
    return best


def _bins(packing: Packing) -> int:
    return sum(repeats for repeats, _ in packing)


def lower_bound(counts: dict[int, int], size: int) -> int:
    """No packing needs fewer bins: pieces over half a bin lie apart, and only some of the others fit beside them."""
    large = [(length, n) for length, n in counts.items() if 2 * length > size]
    best = 0
    for least in {0, *(length for length in counts if 2 * length <= size)}:
        # Beside pieces over size - least nothing fits that has at least that length.
        room = sum((size - length) * n for length, n in large if length <= size - least)
        others = sum(length * n for length, n in counts.items() if least <= length and 2 * length <= size)
        best = max(best, sum(n for _, n in large) + max(0, -(-(others - room) // size)))
    return best


def best_fit(counts: dict[int, int], size: int) -> Packing:
    """Each piece, longest first, goes to the fullest bin that it fits in."""
    open_bins, gaps = defaultdict(list), []  # by the gap they leave: [repeats, filling]

    def put(repeats: int, filling: Filling, gap: int) -> None:
        if gap not in open_bins:
            insort(gaps, gap)
        open_bins[gap].append((repeats, filling))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(gaps, length)
            gap = gaps[at] if at < len(gaps) else size
            # The bin stays the fullest until another piece of this length no longer fits.
            each = min(gap // length, left)
            if at < len(gaps):
                repeats, filling = open_bins[gap].pop()
                if not open_bins[gap]:
                    del open_bins[gap], gaps[at]
            else:
                repeats, filling = left // each, ()
            used = min(repeats, left // each)
            put(used, (*filling, (length, each)), gap - each * length)
            if repeats > used:
                put(repeats - used, filling, gap)
            left -= used * each
    return [same for gap in gaps for same in open_bins[gap]]


def _branches(left: dict[int, int], size: int, spare: int) -> Iterator[tuple[int, Filling | None, int]]:
    """(repeats, filling, waste) for the longest piece left; None stands for a dominated filling.

    A filling is used as often as the pieces and the spare waste allow, then half as often, down to once.
    """
    left = dict(left)
    largest = max(left)
    others = left | {largest: left[largest] - 1}
    for inside, waste in _fillings(others, size - largest, spare):
        if _dominated(inside, others, waste):
            yield 0, None, 0
            continue
        copies = dict(inside)
        copies[largest] = copies.get(largest, 0) + 1
        repeats = min(left[length] // n for length, n in copies.items())
        if waste:
            repeats = min(repeats, spare // waste)
        while repeats:
            yield repeats, tuple(copies.items()), waste
            repeats //= 2


def _fillings(counts: dict[int, int], gap: int, spare: int) -> Iterator[tuple[Filling, int]]:
    """Every choice of pieces that leaves at most ``spare`` of the gap, least waste and longest pieces first."""
    lengths = sorted(length for length, n in counts.items() if n and length <= gap)
    within = (1 << (gap + 1)) - 1
    sums = [1]  # bit s of sums[k]: pieces of the k shortest lengths can add up to s
    for length in lengths:
        reached, copies, together = sums[-1], min(counts[length], gap // length), 1
        while copies:
            now = min(together, copies)
            reached |= (reached << (now * length)) & within
            copies, together = copies - now, 2 * together
        sums.append(reached)

    def choose(total: int, most: int) -> Iterator[Filling]:
        if not total:
            yield ()
            return
        for k in range(most, 0, -1):
            if not sums[k] >> total & 1:
                return
            length = lengths[k - 1]
            for copies in range(min(counts[length], total // length), 0, -1):
                rest = total - copies * length
                if sums[k - 1] >> rest & 1:
                    for others in choose(rest, k - 1):
                        yield ((length, copies), *others)

    for waste in range(min(gap, spare) + 1):
        if sums[-1] >> (gap - waste) & 1:
            for filling in choose(gap - waste, len(lengths)):
                yield filling, waste


def _dominated(filling: Filling, counts: dict[int, int], waste: int) -> bool:
    """Whether a piece left out could replace some of the filling's pieces, which would then fit where it came from."""
    one, several = 0, 0  # sums of one piece, and of two or more
    for length, copies in filling:
        for _ in range(copies):
            several |= (several | one) << length
            one |= 1 << length
    inside = dict(filling)
    for length, n in counts.items():
        if n > inside.get(length, 0):
            # Sums from length - waste to length; one piece of the same length is no change.
            reach = ((1 << (min(waste, length) + 1)) - 1) << max(length - waste, 0)
            if several & reach or one & reach & ~(1 << length) or length <= waste:
                return True
    return False
