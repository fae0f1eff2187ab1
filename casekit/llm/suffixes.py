"""Suffix arrays by linear grouping."""

from __future__ import annotations

from collections import Counter

import numpy as np


def suffix_array(symbols: list[int]) -> np.ndarray:
    """Start positions of all suffixes of a sequence in lexicographic order.

    First, suffixes are put in groups by their Lyndon prefixes.  Groups are
    taken from the largest to the smallest.  Each suffix of a group points to
    the last suffix before it that is in a smaller group; that one's prefix
    grows by the group's, so it moves to a new group just above its old one.
    Then the suffixes are emitted: each one places the suffix before it, and
    those that it points to in turn, at the front of their groups.
    """
    n = len(symbols)
    order = np.argsort(np.asarray(symbols), kind="stable").tolist()
    members: list[list[int]] = []
    group = [0] * n
    for place, i in enumerate(order):
        if not place or symbols[i] != symbols[order[place - 1]]:
            members.append([])
        members[-1].append(i)
        group[i] = len(members) - 1
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    if members:
        above[-1] = -1
    size = [len(m) for m in members]
    smaller, done = [-1] * n, bytearray(n)
    current = len(members) - 1
    while current >= 0:
        own = sorted(i for i in members[current] if group[i] == current)
        members[current] = own
        pointed: list[int] = []
        for i in own:
            done[i] = 1
            p = i - 1
            while p >= 0 and done[p]:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                pointed.append(p)
        times = Counter(pointed)
        for count in sorted(set(times.values()), reverse=True) if times else ():
            moved: dict[int, list[int]] = {}
            for p, n_times in times.items():
                if n_times == count:
                    moved.setdefault(group[p], []).append(p)
            for old, leaving in moved.items():
                if len(leaving) == size[old]:
                    continue
                new = len(members)
                members.append(leaving)
                size.append(len(leaving))
                size[old] -= len(leaving)
                below.append(old)
                above.append(above[old])
                if above[old] >= 0:
                    below[above[old]] = new
                above[old] = new
                for p in leaving:
                    group[p] = new
        current = below[current]

    front, total = [0] * len(members), 0
    at = group[order[0]] if n else -1
    while at >= 0 and below[at] >= 0:
        at = below[at]
    while at >= 0:
        front[at] = total
        total += size[at]
        at = above[at]
    result, placed = [-1] * n, bytearray(n)

    def place_before(i: int) -> None:
        while i >= 0 and not placed[i]:
            result[front[group[i]]] = i
            front[group[i]] += 1
            placed[i] = 1
            i = smaller[i]

    place_before(n - 1)
    for k in range(n):
        place_before(result[k] - 1)
    return np.array(result, dtype=np.int64)
