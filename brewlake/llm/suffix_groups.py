"""Suffix arrays by linear grouping.

Suffixes are first grouped by their longest Lyndon prefix. Groups are processed
in descending order: each suffix of a group points to the nearest suffix before
it that lies in a smaller group, and the suffixes pointed at are moved, by how
often they are, to new groups right above their own. The pointers and groups
then give the order directly: going through the sorted suffixes from the
smallest, the suffix before each one, and those its pointers lead to, take the
next free places of their groups. Nothing is renamed or sorted recursively.
"""

from __future__ import annotations

from collections import Counter


def suffix_array(symbols: list[int]) -> list[int]:
    """Starts of the suffixes of ``symbols`` (not negative) in sorted order."""
    text = [*symbols, -1]
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, start, end = [0] * n, [0] * n, [0] * n
    first = 0
    for i, s in enumerate(order):
        if text[s] != text[order[first]]:
            first = i
        place[s], start[s], end[first] = i, first, i + 1
    before = [-1] * n
    top = n
    while top > 0:
        low = start[order[top - 1]]
        if top - low == 1:
            # Most groups hold one suffix; what it points at is moved alone.
            s = order[low]
            p = s - 1
            while p >= 0 and start[p] >= low:
                p = before[p]
            before[s], top = p, low
            if p >= 0:
                h = start[p]
                last = end[h] - 1
                other, at = order[last], place[p]
                order[at], order[last] = other, p
                place[other], place[p] = at, last
                end[h], end[last], start[p] = last, last + 1, last
            continue
        group = sorted(order[low:top])
        for s in group:
            p = s - 1
            while p >= 0 and start[p] >= low:
                p = before[p]
            before[s] = p
        top = low
        pointed = Counter(before[s] for s in group)
        pointed.pop(-1, None)
        by_count: dict[int, list[int]] = {}
        for p, count in pointed.items():
            by_count.setdefault(count, []).append(p)
        for count in sorted(by_count, reverse=True):
            moved: dict[int, list[int]] = {}
            for p in by_count[count]:
                h = start[p]
                last = end[h] - 1
                other, at = order[last], place[p]
                order[at], order[last] = other, p
                place[other], place[p] = at, last
                end[h] = last
                moved.setdefault(h, []).append(p)
            for h, members in moved.items():
                new = end[h]
                end[new] = new + len(members)
                for p in members:
                    start[p] = new
    free = list(range(n))
    placed = [False] * n
    order[0], placed[n - 1] = n - 1, True
    for i in range(n):
        s = order[i] - 1
        while s >= 0 and not placed[s]:
            g = start[s]
            order[free[g]] = s
            free[g] += 1
            placed[s] = True
            s = before[s]
    return order[1:]
