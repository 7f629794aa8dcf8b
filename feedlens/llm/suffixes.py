"""Suffix sorting in linear time by grouping suffixes under their Lyndon prefixes."""

from __future__ import annotations

from collections import Counter, defaultdict


def suffix_array(symbols: list[int]) -> list[int]:
    """Start positions of all suffixes of ``symbols`` in ascending order.

    A suffix's Lyndon prefix reaches to the next smaller suffix, and suffixes sort by
    that prefix first. Groups begin as the suffixes with the same first symbol and are
    processed from the largest down. Each member of the current group extends the
    prefix of the nearest earlier position whose group is smaller (its previous-smaller
    pointer); extended positions leave their group for a new one right above it, those
    extended most often highest. Every group that is reached is therefore complete.

    The second pass walks the suffixes in ascending order. Each one is the next smaller
    suffix of the positions just before it, along their pointers, and those take the
    next free place in their groups.
    """
    n = len(symbols)
    order = sorted(range(n), key=symbols.__getitem__)
    place, group, end = [0] * n, [0] * n, {}
    for at, i in enumerate(order):
        place[i] = at
        same = at and symbols[order[at - 1]] == symbols[i]
        group[i] = group[order[at - 1]] if same else at
        end[group[i]] = at + 1

    smaller = list(range(-1, n))  # smaller[i + 1]: i while its group is untouched, else a position before it
    previous = [-1] * n
    top = n
    while top:
        start = group[order[top - 1]]
        members = order[start:top]
        for i in members:
            smaller[i + 1] = i - 1
        hits: Counter[int] = Counter()
        for i in members:
            at = i
            while smaller[at] != at - 1:  # follow the pointers, halving the path
                smaller[at] = smaller[smaller[at] + 1]
                at = smaller[at] + 1
            previous[i] = at - 1
            if at:
                hits[at - 1] += 1
        extended = defaultdict(list)
        for i, times in hits.items():
            extended[times].append(i)
        for times in sorted(extended, reverse=True):
            left = {}
            for i in extended[times]:
                own = group[i]
                left.setdefault(own, end[own])
                end[own] -= 1
                last, at = order[end[own]], place[i]
                order[at], place[last] = last, at
                order[end[own]], place[i] = i, end[own]
            for own, old_end in left.items():
                new = end[own]
                if new == own:
                    end[own] = old_end  # the whole group was extended and stays as it is
                    continue
                end[new] = old_end
                for at in range(new, old_end):
                    group[order[at]] = new
        top = start

    free, placed, result = {}, [False] * n, [-1] * n
    i = n
    for step in range(n + 1):
        if step:
            i = result[step - 1]
        at = i - 1
        while at >= 0 and not placed[at]:
            spot = free.get(group[at], group[at])
            result[spot], placed[at] = at, True
            free[group[at]] = spot + 1
            at = previous[at]
    return result
