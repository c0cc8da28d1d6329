"""Suffix arrays by grouping suffixes on their Lyndon prefixes.

A suffix's Lyndon prefix is its part up to the next suffix that is smaller. Suffixes
with equal Lyndon prefixes form a group, and the groups' order is the order of those
prefixes. The groups are found from the highest down: a finished group's prefix extends
the nearest unfinished suffix before each of its members. Within a group, the order is
that of the smaller suffixes that follow the prefixes, so one pass in ascending order
puts everything in place. Nothing is renamed or sorted again.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np


def suffix_array(values: np.ndarray) -> np.ndarray:
    """The start of every suffix of ``values`` (non-negative numbers) in ascending order."""
    size = len(values) + 1  # with an end lower than everything else
    if size == 1:
        return np.zeros(0, np.int64)
    text = np.append(values.astype(np.int64) + 1, 0)
    order = np.argsort(text, kind="stable")
    ranked = text[order]
    starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    sizes = np.diff(np.append(starts, size))
    group = np.empty(size, np.int64)
    group[order] = np.repeat(starts, sizes)
    _find_groups(order.tolist(), groups := group.tolist(), dict(zip(starts.tolist(), sizes.tolist(), strict=True)))
    return _place(groups)


def _find_groups(order: list[int], group: list[int], sizes: dict[int, int]) -> None:
    """Split groups until each holds the suffixes of one Lyndon prefix. A group is named by its first place."""
    size = len(order)
    place = [0] * size
    for i, suffix in enumerate(order):
        place[suffix] = i
    before = list(range(-1, size - 1))  # the nearest suffix to the left that may be unfinished
    end = size
    while end:
        start = group[order[end - 1]]
        extended: dict[int, int] = defaultdict(int)
        for suffix in order[start:end]:
            left = before[suffix]
            passed = []
            while left >= 0 and group[left] >= start:
                passed.append(left)
                left = before[left]
            for other in passed:
                before[other] = left
            before[suffix] = left
            if left >= 0:
                extended[left] += 1
        # A suffix extended by more repeats of the prefix is higher.
        by_count: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for suffix, count in extended.items():
            by_count[count][group[suffix]].append(suffix)
        for count in sorted(by_count, reverse=True):
            for old, members in by_count[count].items():
                if len(members) == sizes[old]:
                    continue
                last = old + sizes[old]
                new = last - len(members)
                for suffix in members:
                    last -= 1
                    here, other = place[suffix], order[last]
                    order[here], order[last] = other, suffix
                    place[other], place[suffix] = here, last
                for suffix in members:
                    group[suffix] = new
                sizes[old] -= len(members)
                sizes[new] = len(members)
        end = start


def _place(group: list[int]) -> np.ndarray:
    """Order the suffixes within their groups, from the lowest suffix up."""
    size = len(group)
    follows: list[list[int]] = [[] for _ in range(size)]  # suffixes whose next smaller suffix this is
    open_suffixes: list[int] = []
    for suffix, own in enumerate(group):
        while open_suffixes and group[open_suffixes[-1]] >= own:
            follows[suffix].append(open_suffixes.pop())
        open_suffixes.append(suffix)
    placed, free = [size - 1] * size, list(range(size))
    for i in range(size):
        for suffix in follows[placed[i]]:
            placed[free[group[suffix]]] = suffix
            free[group[suffix]] += 1
    return np.array(placed[1:], np.int64)
