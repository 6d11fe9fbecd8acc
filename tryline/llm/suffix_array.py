"""Suffix arrays by grouping suffixes with their Lyndon prefixes.

First the suffixes are grouped by their longest Lyndon prefix. Groups are
taken in descending order; each lengthens the prefixes of the suffixes right
before its members, found through pointers to the nearest earlier suffix of a
smaller group, and so moves them to groups of their own. Then one pass in
ascending order places every suffix within its group. Nothing is renamed and
nothing recurses, and the work grows in proportion to the text.
"""

from __future__ import annotations

from collections import Counter, defaultdict


def suffix_array(text: bytes) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order."""
    size = len(text) + 1  # with an end mark below every byte, at the last place
    # Ranks first go to suffixes by their first byte. A group is named by its first rank.
    members: dict[int, set[int]] = {0: {size - 1}}
    below = {1: 0}  # the group that ends before a rank
    group_of_byte, first = {}, 1
    for byte, count in sorted(Counter(text).items()):
        group_of_byte[byte], members[first], below[first + count] = first, set(), first
        first += count
    group = [*map(group_of_byte.__getitem__, text), 0]
    for at, start in enumerate(group[:-1]):
        members[start].add(at)

    earlier = [-1] * size
    end = size
    while end:
        start = below[end]
        reached: Counter[int] = Counter()
        for at in sorted(members[start]):
            before = at - 1
            while before >= 0 and group[before] >= start:
                before = earlier[before]
            earlier[at] = before
            if before >= 0:
                reached[before] += 1
        moves: defaultdict[tuple[int, int], list[int]] = defaultdict(list)
        for at, times in reached.items():
            moves[-times, group[at]].append(at)
        for (_, old), moved in sorted(moves.items()):
            rest = members[old]
            if len(moved) == len(rest):
                continue
            old_end = old + len(rest)
            new = old_end - len(moved)
            rest.difference_update(moved)
            members[new], below[old_end], below[new] = set(moved), new, old
            for at in moved:
                group[at] = new
        end = start

    order, free, placed = [size - 1] * size, list(range(size)), [False] * size
    placed[-1] = True
    for rank in range(size):
        at = order[rank] - 1
        while at >= 0 and not placed[at]:
            slot = free[group[at]]
            order[slot], placed[at] = at, True
            free[group[at]] += 1
            at = earlier[at]
    return order[1:]
