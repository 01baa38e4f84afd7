"""Suffix sorting by grouping on Lyndon prefixes, in linear time and without recursion."""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """Starts of all suffixes of ``text`` in lexicographic order.

    Every suffix begins with a longest Lyndon word. First the suffixes are put into groups of
    equal such words. Groups are kept in order and handled from the highest down: each member
    lengthens the word of the nearest earlier suffix in a lower group, which therefore moves up
    within its own group, the further the more members follow it. Then suffixes are placed from
    the lowest up: what follows a suffix's Lyndon word is a smaller suffix, so members of a
    group come in the order in which their followers were placed.
    """
    n = len(text)
    # A group is named by its first place in the suffix array, so names compare like groups.
    by_byte: dict[int, list[int]] = {}
    for i, b in enumerate(text):
        by_byte.setdefault(b, []).append(i)
    group, size, members, first_of_end = [0] * n, {}, {}, {}
    at = 0
    for b in sorted(by_byte):
        own = by_byte[b]
        members[at], size[at] = own, len(own)
        for i in own:
            group[i] = at
        first_of_end[at + len(own)] = at
        at += len(own)

    smaller = [-1] * n  # the nearest earlier suffix in a lower group
    end = n
    while end:
        name = first_of_end.pop(end)
        own = [i for i in members.pop(name) if group[i] == name]
        own.sort()
        followed: dict[int, int] = {}
        for i in own:
            p = i - 1
            while p >= 0 and group[p] >= name:
                p = smaller[p]
            smaller[i] = p
            followed[p] = followed.get(p, 0) + 1
        followed.pop(-1, None)
        moving: dict[tuple[int, int], list[int]] = {}
        for p, times in followed.items():
            moving.setdefault((times, group[p]), []).append(p)
        # Those followed most often end up last in their old group's place.
        for times, old in sorted(moving, reverse=True) if len(moving) > 1 else moving:
            up, left = moving[times, old], size[old]
            if len(up) == left:
                continue
            size[old] = left - len(up)
            new = old + left - len(up)
            first_of_end[old + left] = new
            first_of_end[new] = old
            members[new], size[new] = up, len(up)
            for p in up:
                group[p] = new
        end = name

    # The empty suffix is the lowest; it places those that reach the end of the text.
    order, placed, free = [0] * n, bytearray(n), list(range(n))
    for rank in range(-1, n):
        s = (order[rank] if rank >= 0 else n) - 1
        while s >= 0 and not placed[s]:
            name = group[s]
            order[free[name]] = s
            free[name] += 1
            placed[s] = 1
            s = smaller[s]
    return order
