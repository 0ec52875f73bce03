"""Deep-shallow string sorting: order and common prefixes of many equally long strings.

Multikey quicksort splits the strings by eight bytes at a time, down to a shallow depth. What is
still together then shares a long prefix, where more splitting would read the same bytes again and
again. Such a group goes into a blind trie, whose nodes hold only the position of a bit in which
two strings differ, so each string is compared in full just once.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 64  # bytes
SMALL = 24  # groups of so few strings go to the trie at once


def _trie_order(members: list[int], strings: list[bytes]) -> tuple[list[int], list[int]]:
    """Sorted ``members`` and the common prefix in bytes of each with the one before it (-1: the first)."""
    width = 8 * len(strings[members[0]])
    number = int.from_bytes
    root: list | tuple = [members[0]]  # a leaf lists equal strings; a node is (bit, byte, mask, children)
    for m in members[1:]:
        s, node = strings[m], root
        while type(node) is tuple:
            node = node[3][1 if s[node[1]] & node[2] else 0]
        differ = number(s, "big") ^ number(strings[node[0]], "big")
        if not differ:
            node.append(m)
            continue
        bit = width - differ.bit_length()
        above, node = None, root
        while type(node) is tuple and node[0] < bit:
            side = 1 if s[node[1]] & node[2] else 0
            above, node = (node, side), node[3][side]
        byte, mask = bit >> 3, 128 >> (bit & 7)
        new = (bit, byte, mask, [node, [m]] if s[byte] & mask else [[m], node])
        if above is None:
            root = new
        else:
            above[0][3][above[1]] = new
    order, common, stack, shared = [], [], [(root, -1)], -1
    while stack:
        node, shared = stack.pop()
        while type(node) is tuple:
            stack.append((node[3][1], node[1]))
            node = node[3][0]
        order += node
        common += [shared] + [width >> 3] * (len(node) - 1)
    return order, common


def sorted_strings(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``strings`` (all of one length) and the common prefix, in bytes, of each with the one before.

    Equal strings stand together in any order. The first string's common prefix is 0.
    """
    if not strings:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    length = len(strings[0])
    head = min(SHALLOW, length) // 8
    words = np.frombuffer(b"".join(s[: 8 * head] for s in strings), dtype=">u8").reshape(len(strings), head).astype(np.uint64)
    order: list[int] = []
    common: list[int] = []
    stack = [(np.arange(len(strings)), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) > SMALL and depth < head:
            word = words[group, depth]
            pivot = np.partition(word[:: max(1, len(word) // 99)], min(len(word), 99) // 2 - 1)[min(len(word), 99) // 2 - 1]
            less, more = word < pivot, word > pivot
            parts = ((group[more], depth), (group[~(less | more)], depth + 1), (group[less], depth))
            stack += [p for p in parts if len(p[0])]
            continue
        members, shared = _trie_order(group.tolist(), strings)
        if order:
            differ = int.from_bytes(strings[order[-1]], "big") ^ int.from_bytes(strings[members[0]], "big")
            shared[0] = length - (differ.bit_length() + 7) // 8
        else:
            shared[0] = 0
        order += members
        common += shared
    return np.array(order), np.array(common)
