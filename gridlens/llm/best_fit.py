"""Best-fit-decreasing bin packing, using an AVL tree to index bins by remaining capacity."""

import heapq
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of ``count`` items of the same ``size`` to ``bin``."""

    size: int
    count: int
    bin: int


def best_fit_decreasing(
    histogram: Iterable[tuple[int, int]], capacity: int
) -> list[Placement]:
    """Assign each item, largest first, to the fullest bin that fits it, opening a new bin if none does.

    ``histogram`` holds ``(size, count)`` pairs with positive sizes. The best-fit bin for a size stays
    the same until no more items of that size fit, so runtime scales with the number of sizes and bins
    rather than items. Bins are numbered from 0. An item larger than ``capacity`` gets its own bin.
    """
    placements, tree, n_bins = [], None, 0
    for size, count in sorted(histogram, reverse=True):
        while count:
            tree, best_fit = _pop_ceiling(tree, (size, 0))
            free_space, bin_id = best_fit or (max(capacity, size), n_bins)
            n_bins = max(n_bins, bin_id + 1)
            n_placed = min(count, free_space // size)
            placements.append(Placement(size, n_placed, bin_id))
            count -= n_placed
            if free_space > n_placed * size:
                tree = _insert(tree, (free_space - n_placed * size, bin_id))
    return placements


def count_used_bins(placements: Iterable[Placement]) -> int:
    """Return the number of non-empty bins."""
    return 1 + max((placement.bin for placement in placements), default=-1)


def rebalance_bins(placements: Iterable[Placement], n_bins: int) -> list[Placement]:
    """Rebalance items across ``n_bins`` by moving them to the least-loaded bin while that reduces a load gap.

    Best fit only bounds the maximum load. With few distinct item sizes, it can leave the last bins underfilled.
    """
    bin_items = [Counter() for _ in range(n_bins)]
    loads = [0] * n_bins

    def update_bin(size: int, count: int, bin_id: int) -> None:
        bin_items[bin_id][size] += count
        loads[bin_id] += size * count

    for placement in placements:
        update_bin(*placement)
    previous_loads = None
    while loads != previous_loads:
        previous_loads = list(loads)
        load_heap = sorted(zip(loads, range(n_bins), strict=True))
        for _, source_bin in load_heap[::-1]:
            while load_heap[0][0] != loads[load_heap[0][1]]:
                heapq.heappop(load_heap)
            target_bin = load_heap[0][1]
            if move := _find_best_move(
                bin_items[source_bin], loads[source_bin] - loads[target_bin]
            ):
                for bin_id, sign in ((source_bin, -1), (target_bin, 1)):
                    update_bin(move[0], sign * move[1], bin_id)
                    heapq.heappush(load_heap, (loads[bin_id], bin_id))
    result = [
        Placement(size, count, i)
        for i, items in enumerate(bin_items)
        for size, count in items.items()
        if count
    ]
    return sorted(result, reverse=True)


def _find_best_move(items: Counter, gap: int) -> tuple[int, int] | None:
    """Return the ``(size, count)`` move that minimizes the load gap, or ``None`` if no move reduces it."""
    moves = [
        (size, min(max(gap // (2 * size), 1), count))
        for size, count in items.items()
        if count and size < gap
    ]
    return min(moves, key=lambda move: abs(gap - 2 * move[0] * move[1]), default=None)


Key = tuple[int, int]


@dataclass
class _Node:
    """An AVL tree node keyed by ``(free_space, bin_id)``, with children stored as ``[left, right]``."""

    key: Key
    children: list["_Node | None"]
    height: int = 1


def _insert(node: _Node | None, key: Key) -> _Node:
    if node is None:
        return _Node(key, [None, None])
    side = key > node.key
    node.children[side] = _insert(node.children[side], key)
    return _rebalance(node)


def _pop_ceiling(node: _Node | None, min_key: Key) -> tuple[_Node | None, Key | None]:
    """Remove the smallest key >= ``min_key``. Return the new root and the removed key, if any."""
    if node is None:
        return None, None
    side = node.key < min_key
    node.children[side], ceiling_key = _pop_ceiling(node.children[side], min_key)
    if ceiling_key is None and not side:
        ceiling_key = node.key
        if node.children[1] is None:
            return node.children[0], ceiling_key
        node.children[1], node.key = _pop_ceiling(node.children[1], min_key)
    return _rebalance(node), ceiling_key


def _child_heights(node: _Node) -> tuple[int, int]:
    left, right = node.children
    return left.height if left else 0, right.height if right else 0


def _rebalance(node: _Node) -> _Node:
    left_height, right_height = _child_heights(node)
    if abs(left_height - right_height) < 2:
        node.height = 1 + max(left_height, right_height)
        return node
    side = right_height > left_height
    grandchild_heights = _child_heights(node.children[side])
    if grandchild_heights[not side] > grandchild_heights[side]:
        node.children[side] = _rotate(node.children[side], not side)
    return _rotate(node, side)


def _rotate(node: _Node, side: bool) -> _Node:
    """Rotate the subtree so that the child on ``side`` becomes its root."""
    child = node.children[side]
    node.children[side], child.children[not side] = child.children[not side], node
    node.height = 1 + max(_child_heights(node))
    child.height = 1 + max(_child_heights(child))
    return child
