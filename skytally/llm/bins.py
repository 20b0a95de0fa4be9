"""Bin packing for one pool of pieces: best-fit decreasing, then local search with swaps between underfull bins.

A swap is accepted if it increases the sum of squared bin loads. This favours one full and one nearly empty bin over two
half-full ones, which concentrates free space in a few bins until they are empty.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations, groupby, islice

Bin = list[int]
PieceGroup = tuple[int, ...]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each piece, longest first, to the tightest-fitting bin. Each bin is a list of indices into ``lengths``."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        best_fit_idx = bisect_left(open_bins, (lengths[piece], 0))
        if best_fit_idx == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_idx = open_bins.pop(best_fit_idx)
        bins[bin_idx].append(piece)
        if free_space > lengths[piece]:
            insort(open_bins, (free_space - lengths[piece], bin_idx))
    return bins


def improve_packing(
    bins: Sequence[Bin], lengths: Sequence[int], capacity: int
) -> list[Bin]:
    """Swap pieces until no swap helps or the bin count reaches its lower bound. Return the non-empty bins."""
    swap_index = _BinSwapIndex(bins, lengths, capacity)
    min_bins = -(-sum(lengths) // capacity)
    while sum(map(bool, swap_index.bins)) > min_bins and swap_index.sweep():
        pass
    return [pieces for pieces in swap_index.bins if pieces]


class _BinSwapIndex:
    """Bins with an index from each length to the underfull bins that hold one or two pieces of that total length."""

    def __init__(
        self, bins: Sequence[Bin], lengths: Sequence[int], capacity: int
    ) -> None:
        self.bins = [list(pieces) for pieces in bins]
        self._lengths, self._capacity = lengths, capacity
        self._fills = [0] * len(bins)
        self._bundles: dict[int, dict[int, PieceGroup]] = {}
        self._holders: defaultdict[int, set[int]] = defaultdict(set)
        for bin_idx in range(len(bins)):
            self._index(bin_idx)

    def sweep(self) -> bool:
        """Fill each underfull bin, fullest first, as far as swaps allow. Return whether any swap was made."""
        changed = False
        for target_bin in sorted(
            self._bundles, key=lambda bin_idx: -self._fills[bin_idx]
        ):
            while target_bin in self._bundles and (
                swap := self._best_exchange(target_bin)
            ):
                source_bin, source_pieces, target_pieces = swap
                for bin_idx, removed, added in (
                    (target_bin, target_pieces, source_pieces),
                    (source_bin, source_pieces, target_pieces),
                ):
                    self.bins[bin_idx] = [
                        piece for piece in self.bins[bin_idx] if piece not in removed
                    ] + list(added)
                    self._index(bin_idx)
                changed = True
        return changed

    def _best_exchange(
        self, target_bin: int
    ) -> tuple[int, PieceGroup, PieceGroup] | None:
        """Return the swap that fills ``target_bin`` most as (source bin, source pieces, target pieces), or None.

        The target pieces are empty for a one-way move. The sum of squared loads increases if and only if the target's
        new load exceeds the source's previous load.
        """
        load = self._fills[target_bin]
        target_groups = [(0, ()), *self._bundles[target_bin].items()]
        for gain in range(self._capacity - load, 0, -1):
            for length, target_pieces in target_groups:
                for source_bin in self._holders.get(length + gain, ()):
                    if (
                        self._fills[source_bin] < load + gain
                        and source_bin != target_bin
                    ):
                        return (
                            source_bin,
                            self._bundles[source_bin][length + gain],
                            target_pieces,
                        )
        return None

    def _index(self, bin_idx: int) -> None:
        for length in self._bundles.pop(bin_idx, ()):
            self._holders[length].discard(bin_idx)
        get_length = self._lengths.__getitem__
        self._fills[bin_idx] = sum(map(get_length, self.bins[bin_idx]))
        if 0 < self._fills[bin_idx] < self._capacity:
            # Two pieces per distinct length cover every pairwise sum, no matter how many small pieces a bin holds.
            by_length = groupby(sorted(self.bins[bin_idx], key=get_length), get_length)
            pieces = [
                piece
                for _, same_length in by_length
                for piece in islice(same_length, 2)
            ]
            piece_groups = [*combinations(pieces, 2), *combinations(pieces, 1)]
            self._bundles[bin_idx] = {
                sum(map(get_length, group)): group for group in piece_groups
            }
            for length in self._bundles[bin_idx]:
                self._holders[length].add(bin_idx)
