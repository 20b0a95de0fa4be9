"""Vectorized Viterbi decoding of a batch of tokens: each array operation advances many paths by one character."""

from __future__ import annotations

import sys
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytally.llm.character_model import (
    MAX_CODE_POINT,
    BITS_PER_CHAR,
    COST_UNITS_PER_NAT,
    WORD_START_PADDING,
    CharacterModel,
    hash_histories,
    pack_chars,
    factorize_rows,
)

# Beam limits at each position: the maximum number of states, and the maximum cost above the best path.
BEAM_STATES, BEAM_COST = 24, 14.0

# Number of characters consumed, output letter (empty for a filler, a space for the end of a word), cost, and whether
# the letter only repeats the previous one. A repeat arc must directly follow the regular arc for the same letter.
Arc = tuple[int, str, float, bool]
# A decoding of a token's first characters: the letter repeated from the previous token, if any, and the other letters.
Prefix = tuple[str, str]

# Paths compete within a "lane", which decodes one token. "trail" is the backpointer to a path's output letters.
# "source" is the index of the previous token's end path that it extends; end path 0 is that token's best decoding as a
# complete word.
_PATH_DTYPE = np.dtype(
    [("lane", "i8"), ("cost", "i8"), ("state", "i8"), ("trail", "i4"), ("source", "i4")]
)
_BEAM_THRESHOLD = int(BEAM_COST * COST_UNITS_PER_NAT)
_START = pack_chars(WORD_START_PADDING)
_SPACE = pack_chars(" ")
_INFINITE_COST = 2.0**20
# Number of paths processed at a time, chosen so that their arrays fit in the CPU cache.
_PATHS_PER_BATCH = 65_536
_PASSES = 16
# Memory budget for the backpointers and end paths of re-decoded tokens.
_BYTES_PER_CHARACTER, _LEAST_BYTES = 12, 2**26


def encode_prefix_rows(channel_costs: dict[Prefix, float]) -> bytes:
    """Encode each prefix as four integers: its cost, the cost of the same letters as a new word, and its two parts.

    Prefixes without a repeated letter come first. Letters are packed with the first one in the lowest bits.
    """
    rows = array("q")
    for (repeated, letters), cost in sorted(
        channel_costs.items(), key=lambda item: item[0][0]
    ):
        costs = round(cost * COST_UNITS_PER_NAT), round(
            channel_costs["", repeated + letters] * COST_UNITS_PER_NAT
        )
        rows.extend((*costs, pack_chars(repeated), pack_chars(letters[::-1])))
    return rows.tobytes()


class Lattice:
    """Candidate decodings of distinct tokens of the given ``lengths``, concatenated with one separator after each.

    A position's outgoing arcs are ``arcs[arc_set_ids[position]]``, and a token's prefixes are
    ``prefixes[prefix_set_ids[token]]``. ``is_literal`` marks letters that can only decode to themselves. No path is
    pruned within a run of such letters.
    """

    def __init__(
        self,
        model: CharacterModel,
        lengths: np.ndarray,
        arc_set_ids: np.ndarray,
        arcs: list[list[Arc]],
        is_literal: np.ndarray,
        prefix_set_ids: np.ndarray,
        prefixes: list[bytes],
    ) -> None:
        self._costs = model.costs
        self._lengths = lengths
        self._kinds = arc_set_ids
        self._starts = np.cumsum(lengths + 1) - lengths - 1
        self._in_run = is_literal & np.roll(is_literal, 1)
        run_ends = np.flatnonzero(~is_literal)
        self._plain_starts = (
            run_ends[run_ends.searchsorted(self._starts)] - self._starts
        )
        arc_rows, arc_offsets = [], [0]
        for outgoing in arcs:
            for width, letter, cost, is_repeat in outgoing:
                if is_repeat:
                    arc_rows[-1][3] = round(cost * COST_UNITS_PER_NAT) - arc_rows[-1][2]
                else:
                    arc_rows.append(
                        [width, pack_chars(letter), round(cost * COST_UNITS_PER_NAT), 0]
                    )
            arc_offsets.append(len(arc_rows))
        self._arcs = np.array(arc_rows)
        self._first_arcs = np.array(arc_offsets)
        self._arc_counts = np.diff(arc_offsets)
        self._openings = self._priced(
            np.frombuffer(bytearray().join(prefixes), np.int64).reshape(-1, 4)
        )
        sizes = np.array(list(map(len, prefixes))) // self._openings[0].nbytes
        prefix_offsets = np.cumsum(sizes) - sizes
        repeated = self._openings[:, 2]
        self._first_openings = prefix_offsets[prefix_set_ids]
        self._opening_counts = sizes[prefix_set_ids]
        self._fresh_counts = np.add.reduceat(repeated == 0, prefix_offsets)[
            prefix_set_ids
        ]
        self._repeatable = np.bitwise_or.reduceat(1 << (repeated & 63), prefix_offsets)[
            prefix_set_ids
        ]
        self._savings = np.maximum.reduceat(self._openings[:, 1], prefix_offsets)[
            prefix_set_ids
        ]
        # Backpointer 0 is the empty string; the following entries spell out the token prefixes verbatim.
        parents = np.arange(-1, len(arc_set_ids), dtype=np.int32)
        parents[self._starts + 1] = 0
        self._parents = array("i", parents.tobytes())
        self._letters = array("H", [0])
        self._ends = bytearray()
        self._letters.frombytes(
            self._arcs[arc_offsets[:-1], 1]
            .astype(np.uint16)
            .take(arc_set_ids)
            .tobytes()
        )

    def decode(self, tokens: np.ndarray, penalties: np.ndarray) -> pa.Array:
        """Decode a sequence of ``tokens`` into one string each, with a trailing space where a word ends.

        A path incurs a token's join penalty to continue into the next token; an infinite penalty ends a segment. Each
        distinct token is decoded in isolation, then again with its incoming paths, except provably suboptimal ones. If
        a segment does not converge within the pass limit and a memory budget proportional to the text size, its tokens
        are null.
        """
        is_last = np.isinf(penalties)
        min_penalties = np.full(len(self._lengths), np.inf, penalties.dtype)
        np.minimum.at(min_penalties, tokens, penalties)
        base_offsets, base_counts, base_costs = self._decode_alone(min_penalties)
        offsets = base_offsets.take(tokens)
        counts = base_counts.take(tokens)
        bounds = self._limits(tokens, base_costs, penalties)
        memory_budget = max(
            _BYTES_PER_CHARACTER * (self._lengths + 1).take(tokens).sum(), _LEAST_BYTES
        )

        is_pending = np.roll(~is_last, 1)
        for _ in range(_PASSES):
            pending = np.flatnonzero(is_pending)
            is_pending[pending], candidate_masks = False, np.zeros(
                len(pending), np.int32
            )
            for batch in _split_batches(counts[pending - 1] - 1):
                idx = pending[batch]
                candidate_masks[batch] = self._contenders(
                    tokens[idx],
                    offsets[idx - 1],
                    counts[idx - 1],
                    penalties[idx - 1],
                    bounds[idx],
                )
            new_offsets = base_offsets.take(tokens[pending])
            new_counts = base_counts.take(tokens[pending])
            to_redecode = np.flatnonzero(candidate_masks)
            for batch in (
                to_redecode[chunk]
                for chunk in _split_batches(
                    np.bitwise_count(candidate_masks[to_redecode])
                )
            ):
                idx = pending[batch]
                if (
                    sum(map(sys.getsizeof, (self._parents, self._letters, self._ends)))
                    > memory_budget
                ):
                    is_pending[idx] = True
                    continue
                unique_rows, inverse = factorize_rows(
                    offsets[idx - 1],
                    tokens[idx],
                    penalties[idx],
                    candidate_masks[batch],
                )
                idx = idx[unique_rows]
                paths = self._entering(
                    offsets[idx - 1],
                    counts[idx - 1],
                    penalties[idx - 1],
                    candidate_masks[batch[unique_rows]],
                )
                results = self._keep(
                    self._search(
                        self._starts[tokens[idx]], self._lengths[tokens[idx]], paths
                    ),
                    penalties[idx],
                )
                new_offsets[batch], new_counts[batch] = (
                    results[0][inverse],
                    results[1][inverse],
                )
            changed = self._differ(
                offsets[pending], counts[pending], new_offsets, new_counts
            )
            offsets[pending], counts[pending] = new_offsets, new_counts
            is_pending[pending[changed & ~is_last[pending]] + 1] = True
        return self._spell(offsets, is_last, is_pending)

    def _decode_alone(
        self, penalties: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode each token in isolation and return its end path offset, end path count and an upper bound on its cost.

        A long enough literal prefix determines the state, so the search skips it.
        """
        skipped = self._plain_starts * (self._plain_starts >= len(WORD_START_PADDING))
        starts = self._starts + skipped
        lengths = self._lengths - skipped
        results = np.zeros((3, len(penalties)), np.int64)
        last_letters = [
            np.asarray(self._letters).take(starts - lag, mode="clip")
            for lag in range(len(WORD_START_PADDING))
        ]
        paths = np.zeros(len(penalties), _PATH_DTYPE)
        paths["state"] = np.where(
            skipped,
            np.column_stack(last_letters).astype("<u2").view("<i8").ravel(),
            _START,
        )
        paths["cost"], paths["trail"] = np.where(
            skipped, _quantize_costs(np.inf), 0
        ), np.where(skipped, starts, 0)
        for batch in np.split(
            np.argsort(lengths), range(_PATHS_PER_BATCH, len(lengths), _PATHS_PER_BATCH)
        ):
            batch_paths = paths.take(batch)
            batch_paths["lane"] = np.arange(len(batch))
            results[:, batch] = self._keep(
                self._search(starts[batch], lengths[batch], batch_paths),
                penalties[batch],
            )
        return results[0].astype(np.int32), results[1].astype(np.int8), results[2]

    def _priced(self, prefixes: np.ndarray) -> np.ndarray:
        """Set each prefix's second value to the path cost above which a new word reaches its state more cheaply."""
        channel_costs, new_word_costs, repeated, letters = prefixes.T
        letters, states = np.where(
            repeated, letters << BITS_PER_CHAR | repeated, letters
        ), np.full(len(letters), _START)
        for position in range(len(WORD_START_PADDING)):
            letter = letters >> BITS_PER_CHAR * position & MAX_CODE_POINT
            rows = np.flatnonzero((letter != 0) & (letters != _SPACE))
            new_word_costs[rows] += self._costs(states[rows], letter[rows])
            states[rows] = states[rows] << BITS_PER_CHAR | letter[rows]
        ends_word = (letters != 0) & (states & MAX_CODE_POINT == _SPACE)
        new_word_costs[(letter == 0) & ~ends_word] = _quantize_costs(np.inf)
        new_word_costs -= channel_costs
        return prefixes

    def _limits(
        self, tokens: np.ndarray, base_costs: np.ndarray, penalties: np.ndarray
    ) -> np.ndarray:
        """Compute each token's cost bound: its base cost plus what later tokens could save. Each pass tightens it."""
        bounds = base_costs.take(tokens)
        savings = self._savings.take(tokens)
        for start in reversed(range(0, len(tokens), _PATHS_PER_BATCH)):
            idx = np.arange(start, min(start + _PATHS_PER_BATCH, len(tokens)))
            for _ in range(_PASSES):
                future_savings = np.maximum(
                    savings.take(idx + 1, mode="clip")
                    - _quantize_costs(penalties[idx]),
                    0,
                )
                bounds[idx] = base_costs.take(tokens[idx]) + future_savings
                if not len(idx := idx.compress(bounds[idx] < savings[idx])):
                    break
                savings[idx] = bounds[idx]
                idx = idx.compress(idx > 0) - 1
        return bounds

    def _contenders(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        counts: np.ndarray,
        penalties: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Return a bitmask per token of the preceding end paths that may still be optimal after the join penalty.

        Costs are non-negative, so a path can be pruned once its cost exceeds either the token's bound or the cost of
        the same prefix as a new word, which leads to the same state.
        """
        lanes, rows = _expand_ranges(offsets + 1, counts - 1)
        end_paths = self._all_ends().take(rows)
        costs = end_paths["cost"] + _quantize_costs(penalties)[lanes]
        next_tokens = tokens.astype(int)[lanes]
        within_bound = (
            costs
            <= np.minimum(
                np.minimum(bounds, self._savings.take(tokens)), _BEAM_THRESHOLD
            )[lanes]
        )
        is_candidate = costs < 0
        to_check = np.flatnonzero(
            within_bound & ~is_candidate & (end_paths["state"] != _START)
        )
        next_tokens = next_tokens[to_check]
        last_letters = end_paths["state"][to_check] & MAX_CODE_POINT
        may_repeat = self._repeatable.take(next_tokens) >> (last_letters & 63) & 1
        sizes = np.where(
            may_repeat,
            self._opening_counts.take(next_tokens),
            self._fresh_counts.take(next_tokens),
        )
        for batch in _split_batches(sizes):
            path_idx, prefix_idx = _expand_ranges(
                self._first_openings.take(next_tokens[batch]), sizes[batch]
            )
            channel_costs, new_word_bounds, repeated, letters = self._openings.take(
                prefix_idx, axis=0
            ).T
            path_idx = to_check[batch].take(path_idx)
            slack = np.minimum(bounds[lanes[path_idx]] - channel_costs, new_word_bounds)
            states = end_paths["state"][path_idx]
            slack = np.where(
                (repeated == 0) | (repeated == states & MAX_CODE_POINT),
                slack - costs[path_idx],
                -1,
            )
            while True:
                is_candidate[path_idx.compress((slack >= 0) & (letters == 0))] = True
                if not len(active := np.flatnonzero((slack >= 0) & (letters != 0))):
                    break
                path_idx = path_idx[active]
                slack = slack[active]
                states = states[active]
                letters = letters[active]
                slack -= self._costs(states, letter := letters & MAX_CODE_POINT)
                states = states << BITS_PER_CHAR | letter
                letters = (letters.view("u8") >> BITS_PER_CHAR).view("i8")
        bits = 1 << (rows - offsets[lanes])[is_candidate]
        return np.bincount(lanes[is_candidate], bits, len(tokens)).astype(np.int32)

    def _entering(
        self,
        offsets: np.ndarray,
        counts: np.ndarray,
        penalties: np.ndarray,
        candidate_masks: np.ndarray,
    ) -> np.ndarray:
        """Build each token's initial paths: a new word, plus the preceding end paths set in ``candidate_masks``."""
        lanes, rows = _expand_ranges(offsets, counts)
        paths = self._all_ends().take(rows)
        sources = rows - offsets[lanes]
        paths["lane"], paths["trail"], paths["source"] = lanes, 0, sources
        paths["cost"] += _quantize_costs(penalties)[lanes] * (sources > 0)
        return paths.compress((candidate_masks | 1)[lanes] >> sources & 1)

    def _search(
        self, starts: np.ndarray, lengths: np.ndarray, paths: np.ndarray
    ) -> np.ndarray:
        """Run beam search over ``lengths`` characters from ``starts`` in each lane and return the surviving paths."""
        branches, finished = {}, []
        for offset in range(lengths.max() + 1):
            num_direct = len(paths)
            paths = _concat_paths([paths, *branches.pop(offset, ())])
            needs_pruning = (
                np.bincount(lanes := paths["lane"].copy(), minlength=len(starts)) > 1
            )
            needs_pruning &= ~self._in_run.take(starts + offset, mode="clip")
            needs_pruning[lanes[num_direct:]] = True
            paths = _prune_beam(paths, needs_pruning.take(lanes))
            done = lengths.take(lanes := paths["lane"].copy()) == offset
            finished.append(paths.compress(done))
            arc_set_ids = self._kinds.take(starts.take(lanes) + offset)
            rows, arc_idx = _expand_ranges(
                self._first_arcs.take(arc_set_ids),
                self._arc_counts.take(arc_set_ids) * ~done,
            )
            paths, (widths, letters, costs, repeat_deltas) = (
                paths.take(rows),
                self._arcs.take(arc_idx, axis=0).T,
            )
            paths["cost"] += costs
            same_letter = paths["state"] & MAX_CODE_POINT == letters
            ends_word = letters == _SPACE
            repeat_paths = paths.take(
                repeat_rows := np.flatnonzero(same_letter & ~ends_word)
            )
            repeat_paths["cost"] += repeat_deltas[repeat_rows]

            emit_rows = np.flatnonzero((letters != 0) & ~(same_letter & ends_word))
            states = paths["state"][emit_rows]
            letters = letters[emit_rows]
            paths["cost"][emit_rows] += self._costs(states, letters)
            paths["state"][emit_rows] = np.where(
                ends_word[emit_rows], _START, states << BITS_PER_CHAR | letters
            )
            self._write(paths, emit_rows, letters)
            is_multichar = widths > 1
            deferred = _concat_paths([paths.compress(is_multichar), repeat_paths])
            steps = np.append(widths[is_multichar], widths[repeat_rows])
            for step in np.flatnonzero(np.bincount(steps)):
                branches.setdefault(offset + step, []).append(
                    deferred.compress(steps == step)
                )
            paths = paths.compress(~is_multichar) if is_multichar.any() else paths
        return _concat_paths(finished)

    def _write(self, paths: np.ndarray, rows: np.ndarray, letters: np.ndarray) -> None:
        self._parents.frombytes(paths["trail"][rows].tobytes())
        self._letters.frombytes(letters.astype(np.uint16).tobytes())
        paths["trail"][rows] = np.arange(
            len(self._letters) - len(rows), len(self._letters)
        )

    def _closed(self, paths: np.ndarray) -> np.ndarray:
        """Return the path costs, including the end-of-word cost of any unfinished word."""
        return paths["cost"] + self._costs(
            paths["state"], np.full(len(paths), _SPACE)
        ) * (paths["state"] != _START)

    def _keep(
        self, paths: np.ndarray, penalties: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Store each lane's end paths: its best complete decoding, then those still in the beam after the join penalty.

        Returns each lane's end path offset, end path count and best cost. Stored costs are relative to the best cost.
        """
        paths = paths.take(np.argsort(paths["lane"], kind="stable"))
        is_first = _first_n_per_group_mask(paths["lane"])
        final_costs = self._closed(paths)
        groups = np.cumsum(is_first) - 1
        best_costs = np.minimum.reduceat(final_costs, np.flatnonzero(is_first))
        best_rows = np.flatnonzero(final_costs == best_costs[groups])
        best_paths = paths.take(best_rows[_first_n_per_group_mask(groups[best_rows])])
        missing_space = np.flatnonzero(
            (best_paths["state"] != _START) | (best_paths["trail"] == 0)
        )
        self._write(best_paths, missing_space, np.full(len(missing_space), _SPACE))
        best_paths["cost"], best_paths["state"] = 0, _START
        paths["cost"] -= best_costs[groups]
        can_continue = paths["cost"] + _quantize_costs(penalties)[
            paths["lane"]
        ] <= _BEAM_THRESHOLD * (paths["state"] != _START)
        end_paths = _concat_paths([best_paths, paths.compress(can_continue)])
        counts = np.bincount(groups[can_continue], minlength=len(best_costs)) + 1
        offsets = len(self._ends) // _PATH_DTYPE.itemsize + np.cumsum(counts) - counts
        self._ends += end_paths.take(
            np.argsort(end_paths["lane"], kind="stable")
        ).tobytes()
        return offsets, counts, best_costs

    def _all_ends(self) -> np.ndarray:
        return np.frombuffer(self._ends, _PATH_DTYPE)

    def _differ(
        self,
        offsets: np.ndarray,
        counts: np.ndarray,
        new_offsets: np.ndarray,
        new_counts: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the tokens whose new end paths differ from the old ones in state or cost."""
        end_paths = self._all_ends()
        changed = counts != new_counts
        to_check = np.flatnonzero(~changed & (offsets != new_offsets))
        groups, rows = _expand_ranges(offsets[to_check], counts[to_check])
        old = end_paths.take(rows)
        new = end_paths.take(rows + (new_offsets[to_check] - offsets[to_check])[groups])
        changed[
            to_check[
                groups[(old["cost"] != new["cost"]) | (old["state"] != new["state"])]
            ]
        ] = True
        return changed

    def _spell(
        self, offsets: np.ndarray, is_last: np.ndarray, is_pending: np.ndarray
    ) -> pa.Array:
        """Backtrack each segment's best path to build the output strings. Segments with a pending token yield nulls."""
        end_paths = self._all_ends()
        segment_ids = np.cumsum(is_last, dtype=np.int32) - is_last
        selected = offsets.copy()
        sources = end_paths["source"].astype(np.int8)
        unconverged = np.isin(segment_ids, segment_ids[is_pending], kind="table")
        sources_view, offsets_view, selected_view = map(
            memoryview, (sources, offsets, selected)
        )
        for position in reversed(
            np.flatnonzero((sources.take(offsets) > 0) & ~unconverged).tolist()
        ):
            while (source := sources_view[selected_view[position]]) and selected_view[
                position - 1
            ] == offsets_view[position - 1]:
                position -= 1
                selected_view[position] += source
        used = np.zeros(len(end_paths), bool)
        used[selected] = True
        parents = np.asarray(self._parents)
        letters = np.asarray(self._letters)
        backpointers = end_paths["trail"].compress(used)
        rows = np.arange(len(backpointers))
        sizes = np.ones(len(backpointers), np.int64)
        layers = []
        while len(active := np.flatnonzero(backpointers > 0)):
            rows = rows[active]
            backpointers = backpointers[active].astype(int)
            layers.append((rows, letters[backpointers]))
            sizes[rows], backpointers = len(layers) + 1, parents[backpointers]
        codes = np.full(sizes.sum(), ord("\n"), "<u2")
        newline_idx = np.cumsum(sizes) - 1
        while layers:
            rows, layer = layers.pop()
            codes[newline_idx[rows] - (len(layers) + 1)] = layer
        decoded = pc.split_pattern(
            pa.array([codes.tobytes().decode("utf-16-le")], pa.large_string()), "\n"
        ).flatten()
        return decoded.take(
            pa.array(
                np.cumsum(used, dtype=np.int32).take(selected) - 1, mask=unconverged
            )
        )


def _quantize_costs(nats: np.ndarray | float) -> np.ndarray:
    """Convert costs in nats to integer units. Infinity is capped at a value larger than any real cost."""
    return np.rint(np.minimum(nats, _INFINITE_COST) * COST_UNITS_PER_NAT).astype(
        np.int64
    )


def _prune_beam(paths: np.ndarray, needs_pruning: np.ndarray) -> np.ndarray:
    """Prune the paths marked by ``needs_pruning``, keeping the cheapest path per state within each lane's beam."""
    if not needs_pruning.any():
        return paths
    rows = np.flatnonzero(needs_pruning)
    lanes = paths["lane"][rows]
    costs = paths["cost"][rows]
    np.minimum.at(best_costs := np.full(lanes.max() + 1, costs.max()), lanes, costs)
    in_beam = np.flatnonzero(
        (relative_costs := costs - best_costs[lanes]) <= _BEAM_THRESHOLD
    )
    order = in_beam[
        np.argsort(
            (lanes * (_BEAM_THRESHOLD + 1) + relative_costs)[in_beam], kind="stable"
        )
    ]
    rows, lanes = rows[order], lanes[order]
    states = paths["state"][rows]
    is_new = np.empty(len(rows), bool)
    # A stable sort by hash groups equal states within a lane while preserving their cost order.
    order = np.argsort(lanes << 44 | hash_histories(states, 44), kind="stable")
    is_new[order] = _first_n_per_group_mask(lanes) | _first_n_per_group_mask(
        states[order]
    )
    rows, lanes = rows[is_new], lanes[is_new]
    return paths.take(
        np.concatenate(
            [
                np.flatnonzero(~needs_pruning),
                rows[_first_n_per_group_mask(lanes, BEAM_STATES)],
            ]
        )
    )


def _first_n_per_group_mask(groups: np.ndarray, size: int = 1) -> np.ndarray:
    """Return a mask selecting the first ``size`` elements of each run of equal values."""
    mask = np.ones(len(groups), bool)
    mask[size:] = groups[size:] != groups[:-size]
    return mask


def _expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the given ranges, returning the range index and the value of every element."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return range_ids, np.arange(len(range_ids)) + (
        starts + counts - counts.cumsum()
    ).take(range_ids)


def _split_batches(sizes: np.ndarray) -> list[slice]:
    """Split items into contiguous, non-empty slices whose ``sizes`` sum to about ``_PATHS_PER_BATCH``."""
    cumulative_sizes = sizes.cumsum(dtype=int)
    starts = np.unique(
        cumulative_sizes.searchsorted(
            np.arange(0, cumulative_sizes.max(initial=-1) + 1, _PATHS_PER_BATCH)
        )
    )
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def _concat_paths(parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate path arrays as raw bytes, which is much faster than copying field by field."""
    return (
        parts[0]
        if len(parts) == 1
        else np.concatenate([part.view(np.uint8) for part in parts]).view(_PATH_DTYPE)
    )
