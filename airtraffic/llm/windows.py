"""Compact windows (Peng, Wang and Deng, 2023): all passages of a text, grouped by their min-hashes.

In the Cartesian tree of a text's token hashes, each node holds the minimum hash of its subtree. Every passage that lies
within the subtree and includes the node has that token as its min-hash, so one window represents all of them. Only
about two in `width` nodes have a subtree that is wide enough for a passage of `width` tokens.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from airtraffic.llm.batches import distinct, sizes_to_offsets, concat_ranges


@dataclass(frozen=True)
class Windows:
    """Passage start ranges (`first` to `last`) and their min-hash positions (`centres`, one row per hash function)."""

    first: np.ndarray
    last: np.ndarray
    centres: np.ndarray


def find_candidate_centres(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the positions that can root a subtree of at least `width` tokens, so tree building can skip the rest.

    With tokens split into blocks of half the width, such a subtree fully covers either its centre's block or an
    adjacent one. The centre's hash is therefore at most the minimum hash of one of those three blocks.
    """
    block_size = (width + 1) // 2
    block_mins = np.pad(
        np.minimum.reduceat(hashes, np.arange(0, len(hashes), block_size)), 1
    )
    upper_bounds = np.max([block_mins[:-2], block_mins[1:-1], block_mins[2:]], axis=0)
    return np.flatnonzero(hashes <= upper_bounds.repeat(block_size)[: len(hashes)])


def find_cartesian_tree_nodes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return the start, centre and exclusive end (one row each) of the nodes spanning at least `width` tokens.

    One tree is built per range of `hashes`, all together, level by level. Among equal hashes the leftmost is the
    ancestor. Ties are split in a single level, so repetitive text needs no extra levels.
    """
    candidates = find_candidate_centres(hashes, width)
    levels = [np.empty((3, 0), np.int64)]
    candidate_hashes = hashes[candidates]
    start_idx = np.searchsorted(candidates, starts)
    end_idx = np.searchsorted(candidates, ends)
    while len(active := np.flatnonzero(ends - starts >= width)):
        starts = starts[active]
        ends = ends[active]
        start_idx = start_idx[active]
        end_idx = end_idx[active]
        sizes = end_idx - start_idx
        candidate_idx = concat_ranges(start_idx, sizes)
        range_ids = np.arange(len(sizes)).repeat(sizes)
        values = candidate_hashes[candidate_idx]
        min_idx = np.flatnonzero(
            values == np.minimum.reduceat(values, sizes.cumsum() - sizes)[range_ids]
        )
        centre_idx = candidate_idx[min_idx]
        parents = range_ids[min_idx]
        centres = candidates[centre_idx]
        left_starts = starts[parents]
        left_start_idx = start_idx[parents]
        ties = np.flatnonzero(parents[1:] == parents[:-1])
        left_starts[ties + 1], left_start_idx[ties + 1] = (
            centres[ties] + 1,
            centre_idx[ties] + 1,
        )
        levels.append(np.array([left_starts, centres, ends[parents]]))
        rightmost_idx = np.delete(centre_idx, ties)
        starts = np.concatenate([left_starts, candidates[rightmost_idx] + 1])
        ends = np.concatenate([centres, ends])
        start_idx = np.concatenate([left_start_idx, rightmost_idx + 1])
        end_idx = np.concatenate([centre_idx, end_idx])
    nodes = np.concatenate(levels, axis=1)
    nodes = nodes[:, nodes[2] - nodes[0] >= width]
    return nodes[:, np.argsort(nodes[1])]


def build_compact_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> Windows:
    """Build sorted windows for one hash function. Each `width`-token passage in a range is in exactly one window."""
    left, centre, right = find_cartesian_tree_nodes(hashes, starts, ends, width)
    return Windows(
        np.maximum(left, centre - width + 1),
        np.minimum(centre, right - width),
        centre[None],
    )


def interval_join(windows_per_hash: Sequence[Windows]) -> Windows:
    """Intersect the windows of several hash functions into runs of passages that share all their min-hashes."""
    first = distinct(np.concatenate([windows.first for windows in windows_per_hash]))
    matches = [
        (windows, np.searchsorted(windows.first, first, "right") - 1)
        for windows in windows_per_hash
    ]
    last = np.min([windows.last[idx] for windows, idx in matches], axis=0)
    return Windows(
        first,
        last,
        np.concatenate([windows.centres[:, idx] for windows, idx in matches]),
    )
