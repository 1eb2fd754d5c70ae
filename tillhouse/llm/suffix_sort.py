"""Depth-limited suffix sorting using a most-significant-digit (MSD) radix sort."""

import numpy as np

from tillhouse.llm.arrays import run_start_mask, sliding_uint64_view


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` within each bucket by their first ``depth`` bytes.

    Each pass sorts every group of tied suffixes by its next digit. A digit is as many bytes as fit in a 64-bit
    sort key alongside the group id. A suffix in a singleton group is in its final position and is excluded
    from later passes.

    :param starts: suffix start offsets, grouped by bucket. Each suffix must have at least ``depth`` bytes.
    :param buckets: the bucket of each suffix.
    :return: the sorted start offsets and a mask marking the first suffix of each group. Suffixes in a group
        share their first ``depth`` bytes, so groups of two or more are exactly the repeated windows.
    """
    uint64_view = sliding_uint64_view(data)
    sorted_starts = starts.copy()
    is_group_start = np.ones(len(starts), bool)
    output_indices = np.arange(len(starts))
    tied_starts = starts
    is_boundary = run_start_mask(buckets)
    offset = 0
    while len(tied_starts) and offset < depth:
        keys = np.cumsum(is_boundary, dtype=np.uint64)
        digit_bytes = min((64 - int(keys[-1]).bit_length()) // 8, depth - offset)
        keys <<= np.uint64(8 * digit_bytes)
        keys |= uint64_view[offset:][tied_starts].byteswap(inplace=True) >> np.uint64(
            64 - 8 * digit_bytes
        )
        offset += digit_bytes
        if np.array_equal(run_start_mask(keys), is_boundary):
            continue
        order = np.argsort(keys, kind="stable")
        tied_starts = tied_starts[order]
        is_boundary = run_start_mask(keys[order])
        unique = is_boundary & np.append(is_boundary[1:], True)
        sorted_starts[output_indices[unique]] = tied_starts[unique]
        output_indices = output_indices[~unique]
        tied_starts = tied_starts[~unique]
        is_boundary = is_boundary[~unique]
    sorted_starts[output_indices], is_group_start[output_indices] = (
        tied_starts,
        is_boundary,
    )
    return sorted_starts, is_group_start
