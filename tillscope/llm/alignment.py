"""Longest common subsequence (LCS) of two sequences of lines, computed in linear space.

See Hirschberg, "A linear space algorithm for computing maximal common subsequences" (1975).
"""

from collections.abc import Hashable, Iterator, Sequence
from os.path import commonprefix

import numpy as np


def aligned_lines(source: Sequence[Hashable], target: Sequence[Hashable]) -> set[int]:
    """Return the indices in ``source`` of a longest common subsequence with ``target``."""
    line_ids = {line: line_id for line_id, line in enumerate(set(source) & set(target))}
    shared_indices = [index for index, line in enumerate(source) if line in line_ids]
    left, right = (
        [line_ids[line] for line in lines if line in line_ids]
        for lines in (source, target)
    )
    return {shared_indices[index] for index in _hirschberg(left, right, 0)}


def _hirschberg(left: list[int], right: list[int], offset: int) -> Iterator[int]:
    """Yield LCS indices: trim the common prefix and suffix, halve ``left``, split ``right`` optimally and recurse."""
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    yield from range(offset, offset + prefix_len)
    yield from range(offset + len(left) - suffix_len, offset + len(left))
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    offset = offset + prefix_len
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and right:
        mid = len(left) // 2
        split = int(
            np.argmax(
                _lcs_lengths(left[:mid], right)
                + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
            )
        )
        yield from _hirschberg(left[:mid], right[:split], offset)
        yield from _hirschberg(left[mid:], right[split:], offset + mid)


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of ``left`` with every prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    right_array = np.array(right, np.int32)
    for line_id in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right_array == line_id))
        )
    return lengths
