"""Anchor points for similarity joins on 64-bit fingerprints by Hamming distance.

The anchors are the codewords of the perfect Hamming code of length 31, whose covering radius is 1:
each 31-bit string has exactly one *home* anchor within one bit. If two strings differ in at most
``t`` bits, each is within ``1 + t`` of the other's home anchor. Each string therefore probes every
anchor within the radius plus the threshold, and is paired with the strings that have that home
anchor. See Afrati et al., "Fuzzy Joins Using MapReduce" (ICDE 2012).

A single code over all 64 bits would need thousands of probes for a distance of 4. Instead, the code
is applied to each half of the fingerprint and the distance is split between them: fingerprints
within 4 bits are within 2 in the first half or within 1 in the second. That takes about 172 probes
among 2**27 anchors.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np

from landfall.llm.arrays import lengths_to_offsets, concat_ranges

CODE_BITS = 31
COVERING_RADIUS = 1


def compute_syndromes(bit_strings: np.ndarray) -> np.ndarray:
    """Return the XOR of the 1-based positions of each string's set bits (zero for an anchor)."""
    syndromes = np.zeros(len(bit_strings), np.int64)
    for bit in range(CODE_BITS):
        syndromes ^= (bit_strings >> bit & 1) * (bit + 1)
    return syndromes


class AnchorCover:
    """Assigns anchors so that fingerprints within ``max_distance`` bits always share one."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance <= 7:
            raise ValueError("max_distance must be between 0 and 7")
        first_threshold = max_distance // 2
        thresholds = [
            t for t in (first_threshold, max_distance - first_threshold - 1) if t >= 0
        ]
        self._balls = [
            _hamming_ball(COVERING_RADIUS + threshold) for threshold in thresholds
        ]
        self.most_visits = sum(
            int(np.diff(offsets).max()) for _, offsets in self._balls
        )

    def visits(self, fingerprints: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the probes for each half as fingerprint indices, anchors and home-anchor flags."""
        for half, (masks, offsets) in enumerate(self._balls):
            bit_strings = (fingerprints >> (32 * half)) & (2**CODE_BITS - 1)
            syndromes = compute_syndromes(bit_strings)
            counts = np.diff(offsets)[syndromes]
            fingerprint_idx = np.repeat(np.arange(len(bit_strings)), counts)
            probe_masks = masks[concat_ranges(offsets[syndromes], counts)]
            anchors = (bit_strings[fingerprint_idx] ^ probe_masks) | (half << CODE_BITS)
            yield fingerprint_idx, anchors, np.bitwise_count(
                probe_masks
            ) <= COVERING_RADIUS


def _hamming_ball(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all masks with up to ``radius`` set bits, grouped by syndrome, and group offsets."""
    bits = [1 << bit for bit in range(CODE_BITS)]
    masks = np.array(
        [sum(subset) for n in range(radius + 1) for subset in combinations(bits, n)]
    )
    syndromes = compute_syndromes(masks)
    return masks[np.argsort(syndromes)], lengths_to_offsets(np.bincount(syndromes))
