"""Pigeonhole partitioning for the Jaccard similarity join, and its executor-side steps.

Sets are grouped into bands by size, and each band splits the shingle hash range into its own number of segments.
Similar sets differ in few shingles, so given enough segments, one must match exactly or differ by a single shingle.
See Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015).

Each set is assigned to its own band. If it could match a set in the band below, it is also replicated to that band
with the ``guest`` flag set.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillscope.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
    splitmix64,
    segment_sums,
)
from tillscope.llm.shingles import Sets, hashed_shingles, numbered_shingles

PROFILE_SCHEMA = "struct<size: bigint, digest: binary, bands: array<struct<guest: boolean, slack: bigint>>>"
SIGNATURE_OWNER_SCHEMA = "signature bigint, owner bigint"
INDEX_ENTRY_SCHEMA = "signature bigint, doc bigint, rank bigint, guest boolean, segment int, whole boolean, spare int"
EDGE_SCHEMA = "first bigint, second bigint"


@dataclass(frozen=True)
class Segmentation:
    """Size bands and hash segments for matching sets of ``shingle_words``-word shingles at a Jaccard ``threshold``."""

    threshold: Fraction
    shingle_words: int

    @cached_property
    def tops(self) -> np.ndarray:
        """The maximum set size of each band, chosen so that similar sets fall in the same or adjacent bands."""
        growth_factor = max(self.threshold**-2, Fraction(5, 4))
        upper_bounds = [1]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(
                max(int(upper_bounds[-1] * growth_factor), upper_bounds[-1] + 1)
            )
        return np.array(upper_bounds)

    def segments(self, bands: np.ndarray) -> np.ndarray:
        """Return each band's segment count: the maximum symmetric difference plus headroom to skip costly segments."""
        max_diff = self.slack(self.tops[bands], self.largest_partner(self.tops[bands]))
        return max_diff + max_diff // 8 + 2

    def slack(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference at which sets of these sizes still meet the threshold."""
        intersection, union = self.threshold.as_integer_ratio()
        return (size + other_size) * (union - intersection) // (union + intersection)

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * self.threshold.denominator // self.threshold.numerator

    def visits(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign non-empty sets to bands, returning the row index, band and ``guest`` flag of each assignment."""
        primary_bands = np.searchsorted(self.tops, sizes)
        needs_lower_band = (primary_bands > 0) & (
            sizes <= self.largest_partner(self.tops[primary_bands - 1])
        )
        rows, is_guest = np.nonzero(np.column_stack((sizes > 0, needs_lower_band)))
        return rows, primary_bands[rows] - is_guest, is_guest.astype(bool)

    def profiles(self, texts: pa.Array) -> pa.Array:
        """Return each shingle set's size, digest and per-band ``slack`` against its largest possible match there."""
        sets = hashed_shingles(texts, self.shingle_words)
        rows, bands, is_guest = self.visits(sets.sizes)
        sizes = sets.sizes[rows]
        max_diff = self.slack(
            sizes, np.where(is_guest, self.tops[bands], self.largest_partner(sizes))
        )
        assignments = pa.StructArray.from_arrays(
            [is_guest, max_diff], ["guest", "slack"]
        )
        digests = [
            sha256(members).digest()[:16]
            for members in np.split(sets.members, sets.offsets[1:])[:-1]
        ]
        assignment_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        columns = [
            sets.sizes,
            pa.array(digests, pa.binary()),
            to_list_array(assignments, assignment_offsets),
        ]
        return pa.StructArray.from_arrays(columns, ["size", "digest", "bands"])

    def census(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each non-empty segment's signature and ``owner``: the ``text_hash`` XORed with the ``guest`` flag."""
        for chunk in (
            batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
        ):
            sets = hashed_shingles(chunk["text"], self.shingle_words)
            rows, bands, is_guest = self.visits(sets.sizes)
            signatures, segment_sizes = self._signatures(sets.take(rows), bands)
            owners = np.repeat(
                chunk["text_hash"].to_numpy()[rows] ^ is_guest, self.segments(bands)
            )
            yield pa.record_batch(
                {
                    "signature": signatures[segment_sizes > 0].view(np.int64),
                    "owner": owners[segment_sizes > 0],
                }
            )

    def entries(
        self, batches: Iterator[pa.RecordBatch], deletions: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield index entries for each ``whole`` segment and, if ``deletions`` is set, its 1-deletion neighbourhood.

        Each input row is one band assignment. A segment allows two probes: an exact lookup and a neighbourhood lookup.
        A set needs ``slack + 1`` probes to find all matches no larger than itself; ``spare`` counts the remainder.
        """
        for chunk in (
            batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
        ):
            sets = hashed_shingles(chunk["text"], self.shingle_words)
            bands = np.searchsorted(self.tops, sets.sizes) - chunk["guest"].to_numpy(
                zero_copy_only=False
            )
            segment_counts = self.segments(bands)
            spare_probes = (
                2 * segment_counts
                - self.slack(sets.sizes, np.minimum(sets.sizes, self.tops[bands]))
                - 1
            )
            signatures, segment_sizes = self._signatures(sets, bands)
            segment_indices = np.arange(len(signatures))
            if deletions:
                signatures = np.append(
                    signatures,
                    np.repeat(signatures, segment_sizes) - splitmix64(sets.members),
                )
                segment_indices = np.append(
                    segment_indices, np.repeat(segment_indices, segment_sizes)
                )
            rows = np.repeat(np.arange(len(chunk)), segment_counts)[segment_indices]
            yield pa.record_batch(
                {
                    "signature": signatures.view(np.int64),
                    **{
                        name: chunk[name].take(rows)
                        for name in ("doc", "rank", "guest")
                    },
                    "segment": concat_ranges(0, segment_counts)[segment_indices].astype(
                        np.int32
                    ),
                    "whole": np.arange(len(segment_indices)) < len(segment_sizes),
                    "spare": spare_probes[rows].astype(np.int32),
                }
            )

    def verify(self, tile: pa.Table) -> pa.Table:
        """Check exact similarity between each ``probing`` text in a tile and the non-probing texts in its buckets.

        Returns edges between the texts' clusters (the ``class`` column). Pairs that are already connected are skipped.
        """
        sets = numbered_shingles(tile["text"].combine_chunks(), self.shingle_words)
        bucket_ids = np.unique(
            pc.list_flatten(tile["buckets"]).to_numpy(), return_inverse=True
        )[1]
        buckets = Sets(
            bucket_ids,
            lengths_to_offsets(pc.list_value_length(tile["buckets"]).to_numpy()),
        )
        is_probe = tile["probing"].to_numpy()
        cluster_ids = tile["class"].to_numpy().copy()
        sizes = sets.sizes
        member_mask = np.zeros(max(sets.members.max(), buckets.members.max()) + 1, bool)

        def count_overlap(
            collection: Sets, row: int, candidates: np.ndarray
        ) -> np.ndarray:
            probe_members = collection.members[
                collection.offsets[row] : collection.offsets[row + 1]
            ]
            candidate_sets = collection.take(candidates)
            member_mask[probe_members] = True
            counts = segment_sums(
                member_mask[candidate_sets.members], candidate_sets.offsets
            )
            member_mask[probe_members] = False
            return counts

        edges = []
        for row in np.flatnonzero(is_probe):
            max_diff = self.slack(sizes[row], sizes)
            candidates = np.flatnonzero(
                ~is_probe
                & (cluster_ids != cluster_ids[row])
                & (abs(sizes - sizes[row]) <= max_diff)
            )
            candidates = candidates[count_overlap(buckets, row, candidates) > 0]
            matches = candidates[
                sizes[row]
                + sizes[candidates]
                - 2 * count_overlap(sets, row, candidates)
                <= max_diff[candidates]
            ]
            matched_clusters = np.unique(cluster_ids[matches])
            edges += [(cluster_ids[row], cluster_id) for cluster_id in matched_clusters]
            cluster_ids[np.isin(cluster_ids, matched_clusters)] = cluster_ids[row]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["first", "second"]
        )

    def _signatures(
        self, sets: Sets, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's signature (its (band, segment) hash plus its shingle hashes) and shingle count."""
        segment_counts = self.segments(bands)
        segment_ids = (sets.members >> 33).view(np.int64) * np.repeat(
            segment_counts, sets.sizes
        ) >> 31
        segment_sizes = np.bincount(
            segment_ids
            + np.repeat(lengths_to_offsets(segment_counts)[:-1], sets.sizes),
            minlength=segment_counts.sum(),
        )
        position_hashes = splitmix64(concat_ranges(bands << 32, segment_counts))
        return (
            position_hashes
            + segment_sums(splitmix64(sets.members), lengths_to_offsets(segment_sizes)),
            segment_sizes,
        )
