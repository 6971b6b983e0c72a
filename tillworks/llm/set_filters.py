"""Candidate filtering and verification for one tile of a set similarity join (Xiao et al., 2008).

Each set is represented by its ``size`` and its ``keys``, sorted rarest first. The keys omit n-grams
that are unique to the set, which would sort before all the others.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillworks.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    sums,
)
from tillworks.llm.shingle_sets import SimilarityConfig

_SUFFIX_PARTS = 8


class Tile:
    """A block of candidate sets, in which the ``probes`` are matched against the ``indexed`` sets."""

    def __init__(self, sets: pa.Table, config: SimilarityConfig):
        sets, self.similarity = sets.sort_by("set_id"), config
        self.ids, self.sizes, self.probes, self.indexed, roots = (
            sets[name].to_numpy()
            for name in ("set_id", "size", "probes", "indexed", "root")
        )
        self.roots = roots.copy()
        keys = sets["keys"].combine_chunks()
        lengths = keys.value_lengths().to_numpy()
        distinct_keys, self.tokens = np.unique(
            keys.flatten().to_numpy(), return_inverse=True
        )
        self.bounds = lengths_to_offsets(lengths)
        self.width = len(distinct_keys)
        self.owners = offsets_to_parent_indices(self.bounds)
        self.sorted_entries = self.owners * self.width + self.tokens
        self.prefixes = config.prefix_length(self.sizes) - (self.sizes - lengths)
        postings = concat_ranges(self.bounds[:-1], self.prefixes * self.indexed)
        self.postings = postings[np.argsort(self.tokens[postings], kind="stable")]
        self.posting_bounds = lengths_to_offsets(
            np.bincount(self.tokens[postings], minlength=self.width)
        )

    def links(self) -> pa.Table:
        """Return every matching pair as ``left``, ``right`` and their ``overlap`` size."""
        pairs = [np.empty((3, 0), np.int64)]
        for probe, matches, overlaps in self._search():
            pairs.append(
                [np.full(len(matches), self.ids[probe]), self.ids[matches], overlaps]
            )
        return pa.table(list(np.hstack(pairs)), ["left", "right", "overlap"])

    def merges(self) -> pa.Table:
        """Return merged component roots as ``left`` and ``right``. Merged sets aren't recompared."""
        initial_roots = self.roots.copy()
        for probe, matches, _ in self._search():
            matched_roots = self.roots[[probe, *matches]]
            self.roots[np.isin(self.roots, matched_roots)] = matched_roots.min()
        root_updates = np.unique(
            np.stack([initial_roots, self.roots])[:, initial_roots != self.roots],
            axis=1,
        )
        return pa.table(list(root_updates), ["left", "right"])

    def _search(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for probe in np.flatnonzero(self.probes):
            probe_pos, candidate_pos = self._first_common_entries(probe)
            if not len(candidate_pos):
                continue
            candidates = self.owners[candidate_pos]
            min_overlap = self.similarity.least_overlap(
                self.sizes[probe], self.sizes[candidates]
            )
            passes_length_filter = (
                np.minimum(self.sizes[probe], self.sizes[candidates]) >= min_overlap
            )
            max_overlap = np.minimum(
                self.bounds[probe + 1] - probe_pos,
                self.bounds[candidates + 1] - candidate_pos,
            )
            passed = np.flatnonzero(passes_length_filter & (max_overlap >= min_overlap))
            passed = passed[
                self._suffix_bounds(probe, probe_pos[passed], candidate_pos[passed])
                >= min_overlap[passed]
            ]
            overlaps = self._overlaps(probe, candidates[passed])
            if (is_match := overlaps >= min_overlap[passed]).any():
                yield probe, candidates[passed][is_match], overlaps[is_match]

    def _first_common_entries(self, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """For each distinct candidate, return the first shared prefix n-gram's position in both sets."""
        prefix_pos = self.bounds[probe] + np.arange(self.prefixes[probe])
        starts = self.posting_bounds[self.tokens[prefix_pos]]
        counts = self.posting_bounds[self.tokens[prefix_pos] + 1] - starts
        probe_pos = np.repeat(prefix_pos, counts)
        candidate_pos = self.postings[concat_ranges(starts, counts)]
        is_eligible = self.roots != self.roots[probe]
        if self.indexed[probe]:
            is_eligible[:probe] = False
        first_hits = np.full(len(self.ids), len(candidate_pos))
        np.minimum.at(
            first_hits, self.owners[candidate_pos], np.arange(len(candidate_pos))
        )
        first_hits = first_hits[is_eligible & (first_hits < len(candidate_pos))]
        return probe_pos[first_hits], candidate_pos[first_hits]

    def _suffix_bounds(
        self, probe: int, probe_pos: np.ndarray, candidate_pos: np.ndarray
    ) -> np.ndarray:
        """Upper-bound the overlap: split both sets at the same pivots and sum the smaller parts."""
        candidates = self.owners[candidate_pos]
        end = self.bounds[probe + 1]
        suffix_start = self.bounds[probe] + self.prefixes[probe] - 1
        pivots = (
            suffix_start
            + (end - suffix_start) * np.arange(_SUFFIX_PARTS) // _SUFFIX_PARTS
        )
        split_points = np.searchsorted(
            self.sorted_entries, candidates[:, None] * self.width + self.tokens[pivots]
        )
        probe_part_sizes = np.diff(
            np.broadcast_to(pivots, split_points.shape),
            prepend=probe_pos[:, None],
            append=end,
        )
        candidate_part_sizes = np.diff(
            split_points,
            prepend=candidate_pos[:, None],
            append=self.bounds[candidates + 1, None],
        )
        return np.minimum(probe_part_sizes, candidate_part_sizes).sum(axis=1)

    def _overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        is_in_probe = np.zeros(self.width, bool)
        is_in_probe[self.tokens[self.bounds[probe] : self.bounds[probe + 1]]] = True
        lengths = self.bounds[candidates + 1] - self.bounds[candidates]
        return sums(
            is_in_probe[self.tokens[concat_ranges(self.bounds[candidates], lengths)]],
            lengths_to_offsets(lengths),
        )
