"""BagMinHash signatures (Ertl, 2018) over bags (multisets) of word shingles.

A shingle's weight is its occurrence count. Each shingle has a Poisson process for every weight
level 1, 2, 3 and so on, and each point of a process is assigned to a random signature slot. A slot
stores the earliest point among the levels covered by the bag's weights. Two bags then match in a
slot with a probability equal to their weighted Jaccard similarity.

Levels are not visited individually. Each range (0, 1], (1, 2], (2, 4], (4, 8] ... is one process,
which is split in half recursively and pruned once its time reaches the signature's maximum.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linesift.llm.arrays import (
    GOLDEN_GAMMA,
    expand_runs,
    hash_ngrams,
    hash_words,
    mix64,
    lengths_to_offsets,
)

# Times are fixed-point integers, so that their sums do not depend on the order of addition.
_TIME_SCALE = 2.0**40
_INFINITE_TIME = np.iinfo(np.int64).max
_SLOT_BITS = 24


class ShingleBags(NamedTuple):
    """Shingle hashes for a batch of texts, sorted within each text, with per-text offsets."""

    shingles: np.ndarray
    offsets: np.ndarray

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first index and the weight of each distinct shingle in each bag."""
        is_first = self.shingles != np.roll(self.shingles, 1)
        is_first[self.offsets[:-1]] = True
        first_indices = np.flatnonzero(is_first)
        return first_indices, np.diff(first_indices, append=len(self.shingles))

    def tokens(self) -> np.ndarray:
        """Return a unique token per shingle occurrence, so set overlap equals multiset overlap."""
        _, occurrence_indices = expand_runs(self.distinct()[1])
        return self.shingles + occurrence_indices.view(np.uint64) * GOLDEN_GAMMA

    def owners(self) -> np.ndarray:
        """Return the bag index of each shingle."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def build_shingle_bags(texts: pa.Array, shingle_words: int) -> ShingleBags:
    """Hash each text's lowercased word shingles. A short or empty text yields one shingle."""
    words = hash_words(pc.utf8_lower(texts))
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], shingle_words), 0)
    ngrams = hash_ngrams(padded, shingle_words)
    starts = words.offsets[:-1] + shingle_words * np.arange(len(texts))
    counts = np.maximum(np.diff(words.offsets) - shingle_words + 1, 1)
    bags = [np.sort(ngrams[start:end]) for start, end in zip(starts, starts + counts)]
    return ShingleBags(np.concatenate(bags), lengths_to_offsets(counts))


def split_bags(bags: ShingleBags) -> list[np.ndarray]:
    """Return one sorted array of shingle hashes per text."""
    return [bags.shingles[start:end] for start, end in pairwise(bags.offsets)]


class _Processes(NamedTuple):
    """Poisson processes over level ranges. The weight covers a range's lowest `reached` levels."""

    bag: np.ndarray
    seed: np.ndarray
    time: np.ndarray
    reached: np.ndarray

    def still_relevant(self, signatures: np.ndarray) -> "_Processes":
        max_times = signatures.max(axis=1)
        active_indices = np.flatnonzero(
            (self.reached > 0) & (self.time < max_times[self.bag])
        )
        return self._make(column[active_indices] for column in self)


def _sample_waiting_time(draws: np.ndarray, rate: int) -> np.ndarray:
    uniform = ((draws >> _SLOT_BITS).view(np.int64) + 1) * 2.0 ** (_SLOT_BITS - 64)
    return (np.log(uniform) * (-_TIME_SCALE / rate)).astype(np.int64)


def _update_signatures(
    signatures: np.ndarray, bag_ids: np.ndarray, draws: np.ndarray, times: np.ndarray
) -> None:
    num_slots = signatures.shape[1]
    slots = (draws.view(np.int64) & (1 << _SLOT_BITS) - 1) * num_slots >> _SLOT_BITS
    np.minimum.at(
        signatures.reshape(-1), (bag_ids * num_slots + slots).ravel(), times.ravel()
    )


def _split_processes(processes: _Processes, half_width: int) -> _Processes:
    """Halve each range: a random half inherits the current point and the other draws a new one."""
    bag, seed, time, reached = processes
    random_bits = mix64(seed ^ np.uint64(half_width))
    level_offset = (random_bits & 1).view(np.int64) * half_width
    sibling_seed = mix64(random_bits)
    selected = bag, seed, time, reached - level_offset
    sibling = (
        bag,
        sibling_seed,
        time + _sample_waiting_time(sibling_seed, half_width),
        reached - half_width + level_offset,
    )
    return _Processes(*map(np.concatenate, zip(selected, sibling)))


def _simulate_processes(processes: _Processes, signatures: np.ndarray) -> None:
    """Update signatures in place from single-level processes until none can lower a slot."""
    _update_signatures(signatures, processes.bag, processes.seed, processes.time)
    num_points = 1
    while len((processes := processes.still_relevant(signatures)).bag):
        point_indices = np.arange(
            num_points, num_points + (num_points + 1) // 2, dtype=np.uint64
        )
        draws = mix64(processes.seed + GOLDEN_GAMMA * point_indices[:, None])
        waiting_times = _sample_waiting_time(draws, 1)
        times = processes.time + (
            waiting_times.cumsum(axis=0) if len(point_indices) > 1 else waiting_times
        )
        _update_signatures(signatures, processes.bag, draws, times)
        processes = processes._replace(time=times[-1])
        num_points += len(point_indices)


def compute_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Compute a signature of `num_slots` integers for each bag, independent of the other bags."""
    signatures = np.full((len(bags.offsets) - 1, num_slots), _INFINITE_TIME)
    first_indices, weights = bags.distinct()
    bag_ids = bags.owners()[first_indices]
    shingles = bags.shingles[first_indices]
    level_offset = 0
    while len(shingles):
        width = max(level_offset, 1)
        seeds = mix64(shingles + np.uint64(level_offset + 1))
        processes = _Processes(
            bag_ids, seeds, _sample_waiting_time(seeds, width), weights - level_offset
        )
        level_offset += width
        while width := width // 2:
            processes = _split_processes(processes, width).still_relevant(signatures)
        _simulate_processes(processes, signatures)
        remaining = np.flatnonzero(weights > level_offset)
        bag_ids = bag_ids[remaining]
        shingles = shingles[remaining]
        weights = weights[remaining]
    return signatures
