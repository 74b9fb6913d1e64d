"""NumPy and pandas kernels for iterative algorithms that run on bounded data within one task."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_components(edges: pd.DataFrame) -> pd.DataFrame:
    """Label each node in the (src, dst) edges with the smallest node in its connected component."""
    nodes, indexes = np.unique(
        np.concatenate([edges["src"], edges["dst"]]), return_inverse=True
    )
    sources, targets = np.split(indexes, 2)
    parent = np.arange(len(nodes))
    while not np.array_equal(left := parent[sources], right := parent[targets]):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return pd.DataFrame({"node": nodes, "label": nodes[parent]})


class _AdjacencyList:
    """Directed adjacency list over integer node IDs that visits each target at most once."""

    def __init__(self, sources: np.ndarray, targets: np.ndarray):
        self._targets = targets[np.argsort(sources)]
        self._counts = np.bincount(sources)
        self._ends = self._counts.cumsum()
        self.unreached = np.ones(len(targets), bool)

    def follow(
        self, nodes: np.ndarray, origins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unvisited neighbours of `nodes` in input order and mark them as visited.

        Also returns the first origin to reach each neighbour.
        """
        degrees = self._counts[nodes]
        offsets = (self._ends[nodes] - degrees.cumsum()).repeat(degrees)
        targets = self._targets[offsets + np.arange(len(offsets))]
        unvisited = self.unreached[targets].nonzero()[0]
        if len(unvisited) > 1:
            unvisited = unvisited[
                np.sort(np.unique(targets[unvisited], return_index=True)[1])
            ]
        self.unreached[targets[unvisited]] = False
        return targets[unvisited], origins.repeat(degrees)[unvisited]


def search_breadth_first(memberships: pd.DataFrame) -> pd.DataFrame:
    """Run a multi-source breadth-first search from the members marked `reached`.

    Returns the member, hops and origin of each newly reached member. All seed members must have
    the same hop count. All components advance together, one hop at a time. The frontier stays
    sorted by origin, so ties go to the smallest origin.
    """
    memberships = memberships.sort_values("origin", ignore_index=True)
    (members, ids), (hubs, _) = (
        pd.factorize(memberships[side]) for side in ("member", "hub")
    )
    to_hubs = _AdjacencyList(members, hubs)
    to_members = _AdjacencyList(hubs, members)
    seeds = memberships[memberships["reached"]].drop_duplicates("member")
    to_members.unreached[members[seeds.index]] = False

    frontiers = [(members[seeds.index], seeds["origin"].to_numpy())]
    while len(frontiers[-1][0]):
        frontiers.append(to_members.follow(*to_hubs.follow(*frontiers[-1])))
    visited, origins = map(np.concatenate, zip(*frontiers))
    hops = np.arange(len(frontiers)).repeat([len(nodes) for nodes, _ in frontiers])
    hops += seeds["hops"].to_numpy().max(initial=0)
    result = pd.DataFrame({"member": ids[visited], "hops": hops, "origin": origins})
    return result.iloc[len(seeds) :]


def sigma_clip_histogram(bins: pd.DataFrame, num_stddevs: float) -> pd.DataFrame:
    """Iteratively sigma-clip the upper tail of one group's histogram.

    Each bin has a count, mean, variance, low and high. The result is added to every bin as kept,
    steps, centre and limit, and is exact unless a limit fell inside a bin. Such bins are marked
    `coarse`, as are their neighbours, where the limit may fall once earlier iterations are exact.
    """
    bins = bins.sort_values("low", ignore_index=True)
    low = bins["low"].to_numpy()
    high = bins["high"].to_numpy()
    counts = bins["count"].to_numpy()
    means = np.where(low < high, bins["mean"], low)
    variances = np.where(low < high, bins["variance"], 0.0)

    remaining = counts.astype(float)
    coarse = np.zeros(len(bins), dtype=bool)
    steps = 0
    while True:
        weights = remaining / remaining.sum()
        centre = max(weights @ means, low[0])
        limit = centre + num_stddevs * np.sqrt(
            weights @ (variances + (means - centre) ** 2)
        )
        cutoff = np.searchsorted(high, limit, side="right")
        if cutoff == len(bins):
            break
        retained = remaining.copy()
        retained[cutoff:] = 0
        if low[cutoff] <= limit:
            fraction = (limit - low[cutoff]) / (high[cutoff] - low[cutoff])
            retained[cutoff] = min(
                remaining[cutoff], np.floor(1 + fraction * (counts[cutoff] - 1))
            )
        if low[cutoff] <= limit or coarse.any():
            coarse[max(cutoff - 1, 0) : cutoff + 2] = True
        if np.array_equal(retained, remaining):
            break
        remaining = retained
        steps += 1
    stats = {
        "kept": int(remaining.sum()),
        "steps": steps,
        "centre": centre,
        "limit": limit,
    }
    return bins.assign(coarse=coarse & (low < high), **stats)
