"""Signatures that two sets of high Jaccard similarity are sure to share (pigeonhole on a partition).

The hash range is cut into segments, more of them the larger the sets may be. If two sets differ in
at most ``d`` elements and the larger one picks segments of total weight ``d + 1``, then one picked
segment of weight one is equal in both, or one of weight two differs in one element at most. Sets are
therefore indexed by the content of every segment, small sets also by each segment without any one
element, and the larger set of a pair finds the smaller one by an equal signature.

Which segments a set picks is a matter of cost: large segments match few other sets, empty ones match
many. Sets pick their largest segments first; small sets rather give weight two to a large segment
than pick one with fewer than two elements.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from wayfarer.llm.words import mix

#: Size bands grow by this factor; a pair meets in the band of its larger set.
GROWTH = 1.5
#: Sets in bands below this size are indexed by one-deletion neighbours too.
SMALL = 64
#: Segments beyond the number that the largest set of a band must pick, so that poor ones can be left out.
SPARE = 1.1


def difference_bound(total: int, percent: int) -> int:
    """Most elements in which two sets of ``total`` elements together can differ at this similarity."""
    return (100 - percent) * total // (100 + percent)


@lru_cache(maxsize=None)
def band_start(band: int) -> int:
    """Smallest set size of a band."""
    return 1 if band == 0 else max(band_start(band - 1) + 1, int(band_start(band - 1) * GROWTH))


@lru_cache(maxsize=None)
def band_of(size: int) -> int:
    band = 0
    while band_start(band + 1) <= size:
        band += 1
    return band


@lru_cache(maxsize=4096)
def _segments(band: int, percent: int) -> np.ndarray:
    """Lower hash bounds of the band's segments."""
    count = int((difference_bound(2 * (band_start(band + 1) - 1), percent) + 1) * SPARE)
    return np.array([(i << 64) // count for i in range(count)], np.uint64)


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a non-empty set, given as ascending distinct hashes.

    The lowest bit tells whether the set searches by the signature (1) or can only be found by it (0).
    """
    own = band_of(len(elements))
    values = mix(elements)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    out = [_in_band(elements, values, sums, own, percent, True)]
    # A partner may be in any band whose smallest sets are similar enough.
    band = own + 1
    while len(elements) * 100 >= percent * band_start(band):
        out.append(_in_band(elements, values, sums, band, percent, False))
        band += 1
    return np.concatenate(out)


def _in_band(elements: np.ndarray, values: np.ndarray, sums: np.ndarray, band: int, percent: int,
             search: bool) -> np.ndarray:
    bounds = _segments(band, percent)
    edges = np.append(np.searchsorted(elements, bounds), len(elements))
    sizes = np.diff(edges)
    content = sums[edges[1:]] - sums[edges[:-1]]
    place = mix(np.arange(len(bounds), dtype=np.uint64) + np.uint64(band << 32))
    need = difference_bound(2 * len(elements), percent) + 1 if search else 0
    small = band_start(band + 1) <= SMALL
    weight = _weights(sizes, need, small)
    keys = [_flagged(mix(content + place), weight > 0)]
    if small:
        segment = np.repeat(np.arange(len(bounds)), sizes)
        keys.append(_flagged(mix(content[segment] - values + place[segment]), weight[segment] > 1))
    return np.concatenate(keys)


def _flagged(keys: np.ndarray, search: np.ndarray) -> np.ndarray:
    return (keys & ~np.uint64(1)) | search.astype(np.uint64)


def _weights(sizes: np.ndarray, need: int, deletions: bool) -> np.ndarray:
    """Weights of total ``need``, given to the segments that match the fewest other sets."""
    weight = np.zeros(len(sizes), np.int8)
    order = np.argsort(-sizes, kind="stable")
    rich = int((sizes >= 2).sum()) if deletions else len(sizes)
    weight[order[:min(need, rich)]] = 1
    missing = need - min(need, rich)
    weight[order[:min(missing, rich)]] = 2
    missing -= min(missing, rich)
    weight[order[rich:rich + missing]] = 1
    return weight
