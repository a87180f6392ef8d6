"""DartMinHash: signatures of weighted sets.

Every element owns strips of the plane, each one unit of weight wide, with darts
thrown at them by a hash of the element. A set keeps the darts that fall within
its elements' weights, low enough for a fixed expected number of them. Each dart
belongs to one of the signature's coordinates, and the lowest dart of each
coordinate is kept. Two sets agree in a coordinate with the probability of their
weighted Jaccard similarity, and the cost depends on the number of darts rather
than on elements times coordinates.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np

from tickflow.llm.words import mix

_LOWEST = 2.0**-6
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


@cache
def _poisson(mean: float) -> np.ndarray:
    """Running totals of a Poisson distribution, far into its tail."""
    n = np.arange(int(mean + 12 * math.sqrt(mean) + 16))
    logs = n * math.log(mean) - mean - np.array([math.lgamma(k + 1) for k in n])
    return np.cumsum(np.exp(logs))


def _unit(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)).astype(np.float64) * 2.0**-53


def strips(doc: np.ndarray, element: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strips that the elements of sets fill: set, hash of the strip, and the weight in it, above 0 and at most 1.

    Of an element heavier than 1 every further unit is a strip of its own. Where all weights are whole numbers, two sets
    share as many strips as the smaller weights of their common elements add up to.
    """
    filled = np.ceil(weight).astype(np.int64)
    at = np.repeat(np.arange(len(doc)), filled)
    number = np.arange(len(at)) - np.repeat(np.cumsum(filled) - filled, filled)
    further = mix(mix(element[at]) + number.astype(np.uint64) * _GOLDEN)
    return doc[at], np.where(number > 0, further, element[at]), np.minimum(weight[at] - number, 1.0)


def signatures(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, docs: int, size: int) -> np.ndarray:
    """A row of ``size`` values per set; ``doc`` says which set an element is in.

    Weights are above 0; an element stands once in a set. A coordinate that no dart reaches keeps the
    highest value, which happens in one of fifty sets; so do all of an empty set.
    """
    doc, element, weight = strips(doc, element, weight)
    reach = size * (math.log(size) + 4) / np.maximum(np.bincount(doc, weight, docs), 1e-9)
    out = np.full(docs * size, np.iinfo(np.uint64).max, np.uint64)
    low, high, level = 0.0, _LOWEST, 1
    at = np.arange(len(doc))
    while len(at := at[reach[doc[at]] > low]):
        # the number of darts at this height is drawn first, then each dart's place
        seeds = mix(element[at] + np.uint64(level * int(_GOLDEN) % 2**64))
        thrown = np.searchsorted(_poisson(high - low), _unit(seeds))
        first = np.cumsum(thrown) - thrown
        owner = np.repeat(np.arange(len(at)), thrown)
        number = (np.arange(len(owner)) - first[owner] + 1).astype(np.uint64)
        place = mix(seeds[owner] + number * _GOLDEN)
        height = low + (high - low) * _unit(place)
        other = mix(place)
        owner = at[owner]
        kept = (height < reach[doc[owner]]) & (_unit(other) < weight[owner])
        slot = doc[owner[kept]] * size + (other[kept] & np.uint64(0x7FF)).astype(np.int64) * size // 0x800
        np.minimum.at(out, slot, height[kept].view(np.uint64))
        low, high, level = high, high * 2, level + 1
    return out.reshape(docs, size)
