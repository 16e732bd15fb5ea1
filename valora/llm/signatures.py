"""SuperMinHash signatures of word-shingle sets, computed for many sets at once.

Every element visits the signature's places in an order of its own, one place a level, and offers each place the
level plus a random fraction; a place keeps the least offer. An element's offers are thus correlated: it never
offers two places the same level, which spreads its influence and lowers the variance of the similarity estimate.
A set stops as soon as no later level can lower any of its places, so large sets need one or two levels only.
"""

from __future__ import annotations

import numpy as np

from valora.llm.words import mix

_SEED = 0x2545F4914F6CDD1D


def super_minhash(elements: np.ndarray, first: np.ndarray, places: int) -> np.ndarray:
    """Signatures (sets x places) of the sets `elements[first[i]:first[i + 1]]`. `places` is a prime below 256;
    repeated elements change nothing, and an empty set's places hold the largest value."""
    sets = len(first) - 1
    signature = np.full(sets * places, 2**32 - 1, np.uint32)
    owner = np.repeat(np.arange(sets, dtype=np.int64), np.diff(first))
    place = (elements % np.uint64(places)).astype(np.int64)
    stride = ((elements >> np.uint64(20)) % np.uint64(places - 1)).astype(np.int64) + 1
    for level in range(places):
        offer = mix(elements + np.uint64(level * _SEED % 2**64)) >> np.uint64(40)
        np.minimum.at(signature, owner * places + place, offer.astype(np.uint32) + np.uint32(level << 24))
        open_sets = signature.reshape(sets, places).max(axis=1) >= (level + 1) << 24
        going = open_sets[owner]
        if not going.any():
            break
        if not going.all():
            elements, owner, place, stride = elements[going], owner[going], place[going], stride[going]
        place = (place + stride) % places
    return signature.reshape(sets, places)
