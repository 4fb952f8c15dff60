"""Words of texts as 64-bit hashes, a whole Arrow batch at a time."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

PRIME = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes whose bits all depend on all bits of h."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, ends): the words of all texts in a row, and where each text's words
    begin and end.  A-Z count as lower case and words end at ASCII white space;
    each distinct word is hashed once."""
    words = [(t or "").encode().lower().split() for t in texts]
    ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))])
    coded = pa.array(chain.from_iterable(words), pa.binary(), size=int(ends[-1])).dictionary_encode()
    known = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return known[coded.indices.to_numpy()] if len(known) else np.zeros(0, np.uint64), ends


def pattern_hashes(words: np.ndarray, places: tuple[int, ...]) -> np.ndarray:
    """For each position, a hash of the words at the given places from it; positions
    too near the end for the last place are left out."""
    n = max(len(words) - places[-1], 0)
    h = np.zeros(n, np.uint64)
    for p in places:
        h = h * PRIME + words[p : p + n]
    return mixed(h)
