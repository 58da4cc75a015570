"""SimHash fingerprints of word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

SEED = 42
VOTE_BATCH_SIZE = np.iinfo(np.uint16).max


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return the 64-bit SimHash of each text as a signed integer."""
    contents = texts.cast(pa.large_binary()).to_pylist()
    bits = np.array(
        [
            _compute_majority_bits((content or b"").lower().split(), shingle_words)
            for content in contents
        ]
    )
    return pa.array(np.packbits(bits, bitorder="little").view("<i8"))


def _compute_majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    """Return a mask of the bits that are set in more than half of the shingle hashes."""
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(shingle_size)),
            strict=False
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + VOTE_BATCH_SIZE].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)
