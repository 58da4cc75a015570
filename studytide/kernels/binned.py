"""Binned row blocks and the histograms used to find splits in gradient-boosted trees.

A block is ``(codes, labels, row_seeds, margins)``, with one column or entry per row. A code packs the bin
indices of three features, a row seed is a random number used for subsampling, and a margin is half the
row's current log-odds. The root of a tree is node 1, and node ``n`` has children ``2n`` and ``2n + 1``.
"""

import gc
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache, reduce

import numpy as np
import pyarrow as pa

BIN_BITS = 5
BINS = 1 << BIN_BITS
BLOCK_ROWS = 50_000
PACKED_COLUMNS = ("codes", "labels", "lots")
# Residuals are quantised to multiples of this so that their sums are exact and order-independent.
RESIDUAL_STEP = 2.0**-22
# Each row's statistics are packed as quantised residual * HISTOGRAM_BATCH_ROWS + 1, where the 1 counts the row.
# Sums over fewer rows than this fit in 64 bits.
HISTOGRAM_BATCH_ROWS = 1 << 19
# Threshold for GC-tracked objects: a task holds far fewer than this, imported libraries far more.
MAX_WATCHED_OBJECTS = 10_000

Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# Maps each internal node to its split feature and the highest bin routed to its left child.
Splits = Mapping[int, tuple[int, int]]
# A fitted tree: its splits and its leaf values, indexed by the root-to-leaf path encoded as bits.
MarginUpdates = tuple[Splits, np.ndarray]


def pack_blocks(
    batches: Iterable[pa.RecordBatch], cuts: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Bin rows of (features, label, row seed) and serialise them as one binary row per block."""
    buffer = []
    for batch in (
        source.slice(start, BLOCK_ROWS)
        for source in batches
        for start in range(0, len(source), BLOCK_ROWS)
    ):
        *features, labels, row_seeds = (column.to_numpy() for column in batch.columns)
        codes = np.zeros(((len(cuts) + 5) // 6 * 2, len(batch)), np.uint16)
        for feature, values in enumerate(features):
            code_idx, shift = _place(feature, len(codes))
            codes[code_idx] |= (
                cuts[feature].searchsorted(values).astype(np.uint16) << shift
            )
        buffer.append((codes, labels.astype(np.int8), row_seeds.astype(np.uint32)))
        if sum(len(part[1]) for part in buffer) >= BLOCK_ROWS:
            yield _concat_blocks(buffer)
            buffer = []
    if buffer:
        yield _concat_blocks(buffer)


def pack_vectors(
    batches: Iterable[pa.RecordBatch], cuts: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Run ``pack_blocks`` on features in one array column, which Spark transfers much faster than separate columns."""

    def expand_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors, labels, row_seeds = batch.columns
        features = vectors.flatten().to_numpy().reshape(-1, len(cuts)).T
        return pa.record_batch(
            {
                str(idx): column
                for idx, column in enumerate([*features, labels, row_seeds])
            }
        )

    return pack_blocks(map(expand_features, batches), cuts)


def _place(feature: int, n_codes: int) -> tuple[int, int]:
    """Return a feature's code index and bit offset.

    ``n_codes`` is even. Every code is assigned two features before any is assigned a third.
    """
    if feature < 2 * n_codes:
        return feature // 2, feature % 2 * BIN_BITS
    return feature - 2 * n_codes, 2 * BIN_BITS


def _encode_bin_pairs(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the bins of each feature pair (0 and 1, 2 and 3, ...) encoded as one integer per row."""
    for code in codes:
        yield code & BINS**2 - 1
    for first, second in zip(codes[::2], codes[1::2], strict=True):
        yield first >> 2 * BIN_BITS | (second >> 2 * BIN_BITS) * BINS


def _concat_blocks(parts: Sequence[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [[np.hstack(arrays).tobytes()] for arrays in zip(*parts, strict=True)],
        names=PACKED_COLUMNS,
    )


def unpack(packed: Sequence[bytes]) -> Block:
    """Deserialise a row from ``pack_blocks`` into a block with zero margins."""
    codes, labels, row_seeds = map(
        np.frombuffer, packed, (np.uint16, np.int8, np.uint32)
    )
    return (
        codes.reshape(-1, len(labels)),
        labels,
        row_seeds,
        np.zeros(len(labels), np.float32),
    )


def add_trees(block: Block, trees: Sequence[MarginUpdates]) -> Block:
    """Return the block with each tree's leaf values added to the row margins."""
    codes, labels, row_seeds, margins = block
    return codes, labels, row_seeds, _update_margins(codes, margins, trees)


def _update_margins(
    codes: np.ndarray, margins: np.ndarray, trees: Sequence[MarginUpdates]
) -> np.ndarray:
    for splits, leaf_values in trees:
        right_children = [[] for _ in range(len(leaf_values).bit_length() - 1)]
        for node in splits:
            right_children[node.bit_length() - 1].append(2 * node + 1)
        margins = margins + leaf_values.take(
            _compute_node_membership(codes, splits, right_children)
        )
    return margins


def _compute_node_membership(
    codes: np.ndarray, splits: Splits, node_groups: Sequence[Sequence[int]]
) -> np.ndarray:
    """Return a bitmask per row with one bit per group, set if the row reaches any node in that group.

    The first group is the most significant bit. Each node's rows are tracked as a bitmap, and
    comparisons are cached across splits with the same feature and threshold.
    """

    @cache
    def get_bins(feature: int) -> np.ndarray:
        code_idx, shift = _place(feature, len(codes))
        return (codes[code_idx] >> shift).astype(np.uint8) & BINS - 1

    goes_left = cache(
        lambda feature, threshold: np.packbits(get_bins(feature) <= threshold)
    )
    membership = np.zeros(codes.shape[1], np.min_scalar_type(2 ** len(node_groups) - 1))
    bitmaps = {1: np.full((len(membership) + 7) // 8, 0xFF, np.uint8)}
    for node, split in sorted(splits.items()):
        left = bitmaps[node] & goes_left(*split)
        bitmaps[2 * node], bitmaps[2 * node + 1] = left, bitmaps[node] ^ left
    for group in node_groups:
        membership += membership + np.unpackbits(
            reduce(np.bitwise_or, map(bitmaps.get, group)), count=len(membership)
        )
    return membership


def probabilities(
    batches: Iterable[pa.RecordBatch], fits: Mapping[int, Sequence[MarginUpdates]]
) -> Iterator[pa.RecordBatch]:
    """Score ``pack_blocks`` output with each model, yielding trial, label and positive-class probability per row."""
    for batch in batches:
        for codes, labels, _, margins in map(
            unpack, zip(*batch.to_pydict().values(), strict=True)
        ):
            for trial, trees in fits.items():
                scores = 1 - 1 / (
                    1 + np.exp(2 * _update_margins(codes, margins, trees))
                )
                yield pa.record_batch(
                    {
                        "trial": np.full(len(labels), trial),
                        "label": labels,
                        "probability": scores,
                    }
                )


def losses(
    block: Block, trees: Sequence[MarginUpdates], positive_weight: float
) -> np.ndarray:
    """Return the block's total sample weight, followed by its weighted logistic loss sum after each tree."""
    codes, labels, _, margins = block
    weights = np.where(labels == 1, positive_weight, 1.0)
    slopes = 2.0 - 4 * labels
    sums = [weights.sum()]
    for tree in trees:
        margins = _update_margins(codes, margins, [tree])
        errors = slopes * margins
        sums.append(
            2
            * (
                weights * (np.maximum(errors, 0) + np.log1p(np.exp(-np.abs(errors))))
            ).sum()
        )
    return np.array(sums)


def freeze_imports(blocks: Iterable[Block]) -> Iterable[Block]:
    """Exclude the Python worker's imports from garbage collection and return ``blocks`` unchanged.

    Workers run GC after every task, and scanning imported libraries takes about as long as building
    one tree level. Objects created later are collected as usual.
    """
    if len(gc.get_objects()) > MAX_WATCHED_OBJECTS:
        gc.collect()
        gc.freeze()
    return blocks


def histograms(
    blocks: Iterable[Block],
    n_features: int,
    splits: Splits,
    nodes: Sequence[int],
    share: float,
    salt: int,
    pending: Sequence[MarginUpdates] = (),
) -> Iterator[np.ndarray]:
    """Yield one histogram array of shape (node, label, feature, bin) over a sample of the rows.

    ``share`` is the sampling fraction, and ``salt``, which must be odd, determines the sample. The real
    part sums the logistic loss residuals and the imaginary part counts the rows. Both are packed so that
    one addition updates them for two features. ``pending`` trees have not been applied to the margins yet.
    """
    pair_hists = np.zeros(((n_features + 1) // 2, len(nodes) * 2 * BINS**2), np.int64)
    n_buffered = 0
    total = 0
    index_dtype = np.min_scalar_type(pair_hists.shape[1] - 1)
    # Group the nodes so that a row's membership bits encode its 1-based index in ``nodes``, or 0 if it reaches none.
    bits = reversed(range(len(nodes).bit_length()))
    node_groups = [
        [node for idx, node in enumerate(nodes, 1) if idx >> bit & 1] for bit in bits
    ]
    for codes, labels, row_seeds, margins in blocks:
        is_sampled = row_seeds * np.uint32(salt) <= int(share * (2**32 - 1))
        node_idx = _compute_node_membership(codes, splits, node_groups)
        [rows] = (is_sampled & (node_idx > 0)).nonzero()
        if n_buffered + len(rows) >= HISTOGRAM_BATCH_ROWS:
            total = total + _to_feature_histograms(pair_hists)
            n_buffered = 0
            pair_hists.fill(0)
        n_buffered += len(rows)
        sample_codes, labels, margins, node_idx = (
            arr.take(rows, axis=-1) for arr in (codes, labels, margins, node_idx)
        )
        residuals = 2 * (
            2 * labels - 1 - np.tanh(_update_margins(sample_codes, margins, pending))
        )
        packed_stats = (
            np.rint(residuals / RESIDUAL_STEP).astype(np.int64) * HISTOGRAM_BATCH_ROWS
            + 1
        )
        offsets = (
            (node_idx.astype(index_dtype) - 1) * 2 + labels.view(np.uint8)
        ) * BINS**2
        for hist, bin_pair in zip(
            pair_hists, _encode_bin_pairs(sample_codes), strict=False
        ):
            np.add.at(hist, (offsets + bin_pair).astype(np.intp), packed_stats)
    yield np.moveaxis((total + _to_feature_histograms(pair_hists))[:n_features], 0, 2)


def _to_feature_histograms(pair_hists: np.ndarray) -> np.ndarray:
    """Convert packed feature-pair histograms to complex sums of shape (feature, node, label, bin)."""
    grids = pair_hists.reshape(len(pair_hists), -1, 2, BINS, BINS)
    packed_stats = np.stack([grids.sum(axis=3), grids.sum(axis=4)], axis=1).reshape(
        2 * len(pair_hists), -1, 2, BINS
    )
    quantised_sums, counts = np.divmod(packed_stats, HISTOGRAM_BATCH_ROWS)
    return quantised_sums * RESIDUAL_STEP + counts * 1j
