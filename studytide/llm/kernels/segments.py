"""Split texts into short segments so that identical byte windows fall in segments with the same key.

A window's anchor is its minimizer, the fixed-size substring with the smallest hash, so it depends only
on the window's content. A segment is a run of consecutive windows sharing an anchor, which starts at byte
offset ``lead`` in the segment. Every window belongs to exactly one segment. Periodic text produces long runs
of identical segments; only the first two are kept, and the second's ``further`` counts the bytes the rest add.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from studytide.llm.kernels.arrays import (
    iter_chunks,
    flatten_texts,
    ragged_indices,
    run_starts,
)
from studytide.llm.kernels.collection_bwt import sorted_suffixes

SCAN_WINDOWS = 1 << 16
COLLECTION_SEGMENTS = 1 << 13
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEGMENT_SCHEMA = pa.schema(
    {
        "doc_key": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int32(),
        "key": pa.int64(),
        "lead": pa.int16(),
        "further": pa.int32(),
        "digest": pa.binary(),
        "content": pa.binary(),
    }
)

Batches = Iterable[pa.RecordBatch]


def locate(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the position, key and size of every segment in each ``text``, without its content."""
    for batch in batches:
        data, offsets = flatten_texts(batch["text"])
        boundaries = np.unique(np.concatenate([offsets, offsets - window + 1]))
        for base in range(0, len(data) - window + 1, SCAN_WINDOWS):
            anchors, hashes = _find_anchors(
                data[base : base + SCAN_WINDOWS + window - 1], window
            )
            is_start = run_starts(anchors)
            is_start[
                boundaries[
                    slice(*np.searchsorted(boundaries, [base, base + len(anchors)]))
                ]
                - base
            ] = True
            starts = np.flatnonzero(is_start)
            sizes = np.diff(starts, append=len(anchors)) + window - 1
            rows = np.searchsorted(offsets, base + starts, "right") - 1
            within_text = base + starts + window <= offsets[rows + 1]
            starts = starts[within_text]
            sizes = sizes[within_text]
            rows = rows[within_text]
            keys = hashes[anchors[starts]].view(np.int64)
            anchor_offsets = anchors[starts] - starts
            collapsed_bytes = _collapse_periodic_segments(
                data, base + starts, sizes, window, rows, keys
            )
            columns = {
                "doc_key": batch["doc_key"].take(rows),
                "text_hash": batch["text_hash"].take(rows),
                "start": (base + starts - offsets[rows]).astype(np.int32),
                "key": keys,
                "lead": anchor_offsets.astype(np.int16),
                "further": collapsed_bytes,
                "size": sizes.astype(np.int16),
            }
            yield pa.record_batch(columns).filter(collapsed_bytes >= 0)


def cut(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Extract the content of the segments listed in ``wanted`` from each ``text``."""
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            yield _segment_batch(
                (
                    doc | span,
                    span["start"],
                    span["key"],
                    span["lead"],
                    doc["text"][span["start"] : span["end"]],
                )
                for doc in batch[chunk].to_pylist()
                for span in doc["wanted"]
            )


def narrow(batches: Batches, window: int, band: int) -> Iterator[pa.RecordBatch]:
    """Split segments into bands of windows by distance to the anchor, and assign finer-grained keys.

    The new key is a hash of the bytes shared by all ``band`` possible windows in a band.
    """

    def split_into_bands(segment: dict) -> Iterator[tuple]:
        content = segment["content"]
        anchor_offset = segment["lead"]
        for band_end in range(anchor_offset, -1, -band):
            first = max(band_end - band + 1, 0)
            last = min(band_end, len(content) - window)
            if first <= last:
                key = (
                    xxh3_64_intdigest(
                        content[band_end : band_end - band + 1 + window],
                        anchor_offset - band_end,
                    )
                    - 2**63
                )
                yield segment, segment[
                    "start"
                ] + first, key, anchor_offset - first, content[first : last + window]

    for batch in batches:
        for chunk in iter_chunks(batch["content"]):
            yield _segment_batch(
                row
                for segment in batch[chunk].to_pylist()
                for row in split_into_bands(segment)
            )


def find_repeats(
    batches: Batches, window: int, folder: str
) -> Iterator[pa.RecordBatch]:
    """Yield the byte range covered by each segment's repeated windows. Segments must be distinct and sorted by key."""
    for collection in _rebatch_by_key(batches):
        data, offsets = flatten_texts(collection["content"])
        is_repeated = _flag_repeated_windows(
            data, offsets, collection["lead"].to_numpy(), window, folder
        )
        duplicate_rows = np.flatnonzero(collection["copies"].to_numpy() > 1)
        is_repeated[offsets[duplicate_rows]] = is_repeated[
            offsets[duplicate_rows + 1] - window
        ] = True

        # All windows in a segment overlap at the anchor, so the first and last repeats bound a contiguous range.
        starts = np.flatnonzero(is_repeated)
        bounds = np.searchsorted(starts, offsets)
        rows = np.flatnonzero(np.diff(bounds))
        yield pa.record_batch(
            {
                "digest": collection["digest"].take(rows),
                "first": (starts[bounds[rows]] - offsets[rows]).astype(np.int32),
                "stop": (starts[bounds[rows + 1] - 1] + window - offsets[rows]).astype(
                    np.int32
                ),
            }
        )


def _flag_repeated_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    anchor_offsets: np.ndarray,
    window: int,
    folder: str,
) -> np.ndarray:
    """Flag the start of every window that occurs more than once in a collection of segments.

    Bytes are packed into symbols aligned to the anchor, so identical windows are split identically.
    Each window then consists of whole symbols, matched using the LCP array, plus one symbol's worth of
    unaligned bytes across its two ends, which are compared within each LCP interval.
    """
    width = max(size for size in range(1, 9) if window % size == 0 and size < window)
    words = _sliding_uint64_view(data)
    alignment = anchor_offsets % width
    n_symbols = (np.diff(offsets) - alignment) // width
    rows, symbol_idx = ragged_indices(n_symbols + 1)
    positions = (offsets[:-1] + alignment)[rows] + symbol_idx * width
    is_symbol = symbol_idx < n_symbols[rows]
    symbols = np.zeros(len(rows), np.int32)
    symbols[is_symbol] = (
        1
        + np.unique(
            words[positions[is_symbol]] & _low_bytes_mask(width), return_inverse=True
        )[1]
    )

    _, lcp, suffixes = map(
        np.concatenate, zip(*sorted_suffixes(symbols, folder), strict=True)
    )
    extends_interval = lcp >= window // width - 1
    in_interval = extends_interval | np.roll(extends_interval, -1)
    suffixes = suffixes[in_interval]
    intervals = np.cumsum(~extends_interval)[in_interval]
    positions = positions[suffixes]
    min_start = offsets[rows[suffixes]]
    max_start = offsets[rows[suffixes] + 1] - window

    is_repeated = np.zeros(len(data), bool)
    for prefix_len in range(width):
        in_bounds = (positions - prefix_len >= min_start) & (
            positions - prefix_len <= max_start
        )
        starts = positions[in_bounds] - prefix_len
        head_mask = _low_bytes_mask(prefix_len)
        unaligned = words[starts] & head_mask | words[starts + window - width] & (
            _low_bytes_mask(width) ^ head_mask
        )
        order = np.lexsort((unaligned, intervals[in_bounds]))
        is_duplicate = ~(
            run_starts(intervals[in_bounds][order]) | run_starts(unaligned[order])
        )
        is_repeated[starts[order][is_duplicate | np.roll(is_duplicate, -1)]] = True
    return is_repeated


def _collapse_periodic_segments(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, window: int, *group_keys
) -> np.ndarray:
    """Return each segment's ``further`` byte count, or -1 if collapsed into a duplicate with equal ``group_keys``."""
    collapsed_bytes = np.zeros(len(starts), np.int32)
    group_starts = np.flatnonzero(
        np.logical_or.reduce([run_starts(column) for column in (sizes, *group_keys)])
    )
    counts = np.diff(group_starts, append=len(starts))
    for first, count in zip(
        group_starts[counts > 2].tolist(), counts[counts > 2].tolist(), strict=True
    ):
        period = sizes[first] - window + 1
        text = data[starts[first] : starts[first] + count * period + window - 1]
        if np.array_equal(text[period:], text[:-period]):
            collapsed_bytes[first + 1], collapsed_bytes[first + 2 : first + count] = (
                count - 2
            ) * period, -1
    return collapsed_bytes


def _find_anchors(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each window's anchor and the hash of the substring at each position."""
    anchor_size = 1 << max((window // 3).bit_length() - 1, 0)
    span = min(anchor_size, 8)
    hashes = (_sliding_uint64_view(data) & _low_bytes_mask(span)) * _HASH_MULTIPLIER
    while span < anchor_size:
        left = hashes[:-span]
        hashes = (left ^ left >> np.uint64(29)) * _HASH_MULTIPLIER + hashes[span:]
        span = 2 * span

    minimizers = hashes & ~_low_bytes_mask(4) | np.arange(len(hashes), dtype=np.uint64)
    span, n_candidates = 1, window - anchor_size + 1
    while span < n_candidates:
        step = min(span, n_candidates - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step
    return (minimizers[: len(data) - window + 1] & _low_bytes_mask(4)).view(
        np.int64
    ), hashes


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as little-endian integers that overlap in memory."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def _low_bytes_mask(n_bytes: int) -> np.uint64:
    return np.uint64(256**n_bytes - 1)


def _segment_batch(segments: Iterable[tuple]) -> pa.RecordBatch:
    rows = [
        (
            source["doc_key"],
            source["text_hash"],
            start,
            key,
            anchor_offset,
            source["further"],
            sha256(content).digest()[:16],
            content,
        )
        for source, start, key, anchor_offset, content in segments
    ]
    return pa.record_batch(list(zip(*rows, strict=True)), schema=_SEGMENT_SCHEMA)


def _rebatch_by_key(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Regroup key-sorted rows into batches of about ``COLLECTION_SEGMENTS`` rows without splitting any key."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        while len(rows) > COLLECTION_SEGMENTS:
            keys = rows["key"].to_numpy()
            stop = np.searchsorted(keys, keys[COLLECTION_SEGMENTS - 1], "right")
            if stop == len(rows):
                break
            yield rows[:stop]
            rows = rows[stop:]
        pending = [rows]
    yield from filter(len, pending)
