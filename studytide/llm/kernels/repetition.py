"""Compute repetition metrics within each text using a word-level suffix array."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from studytide.llm.kernels.arrays import (
    build_byte_mask,
    count_between,
    flatten_texts,
    ragged_indices,
    run_starts,
    split_words,
)

WHITE_SPACE = build_byte_mask(b" \t\n\v\f\r")
SYMBOLS = build_byte_mask(b"#*$%&|<>")
MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_repeat_spans",
    "covered_chars",
    "longest_repeat",
)
WINDOW_WORDS = 3


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort the suffixes by prefix doubling, re-sorting only ties. The last symbol must be unique."""
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = np.zeros(size, np.int64)
    tied, keys, step = np.arange(size), symbols, 1
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = suffix_array[tied] = suffix_array[tied][key_order]
        is_group_start = run_starts(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        still_tied = ~(is_group_start & np.roll(is_group_start, -1))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + step]
        step = 2 * step
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor in ``suffix_array``.

    Only pairs preceded by different symbols are compared. Every other LCP is one less than the LCP at
    the previous text position, which keeps the cost at O(n log n) even for highly repetitive text.
    """
    previous = np.empty_like(suffix_array)
    previous[suffix_array] = np.concatenate([suffix_array[:1], suffix_array[:-1]])
    active = np.flatnonzero(
        (symbols == symbols[previous]) & (np.roll(symbols, 1) != symbols[previous - 1])
    )
    match_end, width = np.arange(len(symbols)), 2
    while len(active):
        positions = match_end[active, None] + np.arange(width)
        previous_positions = positions + (previous[active] - active)[:, None]
        is_equal = symbols.take(positions, mode="clip") == symbols.take(
            previous_positions, mode="clip"
        )
        all_equal = is_equal.all(axis=1)
        match_end[active] += np.where(all_equal, width, is_equal.argmin(axis=1))
        width = min(2 * width, 1 + len(symbols) // len(active))
        active = active[all_equal]
    return np.maximum.accumulate(match_end)[suffix_array] - suffix_array


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends, both ascending, of repeated substrings not contained in a longer repeat.

    The innermost LCP interval around a suffix gives the longest repeat that starts there. It is
    maximal unless the repeat that starts one symbol earlier ends at the same position.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    ends = np.empty_like(suffix_array)
    ends[suffix_array] = suffix_array + np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero(run_starts(ends) & (ends > np.arange(len(ends))))
    return starts, ends[starts]


def measure(texts: pa.Array, min_repeat_words: int) -> pa.StructArray:
    """Compute the metrics listed in ``MEASURES`` for each text."""
    data, offsets = flatten_texts(texts)
    words = split_words(texts, WHITE_SPACE)
    word_bytes, word_offsets = flatten_texts(words.values)
    n_words = np.diff(words.first)

    # Give each text its own sentinel and a disjoint alphabet so that the batch can share one suffix array.
    text_indices, _ = ragged_indices(n_words + 1)
    word_ids = np.insert(
        words.values.dictionary_encode().indices.to_numpy() + 1, words.first[1:], 0
    )
    n_chars = np.insert(
        np.diff(word_offsets) - count_between(word_bytes >> 6 == 2, word_offsets),
        words.first[1:],
        0,
    )
    char_offsets = np.cumsum(n_chars) - n_chars
    starts, ends = find_maximal_repeats(text_indices * len(word_ids) + word_ids)

    def sum_by_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[positions], values, len(texts)).astype(np.int64)

    window_starts, window_ends = _merge_intervals(starts, ends, WINDOW_WORDS)
    span_starts, span_ends = _merge_intervals(starts, ends, min_repeat_words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices[starts], ends - starts)
    columns = [
        n_words,
        sum_by_text(np.arange(len(n_chars)), n_chars),
        count_between(SYMBOLS[data], offsets),
        _count_duplicate_lines(texts),
        sum_by_text(window_starts, window_ends - window_starts),
        sum_by_text(span_starts, np.ones(len(span_starts))),
        sum_by_text(span_starts, char_offsets[span_ends] - char_offsets[span_starts]),
        longest_repeat,
    ]
    return pa.StructArray.from_arrays(columns, MEASURES)


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    long_enough = ends - starts >= min_length
    starts = starts[long_enough]
    ends = ends[long_enough]
    is_interval_start = starts > np.concatenate([[-1], ends])[:-1]
    return starts[is_interval_start], ends[np.roll(is_interval_start, -1)]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(pc.fill_null(texts.cast(pa.large_binary()), b""), b"\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    pairs = np.sort(text_indices << 32 | line_ids)
    return np.bincount(pairs[~run_starts(pairs)] >> 32, minlength=len(texts))
