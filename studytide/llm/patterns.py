"""Plan sequence packing from a chunk length histogram using non-negative least squares (Krell et al., 2021).

The sizes of the histogram and the plan are bounded by the sequence length, regardless of the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

LENGTH_BUCKETS = 256
MAX_CHUNKS_PER_PATTERN = 4


class PackingLayout(NamedTuple):
    """A layout shared by ``count`` sequences, given as ``runs`` of (chunk length, number of chunks)."""

    runs: tuple[tuple[int, int], ...]
    count: int


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[PackingLayout]:
    """Return layouts of at most ``capacity`` tokens that pack exactly the chunks in ``histogram`` (length to count).

    Lengths are rounded up into buckets, and each combination of a few buckets that fills a sequence is
    a pattern. Pattern counts are fitted to the bucket counts and rounded down. The remaining chunks
    are packed using best-fit decreasing.
    """
    n_buckets = min(LENGTH_BUCKETS, capacity)
    remaining = +Counter(histogram)
    edges = [bucket * capacity // n_buckets for bucket in range(n_buckets + 1)]
    bucket_lengths = [
        range(0),
        *(range(upper, lower, -1) for lower, upper in pairwise(edges)),
    ]
    patterns = enumerate_patterns(n_buckets, MAX_CHUNKS_PER_PATTERN)
    pattern_counts = solve_pattern_counts(
        patterns,
        np.array(
            [sum(remaining[n] for n in lengths) for lengths in bucket_lengths], float
        ),
    )
    layouts = []
    for index, count in sorted(pattern_counts.items()):
        layouts += _fill_pattern(
            [bucket_lengths[bucket] for bucket in patterns[index] if bucket],
            int(count + 1e-6),
            remaining,
            capacity,
        )
    return _pack_best_fit(layouts, +remaining, capacity)


@cache
def enumerate_patterns(total: int, most_parts: int) -> np.ndarray:
    """Return all integer partitions of ``total`` into at most ``most_parts`` parts, one per zero-padded row."""

    def generate_partitions(
        remaining: int, n_parts: int, max_part: int
    ) -> Iterator[tuple[int, ...]]:
        if n_parts == 1:
            yield (remaining,)
            return
        for first in range(min(remaining, max_part), -(-remaining // n_parts) - 1, -1):
            yield from (
                (first, *rest)
                for rest in generate_partitions(remaining - first, n_parts - 1, first)
            )

    return np.array(list(generate_partitions(total, most_parts, total)))


def solve_pattern_counts(patterns: np.ndarray, counts: np.ndarray) -> dict[int, float]:
    """Minimise ``|A x - counts|`` for ``x >= 0`` using the Lawson-Hanson active set method.

    Returns the positive entries of ``x``, keyed by pattern index. Column ``p`` of ``A`` counts the
    length buckets in pattern ``p``; bucket 0 is padding and is excluded from the fit. The solution
    uses no more patterns than there are buckets, which keeps the rounding loss small.
    """
    scale = max(counts.max(), 1.0)
    target = residual = counts[1:] / scale
    selected = np.zeros(0, int)
    columns = np.zeros((len(target), 0))
    x = np.zeros(0)
    while True:
        gradient = np.concatenate([[0], residual])[patterns.T].sum(axis=0)
        best = gradient.argmax()
        if gradient[best] <= 1e-10:
            break
        column = np.bincount(patterns[best], minlength=len(counts))[1:]
        selected = np.append(selected, best)
        columns = np.column_stack([columns, column])
        x = np.append(x, 0.0)
        while (
            unconstrained := np.linalg.solve(columns.T @ columns, columns.T @ target)
        ).min() < 0:
            # Step towards the unconstrained optimum until a count reaches zero, then drop that pattern.
            step_sizes = np.divide(
                x,
                x - unconstrained,
                out=np.full(len(x), np.inf),
                where=unconstrained < 0,
            )
            keep_mask = np.arange(len(x)) != step_sizes.argmin()
            selected = selected[keep_mask]
            columns = columns[:, keep_mask]
            x = (x + step_sizes.min() * (unconstrained - x))[keep_mask]
        x = unconstrained
        prev_residual = residual
        residual = target - columns @ unconstrained
        if residual @ residual >= prev_residual @ prev_residual:
            break
    return dict(zip(selected.tolist(), (x * scale).tolist(), strict=True))


def _fill_pattern(
    pattern: list[range], n_sequences: int, remaining: Counter, capacity: int
) -> Iterator[PackingLayout]:
    """Yield layouts for up to ``n_sequences`` instances of a bucket pattern, consuming chunks from ``remaining``.

    The last chunk may exceed its bucket's upper bound by using the space left over from rounding up the others.
    """
    while n_sequences:
        runs, free_space = Counter(), capacity
        for position, lengths in enumerate(pattern, 1):
            candidates = (
                lengths
                if position < len(pattern)
                else range(free_space, lengths.stop, -1)
            )
            length = next(
                (length for length in candidates if remaining[length] > runs[length]),
                None,
            )
            if length is None:
                return
            runs[length] += 1
            free_space -= length
        count = min(
            n_sequences,
            *(remaining[length] // n_chunks for length, n_chunks in runs.items()),
        )
        remaining.subtract(
            {length: n_chunks * count for length, n_chunks in runs.items()}
        )
        n_sequences -= count
        yield PackingLayout(tuple(runs.items()), count)


def _pack_best_fit(
    layouts: list[PackingLayout], remaining: Counter, capacity: int
) -> list[PackingLayout]:
    """Pack the remaining chunks using best-fit decreasing, batching sequences that share a layout."""

    def get_free_space(layout: PackingLayout) -> int:
        return capacity - sum(length * n_chunks for length, n_chunks in layout.runs)

    layouts = sorted(
        [*layouts, PackingLayout((), remaining.total())], key=get_free_space
    )
    for length, n_remaining in sorted(remaining.items(), reverse=True):
        while n_remaining:
            best_fit = layouts.pop(bisect_left(layouts, length, key=get_free_space))
            n_chunks = min(get_free_space(best_fit) // length, n_remaining)
            count = min(best_fit.count, n_remaining // n_chunks)
            n_remaining -= count * n_chunks
            insort(
                layouts,
                PackingLayout((*best_fit.runs, (length, n_chunks)), count),
                key=get_free_space,
            )
            if count < best_fit.count:
                insort(
                    layouts,
                    PackingLayout(best_fit.runs, best_fit.count - count),
                    key=get_free_space,
                )
    return [layout for layout in layouts if layout.runs]
