"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a string collection.

Based on Bauer, Cox and Rosone (2013) and Cox, Garofalo, Rosone and Sciortino (2016). Iteration ``j``
inserts the suffix of length ``j`` of every string. It scans the previous iteration's file sequentially
and writes the next one, holding only one block of each in memory.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from studytide.llm.kernels.arrays import run_starts

END = 0
BLOCK_ROWS = 1 << 16
MAX_SYMBOLS = np.iinfo(np.int16).max
_STORED = pa.schema(
    [("symbol", pa.int32()), ("lcp", pa.int16()), ("suffix", pa.int32())]
)


class Block(NamedTuple):
    """Consecutive sorted suffixes, each with its BWT symbol, its LCP with the previous suffix and its start offset."""

    symbol: np.ndarray
    lcp: np.ndarray
    suffix: np.ndarray


class _Edits(NamedTuple):
    """Inserts and LCP updates, sorted by position in the next file. ``suffix`` is -1 for an LCP-only update."""

    place: np.ndarray
    lcp: np.ndarray
    suffix: np.ndarray


def sorted_suffixes(
    symbols: np.ndarray, folder: str, block_rows: int = BLOCK_ROWS
) -> Iterator[Block]:
    """Yield the BWT blocks of ``symbols``, a concatenation of ``END``-terminated strings of positive integers.

    Intermediate files are written to a temporary subfolder of the URI ``folder`` and deleted afterwards.
    """
    filesystem, base_dir = FileSystem.from_uri(folder)
    temp_dir = f"{base_dir}/{uuid.uuid4().hex}"
    filesystem.create_dir(temp_dir)
    try:
        ends = np.flatnonzero(symbols == END)
        edits = _Edits(np.arange(len(ends)), np.zeros(len(ends), np.int16), ends)
        bucket_sizes = np.bincount(symbols[ends], minlength=symbols.max() + 1)
        blocks = [
            Block(
                *(
                    np.zeros(0, arrow_type.to_pandas_dtype())
                    for arrow_type in _STORED.types
                )
            )
        ]
        paths = cycle([f"{temp_dir}/even", f"{temp_dir}/odd"])
        while len(edits.place):
            column = symbols[edits.suffix[edits.suffix >= 0] - 1]
            column = column[column != END]
            np.add.at(bucket_sizes, column, 1)
            lf_mapping, path = _LastToFirst(column, bucket_sizes), next(paths)
            with filesystem.open_output_stream(path) as sink, pa.ipc.new_stream(
                sink, _STORED
            ) as writer:
                for block, is_new in _apply_edits(blocks, edits, symbols):
                    writer.write_table(
                        pa.table(list(block), schema=_STORED),
                        _balanced_block_size(len(is_new), block_rows),
                    )
                    lf_mapping.read(block, is_new)
            blocks, edits = _read_blocks(filesystem, path), lf_mapping.edits()
        yield from blocks
    finally:
        filesystem.delete_dir(temp_dir)


class _LastToFirst:
    """Single-pass LF mapping that finds the position of each newly inserted suffix once extended by one symbol.

    The n-th occurrence of a symbol in the BWT maps to the n-th suffix starting with that symbol. Its
    LCP is one more than the minimum LCP since the symbol's previous occurrence.
    """

    def __init__(self, column: np.ndarray, bucket_sizes: np.ndarray):
        column = np.sort(column)
        distinct_symbols = column[run_starts(column)]
        self.slot = np.full(len(bucket_sizes), -1, np.int32)
        self.slot[distinct_symbols] = np.arange(len(distinct_symbols))
        self.next_place = np.cumsum(bucket_sizes)[distinct_symbols - 1]
        self.least_since = np.full(len(distinct_symbols), -1, np.int16)
        self.last_was_new = np.zeros(len(distinct_symbols), bool)
        self.found: list[_Edits] = []

    def read(self, block: Block, is_new: np.ndarray) -> None:
        slots = self.slot.take(block.symbol)
        rows = np.flatnonzero(slots >= 0)
        packed = np.sort(slots[rows].astype(np.int64) << 32 | rows)
        slots, rows = packed >> 32, packed & 0xFFFFFFFF
        is_first = run_starts(slots)
        is_last = np.roll(is_first, -1)
        present_slots = slots[is_first]

        tail_starts = np.zeros(len(self.next_place), np.int64)
        tail_starts[present_slots] = rows[is_last] + 1
        starts = np.concatenate(
            [np.where(is_first, 0, np.roll(rows, 1) + 1), tail_starts]
        )
        stops = np.concatenate([rows + 1, np.full(len(tail_starts), len(is_new) + 1)])
        min_lcp, tail_min_lcp = np.split(
            _range_minima(np.append(block.lcp, np.int16(MAX_SYMBOLS)), starts, stops),
            [len(rows)],
        )
        min_lcp[is_first] = np.minimum(
            min_lcp[is_first], self.least_since[present_slots]
        )
        self.least_since[present_slots] = MAX_SYMBOLS
        self.least_since = np.minimum(self.least_since, tail_min_lcp)

        index = np.arange(len(rows))
        positions = (
            self.next_place[slots]
            + index
            - np.maximum.accumulate(np.where(is_first, index, 0))
        )
        self.next_place[present_slots] = positions[is_last] + 1

        is_insert = is_new[rows]
        needs_edit = is_insert | np.where(
            is_first, self.last_was_new[slots], np.roll(is_insert, 1)
        )
        self.last_was_new[present_slots] = is_insert[is_last]
        self.found.append(
            _Edits(
                positions[needs_edit],
                min_lcp[needs_edit] + 1,
                np.where(is_insert, block.suffix[rows] - 1, -1)[needs_edit],
            )
        )

    def edits(self) -> _Edits:
        merged = _Edits(*map(np.concatenate, zip(*self.found, strict=True)))
        sort_order = np.argsort(merged.place, kind="stable")
        return _Edits(*(column[sort_order] for column in merged))


def _apply_edits(
    blocks: Iterable[Block], edits: _Edits, symbols: np.ndarray
) -> Iterator[tuple[Block, np.ndarray]]:
    """Apply ``edits`` to ``blocks``, yielding each updated block with a mask of its inserted rows."""
    positions = edits.place[edits.suffix >= 0]
    suffixes = edits.suffix[edits.suffix >= 0]
    old_rows_before = positions - np.arange(len(positions))
    n_read = n_inserted = 0
    for old_block in blocks:
        start = n_read + n_inserted
        n_read += len(old_block.lcp)
        insert_slice = slice(
            n_inserted, np.searchsorted(old_rows_before, n_read, "right")
        )
        n_inserted = insert_slice.stop
        is_old = np.ones(n_read + n_inserted - start, bool)
        rows = positions[insert_slice] - start
        is_old[rows] = False
        block = Block(*(np.empty(len(is_old), column.dtype) for column in old_block))
        for column, old_column in zip(block, old_block, strict=True):
            column[is_old] = old_column
        block.suffix[rows], block.symbol[rows] = (
            suffixes[insert_slice],
            symbols[suffixes[insert_slice] - 1],
        )
        edit_slice = slice(*np.searchsorted(edits.place, [start, n_read + n_inserted]))
        block.lcp[edits.place[edit_slice] - start] = edits.lcp[edit_slice]
        yield block, ~is_old


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each ``values[start:stop]`` using two power-of-two windows, as in a sparse table."""
    minima = np.empty(len(starts), values.dtype)
    levels = (np.frexp(stops - starts)[1] - 1).astype(np.int8)
    for level in range(levels.max(initial=-1) + 1):
        width = 1 << level
        ranges = np.flatnonzero(levels == level)
        minima[ranges] = np.minimum(
            values[starts[ranges]], values[stops[ranges] - width]
        )
        values = np.minimum(values[:-width], values[width:])
    return minima


def _balanced_block_size(n_rows: int, max_block_rows: int) -> int:
    n_blocks = -(-n_rows // max_block_rows)
    return -(-n_rows // n_blocks)


def _read_blocks(filesystem: FileSystem, path: str) -> Iterator[Block]:
    with filesystem.open_input_stream(path) as source:
        for batch in pa.ipc.open_stream(source):
            yield Block(*(column.to_numpy() for column in batch.columns))
