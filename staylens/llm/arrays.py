"""Small helpers for text columns that reach Python as Arrow arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text worked on at once inside a task. Working memory is a small multiple of this, or of the longest text.
SLICE_BYTES = 4 << 20


def sliced(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a string or list column, each of at most ``size`` bytes or one row."""
    if len(column) == 0:
        return
    width = 1 if pa.types.is_string(column.type) or pa.types.is_binary(column.type) else 4
    ends = offsets_of(column)[1:].astype(np.int64) * width
    start, base = 0, int(offsets_of(column)[0]) * width
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(ends, base + size, side="right")))
        yield column.slice(start, stop - start)
        start, base = stop, int(ends[stop - 1])
    # Python workers outlive their tasks; what this one no longer needs goes back to the machine.
    pa.default_memory_pool().release_unused()


def in_slices(function: Callable[[pa.Array], pa.Array], column: pa.Array, result: pa.DataType, size: int = SLICE_BYTES) -> pa.Array:
    """``function`` over every part of ``column``, joined again."""
    parts = [function(part) for part in sliced(column, size)]
    return pa.concat_arrays(parts) if parts else pa.array([], result)


def offsets_of(column: pa.Array) -> np.ndarray:
    """Offsets of a string, binary or list array into its values, one more than there are rows."""
    if pa.types.is_list(column.type):
        return column.offsets.to_numpy()
    return np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and the offsets of each text's words among them.

    A word is a run of characters other than space, tab, line feed,
    vertical tab, form feed and carriage return. NULL has no words.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    pieces, bounds = split.values, split.offsets.to_numpy()
    real = pc.not_equal(pc.binary_length(pieces), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(real)])
    return pieces.filter(pa.array(real)), before[bounds]


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each pair of neighbouring ``offsets`` (0 for an empty range)."""
    totals = np.concatenate([[0], np.cumsum(values)])
    return totals[offsets[1:]] - totals[offsets[:-1]]


def runs_of(texts: pa.Array, kinds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All runs of bytes of one kind in ``texts``, in order, and the row of each.

    ``kinds`` gives the kind of every byte value: 0 separates runs, and a
    byte of kind 128 or more is always a run of its own.
    """
    texts = pc.fill_null(texts, "")
    offsets = offsets_of(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    ends = offsets - offsets[0]
    kind = kinds[data]
    begins = np.append(True, (kind[1:] != kind[:-1]) | (kind[1:] >= 128))[: len(data)]
    begins[ends[:-1][ends[:-1] < len(data)]] = True
    cuts = np.flatnonzero(begins)
    runs = pa.BinaryArray.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(np.append(cuts, len(data)).astype(np.int32)), pa.py_buffer(data)])
    real = kind[cuts] > 0
    return runs.filter(pa.array(real)), np.searchsorted(ends, cuts[real], side="right") - 1
