"""Small NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd multipliers with well-spread bits: the golden ratio and those of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where groups of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all the ranges, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def change_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before. The first does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def find_runs(marked: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the runs of marked positions. No run leaves its group."""
    edges = np.append(
        np.flatnonzero(change_mask(marked) | change_mask(groups)), len(marked)
    )
    wanted = marked[edges[:-1]]
    return edges[:-1][wanted], edges[1:][wanted]


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that each cost at most the budget plus one item."""
    starts = np.flatnonzero(
        change_mask(sizes_to_offsets(costs)[:-1] // budget)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(costs)])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and the bounds of each. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_to_matrix(values: pa.Array, dtype: type, width: int) -> np.ndarray:
    """Binaries of one length as the rows of a matrix."""
    return to_byte_buffer(values)[0].view(dtype).reshape(-1, width)


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Deal values, in order, into lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Columns of one length as one column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
