"""Working through sorted partitions group by group in bounded pieces."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], least_bytes: int = 1 << 22) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups with the number of each row's group in its table.

    Rows of a group must follow one another. Groups are gathered until ``least_bytes`` are
    reached, so small groups share array operations and memory stays near that size or the
    largest group's.
    """
    waiting, size = [], 0
    for batch in batches:
        if len(batch):
            waiting.append(batch)
            size += batch.nbytes
        if size >= least_bytes:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            group = _numbers(rows, keys)
            full = int(np.searchsorted(group, group[-1]))  # the last group may go on
            if full:
                yield rows.slice(0, full), group[:full]
            rest = rows.slice(full)
            waiting, size = rest.to_batches(), rest.nbytes if full else 0
    if waiting:
        rows = pa.Table.from_batches(waiting).combine_chunks()
        yield rows, _numbers(rows, keys)


def _numbers(rows: pa.Table, keys: list[str]) -> np.ndarray:
    change = np.zeros(len(rows), dtype=bool)
    for key in keys:
        values = rows[key].to_numpy()
        change[1:] |= values[1:] != values[:-1]
    return np.cumsum(change)
