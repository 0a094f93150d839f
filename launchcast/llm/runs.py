"""Reading key-sorted Arrow batches as runs of whole groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 100_000) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows that never split a group of equal ``key`` values.

    ``batches`` are sorted by the integer column ``key``. Only the last table may be smaller;
    a group larger than ``rows`` comes whole.
    """
    held: list[pa.RecordBatch] = []
    size, last = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if size >= rows and keys[-1] != last:
            start = int(np.searchsorted(keys, last, side="right"))
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held, size, batch = [], 0, batch.slice(start)
        held.append(batch)
        size, last = size + batch.num_rows, keys[-1]
    if held:
        yield pa.Table.from_batches(held)
