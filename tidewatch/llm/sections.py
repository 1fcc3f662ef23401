"""Rows of one task that belong together, read as a stream."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def sections(batches: Iterable[pa.RecordBatch], key: str, late: str) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Cut batches sorted by ``key`` (integers) and ``late`` (boolean) where either changes.

    Yields key, late and the rows. Long sections come in several pieces, so the late rows of a key can
    be worked off one piece at a time against what was kept of the early ones.
    """
    for batch in batches:
        keys = np.asarray(batch.column(key)) * 2 + np.asarray(batch.column(late).cast(pa.int64()))
        cuts = [*np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            yield int(keys[start]) // 2, bool(keys[start] % 2), batch.slice(start, stop - start)
