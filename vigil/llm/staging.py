"""Intermediate tables in the shared work folder, and Arrow batch helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

from vigil.session import staged

__all__ = ["per_row", "staged"]


def per_row(
    make_rows: Callable[..., Iterable[tuple]], schema: pa.Schema, flush_rows: int = 5000
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that calls ``make_rows(*row)`` for every input
    row and batches the tuples it yields, at most about ``flush_rows`` at a time."""

    def batches(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) if rows else [[] for _ in schema]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for batch in source:
            # Short slices keep few Python copies of long texts alive at a time.
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                for row in zip(*(column.to_pylist() for column in part.columns)):
                    out.extend(make_rows(*row))
                    if len(out) >= flush_rows:
                        yield batches(out)
                        out = []
        yield batches(out)

    return run
