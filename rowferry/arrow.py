"""Taking values out of Arrow batches inside tasks."""

from collections.abc import Iterable, Iterator

import pyarrow as pa


def to_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The batches' rows as tuples of plain Python values."""
    for batch in batches:
        yield from zip(*map(_to_pylist, batch.columns))


def _to_pylist(values: pa.Array) -> list:
    """What `to_pylist` gives, but several times faster for text and numbers."""
    if pa.types.is_string(values.type):
        return values.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_integer(values.type) or pa.types.is_floating(values.type):
        numbers = values.fill_null(0).to_numpy().astype(object)
        numbers[values.is_null().to_numpy(zero_copy_only=False)] = None
        return numbers.tolist()
    return values.to_pylist()
