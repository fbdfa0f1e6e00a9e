"""Arrow batches cut to pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def by_size(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` with at most ``most_bytes`` of text in ``column`` at a time.

    A row whose text alone is longer comes by itself, so memory follows the longest text and
    not the number of texts in a batch.
    """
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = done = 0
    while at < batch.num_rows:
        end = max(int(np.searchsorted(ends, done + most_bytes, "right")), at + 1)
        yield batch.slice(at, end - at)
        at, done = end, int(ends[end - 1])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space of all ``texts``, text after text, and how many each has."""
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    split = pc.ascii_split_whitespace(trimmed)
    offsets = split.offsets.to_numpy()
    flat = split.flatten()
    empty = pc.equal(trimmed, "").to_numpy(zero_copy_only=False)
    if not empty.any():
        return flat, np.diff(offsets)
    # an empty text is split into one empty word, which does not count
    return flat.filter(pc.not_equal(flat, "")), np.where(empty, 0, np.diff(offsets))
