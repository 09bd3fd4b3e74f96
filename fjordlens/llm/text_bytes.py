"""Texts of an Arrow column as stretches of bytes that vectorised code can count in."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STRETCH = 1 << 20


def stretches(texts: pa.Array, overlap: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bytes, row of each byte), about a megabyte at a time.

    Every text is followed by one zero byte.  Longer texts come in several
    stretches, each repeating the last ``overlap`` bytes of the one before, so that
    memory is bounded whatever the length and every window of ``overlap + 1`` bytes
    appears exactly once.  Null texts count as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    places = offsets + np.arange(len(offsets))  # with the zero bytes
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(places, places[row] + STRETCH, "right")) - 1)
        if end == row + 1:
            text = np.append(data[offsets[row]:offsets[end]], np.uint8(0))
            for start in range(0, max(1, len(text) - overlap), STRETCH):
                part = text[start:start + STRETCH + overlap]
                yield part, np.full(len(part), row, np.int32)
        else:
            lengths = np.diff(offsets[row:end + 1])
            rows = np.repeat(np.arange(row, end, dtype=np.int32), lengths + 1)
            joined = np.zeros(len(rows), np.uint8)
            last = np.zeros(len(rows), bool)
            last[np.cumsum(lengths + 1) - 1] = True
            joined[~last] = data[offsets[row]:offsets[end]]
            yield joined, rows
        row = end
