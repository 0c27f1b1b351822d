"""Cut an Arrow array of texts or lists into slices that numpy works through in little memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES = 1 << 19
ROWS = 60_000


def chunks(values: pa.Array, size: int = BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of about ``size`` bytes or list items, or of one longer value, with
    their places."""
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    upto = np.cumsum(length(values).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(values):
        end = int(np.searchsorted(upto, (upto[at - 1] if at else 0) + size)) + 1
        end = min(end, len(values), at + ROWS)
        yield at, values.slice(at, end - at)
        at = end
