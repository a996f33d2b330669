"""Word splitting and batch helpers shared by the text operators.

Texts are handled as UTF-8 bytes: ASCII rules (lower-casing A-Z, separators)
then need no decoding, and every byte sequence a text column can hold works.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4 << 20

#: ASCII letters and digits and all non-ASCII bytes stay, A-Z in lower case; the rest separates.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def alnum_words(text: bytes | None) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return text.lower().split() if text else []


def chunks(
    batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cuts record batches so that each holds about ``limit`` bytes of text (at least one row).

    Yields the rows together with their texts as bytes. Memory in a task thus
    follows the limit or the longest single text, not the number of rows.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.binary())
        sizes = np.array([len(x) if x is not None else 0 for x in column.to_pylist()]) \
            if column.nbytes > limit else np.zeros(len(column), dtype=np.int64)
        block = np.cumsum(sizes) // limit
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(column)]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start), column.slice(start, end - start).to_pylist()
