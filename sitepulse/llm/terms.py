"""Hashes of the terms of whole texts, computed over Arrow arrays with numpy.

A term is a run of letters, digits and characters beyond ASCII; only A-Z are
lower-cased. Memory for a text beyond its hashes is bounded, however long it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from sitepulse.llm.batches import text_buffer
from sitepulse.llm.shingles import word_hashes

# The same terms as a regular expression.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PIECE_BYTES = 1 << 20

_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all terms, and where each text's terms begin; null counts as empty.

    The second result has one more entry than there are texts.
    """
    data, offsets = text_buffer(texts)
    if len(data) <= PIECE_BYTES or len(texts) > 1:
        return word_hashes(_SPACED[data], offsets)
    spaced = _SPACED[data].tobytes()
    found, start = [], 0
    while start < len(spaced):
        # A piece ends between terms.
        end = spaced.find(b" ", start + PIECE_BYTES)
        end = len(spaced) if end < 0 else end
        piece = np.frombuffer(spaced, np.uint8, end - start, start)
        found.append(word_hashes(piece, np.array([0, end - start]))[0])
        start = end
    terms = np.concatenate(found)
    return terms, np.array([0, len(terms)])
