"""Vectorized pre-tokenization: split a batch of texts into the pieces that BPE encodes separately.

The pieces are the matches of ``SPLIT_PATTERN``. A piece boundary depends only on the classes of a few
nearby characters, so array operations find the boundaries several times faster than regex matching.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martworks.llm.arrays import offsets

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_WHITE, _LETTER, _NUMBER, _SIGN = 1, 2, 3, 4
# Arrow treats these four separators as whitespace, but the pattern does not.
_SEPARATORS = range(0x1C, 0x20)


def split_pieces(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """Return all pieces in order as UTF-8, and the offset of each text's first piece followed by the end offset."""
    joined = "".join(texts)
    text_offsets = offsets([len(text) for text in texts])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<i4")
    char_classes = _classify_characters(code_points)
    is_whitespace = char_classes == _WHITE
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_offsets] = True

    is_start = is_text_boundary.copy()
    is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # The last whitespace character before a word starts a new piece. If it is a space, the piece includes the word.
    is_start[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True

    data = joined.encode()
    piece_starts = np.flatnonzero(is_start)
    byte_offsets = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) >> 6 != 0b10)
    buffers = [None, pa.py_buffer(byte_offsets[piece_starts]), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(piece_starts) - 1, buffers
    ), np.searchsorted(piece_starts, text_offsets)


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    class_lookup[code_points] = _SIGN
    unique_codes = np.setdiff1d(np.flatnonzero(class_lookup), _SEPARATORS)
    chars = pa.array([chr(code) for code in unique_codes], pa.string())
    for char_class, predicate in (
        (_WHITE, "utf8_is_space"),
        (_LETTER, "utf8_is_alpha"),
        (_NUMBER, "utf8_is_numeric"),
    ):
        class_lookup[
            unique_codes[
                pc.call_function(predicate, [chars]).to_numpy(zero_copy_only=False)
            ]
        ] = char_class
    return class_lookup[code_points]
