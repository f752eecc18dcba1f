"""Pre-tokenization for byte-level BPE: split texts into the words within which merges apply.

Whether a match of the split pattern starts at a position depends only on a few nearby characters.
All word boundaries in a batch can therefore be found by vectorized comparisons of character
classes, without running the regex on each text.
"""

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from cropsky.llm.arrays import sizes_to_offsets
from cropsky.llm.texts import Words

# The split pattern of the 50k byte-level vocabularies, its contractions and its character classes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
CLASS_PATTERN = r"(\s)|(\p{L})|(\p{N})|(.)"
WHITE_SPACE = 1


def split_by_pattern(texts: pa.Array) -> Words:
    """Split each text into matches of ``SPLIT_PATTERN``. Texts must be non-null, valid UTF-8."""
    text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    lookahead_padding = bytes(max(map(len, CONTRACTIONS)))
    buffer = b"".join([*texts.cast(pa.binary()).to_pylist(), lookahead_padding])
    offsets = np.flatnonzero(
        _match_start_mask(buffer, text_offsets)[: text_offsets[-1] + 1]
    ).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(buffer)
    )
    encoded = words.dictionary_encode()
    return Words(
        np.diff(np.searchsorted(offsets, text_offsets)),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def _match_start_mask(buffer: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a match, usually where the character class changes."""
    data = np.frombuffer(buffer, np.uint8)
    classes = _classify_bytes(buffer)
    is_text_start = np.zeros(len(data), bool)
    is_text_start[text_offsets] = True
    is_start = is_text_start.copy()
    is_start[1:] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, it prefixes the word.
    last_space = np.flatnonzero(
        (classes[:-1] == WHITE_SPACE) & is_start[1:] & ~is_text_start[1:]
    )
    is_start[last_space + 1] = data[last_space] != ord(" ")
    while (is_continuation := data[last_space] >> 6 == 0b10).any():
        last_space -= is_continuation
    is_start[last_space] = True

    # A contraction is only recognized when its apostrophe starts a match.
    apostrophes = np.flatnonzero((data == ord("'")) & is_start)
    for _, *suffix in CONTRACTIONS:
        indices = apostrophes[:, None] + np.arange(1, len(suffix) + 1)
        indices = indices[
            ((data[indices] == suffix) & ~is_text_start[indices]).all(axis=1)
        ]
        is_start[indices] = False
        is_start[indices[:, -1] + 1] = True
    return is_start


def _classify_bytes(buffer: bytes) -> np.ndarray:
    """Return, for each byte, the class of the UTF-8 character it belongs to."""
    data = np.frombuffer(buffer, np.uint8)
    classes = np.frombuffer(
        buffer.translate(_classify_code_points(range(256)).tobytes()), np.uint8
    ).copy()
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    codes, uniques = pd.factorize(code_points)
    utf8_lengths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    classes[non_ascii] = np.repeat(_classify_code_points(uniques)[codes], utf8_lengths)
    return classes


def _classify_code_points(code_points: Iterable[int]) -> np.ndarray:
    """Return the index of the ``CLASS_PATTERN`` capture group that matches each code point."""
    match = regex.compile(CLASS_PATTERN).match
    return np.array(
        [match(chr(code_point)).lastindex for code_point in code_points], np.uint8
    )
