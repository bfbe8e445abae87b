"""Split texts at guaranteed byte-level tokenizer boundaries so that each distinct fragment is encoded once."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from fareloom.llm.arrays import from_binary, from_list_array, to_binary
from fareloom.llm.words import WHITE_SPACE, byte_mask

# Pre-tokenization pattern that GPT-2-style byte-level tokenizers apply before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are serialized as bytes, in the layout that training jobs memory-map.
ID_TYPE = "<u4"
ID_BYTES = 4

_LETTER = bytes(byte < 128 and chr(byte).isalpha() for byte in range(256))
_NOT_LETTER = bytes(byte < 128 and not chr(byte).isalpha() for byte in range(256))
_VISIBLE = bytes(32 < byte < 127 for byte in range(256))
_BLANK = bytes(chr(byte) in WHITE_SPACE for byte in range(256))

# Characters from U+00C0 to U+07FF take two bytes in UTF-8, and none of them is whitespace.
_VISIBLE_LEAD_BYTE = bytes(0xC3 <= byte <= 0xDF for byte in range(256))
_IS_LATIN_LETTER = np.array(
    [code_point < 0x250 and chr(code_point).isalpha() for code_point in range(0x800)]
).reshape(32, 64)


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return ``SPLIT_PATTERN`` match boundaries where splitting leaves the matches on both sides unchanged."""
    is_visible = byte_mask(data, _VISIBLE)
    is_lead_byte = byte_mask(data, _VISIBLE_LEAD_BYTE)
    ends_visible = is_visible.copy()
    ends_letter = byte_mask(data, _LETTER).copy()
    second_bytes = np.flatnonzero(is_lead_byte) + 1
    ends_visible[second_bytes] = True
    ends_letter[second_bytes] = _IS_LATIN_LETTER[
        data[second_bytes - 1] & 0x1F, data[second_bytes] & 0x3F
    ]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_letter[:-1] & byte_mask(data, _NOT_LETTER)[1:]
    is_boundary[1:-1] |= ends_visible[:-1] & byte_mask(data, _BLANK)[1:]
    starts_visible = is_visible | is_lead_byte
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & starts_visible[1:]
    is_boundary[2:-1] |= (
        ends_visible[:-2] & (data[1:-1] == ord("\n")) & starts_visible[2:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _split_fragments(
    texts: pa.Array, presplit: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    data, text_offsets = from_binary(texts)
    offsets = (
        _safe_split_offsets(data, text_offsets) if presplit else np.unique(text_offsets)
    )
    return to_binary(data, offsets).view(
        pa.large_string()
    ).dictionary_encode(), np.searchsorted(offsets, text_offsets)


def encode_by_fragments(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray], presplit: bool
) -> pa.Array:
    """Return the packed token ids of each text. ``encode`` maps distinct, non-empty strings to lists of ids.

    Set ``presplit`` only if ``encode`` splits by ``SPLIT_PATTERN``. When false, ``encode`` receives whole texts.
    """
    fragments, fragment_offsets = _split_fragments(texts, presplit)
    ids, id_offsets = from_list_array(
        encode(fragments.dictionary).take(fragments.indices)
    )
    return to_binary(
        ids.to_numpy().astype(ID_TYPE, copy=False), id_offsets[fragment_offsets]
    )
