"""Batched byte-level BPE that encodes each distinct word only once.

The standard pre-tokenisation pattern never matches across the boundary between a visible character and
the whitespace after it. Splitting a text at these boundaries and encoding each segment independently
therefore gives the same result, and most segments in a corpus are duplicates.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.words import (
    to_binary_array,
    lengths_to_offsets,
    lookup_indices,
    to_byte_buffers,
)

TOKEN_ID_DTYPE = np.dtype("<i4")
MAX_CACHE_ENTRIES = 2**20
MAX_CACHED_SEGMENT_BYTES = 32


def split_into_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the segments of all texts, and each text's offset into it."""
    data, offsets = to_byte_buffers(texts)
    whitespace_indices = np.flatnonzero((data == 0x20) | (data == 0x0A))
    prev1, prev2, prev3 = (
        data[np.maximum(whitespace_indices - lag, 0)] for lag in (1, 2, 3)
    )
    # Match visible ASCII, or the last byte of a UTF-8 character whose lead byte rules out Unicode whitespace.
    is_visible = (prev1 > 0x20) & (prev1 < 0x7F)
    is_visible |= (prev1 >= 0x80) & (
        ((prev2 >= 0xC3) & (prev2 <= 0xDF)) | (prev3 == 0xE0) | (prev3 >= 0xE4)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[whitespace_indices[is_visible]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class SegmentEncoder:
    """Wraps a function that encodes segments as packed token ids, caching up to about ``MAX_CACHE_ENTRIES`` results.

    The cache is stored as Arrow arrays, which use a fifth of the memory of a dict.
    """

    def __init__(self, encode_segments: Callable[[list[bytes]], pa.Array]):
        self.encode_segments = encode_segments
        self.remembered = pa.record_batch(
            {name: pa.array([], pa.binary()) for name in ("segment", "ids")}
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of the token ids of all texts, and each text's offset into it."""
        segments, text_offsets = split_into_segments(texts)
        dict_array = segments.dictionary_encode()
        codes = lookup_indices(self.remembered["segment"], dict_array.dictionary)
        cached_ids = self.remembered["ids"].filter(codes >= 0)
        cached_codes = codes[codes >= 0]
        new_codes = np.setdiff1d(
            np.arange(len(dict_array.dictionary)), cached_codes, assume_unique=True
        )
        new_segments = dict_array.dictionary.take(new_codes)
        new_entries = pa.record_batch(
            {
                "segment": new_segments,
                "ids": self.encode_segments(new_segments.to_pylist()),
            }
        )
        if len(self.remembered) < MAX_CACHE_ENTRIES:
            is_cacheable = pc.less_equal(
                pc.binary_length(new_segments), MAX_CACHED_SEGMENT_BYTES
            )
            self.remembered = pa.concat_batches(
                [self.remembered, new_entries.filter(is_cacheable)]
            )

        indices = np.argsort(np.concatenate([cached_codes, new_codes]))[
            dict_array.indices.to_numpy()
        ]
        data, offsets = to_byte_buffers(
            pa.concat_arrays([cached_ids, new_entries["ids"]])
            .cast(pa.large_binary())
            .take(indices)
        )
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[text_offsets] // TOKEN_ID_DTYPE.itemsize,
        )


def split_ids_by_segment(
    ids: np.ndarray, token_lengths: np.ndarray, segments: list[bytes]
) -> pa.Array:
    """Split the concatenated token ids of consecutive segments per segment, using each token's length in bytes."""
    boundaries = np.searchsorted(
        lengths_to_offsets(token_lengths[ids]),
        lengths_to_offsets(np.fromiter(map(len, segments), np.int64)),
    )
    return to_binary_array(
        ids.astype(TOKEN_ID_DTYPE), boundaries * TOKEN_ID_DTYPE.itemsize
    )
