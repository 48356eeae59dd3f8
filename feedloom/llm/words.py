"""Vectorized word tokenization with NumPy, processing text batches in size-bounded slices."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    make_valid_utf8,
    regexp_count,
    zeroifnull,
)

WHITE_SPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2**21


def to_valid_utf8(text: Column | str = "text") -> Column:
    """Return a ``text`` column with invalid UTF-8 replaced. Spark accepts it, but Python and Arrow fail on it."""
    return make_valid_utf8(text).alias("text")


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("bigint")


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices, each exceeding ``max_bytes`` by at most the size of its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``kernel`` in an Arrow UDF that processes texts one slice at a time to bound memory usage."""

    @arrow_udf(result_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    return lambda text: apply_in_slices(to_valid_utf8(text))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group ``values`` into one list per parent index. The input must be sorted by parent index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )


def bytes_isin(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``byte_values``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_values for byte in range(256))),
        bool,
    )


class WordIndex:
    """An index of word offsets in a batch of texts. A word is a run of bytes other than the ASCII ``separators``.

    ``data`` holds the UTF-8 texts, each followed by a line feed, and ``borders`` holds their offsets into it.
    ``starts`` and ``ends`` hold each word's byte offsets, ``owners`` the index of its text, and
    ``counts`` the number of words per text. Null texts are treated as empty.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.borders = np.append(
            0, np.cumsum(pc.binary_length(terminated_texts).to_numpy())
        )
        self.data = np.frombuffer(
            terminated_texts.buffers()[2], np.uint8, self.borders[-1]
        )
        self.inside = ~bytes_isin(self.data, separators + b"\n")
        word_boundaries = np.flatnonzero(np.diff(self.inside, prepend=False))
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.counts = np.diff(np.searchsorted(self.starts, self.borders))
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def encode(self) -> tuple[pa.StringArray, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        offsets = np.append(0, np.cumsum(self.ends - self.starts)).astype(np.int32)
        buffers = pa.py_buffer(offsets), pa.py_buffer(self.data[self.inside])
        encoded = pa.StringArray.from_buffers(
            len(self.starts), *buffers
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)

    def sum_by_text(
        self, values: np.ndarray, word_selector: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Sum ``values`` per text, given one value for each word selected by ``word_selector`` (all by default)."""
        sums = np.bincount(self.owners[word_selector], values, len(self.counts))
        return sums.astype(np.float64 if values.dtype.kind == "f" else np.int64)

    def code_points(self, offsets: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Convert byte offsets into ``data`` to code point offsets within the texts at ``text_indices``."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.borders[text_indices]
        return (
            offsets
            - text_starts
            - (
                np.searchsorted(continuations, offsets)
                - np.searchsorted(continuations, text_starts)
            )
        )
