"""Ragged array helpers for use within a task. Variable-length rows are stored as a flat array plus row offsets."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices. A slice may exceed ``limit``, but by less than the size of its last row."""
    slice_ids = lengths_to_offsets(sizes)[:-1] // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a binary array holding the raw bytes of each row's values."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of the lists into their flattened values."""
    return lengths_to_offsets(pc.list_value_length(lists).to_numpy())


def utf8_bytes(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' UTF-8 bytes, along with their offsets."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the strings, with a newline appended to each string."""
    terminated = pc.binary_join_element_wise(strings, "", "\n")
    utf32_bytes = str(utf8_bytes(terminated)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(terminated).to_numpy()
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts, so that each distinct word only needs to be processed once."""

    vocabulary: pa.StringArray
    ids: np.ndarray
    offsets: np.ndarray

    def spelled_with(self, values_by_word: pa.ListArray) -> pa.ListArray:
        """Map each word to its list in ``values_by_word`` and concatenate the lists for each text."""
        gathered = values_by_word.take(self.ids)
        return to_list_array(gathered.flatten(), list_offsets(gathered)[self.offsets])

    def uses(self) -> np.ndarray:
        """Count the occurrences of each vocabulary word."""
        return np.bincount(self.ids, minlength=len(self.vocabulary))


def dictionary_encode_words(words: pa.ListArray) -> EncodedWords:
    """Dictionary-encode lists of words, dropping empty strings."""
    encoded = words.flatten().dictionary_encode()
    offsets = list_offsets(words)
    vocabulary = encoded.dictionary
    ids = encoded.indices.to_numpy()
    empty_id = pc.index(vocabulary, "").as_py()
    if empty_id < 0:
        return EncodedWords(vocabulary, ids, offsets)
    valid_ids = ids[ids != empty_id]
    offset_shifts = np.searchsorted(np.flatnonzero(ids == empty_id), offsets)
    return EncodedWords(
        vocabulary.filter(pc.not_equal(vocabulary, "")),
        valid_ids - (valid_ids > empty_id),
        offsets - offset_shifts,
    )


def split_words(texts: pa.StringArray) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    return dictionary_encode_words(pc.ascii_split_whitespace(texts))
