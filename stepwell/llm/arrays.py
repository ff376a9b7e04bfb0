"""Executor-side helpers for the corpus operators: size-bounded Arrow batches and dictionary-encoded words."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Words repeat, so larger batches need less work per byte. This size keeps a Python worker's memory to a few hundred MB.
BATCH_BYTES = 32 * 2**20
WORDS_PER_BATCH = 2**15

ASCII_WHITESPACE = b" \t\n\v\f\r"

BatchFunction = Callable[[pa.Array], Iterable[Sequence]]


def batched_text_udf(
    schema_ddl: str,
    make_batch_fn: Callable[[], BatchFunction],
    batch_bytes: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a non-null string or binary column to a struct with the fields in `schema_ddl`.

    `make_batch_fn` is called once per task. The function it returns receives about `batch_bytes` of whole texts per
    call and yields their results in one or more chunks, each a sequence of columns.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for chunk in split_by_size(np.diff(buffers(batch)[1]), batch_bytes):
                for columns in batch_fn(batch[chunk]):
                    arrays = [
                        pa.array(values, field.type)
                        for values, field in zip(columns, arrow_fields, strict=True)
                    ]
                    yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    return F.arrow_udf(process_batches, schema)


def scalar_text_udf(
    schema_ddl: str, row_fn: Callable[..., tuple]
) -> Callable[..., Column]:
    """Create a `batched_text_udf` that applies `row_fn` to each text, for work that does not benefit from batching."""
    return batched_text_udf(
        schema_ddl,
        lambda: lambda texts: [list(zip(*map(row_fn, texts.to_pylist())))],
        2**21,
    )


def split_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into contiguous slices. Excluding its last item, each slice totals less than `target_size`."""
    starts = np.flatnonzero(np.diff(bounds_of(sizes)[:-1] // target_size, prepend=-1))
    return [slice(*pair) for pair in pairwise([*starts.tolist(), len(sizes)])]


def bounds_of(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `sizes`."""
    offsets = bounds_of(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the offsets of its values within that view."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )[texts.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. This is the inverse of `buffers`."""
    offset_buffer = pa.array(offsets).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        arrow_type, len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )


def to_python_list(texts: pa.Array) -> list:
    """Convert a string or binary array to a list, like `to_pylist` but without creating an Arrow scalar per value."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@dataclass(frozen=True)
class Words:
    """A batch of texts, dictionary-encoded by word so that expensive work runs once per distinct word."""

    distinct: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = ASCII_WHITESPACE) -> "Words":
        """Split texts wherever a separator follows a visible character. Each word keeps its leading whitespace."""
        data, text_offsets = buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        for start in range(0, len(data), 2**20):
            positions = start + np.flatnonzero(
                data[start : start + 2**20] <= max(separators)
            )
            is_boundary[positions] = np.isin(
                data[positions], list(separators)
            ) & ~_follows_whitespace(data, positions)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return cls.numbered(
            from_buffers(data, word_offsets, pa.string()),
            np.searchsorted(word_offsets, text_offsets),
        )

    @classmethod
    def numbered(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def in_lists(self) -> Iterator[list[str]]:
        """Yield the distinct words in lists of at most `WORDS_PER_BATCH`, or one empty list if there are none."""
        for start in range(0, len(self.distinct) or 1, WORDS_PER_BATCH):
            yield to_python_list(self.distinct[start : start + WORDS_PER_BATCH])

    def parts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word indices (`numbers`) and text offsets (`bounds`) for each chunk of texts."""
        for chunk in split_by_size(np.diff(self.bounds), 2**18):
            offsets = self.bounds[chunk.start : chunk.stop + 1]
            yield self.numbers[offsets[0] : offsets[-1]], offsets - offsets[0]

    def translated(self, map_fn: Callable[[list[str]], pa.Array]) -> Iterator[pa.Array]:
        """Yield the texts in chunks, with each word replaced by the bytes that `map_fn` returns for it."""
        mapped_words = pa.concat_arrays([map_fn(words) for words in self.in_lists()])
        for indices, offsets in self.parts():
            yield gather_and_concat(mapped_words, indices, offsets)


def gather_and_concat(
    values: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Gather `values` at `indices` and concatenate the results between each pair of adjacent `offsets`."""
    data, value_offsets = buffers(values.take(indices))
    return from_buffers(data, value_offsets[offsets], values.type)


def _follows_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether the two bytes before each position could be the end of a UTF-8 whitespace character."""
    multibyte_spaces = [
        0x85,
        0xA0,
        0x1680,
        0x180E,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    ]
    is_space_suffix = np.zeros((256, 256), bool)
    is_space_suffix[:, : ord(" ") + 1] = True
    for code_point in multibyte_spaces:
        is_space_suffix[tuple(chr(code_point).encode()[-2:])] = True
    return is_space_suffix[
        data.take(positions - 2, mode="clip"), data.take(positions - 1, mode="clip")
    ]
