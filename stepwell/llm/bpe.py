"""Byte-level BPE encoding and decoding, with the same results as the `tokenizers` library.

The library loads the tokenizer file and handles normalization and pre-tokenization, which depend on Unicode tables.
This module implements decoding and merging (see `merge_tree`), which runs once per distinct word in a batch. Token ids
are packed into one binary value per text as little-endian 32-bit integers; read them with `numpy.frombuffer(ids, "<u4")`.
"""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stepwell.llm.arrays import (
    Words,
    bounds_of,
    buffers,
    to_code_points,
    from_buffers,
    gather_and_concat,
    batched_text_udf,
)
from stepwell.llm.frames import text_of, with_struct_fields
from stepwell.llm.merge_tree import MergeRules

ID_BYTES = 4

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(
    docs: DataFrame, tokenizer_file: str | Path, *, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text and add `ids` and `n_tokens` columns. Null or empty text produces no tokens.

    Special tokens that appear in the text map to their ids. No special tokens are added, and there is no truncation
    or padding. Merges of equal rank are applied leftmost first.

    Texts of any length are processed in full. Every row gets a result, including duplicates and rows with nulls in
    other columns, and empty input returns no rows. Output columns overwrite input columns of the same name.
    """
    definition = _read_definition(tokenizer_file)
    encode_udf = batched_text_udf(
        "ids binary, n_tokens bigint", lambda: BytePairCodec(definition).encode
    )
    return with_struct_fields(docs, encode_udf(text_of(text_col)))


def decode(
    df: DataFrame, tokenizer_file: str | Path, *, ids_col: str = "ids"
) -> DataFrame:
    """Decode token ids into a `decoded` column, keeping special tokens. Unknown ids are skipped; null is treated as empty.

    If the tokenizer file defines no decoder, the raw tokens are joined with spaces.
    """
    definition = _read_definition(tokenizer_file)
    decode_udf = batched_text_udf(
        "decoded string", lambda: BytePairCodec(definition).decode, 2**22
    )
    return with_struct_fields(df, decode_udf(F.coalesce(ids_col, F.lit(b""))))


def round_trip(
    docs: DataFrame, tokenizer_file: str | Path, *, text_col: str = "text"
) -> DataFrame:
    """Run `encode` and `decode` in a single pass to show each text as the model would see it."""
    definition = _read_definition(tokenizer_file)
    round_trip_udf = batched_text_udf(
        "ids binary, n_tokens bigint, decoded string",
        lambda: BytePairCodec(definition).round_trip,
    )
    return with_struct_fields(docs, round_trip_udf(text_of(text_col)))


def _read_definition(tokenizer_file: str | Path) -> str:
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    spec = json.loads(definition)
    if (
        spec["model"]["type"] != "BPE"
        or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
        or any(spec["model"].get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    require_separable_words(Tokenizer.from_str(definition))
    return definition


def require_separable_words(tokenizer: Tokenizer) -> None:
    """Raise `ValueError` if tokenizing a whole text differs from tokenizing each of its `Words` separately."""
    sample_words = [
        "So",
        " it's",
        "  1,",
        " 2.",
        "\n\nAnd",
        "\r\nof",
        " the",
        "\t(end)",
        " \n",
    ]

    def tokenize(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    has_multiword_token = any(
        re.search(r"\S\s", token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if has_multiword_token or tokenize("".join(sample_words)) != [
        token for word in sample_words for token in tokenize(word)
    ]:
        raise ValueError("The tokenizer's tokens reach across the ends of words")


class BytePairCodec:
    """A BPE encoder and decoder whose lookup tables are built once per task from a tokenizer definition."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        self._rules = MergeRules(
            [
                (vocabulary[left], vocabulary[right], vocabulary[left + right])
                for left, right in pairs
            ]
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special_pattern = re.compile(
            "(" + ("|".join(map(re.escape, longest_first)) or "(?!)") + ")"
        )

        byte_decoder = _build_byte_decoder()
        chars = list(map(chr, range(max(byte_decoder) + 1)))
        self._inner_ids = np.array([vocabulary.get(char, -1) for char in chars])
        self._final_ids = np.array(
            [vocabulary.get(char + suffix, -1) for char in chars]
        )
        if (
            min(
                self._inner_ids[list(byte_decoder)].min(),
                self._final_ids[list(byte_decoder)].min(),
            )
            < 0
        ):
            raise ValueError("The vocabulary must have a token for every byte")

        self._to_bytes = bool(spec["decoder"])
        id_to_bytes = {
            token_id: (
                token.translate(byte_decoder).encode("latin-1")
                if self._to_bytes
                else f"{token} ".encode()
            )
            for token, token_id in vocabulary.items()
            if token not in self._specials
        }
        for token, token_id in self._specials.items():
            id_to_bytes[token_id] = (token if self._to_bytes else f"{token} ").encode()
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )

    def encode(self, texts: pa.Array) -> Iterator[list]:
        for ids in Words.of(texts).translated(self._encode_words):
            yield [ids, np.diff(buffers(ids)[1]) // ID_BYTES]

    def decode(self, ids: pa.Array) -> Iterator[list]:
        data, offsets = buffers(ids)
        text_bytes = gather_and_concat(
            self._spellings,
            np.minimum(data.view("<u4"), len(self._spellings) - 1),
            offsets // ID_BYTES,
        )
        if self._to_bytes:
            yield [[text.decode(errors="replace") for text in text_bytes.to_pylist()]]
        else:
            yield [pc.binary_slice(text_bytes, 0, -1).cast(pa.string())]

    def round_trip(self, texts: pa.Array) -> Iterator[list]:
        for ids, token_counts in self.encode(texts):
            yield [ids, token_counts, *next(self.decode(ids))]

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Return each word's token ids. Most pre-tokens are shared between words, so each is merged only once."""
        special_indices = {token: index for index, token in enumerate(self._specials)}
        pretoken_indices: dict[str, int] = {}
        indices, offsets = [], [0]
        for word in words:
            for segment in self._special_pattern.split(word):
                if segment in special_indices:
                    indices.append(special_indices[segment])
                else:
                    for pretoken, _ in self._split(self._normalize(segment)):
                        indices.append(
                            pretoken_indices.setdefault(
                                pretoken, len(special_indices) + len(pretoken_indices)
                            )
                        )
            offsets.append(len(indices))
        special_ids = [
            token_id.to_bytes(ID_BYTES, "little")
            for token_id in self._specials.values()
        ]
        ids = pa.concat_arrays(
            [pa.array(special_ids, pa.binary()), self._merge(list(pretoken_indices))]
        )
        return gather_and_concat(ids, np.array(indices, np.int64), np.array(offsets))

    def _merge(self, pretokens: list[str]) -> pa.Array:
        code_points = to_code_points("".join(pretokens))
        offsets = bounds_of(list(map(len, pretokens)))
        symbols = self._inner_ids[code_points]
        symbols[offsets[1:] - 1] = self._final_ids[code_points[offsets[1:] - 1]]
        ids, offsets = self._rules.apply(symbols, offsets)
        return from_buffers(ids.astype("<u4"), offsets * ID_BYTES, pa.binary())


def _build_byte_decoder() -> dict[int, int]:
    """Map byte-level BPE code points to bytes. Printable bytes map to themselves; the rest use code points from 256 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | dict(
        enumerate(non_printable, start=256)
    )
