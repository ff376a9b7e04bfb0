"""Document fingerprints from prefix polynomial hashes (Karp and Rabin, 1987).

Entry i of a text's prefix array is the sum of `(code point + 1) * BASE ** position` over its first i characters,
modulo a prime. The hash of any span follows from two entries, so two spans are compared in constant time, and the
longest common extension of two positions is found by binary search. Two primes give 62 bits, which guards against
chance but not against an adversary who knows the bases.

A stored fingerprint keeps the length, the hash of the whole text, and two ladders of span hashes, one from each end,
with four rungs for each doubling of the length. Fingerprints can be compared without their texts. Null counts as an
empty text throughout.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stepwell.functions.columns import ColumnOrName
from stepwell.llm.arrays import to_code_points
from stepwell.llm.frames import text_of, with_struct_fields

# Two primes below 2 ** 31, and a base for each.
PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_583_458_089, 1_117_695_901)

_COMPARISON_SCHEMA = (
    "fingerprint string, likeness double, common_prefix bigint, common_suffix bigint"
)


def with_fingerprints(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add the `fingerprint` of each text. Equal texts have equal fingerprints, and null has that of the empty text.

    Texts of any length are read whole. Each row gets its own result, whether repeated or null in other columns,
    and an empty table gives none. A column with the name of a result is replaced.
    """
    fingerprint = _apply_hasher_udf(
        "string", lambda hashed, text: hashed(text).fingerprint(), text_of(text_col)
    )
    return docs.withColumn("fingerprint", fingerprint)


def compare_versions(
    rows: DataFrame, *, text_col: str = "text", versions_col: str = "versions"
) -> DataFrame:
    """Compare each text with a list of other texts, hashing every one of them once.

    Adds the text's `fingerprint`, and `comparisons`, which has for each other text its `fingerprint`, the `likeness`
    of the two fingerprints, and the exact lengths of the `common_prefix` and `common_suffix`. A null list is empty.
    Texts, rows and columns are treated as in `with_fingerprints`.
    """

    def compare(hashed: PrefixHasher, text: str, versions: list[str] | None) -> tuple:
        own = hashed(text)
        fingerprint, comparisons = own.fingerprint(), []
        for other in map(hashed, versions or ()):
            theirs = other.fingerprint()
            comparisons.append(
                (
                    theirs,
                    _fingerprint_similarity(fingerprint, theirs),
                    own.extension(other),
                    own.common_suffix(other),
                )
            )
        return fingerprint, comparisons

    fields = (
        f"struct<fingerprint string, comparisons array<struct<{_COMPARISON_SCHEMA}>>>"
    )
    return with_struct_fields(
        rows,
        _apply_hasher_udf(
            fields, compare, text_of(text_col), F.transform(versions_col, text_of)
        ),
    )


def likeness(fingerprint: ColumnOrName, other: ColumnOrName) -> Column:
    """The share of the longer text that two stored fingerprints prove to be a common prefix or a common suffix.

    One edit thus costs about its own length, wherever it is. No character of the shorter text counts twice. The result
    is 1 exactly for equal texts, two empty ones included, otherwise at least 4/5 of the true share, and null if either
    fingerprint is null.
    """
    return _apply_hasher_udf(
        "double",
        lambda _, one, two: _fingerprint_similarity(one, two) if one and two else None,
        fingerprint,
        other,
    )


def spans_equal(
    text: ColumnOrName,
    start: ColumnOrName,
    other: ColumnOrName,
    other_start: ColumnOrName,
    length: ColumnOrName,
) -> Column:
    """Whether two texts agree for `length` characters from their starts, which count from 0.

    A span that leaves its text equals nothing. A null number gives null.
    """

    def equal(
        hashed: PrefixHasher, one: str, two: str, *numbers: int | None
    ) -> bool | None:
        return None if None in numbers else hashed(one).equal(hashed(two), *numbers)

    return _apply_hasher_udf(
        "boolean", equal, text_of(text), text_of(other), start, other_start, length
    )


def longest_common_extensions(
    text: ColumnOrName, other: ColumnOrName, starts: ColumnOrName
) -> Column:
    """For each [start, other start] in the array `starts`, how many characters of the two texts agree from there on.

    Starts count from 0. One outside its text gives 0, and a null one gives null. The texts are hashed once per row.
    """

    def extend(
        hashed: PrefixHasher, one: str, two: str, pairs: list[list[int]] | None
    ) -> list[int | None]:
        ours, theirs = hashed(one), hashed(two)
        return [
            ours.extension(theirs, *pair) if pair and None not in pair else None
            for pair in pairs or ()
        ]

    return _apply_hasher_udf(
        "array<bigint>", extend, text_of(text), text_of(other), starts
    )


class PrefixHashes:
    """The prefix arrays of one text, one row per prime."""

    def __init__(self, text: str, powers: np.ndarray) -> None:
        self.length, self._powers = len(text), powers
        self._sums = np.zeros((len(PRIMES), len(text) + 1), np.uint64)
        terms = powers[:, : len(text)] * (to_code_points(text) + 1)
        for sums, row, prime in zip(self._sums, terms, PRIMES):
            # Reduced terms add up without overflow, so a sum is reduced only when it is read.
            np.cumsum(row - row // prime * prime, out=sums[1:])

    def equal(
        self, other: "PrefixHashes", start: int, other_start: int, length: int
    ) -> bool:
        if (
            min(start, other_start, length) < 0
            or start + length > self.length
            or other_start + length > other.length
        ):
            return False
        for row, prime in enumerate(PRIMES):
            ours = self._sums.item(row, start + length) - self._sums.item(row, start)
            theirs = other._sums.item(row, other_start + length) - other._sums.item(
                row, other_start
            )
            if (
                ours * other._powers.item(row, other_start)
                - theirs * self._powers.item(row, start)
            ) % prime:
                return False
        return True

    def extension(
        self, other: "PrefixHashes", start: int = 0, other_start: int = 0
    ) -> int:
        """The longest common extension of two positions."""
        return _find_longest_match(
            min(self.length, other.length),
            lambda size: self.equal(other, start, other_start, size),
        )

    def common_suffix(self, other: "PrefixHashes") -> int:
        limit = min(self.length, other.length)
        return _find_longest_match(
            limit,
            lambda size: self.equal(
                other, self.length - size, other.length - size, size
            ),
        )

    def fingerprint(self) -> str:
        whole = "".join(
            f"{self._sums.item(row, -1) % prime:08x}"
            for row, prime in enumerate(PRIMES)
        )
        sums = self._sums[0]
        powers = self._powers[0]
        prime = PRIMES[0]
        sizes = _CHECKPOINT_LENGTHS[
            1 : _CHECKPOINT_LENGTHS.searchsorted(self.length, "right")
        ]
        # Dividing by the power of its start makes a suffix hash as it would at position 0.
        to_start = powers[sizes] * pow(powers.item(self.length), -1, prime) % prime
        ladders = (
            sums[sizes] % prime,
            (sums[-1] - sums[self.length - sizes]) % prime * to_start % prime,
        )
        return ":".join(
            [
                str(self.length),
                whole,
                *(rungs.astype(">u4").tobytes().hex() for rungs in ladders),
            ]
        )


class PrefixHasher:
    """Makes `PrefixHashes`, from one table of powers that grows with the longest text seen."""

    def __init__(self) -> None:
        self._powers = np.ones((len(PRIMES), 1), np.uint64)

    def __call__(self, text: str) -> PrefixHashes:
        while (known := self._powers.shape[1]) <= len(text):
            further = [
                row * pow(base, known, prime) % prime
                for row, base, prime in zip(self._powers, BASES, PRIMES)
            ]
            self._powers = np.hstack([self._powers, further])
        return PrefixHashes(text, self._powers)


_CHECKPOINT_LENGTHS = np.array(
    [0, 1, 2, 3, *(step << doubling for doubling in range(30) for step in (4, 5, 6, 7))]
)


def _find_longest_match(limit: int, agrees: Callable[[int], bool]) -> int:
    """The largest size up to `limit` that agrees, given that all smaller ones do."""
    if not limit or not agrees(1):
        return 0
    return bisect_left(range(1, limit + 1), True, key=lambda size: not agrees(size))


def _fingerprint_similarity(fingerprint: str, other: str) -> float:
    if fingerprint == other:
        return 1.0
    (length, _, *ours), (other_length, _, *theirs) = fingerprint.split(
        ":"
    ), other.split(":")
    shorter, longer = sorted([int(length), int(other_length)])
    shared = min(sum(map(_longest_shared_checkpoint, ours, theirs)), shorter)
    return shared / max(longer, shared + 1)


def _longest_shared_checkpoint(ours: str, theirs: str) -> int:
    """The length of the longest span on which two ladders agree."""
    rungs = _find_longest_match(
        min(len(ours), len(theirs)) // 8,
        lambda count: ours[: 8 * count] == theirs[: 8 * count],
    )
    return _CHECKPOINT_LENGTHS.item(rungs)


def _apply_hasher_udf(
    result_type: str, compute: Callable, *arguments: ColumnOrName
) -> Column:
    """Call `compute` with a task's `Hasher` and the arguments of each row."""
    kind = DataType.fromDDL(result_type)
    layout = to_arrow_type(kind)

    def hash_rows(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        hashed = PrefixHasher()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            yield pa.array(
                [
                    compute(hashed, *(value.as_py() for value in row))
                    for row in zip(*columns)
                ],
                layout,
            )

    return F.arrow_udf(hash_rows, kind)(*arguments)
