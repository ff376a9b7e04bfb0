"""Small test corpora. All text is synthetic and includes deliberate edge cases."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "a",
    "Two words",
    "  padded  on both sides  \n",
    "no-break space, wide　space   and\u0085next line    end  x᠎ y",
    "separators \x1c \x1f and a nul \x00 byte",
    "It's THEY'RE we'Ll 'd 1234 ٣½ x²",
    "ΟΔΟΣ İstanbul STRASSE ß ǅ é ́lone ﬁ Å",
    "市集のお店 😀👩‍👩‍👧 한글 \U00020000 �",
    "a <|endoftext|>b  <|startoftext|> <|ENDOFTEXT|><|endoftext|><|endoftext|>  c",
    "line one\r\nline one\r\n\r\n\n\nline one\nline one",
    "#1 *2* $3 50% a&b a|b <tag>",
    "a" * 700,
    "ab " * 300,
]

Document = tuple[int | None, str | None] | tuple[int | None, str | None, str | None]


def generate_text(
    seed: int, n_words: int, syllables: str = "ta ri mo ne ku sa lo vi de pa"
) -> str:
    """Generate text from random syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_corpus(rows: Iterable[Document], partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        dict(
            doc_id=doc_id,
            text=text,
            lang="xx",
            source=(*source, "site")[0],
            n_chars=text and len(text) or 0,
        )
        for doc_id, text, *source in rows
    ]
    return (
        SparkSession.active()
        .createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))
        .repartition(partitions)
    )


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple[int | None, str | None]]:
    """Assign IDs to `texts` and the edge-case texts, then add a duplicate row, a duplicate ID and null-ID rows."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, generate_text(901, 60)),
        (None, generate_text(902, 60)),
        (None, generate_text(903, 60)),
        (None, None),
    ]
