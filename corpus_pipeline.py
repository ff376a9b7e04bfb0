"""Turn a raw corpus into packed training sequences: `python corpus_pipeline.py <data_dir> <out>`.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. Every stage except the
last preserves its input columns, whatever their names, and keeps `n_chars` in sync with the text. Texts are never
truncated on read. The first stage filters out null and empty texts; a later stage that receives them handles them as
documented by its operator. A null in any other column never drops a row. Empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell import build_session
from stepwell.llm.frames import stored
from stepwell.llm.line_dedup import remove_boilerplate
from stepwell.llm.packing import chunk_documents, pack_chunks
from stepwell.llm.quality_rules import apply_policy, evaluate_quality_rules
from stepwell.llm.repeated_passages import remove_repeated_passages
from stepwell.llm.simhash import drop_near_duplicates
from stepwell.llm.sources import (
    END_OF_DOCUMENT_ID,
    TRAINING_TOKENIZER,
    read_documents,
    resolve_tokenizer_path,
)
from stepwell.workspace import releasable_spills

# A document is dropped if a stage removes text from it and leaves fewer than this many words.
MIN_REMAINING_WORDS = 10


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail the standard quality policy. Duplicate rows get the same result."""
    return (
        apply_policy(evaluate_quality_rules(_wrap_document(docs)))
        .filter("kept")
        .select("document.*")
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines shared by many documents from the same source, and drop documents that become too short.

    Documents made up mostly of shared lines are copies of each other and are excluded from the line counts. Their
    content therefore reaches the next stage intact, which keeps one copy. Duplicate rows are preserved.
    """
    return _apply_text_edits(
        remove_boilerplate(_wrap_document(docs, "source"), min_own_share=0.5),
        "dropped_lines",
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate near duplicates, exact copies and duplicate rows, keeping the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages of 200 bytes or more, and drop documents that become too short."""
    return _apply_text_edits(
        remove_repeated_passages(_wrap_document(docs), min_bytes=200), "spans"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and its position in a 2048-token sequence.

    All rows are packed, including duplicates. A null or empty text, which earlier stages filter out, produces only the
    end-of-document token.
    """
    chunks = pack_chunks(
        chunk_documents(
            docs, resolve_tokenizer_path(TRAINING_TOKENIZER), end_id=END_OF_DOCUMENT_ID
        )
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`, passing results between stages as Parquet.

    Once a stage's output is written, the intermediate tables used to compute it are deleted.
    """
    docs = read_documents(spark, data_dir)
    with releasable_spills(spark) as release_earlier_tables:
        for _, stage in STAGES:
            docs = stored(stage(spark, docs, data_dir))
            release_earlier_tables()
    return docs


def _wrap_document(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select an operator's inputs, and nest the full row in `document` so output columns cannot overwrite it."""
    return docs.select(
        "doc_id", "text", *extra_columns, F.struct("*").alias("document")
    )


def _apply_text_edits(edited_df: DataFrame, removals_col: str) -> DataFrame:
    """Return the original rows with their edited text, dropping documents that became too short.

    `removals_col` names the array column that lists what was removed.
    """
    edited_df = edited_df.filter(
        (F.size(removals_col) == 0)
        | F.col("text").rlike(rf"\A(?:\s*+\S++){{{MIN_REMAINING_WORDS}}}")
    )
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.length("text").cast("bigint"),
    }
    column_names = edited_df.schema["document"].dataType.names
    return edited_df.select(
        *(
            updated_columns.get(name, F.col("document")[name]).alias(name)
            for name in column_names
        )
    )


if __name__ == "__main__":
    source, target = sys.argv[1:]
    run(build_session(), source).write.parquet(target)
