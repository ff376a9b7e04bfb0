"""Test each corpus pipeline stage and that its output propagates to downstream stages."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stepwell.llm.sources import TRAINING_TOKENIZER, resolve_tokenizer_path
from tests.llm.corpora import make_corpus, generate_text, with_edge_case_rows

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    "kept",
    "n_words",
    "dropped_lines",
    "fingerprint",
    "spans",
    "document",
    "row",
    "row_id",
    "start",
    "a.b",
]


def decode_packed_texts(spark, data_dir, rows: list[tuple]) -> dict[int, str]:
    make_corpus(rows).write.parquet(f"{data_dir}/documents.parquet")
    token_ids_by_doc = {}
    for segment in corpus_pipeline.run(spark, str(data_dir)).orderBy("start").collect():
        token_ids_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TRAINING_TOKENIZER)))
    return {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }


def test_packs_one_complete_document_per_duplicate_group_and_drops_fragments(
    spark, tmp_path
):
    unique_texts = {doc_id: generate_text(doc_id, 70) for doc_id in range(200)}
    small_group_text = generate_text(300, 200)
    large_group_text = generate_text(301, 200)
    paragraphs = [generate_text(seed, 800) for seed in range(400, 410)]
    long_text = generate_text(
        302, 90_000, "ta ri mo ne ku sa lo vi de pa chu bre glo fin"
    )
    first_passage = generate_text(303, 60)
    second_passage = generate_text(304, 60)
    rows = [
        *((doc_id, f"Sign up today\n{text}") for doc_id, text in unique_texts.items()),
        *((doc_id, f"Sign up today\n{small_group_text}") for doc_id in (300, 300, 301)),
        *(
            (doc_id, "\n".join([*paragraphs, f"edition {doc_id}"]))
            for doc_id in range(400, 404)
        ),
        (500, long_text),
        (600, f"{first_passage} {second_passage}"),
        (601, f"{first_passage}|{unique_texts[0][::-1]}"),
        (602, f"{unique_texts[1][::-1]}|{second_passage}"),
        *((doc_id, large_group_text) for doc_id in range(1000, 6000)),
    ]
    retained_texts = {
        300: small_group_text,
        400: "\n".join([*paragraphs, "edition 400"]),
        500: long_text,
        1000: large_group_text,
    }
    assert decode_packed_texts(
        spark, tmp_path, rows
    ) == unique_texts | retained_texts | {
        601: f"|{unique_texts[0][::-1]}",
        602: f"{unique_texts[1][::-1]}|",
    }


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {
        doc_id: generate_text(doc_id, 80 + 400 * doc_id) for doc_id in range(5)
    }
    bodies = {doc_id: generate_text(doc_id, 70) for doc_id in (10, 11, 12)}
    passage = generate_text(20, 60)
    original = generate_text(30, 4000)
    rows = [
        *clean_texts.items(),
        *((doc_id, f"Sign up today\n{body}") for doc_id, body in bodies.items()),
        (20, f"{generate_text(21, 70)}<{passage}>"),
        (21, f"[{passage}]{generate_text(22, 70)}"),
        (30, original, "first"),
        (31, original, "second"),
        (32, f"{original} more", "third"),
        (40, "too short"),
        (41, generate_text(41, 80).upper()),
        (42, None),
    ]
    texts = decode_packed_texts(spark, tmp_path, rows)
    assert texts == clean_texts | bodies | {
        20: f"{generate_text(21, 70)}<>",
        21: f"[]{generate_text(22, 70)}",
        30: original,
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, name, stage
):
    rows = [
        *with_edge_case_rows([generate_text(1, 80), generate_text(2, 80)]),
        (99, "no source", None),
    ]
    docs = make_corpus(rows).select(
        "*", *(F.lit("mine").alias(column) for column in CONFLICTING_COLUMN_NAMES)
    )
    result_df = stage(spark, docs, "unused")
    empty_df = stage(spark, docs.limit(0), "unused")
    actual = result_df.collect()
    assert (
        empty_df.isEmpty()
        and empty_df.dtypes == result_df.dtypes
        and any(row.doc_id is None for row in actual)
    )
    if name != "packing":
        assert result_df.dtypes == docs.dtypes and {
            row[column] for row in actual for column in CONFLICTING_COLUMN_NAMES
        } == {"mine"}
        assert all(
            row.n_chars == len(row.text) for row in actual if row.text is not None
        )
