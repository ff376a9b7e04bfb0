"""Test the row and schema contracts common to all operators, and their shared helpers."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stepwell.llm import (
    bpe,
    line_dedup,
    prefix_hashes,
    quality_rules,
    repeated_passages,
    simhash,
    token_counts,
)
from stepwell.llm.arrays import Words, split_by_size
from stepwell.llm.frames import sample_per_label, with_sampling_columns
from stepwell.llm.language_id import fit_languages
from stepwell.llm.sources import repartition_if_needed, resolve_tokenizer_path
from stepwell.llm.toxicity import fit_toxicity
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, generate_text

OPERATORS = {
    "simhash": simhash.near_duplicate_groups,
    "passages": repeated_passages.remove_repeated_passages,
    "lines": line_dedup.remove_boilerplate,
    "toxicity": lambda docs: fit_toxicity(
        docs.withColumn("toxic", F.col("doc_id") % 2)
    ).score(docs),
    "token_counts": lambda docs: token_counts.count_tokens(
        docs, resolve_tokenizer_path("piece_bpe_32k.model")
    ),
    "languages": lambda docs: fit_languages(docs).predict(docs),
    "quality": lambda docs: quality_rules.apply_policy(
        quality_rules.evaluate_quality_rules(docs)
    ),
    "bpe": lambda docs: bpe.round_trip(
        docs, resolve_tokenizer_path("word_bpe_49k.json")
    ),
    "fingerprints": prefix_hashes.with_fingerprints,
}
# Column names that the operators use internally, plus names that require quoting.
INTERNAL_COLUMN_NAMES = "row_id row_hash row id given found label data count host lines start copies features a.b c`d".split()


@pytest.fixture(scope="module")
def trials():
    """Run the operators concurrently, since running their many small jobs serially would leave most cores idle."""
    docs = make_corpus(
        [
            (1, generate_text(1, 70)),
            (2, generate_text(2, 70)),
            (2, generate_text(2, 70)),
            (None, None, None),
        ],
        partitions=1,
    )

    def run_operator(operator):
        empty_df = operator(docs.limit(0))
        baseline_df = operator(docs)
        output_columns = [
            name for name in baseline_df.columns if name not in docs.columns
        ]
        extra_columns = [
            F.lit("mine").alias(name)
            for name in [*INTERNAL_COLUMN_NAMES, *map(str.upper, output_columns)]
        ]
        conflicting_df = operator(docs.select("*", *extra_columns))
        return [
            (df.dtypes, df.collect()) for df in (empty_df, baseline_df, conflicting_df)
        ]

    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_operator, operator)
            for name, operator in OPERATORS.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows_with_same_output_schema(trials, name):
    empty_result, (dtypes, _), _ = trials[name].result()
    assert empty_result == (dtypes, [])


@pytest.mark.parametrize("name", OPERATORS)
def test_output_overwrites_same_named_columns_and_preserves_others(trials, name):
    _, (dtypes, baseline_rows), (all_dtypes, conflicting_rows) = trials[name].result()
    assert sorted(all_dtypes) == sorted(
        [*dtypes, *((column, "string") for column in INTERNAL_COLUMN_NAMES)]
    )
    assert {
        row[column] for row in conflicting_rows for column in INTERNAL_COLUMN_NAMES
    } == {"mine"} and len(baseline_rows) == 4
    assert_same_rows(
        [[row[column] for column, _ in dtypes] for row in conflicting_rows],
        baseline_rows,
    )


def test_supports_string_ids_and_custom_column_names(spark):
    pages_df = spark.createDataFrame(
        [(url, "shop", "menu") for url in ("/b", "/a", "7")], ["url", "site", "body"]
    )
    column_args = dict(id_col="url", text_col="body")
    assert [
        row.url
        for row in simhash.drop_near_duplicates(pages_df, **column_args).collect()
    ] == ["/a"]
    assert {
        row.body
        for row in line_dedup.remove_boilerplate(
            pages_df, host_col="site", **column_args
        ).collect()
    } == {""}
    deduplicated_df = repeated_passages.remove_repeated_passages(
        pages_df, min_bytes=4, **column_args
    )
    assert {row.body for row in deduplicated_df.collect()} == {""}


@pytest.mark.parametrize(
    ("rows", "files", "dealt"), [(80_000, 1, True), (80_000, 4, False), (100, 1, False)]
)
def test_repartitions_only_when_input_files_limit_parallelism(
    spark, out, rows, files, dealt
):
    spark.range(rows, numPartitions=files).selectExpr(
        "sha2(string(id), 256) AS text"
    ).write.parquet(out)
    input_df = spark.read.parquet(out)
    result_df = repartition_if_needed(input_df)
    partition_sizes = [
        row["count"]
        for row in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        (result_df is not input_df) == dealt
        and sum(partition_sizes) == rows
        and (len(partition_sizes) > files) == dealt
    )


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # These bytes are deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF20C3') AS text")
    assert (
        bpe.round_trip(docs, resolve_tokenizer_path("byte_bpe_50k.json"))
        .first()
        .decoded
        == "a� �"
    )


@given(
    st.lists(st.text(" \n\taé  ") | st.sampled_from(EDGE_CASE_TEXTS[1:]), min_size=1)
)
@settings(deadline=None, database=None)
def test_word_splitting_round_trips_to_original_texts(texts):
    words = Words.of(pa.array(["sliced off", *texts])[1:])
    chunks = words.translated(
        lambda distinct_words: pa.array(distinct_words, pa.string())
    )
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts


@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
@settings(deadline=None, database=None)
def test_split_by_size_covers_all_items_within_budget(sizes, budget):
    batches = [
        sizes[batch_slice]
        for batch_slice in split_by_size(np.array(sizes, np.int64), budget)
    ]
    assert sum(batches, []) == sizes and all(
        batch and sum(batch[:-1]) < budget for batch in batches
    )


def test_sample_is_bounded_per_label_and_independent_of_partitioning(spark):
    rows = (
        [("common", generate_text(seed, 20)) for seed in range(400)]
        + [("rare", "x" * 5000)] * 2
        + [(None, "a"), ("z", "")]
    )
    examples_df = with_sampling_columns(
        spark.createDataFrame(rows, "label string, text string")
    )
    sample, repartitioned_sample = (
        sorted(
            sample_per_label(examples_df.repartition(n_partitions), 2000, 2).collect()
        )
        for n_partitions in (1, 5)
    )
    common_lengths = [len(text) for label, text in sample if label == "common"]
    assert (
        sample == repartitioned_sample
        and 1000 < sum(common_lengths) < 2000 + max(common_lengths)
        and sample[len(common_lengths) :] == [("rare", "x" * 5000)]
    )
    with pytest.raises(ValueError, match="more than 1 different labels"):
        sample_per_label(examples_df, 2000, 1)
