"""Corpus operators configured with production settings, applied to the tables in a data directory.

`documents` holds the corpus, and `labels` holds toxicity labels for a subset of it. `benchmark` holds search queries,
and `embeddings` holds vectors. Tokenizer files are loaded from `tokenizer_dir`, which defaults to the environment
variable TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.llm.bpe import round_trip
from stepwell.llm.frames import stored
from stepwell.llm.language_id import fit_languages
from stepwell.llm.lexical_search import search
from stepwell.llm.line_dedup import remove_boilerplate
from stepwell.llm.packing import chunk_documents, pack_chunks
from stepwell.llm.pii import fit_pii
from stepwell.llm.pii_patterns import PATTERN_KINDS
from stepwell.llm.prefix_hashes import with_fingerprints
from stepwell.llm.quality_rules import (
    BASE_POLICY,
    compute_rule_ablations,
    apply_policy,
    evaluate_quality_rules,
)
from stepwell.llm.repeated_passages import remove_repeated_passages
from stepwell.llm.simhash import near_duplicate_groups
from stepwell.llm.sources import (
    END_OF_DOCUMENT_ID,
    TRAINING_TOKENIZER,
    read_documents,
    read_embeddings,
    read_labels,
    read_queries,
    resolve_tokenizer_path,
)
from stepwell.llm.token_counts import count_tokens
from stepwell.llm.toxicity import fit_toxicity
from stepwell.llm.whitening import FixedPointQuantizer, fit_whitening

# DuckDB SQL reference implementations of three of the plans. Used only by the tests.
BASE_QUALITY_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS phrase
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + shift) AS n FROM repeated, range(3) AS shifts(shift) GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - list_unique(lines) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
BOILERPLATE_REMOVAL_SQL = r"""
WITH pages AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines, count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents),
lines AS (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM pages),
trimmed AS (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines),
counted AS (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS line_pages FROM trimmed),
judged AS (
    SELECT *, source IS NOT NULL AND content != '' AND line_pages >= 3 AND 100 * line_pages > site_pages AS dropped
    FROM counted),
rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS rest,
           count(*) FILTER (dropped) AS n
    FROM judged GROUP BY doc_id)
SELECT doc_id, source, rest AS text, coalesce(n, 0) AS n_dropped FROM documents LEFT JOIN rebuilt USING (doc_id)
"""
BENCHMARK_SEARCH_SQL = r"""
WITH texts AS (SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark),
terms AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts),
counts AS (SELECT doc_id, term, count(*) AS tf FROM terms WHERE doc_id IS NOT NULL GROUP BY ALL),
corpus AS (SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM counts),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus GROUP BY term, n_docs),
lengths AS (
    SELECT doc_id, 25 + 75 * sum(tf) * n_docs // n_terms AS m FROM counts, corpus GROUP BY doc_id, n_docs, n_terms),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT item_id, term FROM terms WHERE item_id IS NOT NULL)
    JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id) GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the quality rule results and apply the base and standard policies to each document."""
    return apply_policy(
        _materialize_rule_results(spark, data_dir).withColumn(
            "base_failed", BASE_POLICY.rejects()
        )
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "failed_rules", "policy"),
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quality policy and rule, count the documents that fail the rule and those rejected by it alone."""
    return compute_rule_ablations(_materialize_rule_results(spark, data_dir))


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 1% of the documents from the same source."""
    cleaned_df = remove_boilerplate(read_documents(spark, data_dir))
    return cleaned_df.selectExpr(
        "doc_id", "source", "text", "bigint(size(dropped_lines)) AS n_dropped"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking SimHash fingerprints within a Hamming distance of 2."""
    groups_df = near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 200 bytes and return removal statistics and a digest per document."""
    return remove_repeated_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens, with a checksum of each chunk's token IDs."""
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    chunks_df = chunk_documents(
        read_documents(spark, data_dir), tokenizer_path, end_id=END_OF_DOCUMENT_ID
    )
    return pack_chunks(
        chunks_df.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3
) -> DataFrame:
    """Score every document for toxicity, using a model trained without the 25% holdout set."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _is_holdout())
    model = fit_toxicity(docs.filter("NOT held_out"), read_labels(spark, data_dir))
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", "held_out", "score", predicted, "worst_word"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using a model trained without the 25% holdout set."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _is_holdout())
    model = fit_languages(docs.filter("NOT held_out"))
    return model.predict(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring unigram segmentation, using a 32,000-piece vocabulary."""
    counts_df = count_tokens(
        read_documents(spark, data_dir),
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir),
    )
    return counts_df.select("doc_id", "n_tokens", "best_score")


def bpe_round_trips(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with the word-level BPE tokenizer, and return digests of both results."""
    round_trip_df = round_trip(
        read_documents(spark, data_dir),
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
    )
    digest_exprs = (
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
    return round_trip_df.selectExpr("doc_id", "n_tokens", *digest_exprs)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document to detect exact duplicates and later versions that share a prefix or suffix."""
    return with_fingerprints(read_documents(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, *, components: int = 8
) -> DataFrame:
    """Quantize embeddings to steps of 1/1024 and return one whitened value per valid vector and leading component.

    `deviation` is the vector's squared distance from the mean, times n squared. With millions of vectors it overflows
    64 bits and becomes null; `exact_deviation` retains the full value.
    """
    embeddings_df = read_embeddings(spark, data_dir)
    model = fit_whitening(
        embeddings_df, components=components, grid=FixedPointQuantizer(1024, 100_000)
    )
    whitened_df = model.transform(embeddings_df).withColumn(
        "exact_deviation", model.deviation("embedding")
    )
    return whitened_df.select(
        "*", F.posexplode("whitened").alias("place", "value")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("bigint").alias("n"),
        F.col("exact_deviation").try_cast("bigint").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get(F.lit(model.explained).cast("array<double>"), "place").alias("explained"),
        F.lit(model.identity_error(embeddings_df)).alias("identity_error"),
        "exact_deviation",
    )


def benchmark_search(spark: SparkSession, data_dir: str, *, top: int = 10) -> DataFrame:
    """Rank documents against each benchmark item to detect possible benchmark contamination."""
    return search(
        read_documents(spark, data_dir), read_queries(spark, data_dir), top=top
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as kind:start:end, with counts and a digest of the spans flagged `proven`."""
    docs = read_documents(spark, data_dir)
    pii_df = (
        fit_pii(docs)
        .find(docs)
        .withColumn("proven", F.expr("filter(spans, span -> span.proven)"))
    )
    span_list_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    return pii_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(proven, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({span_list_template.format('proven')}, 256) AS base_sha256",
        f"{span_list_template.format('spans')} AS spans",
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact each document by replacing every PII span with the name of its PII type."""
    docs = read_documents(spark, data_dir)
    return (
        fit_pii(docs)
        .redact(docs)
        .selectExpr("doc_id", "text", "bigint(size(spans)) AS n_spans")
    )


def _materialize_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(
        evaluate_quality_rules(
            read_documents(spark, data_dir).select("doc_id", "text")
        ).drop("text")
    )


def _is_holdout() -> Column:
    """Flag a deterministic 25% holdout set for evaluating classifiers. Documents with a null ID are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
