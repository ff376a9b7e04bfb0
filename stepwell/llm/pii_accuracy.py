"""Judging a personal-data model on labelled texts of any number, before it is trusted with a corpus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwell.llm.pii import PiiModel


def evaluate_spans(
    model: PiiModel, labelled: DataFrame, *, text_col: str = "text"
) -> DataFrame:
    """Return gold, predicted, exact-match and redacted span counts per `kind`, with `precision` and `recall`.

    `labelled` has the same schema as in `fit_pii`. A predicted span is an exact match if its kind, start and end equal
    those of a gold span. A gold span counts as redacted (`n_hidden`) if a single predicted span of any kind contains
    it. Metrics with a zero denominator are null.

    Texts are never truncated. Null `spans` mean the text has no PII, spans with a null field are ignored, and duplicate
    spans within a text count once. Duplicate rows are each counted, other columns are ignored, and empty input produces
    no rows.
    """
    texts_df = labelled.select(
        F.col(text_col).alias("text"), F.array_distinct("spans").alias("truth")
    )
    tag_sql = "transform({}, s -> struct(s.kind, bigint(s.start) AS start, bigint(s.end) AS end, {} AS real))"
    spans_sql = f"flatten(array_compact(array({tag_sql.format('truth', True)}, {tag_sql.format('spans', False)})))"
    spans_df = (
        model.find(texts_df)
        .select(
            F.xxhash64("text", "truth").alias("example"), F.inline(F.expr(spans_sql))
        )
        .dropna()
    )

    # Aggregate duplicate examples first, so each window partition holds the spans of only one text.
    span_counts_df = spans_df.groupBy("example", "kind", "start", "end").agg(
        F.count_if("real").alias("n_true"), F.count_if(~F.col("real")).alias("n_found")
    )
    max_pred_end = F.max(F.when(F.col("n_found") > 0, F.col("end"))).over(
        Window.partitionBy("example").orderBy("start")
    )
    scored_df = span_counts_df.withColumns(
        {
            "n_exact": F.least("n_true", "n_found"),
            "n_hidden": F.when(max_pred_end >= F.col("end"), F.col("n_true")).otherwise(
                0
            ),
        }
    )
    counts = (
        F.sum(name).alias(name) for name in ("n_true", "n_found", "n_exact", "n_hidden")
    )
    metrics = {
        "precision": F.try_divide("n_exact", "n_found"),
        "recall": F.try_divide("n_exact", "n_true"),
    }
    return scored_df.groupBy("kind").agg(*counts).withColumns(metrics)
