"""Remove boilerplate lines that appear on a large fraction of a host's pages. Runs entirely in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwell.functions.columns import ColumnOrName, prevent_inlining
from stepwell.llm.frames import (
    ROW_KEY_COLUMNS,
    columns_except,
    row_key,
    stored,
    join_by_row_key,
)

MAX_BROADCAST_BYTES = 32 * 2**20

# Each host's broadcast array is scanned once per line of a page, so its length must be capped as well.
_MAX_LINES_PER_HOST = 2000
_TRIM_CHARS = " \t\v\f\r"


def extract_host(url: ColumnOrName) -> Column:
    """Return the lowercase host of a URL without a leading "www.", or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def remove_boilerplate(
    docs: DataFrame,
    *,
    max_share: float = 0.01,
    min_pages: int = 3,
    min_own_share: float = 0.0,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    host_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop lines that appear on more than `max_share` of a host's pages and on at least `min_pages` of them.

    The remaining lines are kept unchanged and in order. `dropped_lines` lists the 0-based positions of the removed
    lines. Text is split on line feeds, and lines are compared with surrounding whitespace trimmed.

    Every row counts as a page, including duplicates, and a line counts once per page. Blank lines and lines exactly at
    `max_share` are kept. A page with all lines removed is kept with empty text. Null text stays null and still counts
    as a page. Pages with a null host are left unchanged. Ids may be null or duplicated, and pages may be any length.
    Empty input gives empty output. An existing `dropped_lines` column is overwritten.

    A heavily duplicated article also looks like boilerplate. To preserve it, set `min_own_share`: a page is then
    counted only if at least that fraction of its bytes is in lines found on fewer than `min_pages` of the host's pages.
    The detected boilerplate is still removed from all pages.

    Lines are hashed before the shuffle, and only the hashes are counted. If the boilerplate fits in
    `max_broadcast_bytes`, it is broadcast and removed during the scan without shuffling any text. Otherwise the
    documents are joined with their dropped positions, which gives the same result. The joins are between materialized
    tables, which lets Spark split partitions skewed by a hot host or line.
    """
    key_cols = (id_col, host_col, text_col)
    text_lines = F.split(F.coalesce(text_col, F.lit("")), "\n")
    columns = [
        *row_key(*key_cols),
        F.col(host_col).alias("host"),
        F.transform(text_lines, _line_hash).alias("lines"),
    ]
    if min_own_share:
        columns += [
            F.monotonically_increasing_id().alias("page"),
            F.transform(text_lines, F.octet_length).alias("sizes"),
        ]
    pages = stored(docs.filter(F.isnotnull(host_col)).select(*columns))
    eligible_pages = (
        _originals(pages, min_pages, min_own_share) if min_own_share else pages
    )
    boilerplate = stored(_find_boilerplate_lines(eligible_pages, max_share, min_pages))

    if _fits_broadcast(boilerplate, max_broadcast_bytes):
        marked = _mark_lines_with_broadcast(docs, boilerplate, host_col, text_col)
    else:
        lines = pages.select(
            *ROW_KEY_COLUMNS, "host", F.posexplode("lines").alias("position", "line")
        )
        matched_lines = lines.join(boilerplate, ["host", "line"], "left_semi")
        dropped = matched_lines.groupBy(*ROW_KEY_COLUMNS).agg(
            F.sort_array(F.collect_set("position")).alias("dropped_lines")
        )
        marked = join_by_row_key(docs, stored(dropped), *key_cols)
    positions = F.col("dropped_lines")
    cleaned_text = F.when(
        F.size(positions) > 0, _remove_lines(text_col, positions)
    ).otherwise(F.col(text_col))
    return marked.withColumns(
        {text_col: cleaned_text, "dropped_lines": F.coalesce(positions, F.array())}
    )


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(_TRIM_CHARS))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _count_frequent_lines(pages: DataFrame, min_pages: int) -> DataFrame:
    """Count pages per (host, line), keeping counts >= `min_pages`. A null sentinel line holds the host's page total."""
    page_lines = pages.select(
        "host", F.explode(F.array_union("lines", F.array(F.lit(None)))).alias("line")
    )
    return stored(
        page_lines.groupBy("host", "line").count().filter(F.col("count") >= min_pages)
    )


def _originals(pages: DataFrame, min_pages: int, min_own_share: float) -> DataFrame:
    """Return pages with at least `min_own_share` of their bytes in lines that are not frequent on their host.

    Frequent lines and duplicate pages both grow with the corpus, so neither is ever broadcast.
    """
    with_totals = pages.withColumn(
        "total", F.expr("aggregate(sizes, 0L, (total, size) -> total + size)")
    )
    lines = with_totals.select(
        "page",
        "host",
        "total",
        F.inline(F.arrays_zip("lines", "sizes")).alias("line", "size"),
    )
    frequent_lines = lines.join(
        _count_frequent_lines(pages, min_pages).hint("merge"),
        ["host", "line"],
        "left_semi",
    )
    original_bytes = frequent_lines.groupBy("page", "total").agg(
        (F.col("total") - F.sum("size")).alias("own")
    )
    duplicate_pages = stored(
        original_bytes.filter(F.col("own") < F.col("total") * min_own_share)
    )
    return pages.join(duplicate_pages.hint("merge"), "page", "left_anti")


def _find_boilerplate_lines(
    pages: DataFrame, max_share: float, min_pages: int
) -> DataFrame:
    """Return the (host, line) pairs to drop."""
    counts = _count_frequent_lines(pages, min_pages)
    host_totals = counts.filter("line IS NULL").selectExpr(
        "host", "count AS host_pages"
    )
    line_stats = counts.filter("line IS NOT NULL").join(host_totals, "host")
    return line_stats.filter(F.col("count") / F.col("host_pages") > max_share).select(
        "host", "line"
    )


def _fits_broadcast(boilerplate: DataFrame, max_bytes: int) -> bool:
    host_counts = boilerplate.groupBy("host").count()
    max_lines, estimated_bytes = host_counts.selectExpr(
        "max(count)", "sum(64 + octet_length(string(host)) + 8 * count)"
    ).first()
    return (max_lines or 0) <= _MAX_LINES_PER_HOST and (
        estimated_bytes or 0
    ) <= max_bytes


def _mark_lines_with_broadcast(
    docs: DataFrame, boilerplate: DataFrame, host_col: str, text_col: str
) -> DataFrame:
    """Add `dropped_lines` using a broadcast join on host. The column is null for hosts with no boilerplate."""

    def position_if_boilerplate(line: Column, position: Column) -> Column:
        return F.when(F.array_contains("unwanted", _line_hash(line)), position)

    boilerplate_by_host = boilerplate.groupBy("host").agg(
        F.collect_list("line").alias("unwanted")
    )
    input_struct = F.struct(*columns_except(docs, ["dropped_lines"])).alias("given")
    pages = docs.select(
        F.col(host_col).alias("host"), F.col(text_col).alias("text"), input_struct
    )
    positions = F.when(
        F.isnotnull("unwanted"),
        F.array_compact(F.transform(F.split("text", "\n"), position_if_boilerplate)),
    )
    joined = pages.join(F.broadcast(boilerplate_by_host), "host", "left")
    return joined.select("given.*", prevent_inlining(positions).alias("dropped_lines"))


def _remove_lines(text_col: str, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: F.get(lines, position)),
            "\n",
        )

    # Bind the lines to a lambda variable so the text is split once instead of once per line.
    return F.transform(F.array(F.split(text_col, "\n")), join_remaining_lines)[0]
