"""Test boilerplate removal against hand-computed examples and the Python and SQL reference implementations."""

import random
from collections import Counter

import pytest

from stepwell.llm import plans
from stepwell.llm.line_dedup import extract_host, remove_boilerplate
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import make_corpus, generate_text, with_edge_case_rows
from tests.plan_shapes import collect_executed_nodes


def run_line_dedup(rows: list[tuple], **options: float) -> list[tuple]:
    return (
        remove_boilerplate(make_corpus(rows), **options)
        .select("doc_id", "text", "dropped_lines")
        .collect()
    )


def reference_line_dedup(
    rows: list[tuple], max_share: float, min_own_share: float
) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.strip(" \t\v\f\r")

    def count_pages_per_line(pages: list[tuple]) -> Counter:
        return Counter(
            (host, line)
            for host, lines in pages
            for line in set(map(normalize, lines)) - {""}
        )

    def is_original(host: str, lines: list[str]) -> bool:
        rare_lines = [line for line in lines if page_counts[host, normalize(line)] < 3]
        return len("".join(rare_lines).encode()) >= min_own_share * len(
            "".join(lines).encode()
        )

    pages = [
        (host, (text or "").split("\n")) for _, text, host in rows if host is not None
    ]
    page_counts = count_pages_per_line(pages)
    original_pages = [page for page in pages if is_original(*page)]
    host_totals = Counter(host for host, _ in original_pages)
    boilerplate = {
        key
        for key, n in count_pages_per_line(original_pages).items()
        if n >= 3 and n / host_totals[key[0]] > max_share
    }
    results = []
    for doc_id, text, host in rows:
        lines = (text or "").split("\n")
        dropped_lines = [
            pos
            for pos, line in enumerate(lines)
            if (host, normalize(line)) in boilerplate
        ]
        results.append(
            (
                doc_id,
                text
                and "\n".join(
                    line for pos, line in enumerate(lines) if pos not in dropped_lines
                ),
                dropped_lines,
            )
        )
    return results


@pytest.mark.parametrize("min_own_share", [0, 0.5])
@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_matches_reference_with_and_without_broadcast(
    min_own_share, max_broadcast_bytes
):
    rng = random.Random(1)

    def generate_line() -> str:
        seed = rng.choice([rng.random(), int(rng.expovariate(0.1))])
        return (
            rng.choice(["", " "])
            + generate_text(seed, 4)
            + rng.choice(["", "\r", "\n"])
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(200)
    ]
    rows = [
        (*row, rng.choice(["hot", "hot", "cold", "", None]))
        for row in with_edge_case_rows(texts)
    ]
    expected = reference_line_dedup(rows, 0.07, min_own_share)
    actual = run_line_dedup(
        rows,
        max_share=0.07,
        min_own_share=min_own_share,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert_same_rows(actual, expected)
    assert any(dropped_lines for _, _, dropped_lines in expected)


def test_text_is_not_shuffled_when_boilerplate_is_broadcast(spark, out):
    make_corpus((number, f"menu\n{number}") for number in range(9)).write.parquet(out)
    nodes = collect_executed_nodes(remove_boilerplate(spark.read.parquet(out)))
    assert not [
        node
        for node in nodes
        if "Exchange" in node.nodeName() and "text" in node.schema().toDDL()
    ]


def test_detects_boilerplate_per_host():
    shop_rows = [
        (1, "menu\nred\n\n  menu\r\nhalf", "shop"),
        (2, "menu", "shop"),
        (3, "half\n\nmenu", "shop"),
    ]
    blog_rows = [(5, "menu\nmenu\nmenu", "blog"), (6, "", "blog")]
    null_host_rows = [(7, "menu", None), (8, "menu", None)]
    expected = [
        (1, "red\n\nhalf", [0, 3]),
        (2, "", [0]),
        (3, "half\n", [2]),
        (4, None, []),
    ]
    unchanged_rows = [
        (doc_id, text, []) for doc_id, text, _ in blog_rows + null_host_rows
    ]
    actual = run_line_dedup(
        [*shop_rows, (4, None, "shop"), *blog_rows, *null_host_rows],
        max_share=0.5,
        min_pages=2,
    )
    assert_same_rows(actual, expected + unchanged_rows)


def test_keeps_lines_below_min_pages_threshold():
    assert_same_rows(
        run_line_dedup([(1, "hello"), (2, "hello")]),
        [(1, "hello", []), (2, "hello", [])],
    )


def test_treats_duplicate_rows_and_null_or_duplicate_ids_as_separate_pages():
    rows = [
        (1, "ad\na"),
        (1, "ad\na"),
        (1, "b\nad"),
        (None, "c\nad\nd"),
        (None, "ad\ne"),
        (1, "ad\na", "other"),
    ]
    expected = [
        (1, "a", [0]),
        (1, "a", [0]),
        (1, "b", [1]),
        (None, "c\nd", [1]),
        (None, "e", [0]),
        (1, "ad\na", []),
    ]
    assert_same_rows(run_line_dedup(rows), expected)


def test_handles_page_with_many_lines():
    unique_lines = [f"line {number}" for number in range(100_000)]
    actual = dict(
        row[:2]
        for row in run_line_dedup(
            [(1, "\nad\n".join(unique_lines)), (2, "ad"), (3, "ad")]
        )
    )
    assert actual == {1: "\n".join(unique_lines), 2: "", 3: ""}


def test_extracts_host_from_url(spark):
    urls_df = spark.createDataFrame(
        [("https://WWW.Example.org:80/a?b",), ("not a url",), (None,)], "url string"
    )
    assert [row[0] for row in urls_df.select(extract_host("url")).collect()] == [
        "example.org",
        None,
        None,
    ]


def test_plan_matches_reference_sql_and_uses_no_python_udfs(spark, large_dir):
    result_df = plans.boilerplate_removal(spark, large_dir)
    assert_matches_sql(result_df, plans.BOILERPLATE_REMOVAL_SQL, large_dir)
    physical_plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        not any(keyword in physical_plan for keyword in ("Python", "Arrow", "Pandas"))
        and result_df.where("n_dropped > 0").count()
    )
