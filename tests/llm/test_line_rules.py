import random
from importlib.resources import files

import duckdb
import pyarrow.parquet as pq

from tallymill.llm import line_rules, queries
from tallymill.llm.line_rules import LineRules
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    generate_text,
    uses_python_workers,
    split_words,
)

RULES = LineRules(max_documents=2)


def assert_statistics_match_sql(result_df, documents_table):
    connection = duckdb.connect().register("documents", documents_table)
    expected = connection.sql(
        files("tallymill.llm").joinpath("text_statistics.sql").read_text()
    )
    assert to_sorted_tuples(
        result_df.select(expected.columns).collect()
    ) == to_sorted_tuples(expected.fetchall())


def test_random_text_statistics_match_sql(spark):
    rng = random.Random(2)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "A\t",
        "é😀 ",
        "#|",
        "\n",
        " \r\n",
        "\u00a0",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    docs = documents(spark, list(enumerate([*texts, None, "x " * 5, "x " * 6])))
    assert_statistics_match_sql(line_rules.evaluate_rules(docs), docs.toArrow())


def test_sample_document_statistics_match_sql(spark, sample_dir):
    documents_table = pq.read_table(f"{sample_dir}/documents.parquet")
    assert_statistics_match_sql(
        queries.evaluate_quality_rules(spark, sample_dir), documents_table
    )


def test_lines_above_frequency_threshold_are_removed_per_host(spark):
    footers = ["Page 1 of our site", "page  22 of our SITE\r", " Page 3 of our site"]
    rows = [
        (n, f"{generate_text(n, 20)}\n\n{footer}\nend {'x' * n}")
        for n, footer in enumerate(footers)
    ]
    rows += [
        (n, f"{generate_text(n, 60)}\n{footers[0]}\n{footers[0]}", "en", "other")
        for n in (3, 4)
    ]
    cleaned_rows = line_rules.clean_documents(documents(spark, rows), RULES).collect()
    expected = {n: f"{generate_text(n, 20)}\n\nend {'x' * n}" for n in range(3)}
    expected |= {n: rows[n][1] for n in (3, 4)}
    assert {row.doc_id: row.text for row in cleaned_rows} == expected
    assert all(row.n_chars == len(row.text) for row in cleaned_rows)


def test_rejects_documents_that_are_mostly_boilerplate(spark):
    boilerplate = generate_text(0, 100)
    rows = [
        (1, f"{boilerplate}\n{generate_text(1, 100)}"),
        (2, f"{boilerplate}\n{generate_text(2, 15)}"),
        (3, boilerplate),
    ]
    result_df = line_rules.evaluate_rules(documents(spark, rows), RULES)
    actual_df = result_df.select(
        "doc_id", "base_failed", "kept", "n_removed_lines", "n_removed_words"
    )
    assert to_sorted_tuples(actual_df.collect()) == [
        (n, False, n == 1, 1, 100) for n in (1, 2, 3)
    ]


def test_duplicate_documents_and_lines_at_threshold_are_not_boilerplate(spark):
    rows = [(n, generate_text(0, 30)) for n in range(10)]
    rows += [(n, generate_text(n, 30) + "\nsee also" * (n < 12)) for n in range(10, 60)]
    result_df = line_rules.evaluate_rules(documents(spark, rows), RULES)
    assert result_df.select("kept", "n_removed_lines").distinct().collect() == [
        (True, 0)
    ]


def test_frequency_threshold_is_independent_of_host_size(spark):
    boilerplate = generate_text(0, 100)
    hosts = ("small", "large")
    texts = [
        f"{boilerplate}\n{generate_text(n + 1, 100 if n % 2 else 15)}"
        for n in range(24)
    ]
    rows = [(n, text, "en", host) for host in hosts for n, text in enumerate(texts)]
    rows += [(n, generate_text(n, 12), "en", "large") for n in range(100, 30_100)]
    result_df = line_rules.evaluate_rules(documents(spark, rows)).where(
        "n_removed_lines > 0"
    )
    actual = result_df.select("doc_id", "kept", "n_removed_words").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (n, n % 2 == 1, 100) for _ in hosts for n in range(24)
    )


def test_removes_boilerplate_from_duplicate_rows_with_null_host(spark):
    ids_and_seeds = [(1, 1), (1, 1), (1, 2), (None, 3)]
    rows = [
        (n, f"menu\n{generate_text(seed, 20)}", None, None) for n, seed in ids_and_seeds
    ]
    cleaned_rows = (
        line_rules.clean_documents(documents(spark, rows), RULES)
        .select("doc_id", "text")
        .collect()
    )
    assert to_sorted_tuples(cleaned_rows) == to_sorted_tuples(
        (n, text.removeprefix("menu\n")) for n, text, *_ in rows
    )


def test_cleaning_edge_case_rows_preserves_schema_without_python_workers(
    odd_docs, no_docs
):
    cleaned_df = line_rules.clean_documents(odd_docs)
    expected = [row for row in odd_docs.collect() if len(split_words(row.text)) >= 10]
    assert to_sorted_tuples(cleaned_df.collect()) == to_sorted_tuples(expected)
    assert cleaned_df.dtypes == odd_docs.dtypes and not uses_python_workers(cleaned_df)
    assert line_rules.evaluate_rules(odd_docs).count() == len(EDGE_CASE_ROWS)
    assert line_rules.clean_documents(no_docs).count() == 0
