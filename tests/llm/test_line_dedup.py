from collections import Counter

from riskmart.llm.line_dedup import remove_boilerplate
from riskmart.operators.frames import create_small_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
)


def get_cleaned_texts(spark, rows, **options):
    return [
        row.text
        for row in collect_sorted(
            remove_boilerplate(
                create_small_df(spark, rows, DOCUMENTS_SCHEMA), **options
            )
        )
    ]


def test_threshold_counts_distinct_sites_not_occurrences(spark, either_join):
    rows = [
        (0, "menu\nown\nown\nown\n\npair", "a"),
        (1, "  menu\r\n\npair\nmenu", "b"),
        (2, "\nmenu", "c"),
        (3, "menu", None),
        (4, "pair", None),
        (5, "pair", ""),
        (6, None, "d"),
    ]
    assert get_cleaned_texts(spark, rows, min_sites=3) == [
        "own\nown\nown\n\npair",
        "\npair",
        "",
        "",
        "pair",
        "pair",
        None,
    ]


def test_threshold_is_exact_with_low_precision_sketch(spark):
    # Line n appears on n sites, and a 64-register sketch has a relative error of about 13%.
    rows = [
        (site, "\n".join(f"line {n}" for n in range(site + 1, 200)), f"s{site}")
        for site in range(199)
    ]
    assert get_cleaned_texts(spark, rows, min_sites=80, precision=6)[0].split("\n") == [
        f"line {n}" for n in range(1, 80)
    ]


def test_keep_first_preserves_lines_in_first_document(spark):
    rows = [(9 - site, f"mirrored\nown {site}", f"s{site}") for site in range(3)]
    assert get_cleaned_texts(spark, rows, min_sites=3, keep_first=True) == [
        "mirrored\nown 2",
        "own 1",
        "own 0",
    ]


def test_rows_with_null_or_duplicate_ids_are_cleaned_independently(spark, either_join):
    rows = [
        (None, "x\nmenu", "a"),
        (None, "menu\ny", "b"),
        (1, "menu\nz", "a"),
        (1, "menu\nz", "a"),
        (1, "w\nv", "a"),
    ]
    result_df = remove_boilerplate(
        create_small_df(spark, rows, DOCUMENTS_SCHEMA), min_sites=2
    ).drop("source")
    assert Counter(map(tuple, result_df.collect())) == Counter(
        [
            (None, "x", 2, 1),
            (None, "y", 2, 1),
            (1, "z", 2, 1),
            (1, "z", 2, 1),
            (1, "w\nv", 2, 0),
        ]
    )


def test_preserves_edge_case_texts_and_fully_cleans_long_document(spark):
    unique_lines = [f"line {n}" for n in range(30_000)]
    texts = [*EDGE_CASE_TEXTS, "menu", "\nmenu\n".join(unique_lines)]
    results = collect_sorted(remove_boilerplate(documents(spark, texts), min_sites=2))
    assert [row.text for row in results] == [
        *EDGE_CASE_TEXTS,
        "",
        "\n".join(unique_lines),
    ]
