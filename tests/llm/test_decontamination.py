"""Tests for detecting verbatim and value-substituted benchmark items. All questions are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from chartloom.llm import decontamination
from chartloom.llm.queries import benchmark_contamination, read_corpus_table
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, random_text
from tests.support import create_df, collect_rows

BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}
QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to the shop and then meets {1}, who has walked {4} {6} with a basket. "
    "If {2} turns back at once, how much farther than {7} friend has the walker gone?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "Ann", "Tom", 12, 5, "miles", "miles", "his"
)
REWRITTEN_QUESTION = QUESTION_TEMPLATE.format(
    "Mary Jane", "Li", "Mary Jane", "1,200.5", "seven", "km", "km", "her"
)
INCONSISTENT_QUESTION = QUESTION_TEMPLATE.format(
    "Bo", "Bo", "Cy", 3, 4, "km", "hours", "her"
)
SHORT_ITEM = "what is left of a candle after it burns?"
BENCHMARK_ITEMS = [
    (5, ORIGINAL_QUESTION),
    (3, ORIGINAL_QUESTION),
    (7, SHORT_ITEM),
    (8, None),
    (9, "kato"),
    (10, "1 2 " * 20),
]
MEAN_QUESTION = "What is the mean of 12, 15, 18, 21, 24, 27, 30 and 33?"
MEDIAN_QUESTION = "Find the median of the numbers 4, 8, 15, 16, 23, 42, 7, 19, 31, 2."
NOVEL_QUESTION = "Who wrote the novel The Great Gatsby in 1925?"
APPLES_TEMPLATE = "Tom has a basket of red apples and gives {} of them to his sister. How many are left?"


def embedded(text):
    rng = random.Random(len(text))
    return f"{random_text(rng, 40)}. {text}\n{random_text(rng, 30)}"


def test_template_has_typed_placeholders(spark):
    text = F.lit("Mary Jane paid $1,200.50 for TWO kg; she left, É.")
    (template,) = (
        spark.range(1)
        .select(decontamination.to_template(decontamination.tokens(text)))
        .first()
    )
    assert (
        " ".join(template)
        == "<name> paid <unit> <number> for <number> <unit> <pronoun> left é"
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_detects_copies_and_consistent_rewrites(spark, broadcast_rows):
    words = ORIGINAL_QUESTION.split()
    cases = {
        ORIGINAL_QUESTION: (3, 34, 0),
        ORIGINAL_QUESTION.upper(): (3, 35, 0),
        ORIGINAL_QUESTION.lower().replace(" ", " | "): (3, 35, 0),
        REWRITTEN_QUESTION: (3, 34, 7),
        " ".join(words[2:15]): (3, 13, 0),
        SHORT_ITEM: (7, 9, 0),
        " ".join(words[2:14]): None,
        INCONSISTENT_QUESTION: None,
        "3 4 " * 30: None,
    }
    docs = create_documents_df(spark, enumerate(map(embedded, cases)))
    items = create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    leaks = decontamination.find_leaks(docs, items, broadcast_rows=broadcast_rows)
    actual = collect_rows(leaks, "doc_id", "item_id", "n_matched", "n_changed")
    leak_by_doc_id = {doc_id: tuple(leak) for doc_id, *leak in actual}
    assert [leak_by_doc_id.get(n) for n in range(len(cases))] == list(cases.values())


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_detects_short_and_placeholder_heavy_items(spark, broadcast_rows):
    squares = [str(n * n) for n in range(20)]
    items = [
        MEAN_QUESTION,
        MEDIAN_QUESTION,
        NOVEL_QUESTION,
        "Define entropy.",
        " ".join(squares),
        "Photosynthesis",
        "?",
    ]
    cases = {
        MEAN_QUESTION: (0, 14, 0),
        MEAN_QUESTION.upper(): (0, 14, 0),
        "What is the mean of 1, 2, 3, 4, 5, 6, 7 and 8?": (0, 14, 8),
        MEDIAN_QUESTION: (1, 16, 0),
        MEDIAN_QUESTION.replace("42", "43"): (1, 16, 1),
        NOVEL_QUESTION: (2, 7, 0),
        NOVEL_QUESTION.upper(): (2, 9, 0),
        f"Pub Quiz {NOVEL_QUESTION}": (2, 7, 0),
        "Define entropy.": (3, 2, 0),
        ", ".join(squares): (4, 20, 0),
        " ".join(squares[3:16]): (4, 13, 0),
        " ".join(squares[3:15]): None,
        "Here is the mean of 1, 2, 3, 4, 5.": None,
        "Who wrote the novel Moby Dick in 1851?": None,
        "Photosynthesis needs light.": None,
    }
    texts = [f"Mary Jane asks: {embedded(case)}" for case in cases]
    docs = create_documents_df(
        spark, [*enumerate(texts), (98, NOVEL_QUESTION), (99, "photosynthesis!")]
    )
    benchmark = create_df(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    leaks = decontamination.find_leaks(docs, benchmark, broadcast_rows=broadcast_rows)
    assert collect_rows(
        leaks, "doc_id", "first_token", "item_id", "n_matched", "n_changed"
    ) == [
        *((n, 42, *leak) for n, leak in enumerate(cases.values()) if leak),
        (98, 0, 2, 7, 0),
        (99, 0, 5, 1, 0),
    ]


def test_multiword_number_is_a_single_token(spark):
    numbers = [
        "Twenty-five",
        "two hundred and sixty\nfour",
        "1.5 million",
        "one",
        "two",
    ]
    tokens_col = decontamination.tokens(
        F.lit("{}, {}, {}, {} {} hundredths".format(*numbers))
    )
    tokens, template = (
        spark.range(1)
        .select(tokens_col, decontamination.to_template(tokens_col))
        .first()
    )
    assert tokens == [*numbers, "hundredths"]
    assert template == ["<number>"] * 5 + ["hundredths"]


def test_detects_substituted_values_with_different_token_counts(spark):
    cases = {
        APPLES_TEMPLATE.format("twenty-five"): (1, 19, 1),
        APPLES_TEMPLATE.format("one hundred and twenty-five"): (1, 19, 1),
        APPLES_TEMPLATE.format("3/4"): (1, 19, 1),
        APPLES_TEMPLATE.format("2 3/4"): (1, 19, 1),
        APPLES_TEMPLATE.format(f"3 {'far ' * 20} 4"): None,
        "tick tock " * 4: None,
        "one hundred " * 20_000: None,
    }
    docs = create_documents_df(spark, enumerate(map(embedded, cases)))
    items = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [(1, APPLES_TEMPLATE.format(12)), (2, "tick tock " * 8)],
    )
    leaks = decontamination.find_leaks(docs, items)
    assert collect_rows(
        leaks, "doc_id", "first_token", "item_id", "n_matched", "n_changed"
    ) == [(n, 40, *leak) for n, leak in enumerate(cases.values()) if leak]


def test_reports_edge_case_rows_and_drops_only_contaminated_documents(spark):
    long_text = f"{random_text(random.Random(1), 30_000)} {REWRITTEN_QUESTION} {SHORT_ITEM} {SHORT_ITEM}"
    docs = create_documents_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (20, long_text),
            (20, long_text),
            (None, ORIGINAL_QUESTION),
        ],
    )
    items = create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    clean_result = (False, 0, None, 0, 0)
    assert collect_rows(decontamination.contamination_report(docs, items)) == [
        *((n, *clean_result) for n in range(len(EDGE_CASE_TEXTS))),
        *[(20, True, 2, 3, 34, 7)] * 2,
        (None, *clean_result),
    ]
    decontaminated_df = decontamination.decontaminate(docs, items)
    assert collect_rows(decontaminated_df) == collect_rows(
        docs.filter("NOT doc_id <=> 20")
    )


def test_detects_item_with_null_id(spark):
    items = create_df(spark, BENCHMARK_SCHEMA, [(None, ORIGINAL_QUESTION)])
    report = decontamination.contamination_report(
        create_documents_df(spark, [(1, ORIGINAL_QUESTION)]), items
    )
    assert collect_rows(report) == [(1, True, 1, None, 34, 0)]


@pytest.mark.parametrize(
    "rows, items", [([], BENCHMARK_ITEMS), ([(1, ORIGINAL_QUESTION)], [])]
)
def test_empty_corpus_or_benchmark_drops_no_rows(spark, rows, items):
    decontaminated_df = decontamination.decontaminate(
        create_documents_df(spark, rows), create_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert collect_rows(decontaminated_df, "doc_id", "text") == rows


def test_contamination_query_matches_substring_search(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    items = collect_rows(
        read_corpus_table(spark, data_dir, "benchmark"), F.upper("text")
    )
    docs = collect_rows(read_corpus_table(spark, data_dir), "doc_id", F.upper("text"))
    expected = [
        (doc_id, any(item in text for (item,) in items)) for doc_id, text in docs
    ]
    assert (
        collect_rows(benchmark_contamination(spark, data_dir), "doc_id", "contaminated")
        == expected
    )
