"""Tests for URL filter rules, features and gradient-boosted trees. All hosts are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from chartloom.llm import url_filter
from chartloom.llm.queries import URL_RULES
from tests.llm.corpora import random_text
from tests.support import create_df, collect_rows

LABELLED_URLS_SCHEMA = {"page_id": "bigint", "url": "string", "blocked": "int"}


def create_pages_df(spark, urls):
    urls_df = create_df(spark, {"page_id": "bigint", "url": "string"}, enumerate(urls))
    return urls_df.withColumns(
        dict.fromkeys(("host", "path", "suffix", "fit"), F.lit("extra"))
    )


def generate_labelled_urls(seed, n_urls):
    """Yield URLs, labelled blocked if they have a random host or both a deep path and many parameters."""
    rng = random.Random(seed)
    for page_id in range(n_urls):
        has_random_host, has_deep_path, has_many_params = (
            rng.random() < p for p in (0.2, 0.5, 0.5)
        )
        host = f"{rng.getrandbits(48):x}" if has_random_host else random_text(rng, 1)
        path = random_text(rng, 6 if has_deep_path else rng.randint(1, 3)).replace(
            " ", "/"
        )
        query = "&".join(
            f"{word}=1"
            for word in random_text(rng, 5 if has_many_params else 1).split()
        )
        url = f"https://{host}.{rng.choice(['test', 'example'])}/{path}?{query}"
        yield page_id, url, int(has_random_host or has_deep_path and has_many_params)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_urls(1, 1_500),
        (0, None, 0),
        (0, "https://a.test/", None),
    ]
    return url_filter.train_url_model(create_df(spark, LABELLED_URLS_SCHEMA, rows))


def test_classifies_held_out_urls_accurately(spark, model):
    held_out = list(generate_labelled_urls(2, 500))
    classified_rows = collect_rows(
        url_filter.classify_urls(
            create_df(spark, LABELLED_URLS_SCHEMA, held_out), model, {}
        )
    )
    correct = [
        (row[4] == "block") == case[2]
        for row, case in zip(classified_rows, held_out, strict=True)
    ]
    assert sum(correct) >= 490


def test_longest_matching_rule_takes_precedence(spark, model):
    cases = {
        "https://Example.ORG/es/1?x#y": ("example.org", "/es/1", "example.org/es/"),
        "http://a.b.example.org/en/17": (
            "a.b.example.org",
            "/en/17",
            "example.org/en/1",
        ),
        "http://example.org/en/21": ("example.org", "/en/21", "org/"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/"),
        "http://org/": ("org", "/", "org/"),
        "http://example.org?to=/es/": ("example.org", "", None),
        "http://example.org:80/": ("example.org:80", "/", None),
        "http://a.com/de/x\ny": ("a.com", "/de/x\ny", "com/de/"),
        "http://É.com/fr/http://b.org/": ("É.com", "/fr/http://b.org/", "com/fr/"),
        "http://a.net/" + "x" * 50_000: ("a.net", "/" + "x" * 50_000, None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    classified_rows = collect_rows(
        url_filter.classify_urls(create_pages_df(spark, cases), model, URL_RULES)
    )
    assert [row[1:4] for row in classified_rows] == list(cases.values())
    for *_, rule, verdict, score in classified_rows:
        assert verdict == URL_RULES.get(rule, "block" if score >= 0.5 else "allow")


def test_tied_rules_block_and_duplicate_or_null_ids_are_kept(spark, model):
    urls_df = create_df(
        spark,
        LABELLED_URLS_SCHEMA,
        [(page_id, "x://a.b/cd", 0) for page_id in (1, 1, None)],
    )
    classified_df = url_filter.classify_urls(
        urls_df, model, {"a.b/": "allow", "b/cd": "block"}
    )
    assert collect_rows(classified_df, "page_id", "verdict") == [
        (1, "block"),
        (1, "block"),
        (None, "block"),
    ]


def test_extracts_lexical_features(spark, model):
    url = "https://a-1.b.test/x/22/?p=1&q=2#😀"
    features = model.features(create_pages_df(spark, [url])).first()
    char_probabilities = [n / len(url) for n in Counter(url).values()]
    assert features.url_entropy == pytest.approx(
        -sum(p * math.log2(p) for p in char_probabilities)
    )
    assert features.digit_ratio == pytest.approx(5 / len(url))
    assert (features.host_depth, features.path_depth, features.n_parameters) == (
        3,
        2,
        2,
    )
    assert features.suffix_share == pytest.approx(0.5, abs=0.05)


def test_compiled_trees_match_fitted_model_scores(spark, model):
    features_df = model.features(
        create_df(spark, LABELLED_URLS_SCHEMA, generate_labelled_urls(3, 200))
    )
    assembler = VectorAssembler(
        inputCols=list(url_filter.FEATURES), outputCol="features"
    )
    features_df = (
        assembler.transform(features_df)
        .withColumn("label", F.col("page_id") % 2)
        .coalesce(1)
    )
    gbt_model = GBTClassifier(maxIter=3, maxDepth=2).fit(features_df)
    compiled_score = F.expr(url_filter.compile_trees(spark, gbt_model))
    model_score = vector_to_array("probability")[1]
    for actual, expected in collect_rows(
        gbt_model.transform(features_df), compiled_score, model_score
    ):
        assert actual == pytest.approx(expected)


@pytest.mark.parametrize("labels, verdict", [([], "allow"), ([1, 1], "block")])
def test_empty_or_single_class_labels_produce_constant_model(spark, labels, verdict):
    model = url_filter.train_url_model(
        create_df(
            spark, LABELLED_URLS_SCHEMA, [(1, "x://a/", label) for label in labels]
        )
    )
    assert (
        url_filter.classify_urls(create_pages_df(spark, ["x://b"]), model, {})
        .first()
        .verdict
        == verdict
    )
    assert url_filter.classify_urls(
        create_pages_df(spark, []), model, URL_RULES
    ).isEmpty()
