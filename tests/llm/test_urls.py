"""Tests for URL rules and the fallback gradient-boosted classifier. All URLs are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, floor

from tests.llm.samples import create_test_df, prose, uses_python_workers
from wardflow.llm import queries, urls
from wardflow.llm.boosting import Booster
from wardflow.llm.corpus import read_table
from wardflow.session import create_small_dataframe

PAGES_SCHEMA = "page_id long, url string"
LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def make_labelled_urls(seed, count):
    """Generate allowed URLs and three kinds of blocked URL, each detectable by different features."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        site, page = prose(rng.random(), 2).split()
        digits = "".join(rng.choices("0123456789abcdef", k=14))
        query_string = "&".join(f"{name}=x" for name in "abcdefg"[: rng.randint(5, 7)])
        blocked_urls = [
            f"{digits}.test/{page}",
            f"{site}.invalid/{page}",
            f"{site}.test/p?{query_string}",
        ]
        allowed_urls = [
            f"{site}.test/{page}",
            f"www.{site}.example/{page}/{digits}.html?page=2",
        ]
        is_blocked = rng.random() < 0.4
        rows.append(
            (
                f"https://{rng.choice(blocked_urls if is_blocked else allowed_urls)}",
                is_blocked,
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_urls(0, 1_500),
        (None, True),
        ("https://a.test", None),
        ("", False),
    ]
    labelled_df = create_test_df(spark, rows + rows[:50], LABELLED_URLS_SCHEMA)
    return urls.train_url_model(labelled_df, max_examples=800, booster=Booster(trees=3))


def test_booster_learns_feature_interaction(spark):
    x = (col("id") % 20).cast("double")
    y = floor(col("id") / 20).cast("double")
    label = ((x > 4) != (y > 12)).cast("int")
    grid_df = spark.range(400).select(x.alias("x"), y.alias("y"), label.alias("label"))
    ensemble = Booster(trees=3, depth=2).fit(grid_df, ["x", "y"])
    assert (
        grid_df.filter((ensemble.probability() > 0.5) != (col("label") == 1)).count()
        == 0
    )


def test_root_split_is_optimal(spark):
    rows = [(float(x), int(x >= 6)) for x in range(8)] * 10
    train_df = create_small_dataframe(spark, rows, "x double, label int")
    ensemble = Booster(trees=1, depth=1, learning_rate=1).fit(train_df, ["x"])
    split = ensemble.trees[0].splits[1]
    prior = 21 / 82
    assert (
        ensemble.base == pytest.approx(math.log(21 / 61)) and 5 <= split.threshold < 6
    )
    assert split.right_value == pytest.approx(
        20 * (1 - prior) / (20 * prior * (1 - prior) + 1)
    )


def test_held_out_accuracy(spark, model):
    rows = make_labelled_urls(1, 400)
    classified_df = urls.classify_urls(
        create_test_df(spark, enumerate(url for url, _ in rows), PAGES_SCHEMA),
        [],
        model,
    )
    assert not uses_python_workers(classified_df)
    is_correct = [
        (row.verdict == "block") == rows[row.page_id][1]
        for row in classified_df.collect()
    ]
    assert len(is_correct) == 400 and np.mean(is_correct) > 0.98


def test_parses_urls_and_applies_longest_matching_rule(spark, model):
    long_path = "/x" * 50_000
    cases = {
        "HTTP://Www.EXAMPLE.Net/en/A?q=/de/": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/"),
        "http://net/": ("net", "/", "net/"),
        "http://example.net": ("example.net", "", None),
        "http://example.net#/en/": ("example.net", "", None),
        "http://example.net:80/": ("example.net:80", "/", None),
        "http://internet/": ("internet", "/", None),
        "http://É.example.com/de/\nx#y": (
            "É.example.com",
            "/de/\nx",
            "example.com/de/",
        ),
        "a/b?c=ftp://x.org/fr/://y": ("x.org", "/fr/://y", "org/fr/"),
        f"http://a.test{long_path}": ("a.test", long_path, None),
        "example.net/en/": ("", "", None),
        "://": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages_df = create_test_df(
        spark, [*enumerate(cases), (None, None), (None, None)], PAGES_SCHEMA
    )
    classified_rows = urls.classify_urls(pages_df, queries.URL_RULES, model).collect()
    assert len(classified_rows) == len(cases) + 2
    expected = dict(enumerate(cases.values())) | {None: cases[None]}
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    for row in classified_rows:
        assert (row.host, row.path, row.rule) == expected[row.page_id]
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.block_score > 0.5 else "allow"
        )


def test_entropy(spark):
    texts = ["", "aaaa", "abab", "x7-q😀😀"]
    entropy_df = create_small_dataframe(spark, zip(texts), "text string").select(
        urls._entropy(col("text"))
    )
    expected = [
        -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())
        for text in texts
    ]
    assert [value for (value,) in entropy_df.collect()] == pytest.approx(expected)


def test_seed_labels_prefer_rules_over_whole_word_spam_matches(spark):
    expected = {
        "http://big-casino.test/": True,
        "http://alphabet.test/casino": False,
        "http://casino.example.net/en/": False,
        "http://plain.net/": True,
    }
    labels_df = urls.generate_seed_labels(
        create_test_df(spark, enumerate(expected), PAGES_SCHEMA), queries.URL_RULES
    )
    assert dict(labels_df.collect()) == expected


def test_model_trained_on_empty_input_blocks_nothing(spark):
    empty_model = urls.train_url_model(create_test_df(spark, [], LABELLED_URLS_SCHEMA))
    assert (
        urls.classify_urls(
            create_test_df(spark, [], PAGES_SCHEMA), [], empty_model
        ).count()
        == 0
    )
    classified_df = urls.classify_urls(
        create_test_df(spark, [(1, "http://a.test/")], PAGES_SCHEMA), [], empty_model
    )
    assert classified_df.first().verdict == "allow"


def test_query_classifies_every_page(spark, small_dir):
    classified_rows = queries.url_verdicts(spark, small_dir).collect()
    pages = read_table(spark, small_dir, "pages").collect()
    assert sorted(row.page_id for row in classified_rows) == sorted(
        page.page_id for page in pages
    )
    assert (
        np.mean([row.verdict == "allow" for row in classified_rows if row.rule is None])
        > 0.7
    )
