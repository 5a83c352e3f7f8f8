"""Tests for URL filtering. All URLs and labels are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from bellwether.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    _entropy,
    classify_urls,
    train_url_model,
)
from tests.helpers import evaluate, make_df
from tests.llm.corpus import generate_words, collect_records

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int, count: int) -> list[tuple]:
    """Generate labelled URLs. Each blocked URL has one of three signals, so no single feature separates the classes."""
    rng, rows = random.Random(seed), []
    for n in range(count):
        domain, *path = generate_words(f"{seed} {n}", rng.randint(1, 4))
        block_signal = rng.choice([None, None, None, "digits", "suffix", "parameters"])
        domain += str(rng.getrandbits(30)) if block_signal == "digits" else ""
        host = domain + (".invalid" if block_signal == "suffix" else ".example")
        query = "&".join(
            f"{word}=1"
            for word in generate_words(n, 5 if block_signal == "parameters" else n % 3)
        )
        rows.append(
            (f"https://{host}/{'/'.join(path)}?{query}", block_signal is not None)
        )
    return rows


def test_model_trained_on_capped_noisy_sample_classifies_held_out_urls(spark):
    training_rows = [
        (url, blocked ^ (n % 25 == 0))
        for n, (url, blocked) in enumerate(generate_labelled_urls(1, 3000))
    ]
    training_rows += [(None, True), ("junk", None), *[training_rows[1]] * 1500]
    model = train_url_model(
        make_df(spark, training_rows, LABELLED_URL_SCHEMA), max_rows=1000, trees=8
    )
    predictions = collect_records(
        classify_urls(
            make_df(spark, generate_labelled_urls(2, 600), LABELLED_URL_SCHEMA), model
        )
    )
    assert sum(
        (row["verdict"] == BLOCK) == row["blocked"] for row in predictions
    ) >= 0.96 * len(predictions)
    assert all(0 < row["block_score"] < 1 for row in predictions)


@pytest.mark.parametrize("labels, fallback", [([], ALLOW), ([("x", True)], BLOCK)])
def test_applies_longest_matching_rule_or_falls_back_to_model(spark, labels, fallback):
    rules = [
        UrlRule(BLOCK, "net"),
        UrlRule(ALLOW, "example.net", "/en/"),
        UrlRule(BLOCK, "example.com", "/de/"),
    ]
    expected = {
        "http://WWW.Example.NET/en/a?b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "x://net/?u=http://example.com/de/": ("net", "/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, fallback),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, fallback),
        "http://É.planet/\n#": ("É.planet", "/\n", None, fallback),
        "://a/" + "é1" * 50_000: ("a", "/" + "é1" * 50_000, None, fallback),
        "example.net/en/": ("", "", None, fallback),
        "": ("", "", None, fallback),
        None: ("", "", None, fallback),
    }
    urls_df = make_df(spark, [(url,) for url in expected] * 2, "url string")
    predictions = collect_records(
        classify_urls(
            urls_df, train_url_model(make_df(spark, labels, LABELLED_URL_SCHEMA)), rules
        )
    )
    assert len(predictions) == 2 * len(expected)
    assert {
        row["url"]: (row["host"], row["path"], row["rule"], row["verdict"])
        for row in predictions
    } == expected


def test_entropy_is_in_bits_per_character(spark):
    texts = [("",), ("aaa",), ("ab😀é",), ("aabc",)]
    assert evaluate(
        spark, _entropy(col("text")), "text string", texts
    ) == pytest.approx([0, 0, 2, 1.5])
