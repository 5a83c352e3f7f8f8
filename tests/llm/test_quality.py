import random
from collections import Counter

from pyspark.sql.functions import avg, col

from bellwether.llm.quality import (
    METRIC_COLUMNS,
    QualityRules,
    assess_quality,
    clean_documents,
    first_line_violation,
)
from bellwether.llm.tables import read_corpus
from tests.helpers import evaluate
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_records,
    split_words,
)


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(["a ", "b ", "a\n", "#<"], k=n))) for n in range(120)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (0, "a " * 8),
        (0, "a " * 9),
        (0, "x y\n" * 40_000),
        (0, generate_text(1, 50_000) + " " + generate_text(1, 80)),
    ]
    result = collect_records(assess_quality(create_documents_df(spark, rows)))
    assert len(result) == len(rows)
    for row in result:
        assert tuple(row[name] for name in METRIC_COLUMNS) == reference_quality_metrics(
            row["text"]
        )
        assert row["base_failed"] == (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )
        assert not (row["kept"] and row["base_failed"])


def test_line_rules_report_expected_violations(spark):
    expected = {
        "A plain sentence.": None,
        "": None,
        " \r": None,
        'She said "stop!"\r': None,
        "A sentence. Then it breaks off": None,
        "Really?! That is what they said.": None,
        "これは文です。": None,
        "Either a | b | c would do here, or so the long manual of this tool says.": None,
        "no sentence ends here at example.com": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "odd### marks$$$ here.": "punctuation",
        "Home | About us | Contact.": "navigation",
        "Shop > Garden > Tools": "navigation",
        "  Read more »": "navigation",
        "© 2020 Someone. All Rights Reserved.": "boilerplate",
        generate_text(1, 60, 60) + " It then discusses the privacy policy.": None,
    }
    actual = evaluate(
        spark,
        first_line_violation(col("line")),
        "line string",
        [(line,) for line in expected],
    )
    assert dict(zip(expected, actual)) == expected


def test_filters_lines_then_drops_documents_over_max_lost_share(spark):
    body = generate_text(1, 80)
    menu = "Home | News | Sport"
    rows = [
        (1, f"{menu}\n{body}\n\nAll rights reserved."),
        (2, body + "\n" + generate_text(2, 80).replace(".", "")),
        (3, None),
    ]
    assessments = {
        row["doc_id"]: row
        for row in collect_records(assess_quality(create_documents_df(spark, rows)))
    }
    assert assessments[1]["removed_lines"] == [
        {"number": 0, "fault": "navigation"},
        {"number": 4, "fault": "boilerplate"},
    ]
    assert (
        0.4 < assessments[2]["lost_share"] < 0.6 and not assessments[2]["base_failed"]
    )
    assert collect_records(clean_documents(create_documents_df(spark, rows))) == [
        {"doc_id": 1, "text": body + "\n"}
    ]
    assert (
        clean_documents(
            create_documents_df(spark, rows), QualityRules(max_lost_share=0.6)
        ).count()
        == 2
    )


def test_quality_filter_agrees_with_labels(spark, small_dir):
    assessed_df = assess_quality(read_corpus(spark, small_dir)).filter("n_words >= 20")
    grouped_by_label = assessed_df.join(
        read_corpus(spark, small_dir, "labels"), "doc_id"
    ).groupBy("quality")
    pass_rates = dict(grouped_by_label.agg(avg(col("kept").cast("int"))).collect())
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.1
