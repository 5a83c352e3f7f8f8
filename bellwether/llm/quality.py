"""Line-level quality filtering: remove non-prose lines, then reject documents that lost too much text.

Everything is computed per row with built-in functions, so there is no shuffle and no skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    col,
    concat_ws,
    exists,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from bellwether.llm.columns import (
    WORD,
    count_matches,
    indices,
    let,
    extract_matches,
    named_struct,
    array_sum,
    text_or_empty,
)
from bellwether.llm.frames import (
    prefix_input_columns,
    with_columns_computed_once,
    restore_input_columns,
)

SYMBOL = r"[#*$%&|<>]"
SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?!\S)|[。！？]"""
MARK_RUN = r"[!?#*$%&<>=~^]{2,}"
MENU_SEPARATOR = r"[|»›·•>/](?<=\s.)(?!\S)"

# Link texts that indicate site navigation when they make up a whole line.
NAVIGATION_LINES = (
    "home",
    "menu",
    "search",
    "log in",
    "login",
    "sign in",
    "sign up",
    "register",
    "contact us",
    "about us",
    "next",
    "previous",
    "next page",
    "previous page",
    "read more",
    "back to top",
    "skip to content",
)

# Phrases that mark a short line as boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    max_mark_runs_per_word: float = 0.25
    max_words_per_menu_item: float = 3.0
    max_boilerplate_chars: int = 200
    navigation_lines: tuple[str, ...] = NAVIGATION_LINES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_lost_share: float = 0.3
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


def first_line_violation(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the name of the first rule a line violates, or null if it passes. Blank lines always pass.

    `navigation`: three or more short items between separators, or only a common link text.
    `boilerplate`: a short line containing a boilerplate phrase.
    `punctuation`: no sentence-ending punctuation, or too many punctuation runs such as `!!` and `###`.
    """
    word_count = count_matches(line, WORD)
    is_short = length(line) <= rules.max_boilerplate_chars
    is_menu = let(
        count_matches(line, MENU_SEPARATOR),
        lambda separators: (separators > 1)
        & (word_count - separators <= rules.max_words_per_menu_item * (separators + 1)),
    )
    is_link = lower(btrim(line, lit(" \t\r<>«»‹›"))).isin(*rules.navigation_lines)
    phrases = lit(list(rules.boilerplate_phrases)).cast("array<string>")
    has_phrase = let(
        lower(line),
        lambda lowered: exists(phrases, lambda phrase: lowered.contains(phrase)),
    )
    max_runs = rules.max_mark_runs_per_word * word_count
    is_noisy = let(
        count_matches(line, MARK_RUN),
        lambda run_count: (run_count > 1) & (run_count > max_runs),
    )
    return (
        when(~line.rlike(WORD), None)
        .when(is_menu | (is_short & is_link), "navigation")
        .when(is_short & has_phrase, "boilerplate")
        .when(~line.rlike(SENTENCE_END) | is_noisy, "punctuation")
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once."""
    starts = indices(size(words) - ngram_size + 1)

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(ngram_size)]

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.run == get(ngrams, i - 1).run) | (
                entry.run == get(ngrams, i + 1).run
            )

        return sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(positions: Column) -> Column:
        return array_sum(
            indices(size(positions)),
            lambda i: least(get(positions, i + 1) - positions[i], lit(ngram_size)),
        )

    # Most texts have no duplicate n-grams, so check the hashes first to skip the sort.
    hashes = transform(starts, lambda start: xxhash64(*ngram_at(start)))
    has_duplicate_hashes = size(array_distinct(hashes)) < size(words) - ngram_size + 1
    ngrams = sort_array(
        transform(
            starts,
            lambda start: named_struct(
                run=concat_ws(" ", *ngram_at(start)), start=start
            ),
        )
    )
    return when(
        has_duplicate_hashes,
        let(let(ngrams, find_duplicate_starts), count_covered_words),
    ).otherwise(0)


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics for the original text, the cleaned text and a `kept` flag to each row.

    Words are delimited by ASCII whitespace and lines by `\\n`. The metrics are `n_words`, `word_chars`,
    `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier one) and `n_repeat_words` (words in a
    repeated n-gram of size `repeat_window`). `base_failed` flags too few words or too much repetition.

    `removed_lines` lists the `number` and `fault` (see `first_line_violation`) of each failing line, `clean_text`
    is the text without those lines, and `lost_share` is the fraction of characters removed. A document is `kept`
    unless `base_failed` is true or `lost_share` exceeds `max_lost_share`. Null text is treated as empty, so it is
    rejected. Rows are evaluated independently.
    """
    words = col("words")
    lines = col("lines")
    removed = col("removed")

    def annotate_line(line: Column, number: Column) -> Column:
        return named_struct(
            number=number, fault=first_line_violation(line, rules), content=line
        )

    def count_chars(line_structs: Column) -> Column:
        return array_sum(line_structs.content, lambda content: length(content))

    text = col("text")
    df = prefix_input_columns(docs, text=text_or_empty())
    df = with_columns_computed_once(
        df,
        words=extract_matches(text, WORD),
        lines=transform(split(text, "\n"), annotate_line),
    )
    non_blank_lines = F.filter(lines.content, lambda content: content.rlike(WORD))
    df = with_columns_computed_once(
        df,
        n_words=size(words).cast("long"),
        word_chars=length(array_join(words, "")).cast("long"),
        n_symbols=count_matches(text, SYMBOL),
        n_dup_lines=let(
            non_blank_lines, lambda arr: size(arr) - size(array_distinct(arr))
        ).cast("long"),
        n_repeat_words=let(
            words, lambda arr: _count_repeated_words(arr, rules.repeat_window)
        ),
        removed=F.filter(lines, lambda line: line.fault.isNotNull()),
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    lost_share = count_chars(removed) / greatest(count_chars(lines), lit(1))
    return restore_input_columns(
        df,
        *METRIC_COLUMNS,
        base_failed=base_failed,
        kept=~base_failed & (lost_share <= rules.max_lost_share),
        lost_share=lost_share,
        removed_lines=transform(removed, lambda line: line.dropFields("content")),
        clean_text=array_join(
            F.filter(lines, lambda line: line.fault.isNull()).content, "\n"
        ),
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass `assess_quality`, with their input columns and the cleaned `text`."""
    assessed = assess_quality(prefix_input_columns(docs, text=col("text")), rules)
    return restore_input_columns(assessed.filter("kept"), text=col("clean_text"))
