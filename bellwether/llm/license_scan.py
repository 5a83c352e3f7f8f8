"""Detect licence texts and notices by compiling marked-up templates into word-level automata.

A template's mandatory words must match exactly and in order. Each document is scanned within its partition in
linear time, and only by the automata whose mandatory words it contains. No shuffle is needed.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from bellwether.llm.columns import text_or_empty
from bellwether.llm.frames import prefix_input_columns, restore_input_columns
from bellwether.llm.license_templates import NAMES, NOTICES

_MARKUP = re.compile(r"(<<.*?>>)")
_REPLACEABLE = re.compile(r"<<var;name=\w+;words=(\d+)-(\d+)>>")
_OPEN_ENDED = re.compile(r"<<var;name=\w+;words=(\d+)->>")

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_MATCH_TYPE = pa.struct(
    [
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("label", pa.string()),
        ("is_name", pa.bool_()),
    ]
)
_SCAN_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("matches", pa.list_(_MATCH_TYPE))]
)


def tokenize_license_text(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


class WordAutomaton:
    """An NFA compiled from a template. Each state is a literal word or a wildcard, and may be optional or repeat."""

    def __init__(self, template: str):
        self.takes: list[bytes | None] = []
        self.mandatory: set[bytes] = set()
        # Maps each looping state to the state after the literal text that terminates the loop.
        self.loops: dict[int, int] = {}
        epsilon_edges: list[tuple[int, int]] = []
        optional_starts: list[int] = []
        parts = _MARKUP.split(template)
        for i, part in enumerate(parts):
            current_state = len(self.takes)
            if part == "<<beginOptional>>":
                optional_starts.append(current_state)
            elif part == "<<endOptional>>" and optional_starts:
                epsilon_edges.append((optional_starts.pop(), current_state))
            elif region := _REPLACEABLE.fullmatch(part):
                min_words, max_words = map(int, region.groups())
                self.takes += [None] * max_words
                epsilon_edges += [
                    (current_state + n, current_state + max_words)
                    for n in range(min_words, max_words)
                ]
            elif region := _OPEN_ENDED.fullmatch(part):
                if not (terminator := tokenize_license_text(parts[i + 1])):
                    raise ValueError(f"{part} must be followed by wording")
                loop_state = current_state + int(region[1])
                self.takes += [None] * (loop_state + 1 - current_state)
                epsilon_edges.append((loop_state, loop_state + 1))
                self.loops[loop_state] = loop_state + 1 + len(terminator)
            elif _MARKUP.fullmatch(part):
                raise ValueError(f"unexpected markup {part}")
            else:
                self.takes += tokenize_license_text(part)
                self.mandatory.update(
                    [] if optional_starts else self.takes[current_state:]
                )
        if optional_starts or not self.mandatory:
            raise ValueError(
                "a template needs mandatory words and must close its optional regions"
            )
        self.reachable = [{state} for state in range(len(self.takes) + 1)]
        for state, target in sorted(epsilon_edges, reverse=True):
            self.reachable[state] |= self.reachable[target]

    def find(self, words: list[bytes]) -> dict[int, int]:
        """Return matches as {start: end} word offsets, each extended in both directions as far as possible."""
        accept_state = len(self.takes)
        first_words = {self.takes[state] for state in self.reachable[0]}
        matches: dict[int, int] = {}
        active: dict[int, int] = {}
        for position, word in enumerate(words):
            if not active and word not in first_words and None not in first_words:
                continue
            previous = dict.fromkeys(self.reachable[0], position) | active
            active = {}
            for state, start in previous.items():
                if self.takes[state] in (word, None) and state not in self.loops:
                    for next_state in self.reachable[state + 1]:
                        active[next_state] = min(start, active.get(next_state, start))
            for loop_state, exit_state in self.loops.items():
                # A match entering the loop replaces the one already in it, so one match never spans two licences.
                if loop_state in previous and exit_state not in active:
                    active = (
                        dict.fromkeys(self.reachable[loop_state], previous[loop_state])
                        | active
                    )
            if accept_state in active:
                matches[active.pop(accept_state)] = position + 1
        return matches


def find_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    names: Sequence[tuple[str, str]] = NAMES,
) -> DataFrame:
    """Add `n_words`, `licenses` and `license_share` (the fraction of words covered by a match) to each row.

    `licenses` is a sorted array of (`start`, `end`, `label`, `is_name`), with zero-based, end-exclusive word offsets.
    `is_name` is true for a name-only match from `names` and false for one from `notices`. Words are runs of ASCII
    letters, digits and non-ASCII characters. Null text is treated as empty, and rows are scanned independently.
    """
    automata = [(WordAutomaton(template), label, False) for label, template in notices]
    automata += [(WordAutomaton(template), label, True) for label, template in names]

    def scan_text(text: str) -> tuple[int, list[tuple]]:
        words = tokenize_license_text(text)
        vocabulary = set(words)
        candidates = [entry for entry in automata if entry[0].mandatory <= vocabulary]
        matches = [
            (*span, *metadata)
            for automaton, *metadata in candidates
            for span in automaton.find(words).items()
        ]
        return len(words), sorted(matches)

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(text.as_py()) for text in texts], _SCAN_RESULT_TYPE)

    matches = col("scan.matches")
    n_words = col("scan.n_words")
    covered = array_distinct(
        flatten(transform(matches, lambda match: sequence(match.start, match.end - 1)))
    )
    coverage = size(covered) / greatest(n_words, lit(1))
    return restore_input_columns(
        prefix_input_columns(docs, scan=scan_batch(text_or_empty())),
        n_words=n_words,
        licenses=matches,
        license_share=coverage,
    )
