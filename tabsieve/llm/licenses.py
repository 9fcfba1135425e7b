"""Detect licence statements using several hundred prioritised pattern rules.

Each rule has a keyword: the longest literal substring that all its matches contain. A regex prefilter selects the
few documents containing any keyword, an Aho-Corasick automaton finds which keywords occur, and only those rules
are evaluated. A detection contained in a longer one is suppressed, and other overlaps are resolved by rule order.
For example, "Lesser General Public License" is not also reported as "General Public License".
"""

import re
from collections import defaultdict
from collections.abc import Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tabsieve.llm.license_rules import RULES, Rule
from tabsieve.llm.ragged import to_binary_array, to_struct_array, utf8_bytes
from tabsieve.llm.tasks import map_chunks_to_column, sanitise_text

_DETECTION_TYPE = pa.struct(
    {
        "rule": pa.int32(),
        "label": pa.string(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "confidence": pa.float64(),
        "suppressed": pa.bool_(),
    }
)
_RESULT_SCHEMA = """n_words long, detections array<struct<
    rule: int, label: string, first_word: long, last_word: long, confidence: double, suppressed: boolean>>"""

# Lowercases A to Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan the full ``text`` for licences and add or replace the ``n_words`` and ``detections`` columns.

    A word is a run of ASCII letters, digits and non-ASCII characters. Each detection has ``rule`` (an index into
    ``rules``), ``label``, ``first_word`` and ``last_word`` (zero-based), ``confidence`` and a ``suppressed`` flag.
    If two detections cover the same words, the earlier rule takes precedence. Detections are sorted by position.
    Null or empty text has no words or detections. Each row is scanned independently, including duplicates, and an
    empty DataFrame produces an empty result.
    """
    scanner = _Scanner(rules)
    scan_result = map_chunks_to_column(
        scanner.scan, _RESULT_SCHEMA, sanitise_text("text")
    )
    return docs.withColumns(
        {name: scan_result[name] for name in ("n_words", "detections")}
    )


def extract_keyword(pattern: str) -> str:
    """Return the longest literal substring that every match contains, including spaces at word boundaries."""
    masked_pattern = f" {pattern} "
    num_replacements = True
    while num_replacements:
        masked_pattern, num_replacements = re.subn(
            r"\\.|\[[^\]]*\]|\([^()]*\)", "~", masked_pattern
        )
    if "|" in masked_pattern:
        raise ValueError(f"Alternatives must stand in a group: {pattern}")
    return max(re.split(r".[?*]|.\{[^}]*\}|[~.+^$]", masked_pattern), key=len)


class _Scanner:
    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            rule_ids_by_keyword[extract_keyword(rule.pattern)].append(rule_id)
        self._any_keyword = "|".join(rule_ids_by_keyword)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._keywords.add_word(keyword, rule_ids)
        self._keywords.make_automaton()

    def scan(self, texts: pa.StringArray) -> pa.StructArray:
        normalised = _normalise_texts(texts)
        detections = [[]] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(normalised, self._any_keyword)
        ).to_pylist():
            detections[row] = self._detections(normalised[row].as_py())
        n_words = pc.count_substring(normalised, " ").to_numpy().astype(np.int64) - 1
        return to_struct_array(
            n_words=n_words, detections=pa.array(detections, pa.list_(_DETECTION_TYPE))
        )

    def _detections(self, normalised_text: str) -> list[tuple]:
        matches = []
        for rule_id in {
            rule_id
            for _, rule_ids in self._keywords.iter(normalised_text)
            for rule_id in rule_ids
        }:
            word_index = position = 0
            for match in re.finditer(
                f" (?:{self._rules[rule_id].pattern})(?= )", normalised_text
            ):
                word_index = word_index + normalised_text.count(
                    " ", position, match.start()
                )
                position = match.start()
                matches.append((word_index, word_index + match[0].count(" "), rule_id))
        selected = _suppress_overlapping_matches(matches)
        return [
            (
                rule_id,
                rule.label,
                start,
                end - 1,
                rule.confidence,
                (start, end, rule_id) not in selected,
            )
            for start, end, rule_id in sorted(matches)
            for rule in [self._rules[rule_id]]
        ]


def _normalise_texts(texts: pa.StringArray) -> pa.StringArray:
    """Normalise each text to lowercase words separated by single spaces, with one leading and trailing space."""
    data, offsets = utf8_bytes(pc.binary_join_element_wise("", texts, "", " "))
    data = np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8)
    is_extra_space = (data == ord(" ")) & (np.roll(data, 1) == ord(" "))
    is_extra_space[offsets[:-1]] = False
    new_offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    return to_binary_array(data[~is_extra_space], new_offsets).view(pa.string())


def _suppress_overlapping_matches(
    matches: list[tuple[int, int, int]],
) -> set[tuple[int, int, int]]:
    """Return the ``(start, end, rule_id)`` word spans not suppressed by a longer or higher-priority match."""
    outermost, max_end = [], 0
    for match in sorted(matches, key=lambda match: (match[0], -match[1], match[2])):
        if match[1] > max_end:
            outermost.append(match)
            max_end = match[1]
    selected, covered_words = set(), set()
    for start, end, rule_id in sorted(outermost, key=lambda match: match[2]):
        if covered_words.isdisjoint(range(start, end)):
            covered_words.update(range(start, end))
            selected.add((start, end, rule_id))
    return selected
