"""Detect licence statements in documents using prioritised regex rules."""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from scanmill.llm.annotation import annotate
from scanmill.llm.license_rules import RULES, Rule

_SCHEMA = (
    "n_words bigint, labels array<string>, score double, detections "
    "array<struct<first_word: bigint, last_word: bigint, rule: int, label: string, priority: int, kept: boolean>>"
)
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


class Detection(NamedTuple):
    first_word: int
    last_word: int
    rule: int
    label: str
    priority: int
    kept: bool = True


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``n_words``, all ``detections`` in the full ``text``, and the ``labels`` and ``score`` of kept detections.

    Words are runs of ASCII alphanumeric or non-ASCII characters, indexed from 0. Each detection records its word
    range, its ``rule`` index in ``rules``, and whether it was ``kept`` by ``resolve_overlaps``. ``labels`` are distinct
    and sorted. ``score`` is the highest detected priority divided by the highest in ``rules``. Null or empty text
    has no words or labels and scores 0. Rows are scanned independently, so duplicate rows get identical results.
    """

    def make_kernel():
        scanner = LicenseScanner(rules)
        return lambda texts: list(
            map(
                list, zip(*map(scanner.scan, texts.cast(pa.large_binary()).to_pylist()))
            )
        )

    return annotate(docs, "text", make_kernel, _SCHEMA)


class LicenseScanner:
    """Match text against compiled rules, using a keyword index to skip rules that cannot match."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self._rules = rules
        self._top_priority = max((rule.priority for rule in rules), default=1)
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        self._gates = defaultdict(set)
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords.encode().split():
                self._gates[keyword].add(rule_index)
        self._keywords = frozenset(self._gates)

    def scan(self, text: bytes) -> tuple[int, list[str], float, list[Detection]]:
        words = text.translate(_NORMALIZATION_TABLE).split()
        candidate_rules = {
            rule_index
            for keyword in self._keywords.intersection(words)
            for rule_index in self._gates[keyword]
        }
        detections = (
            resolve_overlaps(list(self._detect(words, candidate_rules)))
            if candidate_rules
            else []
        )
        kept_detections = [detection for detection in detections if detection.kept]
        score = (
            max((detection.priority for detection in kept_detections), default=0)
            / self._top_priority
        )
        return (
            len(words),
            sorted({detection.label for detection in kept_detections}),
            score,
            detections,
        )

    def _detect(
        self, words: list[bytes], candidate_rules: set[int]
    ) -> Iterator[Detection]:
        text = b" ".join([b"", *words, b""])
        word_index = 0
        prev_start = 0
        spans = sorted(
            (*match.span(), rule_index)
            for rule_index in candidate_rules
            for match in self._patterns[rule_index].finditer(text)
        )
        for start, end, rule_index in spans:
            word_index = word_index + text.count(b" ", prev_start, start)
            prev_start = start
            rule = self._rules[rule_index]
            yield Detection(
                word_index,
                word_index + text.count(b" ", start, end) - 1,
                rule_index,
                rule.label,
                rule.priority,
            )


def resolve_overlaps(detections: list[Detection]) -> list[Detection]:
    """Return all detections in text order, with ``kept=False`` on those suppressed by a better match.

    Detections are ranked by descending priority, descending length, then rule order. One is suppressed if it overlaps
    a higher-priority kept detection or is contained in any kept one, e.g. GPL inside "lesser general public license".
    """
    priority_by_word = defaultdict(int)
    max_end_by_word = defaultdict(lambda: -1)
    resolved = []
    for detection in sorted(
        detections,
        key=lambda d: (-d.priority, d.first_word - d.last_word, d.rule, d.first_word),
    ):
        word_indices = range(detection.first_word, detection.last_word + 1)
        is_kept = max_end_by_word[detection.first_word] < detection.last_word and all(
            priority_by_word[i] <= detection.priority for i in word_indices
        )
        resolved.append(detection._replace(kept=is_kept))
        for word_index in word_indices if is_kept else ():
            priority_by_word[word_index], max_end_by_word[word_index] = (
                detection.priority,
                max(max_end_by_word[word_index], detection.last_word),
            )
    return sorted(resolved)
