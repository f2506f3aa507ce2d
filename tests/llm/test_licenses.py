import random
import re
from re import _parser

import pytest

from scanmill.llm import queries
from scanmill.llm.corpus import SCHEMAS, load
from scanmill.llm.license_rules import RULES
from scanmill.llm.licenses import (
    Detection,
    LicenseScanner,
    resolve_overlaps,
    scan_licenses,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    make_df,
    generate_text,
    with_conflicting_columns,
)

# These notices are synthetic test data and do not grant any license.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache\nLicense, Version 2.0": ["apache-2.0"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1": [
        "lgpl-2.1"
    ],
    "SPDX-License-Identifier: BSD-3-Clause OR GPL-2.0-only OR LGPLv2.1": [
        "bsd-3-clause",
        "gpl-2.0",
        "lgpl-2.1",
    ],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": [
        "cc-by-nc-sa"
    ],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    "Copyright (c) 2020 Nobody. All rights reserved.": [
        "all-rights-reserved",
        "copyright-notice",
    ],
    "submit license; mit licenses; an Apache helicopter; the general public; cc by mail; artistic license": [],
}


def example(pattern, rng: random.Random) -> str:
    """Generate a random string that matches a parsed regex pattern."""

    def render_node(opcode: str, value) -> str:
        match opcode:
            case "LITERAL":
                return chr(value)
            case "NOT_LITERAL":
                return "x"
            case "RANGE":
                return chr(rng.randint(*value))
            case "IN":
                return example([rng.choice(value)], rng)
            case "BRANCH":
                return example(rng.choice(value[1]), rng)
        min_count, max_count, subpattern = value
        return "".join(
            example(subpattern, rng)
            for _ in range(rng.randint(min_count, min(max_count, min_count + 2)))
        )

    return "".join(render_node(str(opcode), value) for opcode, value in pattern)


@pytest.mark.parametrize("notice", NOTICES)
def test_notices_get_their_most_specific_label(notice):
    assert (
        LicenseScanner().scan(f"Some words. {notice} More words.".encode())[1]
        == NOTICES[notice]
    )


def test_keyword_prefilter_has_no_false_negatives():
    scanner, rng = LicenseScanner(), random.Random(1)
    assert len(RULES) > 200
    for rule_index, rule in enumerate(RULES):
        for text in {example(_parser.parse(rule.pattern), rng) for _ in range(40)}:
            assert rule_index in [
                detection.rule for detection in scanner.scan(text.encode())[3]
            ], (rule, text)


def test_resolves_overlaps_by_priority_and_containment():
    spans = {
        "wide": (0, 5, 2),
        "inside": (1, 3, 2),
        "beside": (5, 7, 2),
        "weak": (7, 9, 1),
        "freed": (9, 9, 1),
    }
    spans |= {
        "strong": (12, 12, 3),
        "around": (11, 14, 2),
        "first": (20, 21, 1),
        "tied": (20, 21, 1),
    }
    detections = [
        Detection(first, last, rule, name, priority)
        for rule, (name, (first, last, priority)) in enumerate(spans.items())
    ]
    kept_labels = [
        detection.label
        for detection in resolve_overlaps(detections[::-1])
        if detection.kept
    ]
    assert kept_labels == ["wide", "beside", "freed", "strong", "first"]


def test_query_base_phrase_counts_match_brute_force(spark, corpus_dir, tmp_path):
    texts = [row.text for row in load(spark, corpus_dir, "documents").collect()]
    texts += [
        *EDGE_CASE_TEXTS,
        *NOTICES,
        f"{generate_text(1, 50_000)} MIT_license",
        "mit license " * 20_000,
        "émit license",
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    make_df(spark, rows, SCHEMAS["documents"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    phrases = {
        ("mit", "license"): "mit",
        ("apache", "license"): "apache",
        ("general", "public", "license"): "gpl",
    }
    result = by_id(queries.license_scan(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        words = tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                (text or "").encode().lower().decode(),
            )
        )
        ngrams = (
            (pos, words[pos : pos + length])
            for pos in range(len(words))
            for length in (2, 3)
        )
        matches = {pos: phrases[ngram] for pos, ngram in ngrams if ngram in phrases}
        expected = (
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            ",".join(sorted({*matches.values()})),
        )
        assert result[doc_id][1:6] == (len(words), *expected)
        assert {*matches.values()} <= {*result[doc_id].labels.split(",")}
        assert 0 <= result[doc_id].score <= 1 and bool(result[doc_id].score) == bool(
            result[doc_id].labels
        )


def test_handles_duplicates_null_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        make_df(spark, [(1, "GPLv3"), (1, "GPLv3"), (None, "GPLv3")]), "labels", "score"
    )
    assert (
        scan_licenses(docs).select("labels", "score").collect()
        == [(["gpl-3.0"], 0.75)] * 3
    )


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
