import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import array_sort, collect_list, struct

from loadbay.llm.licence_templates import BASE_PHRASES, NOTICES, Template
from loadbay.llm.licences import LICENCE_WORD, scan_licences
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def extract_words(text):
    return re.findall(LICENCE_WORD, (text or "").encode().lower().decode())


def test_finds_all_base_phrase_occurrences(spark):
    texts = [
        "CC BY",
        "cc",
        "by cc",
        "x cc-by_cc.by",
        "All\nRights, RESERVED!",
        "all rights all rights reserved",
        "rights reserved",
        "general public licensed",
        "ccby cc\xa0by cc é by",
        "GENERAL PUBLİC LICENSE",
        f"{generate_text(1, 50)} General Public License {generate_text(2, 50)} cc by",
        "cc by " * 40_000,
    ]
    rows = (
        list(enumerate(texts))
        + make_edge_case_rows()
        + [(0, "CC BY"), (0, "nothing"), (None, "cc by")]
    )
    expected = []
    for doc_id, text in rows:
        words = extract_words(text)
        occurrences = [
            (start, template.label)
            for template, phrase in (
                (template, template.wording.split()) for template in BASE_PHRASES
            )
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        labels = sorted({label for _, label in occurrences})
        expected.append(
            (
                doc_id,
                len(words),
                labels,
                float(bool(occurrences)),
                sorted(occurrences) or None,
            )
        )
    occurrences = array_sort(collect_list(struct("first_word", "label")))
    actual = collect_rows(
        scan_licences(documents(spark, rows), BASE_PHRASES).per_document(
            places=occurrences
        )
    )
    assert_same_rows(
        [
            (*row[:4], row[4] and [tuple(match.values()) for match in row[4]])
            for row in actual
        ],
        expected,
    )


def test_notices_require_key_phrases_but_allow_partial_matches(spark):
    labels_by_text = {
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "It is offered under the Apache License, Version 2.0": ["apache-2.0"],
        "Licensed under the Apache License 2.0": ["apache-2.0"],
        "Licensed under the Apache License, in its Version 2.0": ["apache-2.0"],
        "Licensed under the Apache License, Version 1.1.": [],
        "Licensed under the Apache helicopter Version 2.0": [],
        "MIT License": ["mit"],
        "Das ist mit uns, released under the sun": [],
        "This work is licensed under the GNU General Public License, version 3.": [
            "gpl",
            "gpl-3.0",
        ],
        "under the GNU Lesser General Public License, version 2.1": ["gpl", "lgpl-2.1"],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
        "Licensed under CC BY-NC-SA 4.0.": ["cc-by", "cc-by-nc-sa"],
        "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": [
            "cc-by-nc-nd"
        ],
        "licensed under a Creative Commons Attribution 4.0 International License": [
            "cc-by"
        ],
        "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
        "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0"],
        "# SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
        "SPDX-License-Identifier: MIT-0": ["mit-0"],
    }
    scan = scan_licences(documents(spark, list(enumerate(labels_by_text))))
    actual = sorted(
        collect_rows(scan.per_document().select("doc_id", "labels", "score"))
    )
    assert [labels for _, labels, _ in actual] == list(labels_by_text.values())
    assert actual[0][2] == 1.0 > actual[1][2] > 0.5


def reference_matches(words, templates, idf):
    """Try every template at every word offset and return the most specific matches."""
    word_at = dict(enumerate(words)).get
    shifts = range(-2, 3)
    candidates = []
    for template_id, template in enumerate(templates):
        parts = re.split(
            r"[\[\]]",
            template.wording if "[" in template.wording else f"[{template.wording}]",
        )
        template_words, boundaries = extract_words(template.wording), [
            len(extract_words(" ".join(parts[:n]))) for n in range(1, len(parts))
        ]
        key_phrases = [
            range(first, last) for first, last in zip(boundaries[::2], boundaries[1::2])
        ]
        for start in range(-len(template_words), len(words)):
            if any(word_at(start + i) != template_words[i] for i in key_phrases[0]):
                continue
            has_key_phrases = all(
                any(
                    all(word_at(start + i + s) == template_words[i] for i in p)
                    for s in shifts
                )
                for p in key_phrases
            )
            matched_words = [
                word
                for i, word in enumerate(template_words)
                if any(word_at(start + i + s) == word for s in shifts)
            ]
            score = sum(map(idf, matched_words)) / sum(map(idf, template_words))
            if has_key_phrases and score >= 0.5:
                candidates.append(
                    (
                        set(range(start + boundaries[0], start + boundaries[-1])),
                        template_id,
                        max(start, 0),
                        score,
                    )
                )
    return [
        match
        for span, *match in candidates
        if not (
            templates[match[0]].yields and any(span < other[0] for other in candidates)
        )
    ]


def test_perturbed_notices_match_brute_force(spark):
    templates = (*BASE_PHRASES, *NOTICES)
    rng = random.Random(0)
    texts = []
    for seed in range(200):
        words = " ".join(
            template.wording for template in rng.sample(templates, 2)
        ).split()
        for _ in range(rng.randrange(3)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(2)] = generate_text(
                seed, rng.randrange(3)
            ).split()
        texts.append(" ".join(words))
    doc_freq = Counter(word for text in texts for word in set(extract_words(text)))
    expected = [
        (doc_id, *match)
        for doc_id, text in enumerate(texts)
        for match in reference_matches(
            extract_words(text),
            templates,
            lambda word: 1 + math.log(201 / (doc_freq[word] + 1)),
        )
    ]
    matches_df = scan_licences(documents(spark, list(enumerate(texts)))).matches
    assert_same_rows(
        matches_df.select("doc_id", "template", "first_word", "score"), expected
    )


def test_every_notice_matches_itself(spark):
    rows = [
        (template_id, f"{generate_text(template_id, 9)} {notice.wording}")
        for template_id, notice in enumerate(NOTICES)
    ]
    matches_df = scan_licences(documents(spark, rows), NOTICES).matches.where(
        "doc_id = template"
    )
    assert_same_rows(
        matches_df.select("doc_id", "first_word", "score"),
        [(doc_id, 9, 1.0) for doc_id, _ in rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(documents(spark, [])).per_document().count() == 0


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licences(documents(spark, []), [Template("vague", "some [] words")])
