"""Tests for license scanning on known notices, and for size-bound pruning against a brute-force reference."""

import re
import textwrap
from itertools import accumulate, pairwise

import pytest

from nextcover.llm import jobs
from nextcover.llm.license_templates import LICENSE_TEMPLATES
from nextcover.llm.licenses import UNKNOWN_VARIANT, scan_licenses
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_random_text,
    runs_python,
)


def tokenize_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def bigrams(text: str) -> list[tuple[str, str]]:
    return list(pairwise(tokenize_words(text)))


def brute_force_license_match(
    text: str, templates: list[tuple[str, list]], threshold: float
) -> tuple:
    text_bigrams, matches = bigrams(text), set()
    passages = {(0, len(text_bigrams))}
    bigram_set = set(text_bigrams)
    for delimiter in (r"\n", r"\n[\W_]*\n", r"[.!?][\"')]?\s|\n[\W_]*\n"):
        boundaries = accumulate(
            (len(tokenize_words(segment)) for segment in re.split(delimiter, text)),
            initial=0,
        )
        passages |= {
            (start, end - 1) for start, end in pairwise(boundaries) if end > start
        }
    for name, template in templates:
        if (template_set := set(template)) & bigram_set:
            windows = {
                (end - len(template), end)
                for end in range(len(template), len(text_bigrams) + 1)
            }
            for start, end in passages | windows:
                span_set = set(text_bigrams[start:end])
                if (
                    dice := 2
                    * len(span_set & template_set)
                    / (len(span_set) + len(template_set))
                ) >= threshold:
                    matches.add(((-dice, start - end, name), start, end))
    best_matches = [
        (rank[0], rank[2])
        for rank, start, end in matches
        if not any(
            other[2] != rank[2] and other < rank and low < end and start < high
            for other, low, high in matches
        )
    ]
    return (
        (
            min(best_matches)[1],
            -min(best_matches)[0],
            sorted({name for _, name in best_matches}),
        )
        if best_matches
        else (None, None, [])
    )


def test_detects_notices_in_lines_and_wrapped_paragraphs(table, staged):
    mit_grant = next(
        template
        for _, template in LICENSE_TEMPLATES
        if template.startswith("Permission is hereby")
    )
    wrapped = textwrap.fill(
        mit_grant.replace("person", "party"),
        60,
        initial_indent="# ",
        subsequent_indent="# ",
    )
    expected = {
        "Some prose.\nRELEASED under the *MIT* license!\nMore prose.": ["MIT"],
        f"Copyright somebody\r\n\r\n{wrapped}\r\n\r\nimport this": ["MIT"],
        "Licensed under CC BY-NC 4.0.\nAll rights reserved": [
            "CC-BY-NC-4.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        "This work is licensed under the GNU General Public License, version 2.": [
            "GPL-2.0"
        ],
        f"{EDGE_CASE_TEXTS[-1]}\n// SPDX-License-Identifier: Apache-2.0": [
            "Apache-2.0"
        ],
        "They studied at MIT and lost their driving license under the bridge.": [],
    }
    scanned_df = scan_licenses(table(enumerate(expected), DOCUMENT_SCHEMA))
    assert {row.text: row.licenses for row in scanned_df.collect()} == expected
    assert not any(map(runs_python, [scanned_df, *staged]))


def test_detects_notices_embedded_in_other_text(table, choose):
    def get_longest_template(spdx_id: str) -> str:
        return max(
            (template for name, template in LICENSE_TEMPLATES if name == spdx_id),
            key=len,
        )

    def make_header(notice: str, comment_prefix: str) -> str:
        parts = [make_random_text(choose, 60), notice, make_random_text(choose, 60)]
        return f"\n{comment_prefix}\n".join(
            textwrap.indent(textwrap.fill(part, 60), f"{comment_prefix} ")
            for part in parts
        )

    # The copyright holder is fictitious.
    expected = {
        "Copyright 2024 Acme. All rights reserved.": ["LicenseRef-All-Rights-Reserved"],
        f"{make_random_text(choose, 40)} released under the MIT license {make_random_text(choose, 40)}": [
            "MIT"
        ],
        "Note that this work is licensed under the GNU General Public License, version 3 from now on": [
            "GPL-3.0"
        ],
        "This work is licensed under the\nMozilla Public License, Version 2.0": [
            "MPL-2.0"
        ],
        "Code licensed under the ISC License and text released under CC BY-SA 4.0 here": [
            "CC-BY-SA-4.0",
            "ISC",
        ],
        make_header(get_longest_template("MIT"), "#"): ["MIT"],
        make_header(get_longest_template("GPL-2.0"), " *"): ["GPL-2.0"],
    }
    for spdx_id in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT"):
        assert "AS IS" in get_longest_template(spdx_id)
        expected[
            textwrap.fill(
                f"{make_random_text(choose, 200)} {get_longest_template(spdx_id)}", 70
            )
        ] = [spdx_id]
    scanned_df = scan_licenses(table(enumerate(expected), DOCUMENT_SCHEMA))
    assert {row.text: row.licenses for row in scanned_df.collect()} == expected


def test_license_variants_resolve_to_exact_id_or_unknown(table):
    def make_gnu_header(work: str, name: str, version: str) -> str:
        return (
            f" * {work} is free software; you can redistribute it and/or modify\n"
            f" * it under the terms of the GNU {name} Public License as published by\n"
            f" * the Free Software Foundation; either version {version} of the License, or\n"
            " * (at your option) any later version.\n"
        )

    expected = {
        make_gnu_header("This program", "Affero General", "3"): "AGPL-3.0",
        make_gnu_header("This program", "Lesser General", "3"): "LGPL-3.0",
        make_gnu_header("Foobar", "Lesser General", "2.1"): "LGPL-2.1",
        make_gnu_header("This library", "General", "2"): "GPL-2.0",
        make_gnu_header("This program", "General", "1"): UNKNOWN_VARIANT,
        "Licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "Licensed under the GNU General Public License, version 2.1": UNKNOWN_VARIANT,
        "Part 5 is licensed under the GNU General Public License, version 3.0, since 2007": "GPL-3.0",
        "This work is licensed under CC BY-NC-ND 4.0": "CC-BY-NC-ND-4.0",
        "This work is licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "This work is licensed under a Creative Commons Attribution 3.0 International License": "CC-BY-3.0",
        "This work is licensed under a Creative Commons Attribution 2.5 Generic License": UNKNOWN_VARIANT,
        "This work is licensed under the Apache License, Version 1.1": UNKNOWN_VARIANT,
    }
    scanned_df = scan_licenses(table(enumerate(expected), DOCUMENT_SCHEMA))
    assert {row.text: row.licenses for row in scanned_df.collect()} == {
        text: [name] for text, name in expected.items()
    }


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_size_bound_pruning_matches_brute_force(table, choose, as_if_huge, threshold):
    def make_word_sequence() -> str:
        return " ".join(
            f"w{i}" for i in range(choose.randint(0, 3), choose.randint(5, 40))
        )

    templates = [(f"L{i:02}", make_word_sequence()) for i in range(12)]
    texts = [
        choose.choice(["\n", "\n\n"]).join(
            make_word_sequence() for _ in range(choose.randint(1, 3))
        )
        for _ in range(200)
    ]
    scanned_df = scan_licenses(
        table(enumerate(texts), DOCUMENT_SCHEMA),
        table(templates, "license string, template string"),
        threshold,
    )
    template_bigrams = [(name, bigrams(template)) for name, template in templates]
    assert {row.doc_id: row[2:] for row in scanned_df.collect()} == {
        doc_id: brute_force_license_match(text, template_bigrams, threshold)
        for doc_id, text in enumerate(texts)
    }


def test_handles_edge_cases_ties_and_column_name_collisions(table):
    templates_df = table(
        [("B", "a b"), ("A", "a, b"), (None, "a b"), ("C", None), ("D", "one")],
        "license string, template string",
    )
    rows = [(None, text, 1, 2) for text in [*EDGE_CASE_TEXTS[:5], "A B", "A B"]]
    actual = scan_licenses(
        table(rows, f"{DOCUMENT_SCHEMA}, license int, words int"), templates_df
    ).collect()
    expected = [(None, text, None, 2, None, []) for text in EDGE_CASE_TEXTS[:5]] + [
        (None, "A B", "A", 2, 1.0, ["A"])
    ] * 2
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_empty_input(table):
    assert scan_licenses(table([], DOCUMENT_SCHEMA)).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_tables):
    rows = (
        jobs.read_table(spark, sample_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    template_bigrams = [
        (name, bigrams(template)) for name, template in LICENSE_TEMPLATES
    ]
    actual = {
        row.doc_id: row[1:]
        for row in jobs.document_licenses(spark, sample_tables).collect()
    }
    assert actual == {
        doc_id: brute_force_license_match(text, template_bigrams, 0.8)
        for doc_id, text in rows
    }
    assert len({name for name, *_ in actual.values()}) > 3
