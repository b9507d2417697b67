import re
from itertools import pairwise

import pytest

from jobmart.llm.license_templates import TEMPLATES, LicenseTemplate
from jobmart.llm.licenses import scan_licenses, tokenize_template
from tests.llm.corpus import (
    replace_random_words,
    create_documents_df,
    generate_text,
    to_multiset,
    with_edge_case_rows,
)

FULL_MIT_TEXT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)
TOKENIZED_TEMPLATES = [
    (template, tokenize_template(template.text), tokenize_template(template.key_phrase))
    for template in TEMPLATES
]

# License notices as they appear in real files, with fictional copyright holders.
BSD_SOURCE_FILE = """/* Copyright (c) 2019, Example Labs. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
 *   * Redistributions of source code must retain the above copyright notice,
 *     this list of conditions and the following disclaimer.
 *   * Redistributions in binary form must reproduce the above copyright notice,
 *     this list of conditions and the following disclaimer in the documentation
 *     and/or other materials provided with the distribution.
 *   * Neither the name of Example Labs nor the names of its contributors may be
 *     used to endorse or promote products derived from this software without
 *     specific prior written permission.
 *
 * THIS SOFTWARE IS PROVIDED BY EXAMPLE LABS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
 * WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS
 * FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL EXAMPLE LABS OR CONTRIBUTORS BE LIABLE
 * FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT
 * NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
 * BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
 * LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
 * SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE. */
"""
CC_NOTICE_TEMPLATE = (
    "This work is licensed under a Creative Commons {} International License."
)
STANDARD_NOTICE_CASES = {
    CC_NOTICE_TEMPLATE.format("Attribution-NoDerivatives 4.0"): (
        ["CC-BY-ND-4.0"],
        "restricted",
    ),
    CC_NOTICE_TEMPLATE.format("Attribution-NonCommercial-ShareAlike 4.0"): (
        ["CC-BY-NC-SA-4.0"],
        "restricted",
    ),
    CC_NOTICE_TEMPLATE.format("Attribution 4.0"): (["CC-BY-4.0"], "permissive"),
    CC_NOTICE_TEMPLATE.format("Attribution-Unheard-Of 4.0"): ([], None),
    BSD_SOURCE_FILE + generate_text(1, 400): (["BSD-3-Clause"], "permissive"),
    f"   GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n{generate_text(2, 900)}": (
        ["LGPL-3.0"],
        "copyleft",
    ),
    f"Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n{generate_text(3, 900)}": (
        ["CC0-1.0"],
        "public_domain",
    ),
    "This project is licensed under the MIT License - see the LICENSE file for details.": (
        ["MIT"],
        "permissive",
    ),
    "// SPDX-License-Identifier: GPL-3.0-or-later\nint main() {}": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "Copyright 2024 Acme Corp, all rights reserved.": (
        ["All-Rights-Reserved"],
        "proprietary",
    ),
}


def reference_matches(text: str | None) -> list[tuple]:
    """Find matches by scoring every passage and window against the templates, without pruning."""

    def score_template(
        words: list[str],
        template: LicenseTemplate,
        template_words: list[str],
        key_phrase: list[str],
    ) -> tuple:
        bigrams = set(pairwise(words))
        template_bigrams = set(pairwise(template_words))
        has_key_phrase = " ".join(["", *key_phrase, ""]) in " ".join(["", *words, ""])
        return (
            has_key_phrase
            * 2
            * len(bigrams & template_bigrams)
            / (len(bigrams) + len(template_bigrams)),
            len(template_bigrams),
            template.license,
            template.yields,
        )

    text, matches = text or "", []
    for passage in {
        text,
        *text.split("\n\n"),
        *text.split("\n"),
        *re.split(r"(?<=[.!?])\s+", text),
    }:
        words = tokenize_template(passage)
        matches.append(
            max(score_template(words, *candidate) for candidate in TOKENIZED_TEMPLATES)
        )
    words = tokenize_template(text)
    for start in range(len(words)):
        candidates = [
            candidate
            for candidate in TOKENIZED_TEMPLATES
            if candidate[1][:2] == words[start : start + 2]
        ]
        matches.append(
            max(
                (
                    score_template(words[start : start + len(candidate[1])], *candidate)
                    for candidate in candidates
                ),
                default=(0,),
            )
        )
    matches = [match for match in matches if match[0] >= 0.8]
    return [match for match in matches if not match[3]] or matches


def test_pruned_scan_matches_brute_force_reference(spark):
    texts = [
        template.text.replace("-", " ") for template in TEMPLATES[::7] + TEMPLATES[-14:]
    ]
    edited_texts = [
        replace_random_words(text, num_edits, num_edits)
        for text in texts
        for num_edits in (0, 1, 3)
    ]
    rows = with_edge_case_rows(
        [
            *edited_texts,
            *(
                replace_random_words(FULL_MIT_TEXT, num_edits, 1)
                for num_edits in range(10, 24)
            ),
        ]
    )
    actual = (
        scan_licenses(create_documents_df(spark, rows))
        .select("doc_id", "licenses", "dice")
        .collect()
    )
    matches_per_doc = [reference_matches(text) for _, text in rows]
    expected = [
        (
            doc_id,
            sorted({match[2] for match in matches}),
            max(matches)[0] if matches else None,
        )
        for (doc_id, _), matches in zip(rows, matches_per_doc)
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_detects_licenses_in_any_passage_and_distinguishes_variants(spark):
    cases = {
        f"Copyright 2020 A. Person\n\n{FULL_MIT_TEXT}": (["MIT"], "permissive"),
        f"{generate_text(1, 30_000)}\nLICENCED UNDER CC BY-NC 4.0.\n{generate_text(2, 20)}": (
            ["CC-BY-NC-4.0"],
            "restricted",
        ),
        "Released under the MIT License. All rights reserved.": (["MIT"], "permissive"),
        "This work is licensed under the GNU General Public License, version 2.": (
            ["GPL-2.0"],
            "copyleft",
        ),
        "She was released under the terms of her driving license.": ([], None),
        **STANDARD_NOTICE_CASES,
    }
    result_df = scan_licenses(create_documents_df(spark, enumerate(cases)))
    assert [
        (row.licenses, row.category) for row in sorted(result_df.collect())
    ] == list(cases.values())
    assert not re.search(
        "Python|Arrow|Pandas",
        result_df._jdf.queryExecution().optimizedPlan().toString(),
    )


def test_handles_custom_templates_and_empty_inputs(spark):
    docs_df = create_documents_df(spark, [(1, "For staff use only!")])
    assert (
        scan_licenses(
            docs_df, [LicenseTemplate("Staff", "proprietary", "for staff use only")]
        )
        .first()
        .license
        == "Staff"
    )
    assert scan_licenses(docs_df, []).first().licenses == []
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(
            docs_df, [LicenseTemplate("Staff", "secret", "for staff use only")]
        )
