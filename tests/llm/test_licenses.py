"""Test license detection on embedded notices and against brute-force containment scores."""

import re
from itertools import pairwise
from random import Random

import pytest

from spanpanel.llm import licenses
from spanpanel.llm.license_notices import Notice, common_notices
from spanpanel.llm.licenses import STOP_WORDS, min_lsh_bands, scan_licenses
from tests.llm.corpus import (
    documents,
    collect_checked_rows,
    random_sentence,
    add_clashing_columns,
    words,
)


def shingles(text):
    tokens = re.findall(r"[^\W_]+", text.lower())
    return set(pairwise(token for token in tokens if token not in STOP_WORDS))


def containment(notice, text):
    return len(shingles(notice) & shingles(text)) / len(shingles(notice))


def scan(spark, texts, *scan_args):
    rows = collect_checked_rows(
        scan_licenses(documents(spark, enumerate(texts)), *scan_args)
    )
    rows.sort(key=lambda row: row["doc_id"])
    return [dict(zip(row["licenses"], row["containments"])) for row in rows]


def test_lsh_band_count_is_minimal_for_target_recall():
    bands = min_lsh_bands(0.9999)
    assert 1 - 0.75**bands >= 0.9999 > 1 - 0.75 ** (bands - 1)


def test_detects_every_notice_at_varied_offsets_without_false_positives(spark):
    rng = Random(1)
    cases = [
        (
            notice.license,
            " ".join([*words(rng, n_before), notice.text, *words(rng, n_after)]),
        )
        for notice in common_notices()
        for n_before, n_after in [(0, 0), (1, 0), (0, 1), (20, 7), (21, 0), (23, 30)]
    ]
    assert scan(spark, [text for _, text in cases]) == [
        {name: 1.0} for name, _ in cases
    ]


def test_edited_notices_match_by_exact_containment(spark):
    rng = Random(2)
    notices = [
        Notice(f"L{n}", f"F{n}", random_sentence(rng, 20 + 10 * n)) for n in range(5)
    ]
    texts = []
    for _ in range(200):
        edited_words = rng.choice(notices).text.split()
        for word in words(rng, rng.randint(0, 8)):
            edited_words[rng.randrange(len(edited_words))] = word
        texts.append(
            " ".join([random_sentence(rng, rng.randint(0, 60)), *edited_words])
        )
    expected = [
        {
            notice.license: score
            for notice in notices
            if (score := containment(notice.text, text)) >= 0.8
        }
        for text in texts
    ]
    assert 50 < sum(map(bool, expected)) < 150
    assert scan(spark, texts, notices, 0.8) == expected


def gnu_header(variant, version_clause):
    return (
        "This program is free software; you can redistribute it and/or modify it under the terms "
        f"of the GNU {variant} Public License as published by the Free Software Foundation{version_clause}.\n\n"
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
        "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. "
        f"See the GNU {variant} Public License for more details."
    )


def longest_notices():
    by_length = sorted(common_notices(), key=lambda notice: len(notice.text))
    return {notice.license: notice.text for notice in by_length}


def test_detects_single_version_gnu_headers(spark):
    cases = {
        "GPL-2.0": gnu_header("General", "; version 2 of the License"),
        "GPL-3.0": gnu_header("General", ", version 3"),
        "AGPL-3.0": gnu_header("Affero General", ", version 3"),
        "LGPL-2.1": gnu_header("Lesser General", "; version 2.1 of the License"),
    }
    assert scan(spark, cases.values()) == [{name: 1.0} for name in cases]


def test_detects_common_notices_with_one_word_replaced_or_deleted(spark):
    # The edits are synthetic. Version numbers are left intact because they identify the license.
    notice_texts, cases = longest_notices(), []
    names = (
        "MIT",
        "Apache-2.0",
        "BSD",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "ISC",
        "MPL-2.0",
    )
    for name in (
        *names,
        "Unlicense",
        "CC0-1.0",
        "GPL-2.0",
        "LGPL-3.0",
        "GFDL-1.3",
        "CC-BY-SA-4.0",
    ):
        tokens = notice_texts[name].split()
        for pos in (pos for pos, token in enumerate(tokens) if token.isalpha()):
            for replacement in ([], ["zorklish"]):
                text = " ".join([*tokens[:pos], *replacement, *tokens[pos + 1 :]])
                # Without "Lesser", the LGPL grant is identical to the GPL grant.
                is_gpl = name == "LGPL-3.0" and "terms of the GNU General" in text
                cases.append(("GPL-3.0" if is_gpl else name, text))
    actual = scan(spark, [text for _, text in cases])
    assert [
        (case, matches)
        for case, matches in zip(cases, actual)
        if list(matches) != [case[0]]
    ] == []


def test_distinguishes_related_licenses_in_one_document(spark):
    notice_texts = longest_notices()
    gpl = gnu_header("General", ", version 2")
    lgpl = gnu_header("Lesser General", ", version 3")
    # The misspelling is intentional.
    edited_lgpl = lgpl.replace("published", "publishd")
    cases = [
        (f"{gpl}\n{lgpl}", ["GPL-2.0", "LGPL-3.0"]),
        (
            f"{gpl}\n{random_sentence(Random(4), 300)}\n{edited_lgpl}",
            ["GPL-2.0", "LGPL-3.0"],
        ),
        (
            f"{notice_texts['BSD-2-Clause']}\n{notice_texts['BSD-3-Clause']}",
            ["BSD-2-Clause", "BSD-3-Clause"],
        ),
        *(
            (f"{random_sentence(Random(5), n)} {edited_lgpl}", ["LGPL-3.0"])
            for n in range(0, 900, 17)
        ),
    ]
    actual = scan(spark, [text for text, _ in cases])
    assert list(map(list, actual)) == [names for _, names in cases]


def test_long_notice_is_verified_at_most_twice(spark, monkeypatch):
    rng = Random(6)
    original_verify = licenses._verify
    candidate_counts = []

    def spy_verify(candidates_df, *tables):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *tables)

    monkeypatch.setattr(licenses, "_verify", spy_verify)
    notice = Notice("L", "L", random_sentence(rng, 5_000))
    assert scan(spark, [f"{random_sentence(rng, 700)} {notice.text}"], [notice]) == [
        {"L": 1.0}
    ]
    assert candidate_counts == [2]


def test_handles_edge_cases_and_near_misses(spark, only_jvm):
    filler = random_sentence(Random(3), 50_000)
    cases = [
        (None, None, []),
        (None, "", []),
        (None, "// ALL RIGHTS\n// RESERVED", ["All-Rights-Reserved"]),
        (1, "CC BY-NC 4.0, or the Apache License 2.0", ["Apache-2.0", "CC-BY-NC-4.0"]),
        (1, "CC BY-NC 4.0, or the Apache License 2.0", ["Apache-2.0", "CC-BY-NC-4.0"]),
        (1, "CC BY 4.0 and CC BY-SA 3.0", ["CC-BY-4.0", "CC-BY-SA-3.0"]),
        (2, "They studied at MIT, got a license and reserved all rights.", []),
        (3, f"all rights {filler} rights reserved", []),
        (4, f"{filler} Released under the MIT License.", ["MIT"]),
    ]
    docs_df = add_clashing_columns(
        documents(spark, [case[:2] for case in cases]), "licenses", "shingles"
    )
    only_jvm.append(result_df := scan_licenses(docs_df))
    actual = [
        (row["doc_id"], row["text"], row["licenses"])
        for row in collect_checked_rows(result_df)
    ]
    assert sorted(actual, key=str) == sorted(cases, key=str)


def test_handles_empty_input_and_rejects_short_notice(spark):
    assert scan(spark, []) == []
    with pytest.raises(ValueError, match="fewer than three"):
        scan(spark, [], [Notice("X", "X", "the X License")])
