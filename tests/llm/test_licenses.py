import re
import textwrap

import pytest

from taxaforge.llm.license_templates import TEMPLATES
from taxaforge.llm.licenses import candidate_size_range, find_licenses
from tests.llm.texts import (
    create_documents_df,
    random_text,
    collect_sorted_tuples,
    sort_rows,
    windows,
    with_edge_case_rows,
)

MIT = TEMPLATES[0].text


def dice(left, right):
    left, right = (
        set(windows(re.findall(r"\w+", text.lower()), 2)) for text in (left, right)
    )
    return 2 * len(left & right) / (len(left) + len(right))


def test_detects_every_template_in_an_embedded_comment(spark):
    comment_wrapper = textwrap.TextWrapper(30, " * ", " * ", break_long_words=False)
    texts = [
        f"{random_text(80, 1)}\n{comment_wrapper.fill(template.text)}\n{random_text(80, 2)}"
        for template in TEMPLATES
    ]
    result_df = find_licenses(create_documents_df(spark, enumerate(texts)))
    expected = [
        (doc_id, template.license, 1.0) for doc_id, template in enumerate(TEMPLATES)
    ]
    assert collect_sorted_tuples(result_df, "doc_id", "license", "dice") == sort_rows(
        expected
    )


def test_handles_notices_near_misses_and_edge_cases(spark):
    license_by_text = {
        "Released under the MIT License.": "MIT",
        f"{random_text(200_000, 1)} LICENCED UNDER CC BY-NC 4.0 {random_text(9, 2)}": "CC-BY-NC-4.0",
        "This software is licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the Imaginary License.": None,
        "This work is licensed under the GNU General Public License, version 7.": None,
        "The rights reserved to the states are a topic of the lecture at the MIT.": None,
    }
    rows = with_edge_case_rows(list(license_by_text))
    actual = collect_sorted_tuples(
        find_licenses(create_documents_df(spark, rows)), "doc_id", "license"
    )
    assert actual == sort_rows(
        (doc_id, license_by_text.get(text)) for doc_id, text in rows
    )


def test_reports_dice_scores_and_offsets_for_multiple_matches(spark):
    modified_license = (
        MIT.replace("any person", "Erika Müstermann")
        .replace("sublicense, ", "")
        .rstrip(".")
    )
    text = (
        f"Ünï 😀 Ltd.\nAll rights reserved.\n{modified_license}\n{random_text(20, 1)}"
    )
    row = find_licenses(create_documents_df(spark, [(1, text)])).first()
    actual = [(match.license, text[match.start : match.end]) for match in row.matches]
    assert (
        row.license == "MIT"
        and actual[-1][0] == "MIT"
        and actual[-1][1].endswith(modified_license)
    )
    for match, (_, passage) in zip(row.matches, actual):
        assert match.dice == pytest.approx(
            max(dice(passage, template.text) for template in TEMPLATES)
        )


def test_notices_on_adjacent_lines_match_separately(spark):
    text = "All rights reserved.\nLicensed under CC BY 4.0.\nReleased under the ISC License."
    matches = find_licenses(create_documents_df(spark, [(1, text)])).first().matches
    assert [match.license for match in matches] == [
        "all-rights-reserved",
        "CC-BY-4.0",
        "ISC",
    ]


@pytest.mark.parametrize("percent", [50, 75, 98])
def test_candidate_size_range_matches_brute_force(percent):
    for n in range(1, 60):
        feasible_sizes = [
            size for size in range(1, 200) if 200 * min(size, n) >= percent * (size + n)
        ]
        assert list(candidate_size_range(n, percent)) == feasible_sizes


def test_empty_table(spark):
    assert find_licenses(create_documents_df(spark, [])).isEmpty()
