"""The notices in these tests are synthetic, based on the wording of public licences."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, make_random_text
from wedgework.llm.license_scan import TemplateAutomaton, scan_licenses, words_of

MIT_HEADER = """# Copyright (c) 2031 Example Org. All rights reserved.
# Permission is hereby granted, free of charge, to any person
# obtaining a copy of this data set, to deal in the Data without restriction."""


def find_matches(template, text):
    return list(TemplateAutomaton.compile(template).find(words_of(text.encode())))


def test_optional_regions_match_fully_or_not_at_all():
    template = "under [the terms of [the]] licence [version two]"
    assert find_matches(template, "Under licence") == [(0, 2, {})]
    assert find_matches(template, "so under the terms of the LICENCE, version two") == [
        (1, 9, {})
    ]
    assert find_matches(template, "under the terms of licence version three") == [
        (0, 5, {})
    ]
    assert find_matches(template, "under the terms licence") == []


def test_placeholders_match_bounded_number_of_words():
    template = "owned by {owner:1-3} alone"
    assert find_matches(template, "owned by Ada & Bob alone") == [
        (0, 5, {"owner": "ada bob"})
    ]
    assert (
        find_matches(template, "owned by alone")
        == find_matches(template, "owned by a b c d alone")
        == []
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from("abc"), max_size=14))
def test_automaton_matches_equivalent_regex(words):
    start_by_stop = {}
    for start in range(len(words)):
        candidate_stops = range(start, len(words) + 1)
        if stops := [
            stop
            for stop in candidate_stops
            if re.fullmatch("(cb?)?a.{0,2}b(c.)?", "".join(words[start:stop]))
        ]:
            start_by_stop.setdefault(max(stops), start)
    matches = find_matches("[c [b]] a {x:0-2} b [c {y:1-1}]", " ".join(words))
    assert [match[:2] for match in matches] == [
        (start, stop) for stop, start in start_by_stop.items()
    ]


@pytest.mark.parametrize(
    "markup", ["", "[all optional]", "a [b", "a ] b", "{x:1-2} a", "a {x:3-1}", "a {x}"]
)
def test_rejects_malformed_templates(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton.compile(markup)


def test_mandatory_wording_must_match_exactly(spark):
    rows = [
        (1, MIT_HEADER),
        (
            2,
            MIT_HEADER.replace("free of charge", "for a fee").replace(
                "reserved", "waived"
            ),
        ),
        (3, make_random_text("long", 40_000) + " Licensed under CC BY-NC 4.0."),
        (4, "the MIT\nlicense, the mit-license, no submit license and no MIT licenseé"),
    ]
    scans = {
        row.doc_id: row for row in scan_licenses(make_corpus(spark, rows)).collect()
    }
    assert (scans[1].labels, scans[1].score) == (["all-rights-reserved", "mit-text"], 1)
    assert scans[1].matches[0].fields == {"holder": "c 2031 example org"}
    assert (scans[2].labels, scans[2].score) == ([], 0)
    assert (scans[3].labels, scans[3].score) == (
        ["cc-by", "cc-by-notice", "cc-non-commercial"],
        0.9,
    )
    assert [(match.label, match.start) for match in scans[4].matches] == [
        ("mit", 1),
        ("mit", 4),
    ]


def test_edge_case_rows_have_word_counts_but_no_labels(spark):
    word_pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    expected = [
        (doc_id, len(word_pattern.findall(text or "")), [], [], 0.0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(scan_licenses(make_corpus(spark, EDGE_CASE_ROWS)), expected)
    assert scan_licenses(make_corpus(spark, [])).collect() == []
