import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayer.llm import queries
from assayer.llm.licenses import scan_licenses
from assayer.llm.templates import Automaton, Tokens
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    random_text,
    collect_sorted_rows,
    with_edge_case_rows,
)
from tests.support import data_dir

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def _concat_parts(parts):
    return tuple("".join(column) for column in zip(*parts))


# Template markup fragments, each paired with its equivalent regular expression.
PIECES = st.recursive(
    st.sampled_from(
        [
            ("a ", "a "),
            ("B, ", "b "),
            ('<<var;name="v";match="c( [ab])?">>', "c ([ab] )?"),
        ]
    ),
    lambda inner: st.lists(inner, min_size=1, max_size=3).map(
        lambda parts: _concat_parts(
            [("<<beginOptional>>", "("), *parts, ("<<endOptional>>", ")?")]
        )
    ),
    max_leaves=5,
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(PIECES, max_size=4),
    st.lists(st.text("abc", max_size=10), min_size=1, max_size=3),
)
def test_automaton_matches_equivalent_regex(pieces, texts):
    markup, pattern = _concat_parts(
        [("<<beginOptional>>b<<endOptional>> a ", "(b )?a "), *pieces]
    )
    expected, offset = [], 0
    for text in texts:
        spans = [(a, b) for b in range(len(text) + 1) for a in range(b)]
        spans = [
            (a, b) for a, b in spans if re.fullmatch(pattern, " ".join(text[a:b]) + " ")
        ]
        maximal_spans = [
            (a, b) for a, b in spans if sum(c <= a and b <= d for c, d in spans) == 1
        ]
        expected += [[offset + a, offset + b] for a, b in maximal_spans]
        offset += len(text)
    tokens = Tokens(pa.array([" ".join(text) for text in texts]), [b"a", b"b"])
    assert Automaton(markup).matches(tokens).tolist() == sorted(expected)


@pytest.mark.parametrize(
    "markup", ["", "a <<endOptional>>", "a <<beginOptional>> b", "<<var>>", "a <<b>>"]
)
def test_rejects_malformed_markup(markup):
    with pytest.raises(ValueError, match="template"):
        Automaton(markup)


def test_scan_requires_exact_mandatory_text_and_allows_template_variations(spark):
    grant = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction"
    )
    cases = {
        grant: {"mit"},
        grant.replace("software", "font").upper(): {"mit"},
        grant.replace("free of charge", "for a fee"): set(),
        "GNU General Public Licence v3": {"gpl-3"},
        "GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 2.1": {"lgpl-2"},
        "GNU General Public License, version 9": set(),
        "Creative Commons Attribution-ShareAlike 4.0": {"cc-by-sa"},
        f"{random_text(0, 200_000)} Copyright (c) 2020 Made Up. All rights reserved": {
            "all-rights-reserved"
        },
        "under the MIT": set(),
        "license": set(),
    }
    scanned_df = scan_licenses(create_documents_df(spark, list(enumerate(cases))))
    actual = [
        set(labels)
        for _, labels in collect_sorted_rows(scanned_df, "doc_id", "matches.label")
    ]
    assert actual == list(cases.values())


def test_license_scan_matches_naive_search_on_stored_and_edge_case_documents(
    spark, tmp_path
):
    stored = collect_sorted_rows(
        queries.read(spark, data_dir("sf0.01"), "documents"), "text"
    )
    edge_cases = [
        "CC-BY-NC cc_by_nc, écc by nc; Apache License\nVersion 2.0",
        "under the \u212a mit license",
    ]
    docs = with_edge_case_rows([*edge_cases, *(text for (text,) in stored)])
    create_documents_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in sorted(doc for doc in docs if doc[0] is not None):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        ngrams = (
            (i, " ".join(words[i : i + n]))
            for n in (3, 4)
            for i in range(len(words) - n + 1)
        )
        matches = {i: PHRASES[ngram] for i, ngram in ngrams if ngram in PHRASES}
        position_bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *position_bounds,
                ",".join(sorted({*matches.values()})),
            )
        )

    actual = collect_sorted_rows(queries.license_scan(spark, str(tmp_path)), "*")
    assert [row[:6] for row in actual] == expected
    for *_, base_labels, labels, score in actual:
        assert {*base_labels.split(",")} - {""} <= {*labels.split(",")}
        assert 0 < score <= 1 if labels else score == 0


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
