"""Detect license notices in documents using word-level template matching."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from assayer.llm.templates import Automaton, Tokens
from assayer.llm.words import (
    coverage_mask,
    lists_of,
    map_texts,
    lengths_to_offsets,
    select_texts,
)


class Template(NamedTuple):
    """A license notice in :mod:`templates` markup, labelled with the license it identifies."""

    name: str
    label: str
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _variable(name: str, pattern: str = ".+") -> str:
    return f'<<var;name="{name}";match="{pattern}">>'


# Short phrases used to reference three common licenses.
BASE_PHRASES = (
    Template("mit-phrase", "mit", "under the MIT license"),
    Template("apache-phrase", "apache-2", "Apache License, Version 2"),
    Template("cc-by-nc-phrase", "cc-by-nc", "CC BY-NC"),
)

_LICENSE_WORD = _variable("spelling", "licen[sc]e")
_FSF_CLAUSE = _optional("as published by the Free Software Foundation") + _optional(
    "either"
)
_CC_VERSION = _variable("version", "[1-4] [05]")

# The standard wording of public license texts and notices.
NOTICES = (
    Template(
        "mit-grant",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of "
        f"{_variable('files')} to deal in {_variable('work')} without restriction",
    ),
    Template(
        "apache-notice",
        "apache-2",
        f"{_optional('Licensed under the')} Apache {_LICENSE_WORD} {_optional('Version')} 2.0 "
        + _optional(
            f"(the License); you may not use {_variable('work')} except in compliance with the License"
        ),
    ),
    Template(
        "bsd-grant",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, "
        f"{_variable('verb', 'are|is')} permitted provided that the following conditions are met",
    ),
    Template(
        "isc-grant",
        "isc",
        f"Permission to use, copy, modify, and{_optional('/or')} distribute this software for any "
        "purpose with or without fee is hereby granted",
    ),
    Template(
        "mpl-notice",
        "mpl-2",
        f"Mozilla Public {_LICENSE_WORD} {_variable('mark', '|v|version')} 2.0",
    ),
    *(
        Template(
            f"{family}-{version}-notice",
            f"{family}-{version}",
            f"GNU {qualifier} General Public {_LICENSE_WORD} {_FSF_CLAUSE} "
            + _variable("version", f"(version |v ?){version}"),
        )
        for family, qualifier in (("gpl", ""), ("lgpl", "Lesser"), ("agpl", "Affero"))
        for version in (2, 3)
        if (family, version) != ("agpl", 2)
    ),
    *(
        Template(f"{label}-{form}", label, f"{wording} {_CC_VERSION}")
        for label, terms in (
            ("cc-by", ""),
            ("cc-by-sa", "share ?alike"),
            ("cc-by-nd", "no ?deriv(ative)?s"),
            ("cc-by-nc", "non ?commercial"),
            ("cc-by-nc-sa", "non ?commercial share ?alike"),
            ("cc-by-nc-nd", "non ?commercial no ?deriv(ative)?s"),
        )
        for form, wording in (
            ("mark", label),
            ("title", f"Creative Commons Attribution {_variable('terms', terms)}"),
        )
    ),
    Template(
        "unlicense-grant",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template(
        "rights-reserved",
        "all-rights-reserved",
        f"{_optional('Copyright ' + _variable('holder'))} All rights reserved",
    ),
)

_SCAN_SCHEMA = (
    "doc_id long, n_words long, coverage double, "
    "matches array<struct<template string, label string, first_word long, n_words long>>"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = BASE_PHRASES + NOTICES
) -> DataFrame:
    """Find all occurrences of each template's required wording in the full text of each document.

    Returns ``doc_id``, ``n_words``, ``matches`` (ordered by zero-based word offset, then template
    order) and ``coverage`` (the fraction of words inside a match) for each row. Null texts and texts
    with no words have no matches and coverage 0. Duplicate rows get the same result, and rows with
    a null id are dropped. Does not trigger a shuffle.
    """
    automata = [Automaton(template.markup) for template in templates]
    vocabulary = sorted(
        {word for automaton in automata for word in automaton.vocabulary()}
    )
    names = pa.array([template.name for template in templates], pa.string())
    labels = pa.array([template.label for template in templates], pa.string())

    def scan_batch(batch: pa.RecordBatch) -> list:
        tokens = Tokens(batch["text"], vocabulary)
        words = tokens.words
        template_spans = [automaton.matches(tokens) for automaton in automata]
        template_ids = np.repeat(
            np.arange(len(template_spans)), [len(spans) for spans in template_spans]
        )
        starts, ends = np.concatenate([np.zeros((0, 2), np.int64), *template_spans]).T
        order = np.argsort(starts, kind="stable")
        template_ids = template_ids[order]
        starts = starts[order]
        ends = ends[order]

        rows = words.text_of(starts)
        matches = lists_of(
            len(batch),
            rows,
            template=names.take(template_ids),
            label=labels.take(template_ids),
            first_word=starts - words.bounds[rows],
            n_words=ends - starts,
        )
        covered_counts = np.diff(
            lengths_to_offsets(coverage_mask(len(words), starts, ends))[words.bounds]
        )
        return [
            batch["doc_id"],
            words.counts,
            covered_counts / np.maximum(words.counts, 1),
            matches,
        ]

    return map_texts(select_texts(docs), scan_batch, _SCAN_SCHEMA)
