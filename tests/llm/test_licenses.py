"""Tests for the license scan, using synthetic paragraphs worded differently from its training data."""

import re

import pytest

from smeltery.llm.licenses import scan_licenses, train_license_model
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
)

LICENSE_NOTICES = {
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use it': "Apache",
    "Our parser ships under the MIT licence, see the file COPYING.": "MIT",
    "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL",
    "Widgets may be shared under the GPLv3.": "GPL",
    "You may link to this under the GNU Lesser General Public License v2.1": "LGPL",
    "The server is offered under the terms of the GNU Affero General Public License.": "AGPL",
    " * Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that these conditions are met": "BSD",
    "Photo by A. Person, used under CC BY 2.0": "CC-BY",
    "Text is shared under the Creative Commons Attribution-ShareAlike License 4.0;": "CC-BY-SA",
    "These slides are under CC BY-NC-SA 3.0.": "CC-BY-NC",
    "© 2031 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "The data set is hereby dedicated to the public domain.": "public-domain",
}
NON_LICENSE_PARAGRAPHS = [
    "They studied at MIT and later got a pilot's license.",
    "The general public was not allowed under the dome.",
    "Licensed under the Zebra Community License.",
    "We compared Apache and two other servers.",
    "Das Haus mit dem Garten ist frei.",
]


@pytest.fixture(scope="module")
def model(spark):
    background_docs = [
        (9, "Our work on free software is public."),
        (10, "All rights reserved."),
    ]
    return train_license_model(table(spark, EDGE_CASE_DOCUMENTS + background_docs))


def test_detects_license_families_and_ignores_other_paragraphs(spark, model):
    texts = [*LICENSE_NOTICES, *NON_LICENSE_PARAGRAPHS]
    rows = (
        scan_licenses(table(spark, enumerate(texts)), model).orderBy("doc_id").collect()
    )
    expected = [[family] for family in LICENSE_NOTICES.values()] + [[]] * len(
        NON_LICENSE_PARAGRAPHS
    )
    assert [row.licenses for row in rows] == expected


def test_prediction_without_template_match_is_not_confirmed(spark, model):
    fragment = "Permission is hereby granted, free of charge, to any person"
    [row] = scan_licenses(
        table(spark, [(1, f"first line\n{fragment}")]), model
    ).collect()
    [finding] = row.findings
    assert (finding.paragraph, finding.family, finding.confirmed) == (1, "MIT", False)
    assert row.licenses == []


def test_scans_edge_case_documents_in_full_without_python_udfs(spark, model, capsys):
    long_text = f"{generate_text(40_000, 9)} Released under the\nMIT License.\n\nAll rights reserved."
    result_df = scan_licenses(
        table(spark, EDGE_CASE_DOCUMENTS + [(8, long_text)] * 2), model, r"\n\s*\n"
    )
    expected = [(doc_id, []) for doc_id, _ in EDGE_CASE_DOCUMENTS] + [
        (8, ["MIT", "proprietary"])
    ] * 2
    assert collect_sorted_rows(result_df, "doc_id", "licenses") == sort_rows(expected)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_empty_input_trains_model_and_returns_no_rows(spark):
    docs = table(spark, [])
    assert scan_licenses(
        docs, train_license_model(docs, examples_per_family=20)
    ).isEmpty()
