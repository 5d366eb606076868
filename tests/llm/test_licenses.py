"""Test license detection. The notices, copyright holders and unknown licenses are synthetic."""

import pytest

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.licenses import fit_license_model, scan_licenses
from tallyhouse.llm.queries import stated_licenses
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents_frame,
    documents_from_texts,
    sample_rows,
    with_conflicting_columns,
)

# These texts are all worded differently from the training examples.
HELD_OUT = {
    "This library is provided under the MIT license, see COPYING.": ["MIT"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "MIT"
    ],
    '# Licensed under the Apache License, Version 2.0 (the "License");': ["Apache"],
    "it under the terms of the GNU General Public License as published by": ["GPL"],
    "Covered by the GNU Lesser General Public License, version 2.1 or later": ["LGPL"],
    "Offered under the GNU Affero General Public License": ["AGPL"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD"],
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL"],
    "Photo by A. Person, shared under CC BY-SA 2.5": ["CC-BY-SA"],
    "Our data come under a Creative Commons Attribution 4.0 licence.": ["CC-BY"],
    "Republished under CC BY-NC-ND 4.0 with thanks.": ["CC-BY-NC"],
    "© 2019 Example Ltd. ALL RIGHTS RESERVED": ["proprietary"],
    "The author has released into the public domain all of it.": ["public-domain"],
    "This work is licensed under the Frobnitz Community License.": ["unknown"],
    "She got her driving licence after leaving MIT.": [],
    "The general public may visit the reserved area under supervision.": [],
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_license_model(read_table(spark, sample_dir("sf0.001"), "documents"))


def test_classifies_held_out_notices_by_license_family(spark, model):
    result = scan_licenses(documents_from_texts(spark, HELD_OUT), model)
    assert dict(result.select("text", "licenses").collect()) == HELD_OUT


def test_prediction_without_template_match_is_unknown(spark, model):
    docs = documents_from_texts(spark, ["intro\nReleased under the MIT License."])
    (confirmed,), (rejected,) = (
        scan_licenses(docs, model, threshold).first().findings
        for threshold in (1, 1.01)
    )
    assert confirmed[:3] == (1, "MIT", "MIT") and rejected[:3] == (1, "unknown", "MIT")
    assert confirmed.probability > 0.9 and confirmed.template_match == 1


def test_detects_all_sample_notices_without_false_positives(spark, sample_dir):
    markers = {
        "Apache": "Apache Lic",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General",
        "MIT": "MIT Lic",
    }
    markers["proprietary"] = "All rights reserved"
    expected = {
        row["doc_id"]: ",".join(
            family for family, marker in markers.items() if marker in row["text"]
        )
        for row in sample_rows(sample_dir("sf0.01"), "documents")
    }
    result = stated_licenses(spark, sample_dir("sf0.01")).select("doc_id", "licenses")
    assert dict(result.collect()) == expected


def test_handles_edge_case_rows(spark):
    licensed_row = (
        9,
        f"All rights reserved.\n{LONG_TEXT} Released under the MIT License.",
    )
    docs = with_conflicting_columns(
        documents_frame(spark, [*EDGE_CASE_ROWS, licensed_row, licensed_row]),
        "licenses",
        "draw",
    )
    result = scan_licenses(docs, fit_license_model(docs)).collect()
    assert [row.licenses for row in result] == [[]] * len(EDGE_CASE_ROWS) + [
        ["MIT", "proprietary"]
    ] * 2
    empty_df = documents_frame(spark, [])
    assert scan_licenses(empty_df, fit_license_model(empty_df)).collect() == []
