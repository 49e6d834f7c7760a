"""Test the license scan against brute-force comparison of every block with every template."""

import random
import re

import pytest

from pathcredit.llm.licenses import (
    BLOCK_END_PATTERN,
    LicenseTemplate,
    scan_licenses,
    find_template_matches,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_candidate_filters_preserve_all_matches(spark, threshold):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(16)]
    templates = [
        LicenseTemplate(
            f"t{n}", "family", " ".join(rng.sample(vocabulary, rng.randint(1, 10)))
        )
        for n in range(12)
    ]

    def make_block():
        return " ".join(
            rng.choices([*vocabulary, "other"], range(1, 18), k=rng.randint(0, 20))
        )

    docs = [
        (doc_id, ".\n".join(make_block() for _ in range(3))) for doc_id in range(40)
    ]
    expected = [
        (doc_id, block_no, template_no, template.label, containment)
        for doc_id, text in docs
        for block_no, block_words in enumerate(
            map(split_words, re.split(BLOCK_END_PATTERN, text))
        )
        for template_no, template in enumerate(templates)
        for template_words in [set(template.text.split())]
        if (
            containment := len(template_words.intersection(block_words))
            / len(template_words)
        )
        >= threshold
    ]
    assert_same_rows(
        find_template_matches(make_df(spark, docs, DOCS_SCHEMA), templates, threshold),
        expected,
    )


def test_scan_handles_phrases_notices_and_edge_case_rows(spark):
    wrapped_notice = "Permission is granted, free of charge, to any person\nobtaining a copy of this "
    docs = [
        (1, "UNDER the\n\nMIT license; CC-BY-NC cc by nc"),
        (2, "This work is licensed under the GNU General Public License, version 3."),
        (3, wrapped_notice + "software and\nassociated documentation files"),
        (4, "Licensed under CC BY-SA 4.0. All rights reserved."),
        (5, generate_text(1, 100_000) + "\nApache License, Version 2"),
        (6, "under the mit licenses, cc by ncé"),
        *[(7, "cc by nc")] * 2,
        *[(7, None), (8, ""), (None, "All rights reserved")],
    ]
    assert_same_rows(
        scan_licenses(with_conflicting_columns(make_df(spark, docs, DOCS_SCHEMA))),
        [
            (1, 10, 3, 0, 7, "cc-by-nc,mit", "cc-by-nc,mit", 1),
            (2, 12, 0, None, None, "", "gpl-3", 1),
            (3, 19, 0, None, None, "", "mit", 18 / 19),
            (4, 10, 0, None, None, "", "all-rights-reserved,cc-by-sa", 1),
            (5, 100_004, 1, 100_000, 100_000, "apache-2", "apache-2", 1),
            (6, 7, 0, None, None, "", "", 0),
            *[(7, 3, 1, 0, 0, "cc-by-nc", "cc-by-nc", 1)] * 2,
            *[(7, 0, 0, None, None, "", "", 0), (8, 0, 0, None, None, "", "", 0)],
            (None, 3, 0, None, None, "", "all-rights-reserved", 1),
        ],
    )


def test_reports_every_license_in_block_not_subsumed_by_another(spark):
    # These notices are synthetic test data.
    gpl_notice = "under the GNU General Public License, version 2"
    cases = [
        (
            "Licensed under CC BY-SA 4.0 and Licensed under CC BY-ND 4.0",
            "cc-by-nd,cc-by-sa",
        ),
        (f"These 3 files are {gpl_notice}", "gpl-2"),
        (f"Part 1 is {gpl_notice}", "gpl-2"),
        ("under the GNU Lesser General Public License, version 3", "lgpl-3"),
        ("Licensed under CC BY 4.0.\nLicensed under CC BY-SA 4.0", "cc-by,cc-by-sa"),
        ("We reserved a table for all of the civil rights lawyers.", ""),
        (
            "A robot built at MIT was released under the bridge by a student without a license.",
            "",
        ),
        (
            "A Creative Commons Attribution-NoDerivatives 4.0 International License.",
            "cc-by-nd",
        ),
        ("A Creative Commons Attribution-Unheard-Of 4.0 International License.", ""),
        ("Licensed under CC BY-NC-SA 4.0", "cc-by-nc,cc-by-nc-sa"),
        (
            "You can redistribute it or modify it under the terms of the GNU Lesser General Public "
            "License as\npublished by the Free Software Foundation; either version 3, or later",
            "lgpl-3",
        ),
    ]
    texts, expected_labels = zip(*cases)
    result_df = scan_licenses(make_df(spark, list(enumerate(texts)), DOCS_SCHEMA))
    assert (
        tuple(row.labels for row in result_df.orderBy("doc_id").collect())
        == expected_labels
    )
