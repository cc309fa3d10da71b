from __future__ import annotations

from starloom.llm.license_scan import scan_licenses
from starloom.llm.queries import document_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    index_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_records, records

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# The copyright holders in these notices are fictional.
BSD_GRANT = """/* Copyright (c) 2020 Example Corp. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products\n * derived from this software.\n"
GPL = """# This program is free software; you can redistribute it and/or modify it under the terms of the
# GNU General Public License as published by the Free Software Foundation; either version 2 of the
# License, or (at your option) any later version.
"""
LINKING_EXCEPTION = "As a special exception, the copyright holders of this library give you permission to link it."
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies."""

ONE_LINE_NOTICES = {
    "All rights reserved.": ([ALL_RIGHTS_RESERVED], "proprietary"),
    "Licensed under the Apache License, Version 2.0.": (["Apache-2.0"], "permissive"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "Released under the MIT License.": (["MIT"], "permissive"),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "restricted"),
}
NOTICES = {
    **ONE_LINE_NOTICES,
    **dict.fromkeys(
        [*EDGE_CASE_TEXTS, "The cat is under the table at MIT."], ([], "none")
    ),
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT
    + BSD_BINARY_CLAUSE
    + BSD_SOURCE_CLAUSE: ([ALL_RIGHTS_RESERVED], "proprietary"),
    GPL: (["GPL-2.0-or-later"], "copyleft"),
    GPL
    + LINKING_EXCEPTION: (
        ["GPL-2.0-or-later WITH Classpath-exception-2.0"],
        "copyleft",
    ),
    MIT: (["MIT"], "permissive"),
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "LICENCED UNDER LGPLv2.1 OR LATER": (["LGPL-2.1-or-later"], "copyleft"),
    "Available under a Creative Commons Attribution-ShareAlike 3.0 licence": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Released under MIT\nLicensed under the AGPL v3": (
        ["AGPL-3.0-only", "MIT"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["MIT OR Apache-2.0"],
        "permissive",
    ),
    "It is dedicated to the public domain.": (
        ["LicenseRef-Public-Domain"],
        "public_domain",
    ),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "Licensed under the Apache License, Version 2.5.": ([], "unknown"),
    f"{generate_text(1, 50_000)}. "
    + "Released under the MIT License. " * 2000: (["MIT"], "permissive"),
}


def test_detects_and_categorizes_license_notices(spark):
    texts = [*NOTICES, *[{"doc_id": None, "text": GPL}] * 2]
    rows = records(
        scan_licenses(
            with_conflicting_columns(documents(spark, texts), "licenses", "pattern")
        )
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert (row["licenses"], row["license_category"]) == NOTICES[row["text"]], row[
            "license_sentences"
        ][:9]
        assert row["pattern"] == "clash"
    assert [row["license_sentences"] for row in rows if row["text"] == MIT] == [
        ["mit.grant", "mit.notice"]
    ]


def test_empty_table(spark):
    assert records(scan_licenses(documents(spark, []))) == []


def test_report_matches_notices_in_sample_data(spark, sample_dir, capsys):
    report_df = document_licenses(spark, sample_dir)
    assert_native_plan(report_df, capsys)
    results_by_id = index_by_id(report_df)
    for row in read_records(sample_dir, "documents"):
        declared = sorted(
            licenses[0]
            for notice, (licenses, _) in ONE_LINE_NOTICES.items()
            if notice in row["text"]
        )
        assert results_by_id[row["doc_id"]]["licenses"] == ",".join(
            [name for name in declared if name != ALL_RIGHTS_RESERVED] or declared
        )
    assert any(row["n_licenses"] for row in results_by_id.values())
