"""Test licence detection on common notice formats. All copyright holders are fictional."""

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_recorded_table,
)
from tests.support import assert_rows, get_physical_plan
from tierlake.llm import queries
from tierlake.llm.licence_rules import LicenceRule
from tierlake.llm.licences import scan_licences

BSD = [
    " * Copyright (c) 2001 Made Up, Inc.\n * All rights reserved.\n *\n",
    " * Redistribution and use in source and binary forms, with or without\n"
    " * modification, are permitted provided that the following conditions are met:\n",
    " * 1. Redistributions of source code must retain the above copyright\n"
    " *    notice, this list of conditions and the following disclaimer.\n",
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n",
    " * 3. Neither the name of Made Up, Inc. nor the names of its contributors may be used\n"
    " *    to endorse or promote products derived from this software.\n",
]
CASES = {
    "".join(BSD): ("BSD-3-Clause", "permissive"),
    "".join(BSD[:4]): ("BSD-2-Clause", "permissive"),
    "".join(BSD[i] for i in (1, 3, 2)): ("Unknown", "unknown"),
    "".join([*BSD[1:3], "You also owe us a licence fee.\n", BSD[3]]): (
        "Unknown",
        "unknown",
    ),
    "# Permission is hereby granted, free of charge, to any person obtaining a\n"
    "# copy of this software, subject to the following conditions:\n#\n"
    "# The above copyright notice and this permission notice\n"
    "# shall be included in all copies.": ("MIT", "permissive"),
    "// This program is free software: you can redistribute it and/or modify\r\n"
    "// it under the terms of the GNU General Public License as published by\r\n"
    "// the Free Software Foundation; either version 2 of the License.": (
        "GPL-2.0",
        "copyleft",
    ),
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If": (
        "MPL-2.0",
        "copyleft",
    ),
    "x = 1\n// SPDX-License-Identifier: LGPL-2.1-only\nimport y": (
        "LGPL-2.1",
        "copyleft",
    ),
    "RELEASED!! UNDER THE MIT LICENCE. Released under the MIT Licence.": (
        "MIT",
        "permissive",
    ),
    "Released under the MIT License.\nLicensed under CC BY-NC 4.0.": (
        "CC-BY-NC-4.0,MIT",
        "restricted",
    ),
    "Licensed under a Creative Commons Attribution-ShareAlike 3.0 licence": (
        "CC-BY-SA-3.0",
        "copyleft",
    ),
    "© Made Up. All rights reserved.\nLicensed under the Apache License, Version 2.0.": (
        "Apache-2.0",
        "permissive",
    ),
    "Some words\nAll rights reserved.": ("All-Rights-Reserved", "proprietary"),
    "Licensed under the Made Up Community License.": ("Unknown", "unknown"),
    "This is not licensed under the MIT License.": ("", "none"),
    "They studied at MIT and lost their driving licence.": ("", "none"),
}


def select_licence_results(result):
    return result.selectExpr("doc_id", "array_join(licences, ',')", "terms")


def test_identifies_licences_by_sentence_order(spark):
    result = scan_licences(documents(spark, enumerate(CASES)))
    assert_rows(
        select_licence_results(result),
        [(doc_id, *expected) for doc_id, expected in enumerate(CASES.values())],
    )


def test_handles_edge_cases_and_notice_at_end_of_long_text(spark):
    rows = [
        (1, f"{generate_text(1, 100_000)}\nReleased under the MIT License."),
        *make_edge_case_rows(10),
    ]
    expected = [
        (1, "MIT", "permissive"),
        *((doc_id, "", "none") for doc_id, _ in make_edge_case_rows(10)),
    ]
    assert_rows(select_licence_results(scan_licences(documents(spark, rows))), expected)
    assert_rows(scan_licences(documents(spark, [])), [])


def test_supports_custom_sentence_patterns_and_rules(spark):
    docs = documents(
        spark, [(1, "Keep this notice. Buy me a beer."), (2, "Buy me a beer.")]
    )
    sentence_patterns = {"Keep": "keep this", "Beer": "a beer"}
    rules = [LicenceRule("Beerware", "Keep Beer")]
    result = scan_licences(docs, sentence_patterns, rules, keywords=["keep", "beer"])
    assert_rows(
        select_licence_results(result), [(1, "Beerware", "permissive"), (2, "", "none")]
    )


def test_query_detects_licences_without_shuffles_or_python_udfs(spark, medium_dir):
    licence_by_keyword = {
        "Apache": "Apache-2.0",
        "BY-NC": "CC-BY-NC-4.0",
        "GNU": "GPL-3.0",
        "MIT License": "MIT",
    }
    licence_by_keyword["rights reserved"] = "All-Rights-Reserved"
    result = queries.licence_scan(spark, medium_dir)
    assert not [
        node
        for node in ("Exchange", "Python", "Arrow")
        if node in get_physical_plan(result)
    ]
    expected = [
        (
            doc_id,
            ",".join(
                sorted(
                    name
                    for keyword, name in licence_by_keyword.items()
                    if keyword in text
                )
            ),
        )
        for doc_id, text in read_recorded_table(
            medium_dir, "documents", "doc_id", "text"
        )
    ]
    assert_rows(result.select("doc_id", "licences"), expected)
