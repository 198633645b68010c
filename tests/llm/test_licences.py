"""Tests for licence detection. The authors in the copyright lines are fictional."""

from __future__ import annotations

import hashlib
import re
import textwrap
from pathlib import Path

import pytest

from spokecast.llm import licence_texts
from spokecast.llm.licence_texts import FULL_TEXTS, MIT
from spokecast.llm.licences import builtin_catalogue, read_catalogue, scan_licences
from tests.compare import rows
from tests.llm.corpora import documents, edge_case_rows, generate_text

BSD = FULL_TEXTS["BSD-3-Clause"]
SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# (text, licence matching the full text, licence notices found in the text)
CASES = [
    (f"MIT License\n\nCopyright (c) 2021 A. Nobody\n{MIT}", "MIT", ["MIT"]),
    (
        "© 1999 Example\r\n" + "\r\n# ".join(textwrap.wrap(MIT.upper(), 31)),
        "MIT",
        ["MIT"],
    ),
    (MIT.replace("sublicense", "sub-licence").replace(" and ", " & "), "MIT", ["MIT"]),
    (MIT.replace('"', "”"), "MIT", ["MIT"]),
    (
        f"* Copyright 2003 Nobody\n* All rights reserved.\n{BSD}",
        "BSD-3-Clause",
        ["BSD-3-Clause"],
    ),
    (
        re.sub(r"\d\. ", "* ", BSD.replace("t holder", "t owner")),
        "BSD-3-Clause",
        ["BSD-3-Clause"],
    ),
    (MIT.replace("free of charge", "for a fee"), None, []),
    (f"{MIT} Except on Tuesdays.", None, []),
    (
        f"{generate_text(1, 9)}\n\n{licence_texts.MOZILLA_HEADER}\n{generate_text(2, 9)}",
        None,
        ["MPL-2.0"],
    ),
    (
        f"{generate_text(3, 60_000)}\nLICENCED UNDER CC BY-SA 3.0!",
        None,
        ["CC-BY-SA-3.0"],
    ),
    (
        "// SPDX-License-Identifier: GPL-2.0\nAll rights reserved.",
        None,
        ["GPL-2.0", ALL_RIGHTS_RESERVED],
    ),
    ("This project is released under the GPLv3.", "GPL-3.0", ["GPL-3.0"]),
    ("It is not released under the MIT License.", None, []),
]


@pytest.fixture(scope="module")
def scan(spark):
    corpus = [
        (doc_id, text) for doc_id, (text, _, _) in enumerate(CASES)
    ] + edge_case_rows()
    return scan_licences(documents(spark, corpus), builtin_catalogue(spark))


def test_matches_only_complete_texts_regardless_of_formatting(scan):
    actual = rows(
        scan.where(f"doc_id BETWEEN 0 AND {len(CASES)}"), "doc_id", "licence", "notices"
    )
    assert [row[1:] for row in actual] == [case[1:] for case in CASES]


def test_edge_case_rows_match_no_licence(scan):
    actual = rows(scan.where(f"(doc_id BETWEEN 0 AND {len(CASES)}) IS NOT TRUE"))
    assert [row[2:] for row in actual] == [(None, [])] * len(set(edge_case_rows()))
    blank_digests = {
        digest for doc_id, digest, *_ in actual if doc_id in (900, 901, 902)
    }
    assert blank_digests == {hashlib.sha256().hexdigest()}


def test_identifies_long_licences_by_digest(spark):
    if not SYSTEM_LICENCES_DIR.is_dir():
        pytest.skip("this system keeps no licence texts")
    texts = [
        f"© 2020 Nobody\n{file.read_text().upper()}"
        for file in SYSTEM_LICENCES_DIR.iterdir()
    ]
    result_df = scan_licences(
        documents(spark, enumerate(texts)), builtin_catalogue(spark)
    )
    assert {licence for (licence,) in rows(result_df, "licence")} >= {
        "Apache-2.0",
        "GPL-3.0",
        "MPL-2.0",
    }


def test_scan_plan_has_no_python_udfs(scan):
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "HashJoin" in plan and not re.search("Python|Pandas|Arrow", plan)


def test_reads_catalogue_from_files(spark, tmp_path):
    (tmp_path / "Beerware.txt").write_text("Buy me\na beer.")
    (tmp_path / "Blank.txt").write_text("...")
    catalogue = read_catalogue(spark, str(tmp_path))
    result_df = scan_licences(
        documents(spark, [(1, "BUY ME A BEER"), (2, "")]), catalogue
    )
    assert rows(result_df, "doc_id", "licence") == [(1, "Beerware"), (2, None)]
    assert rows(scan_licences(documents(spark, []), catalogue)) == []
