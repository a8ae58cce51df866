"""Tests for licence scanning. The copyright holders and the custom licence are fictional."""

from __future__ import annotations

import textwrap
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import array_contains, lit

from opslens.llm.known_licenses import FULL_TEXTS, known_licenses
from opslens.llm.licenses import (
    canonical_texts,
    load_licenses_from_folder,
    scan_licenses,
)
from opslens.llm.queries import license_scan, table
from tests.llm.corpus import EDGE_CASE_TEXTS, create_texts_df
from tests.support import create_df, collect_sorted

MIT = (FULL_TEXTS / "MIT.txt").read_text()
BSD = (FULL_TEXTS / "BSD-3-Clause.txt").read_text()
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def test_matches_formatting_variants_but_not_modified_terms(spark):
    rewrapped = textwrap.fill(
        MIT.replace("sublicense", "sub-licence").replace('"', "“"), 33
    )
    cases = [
        (f"MIT License\n\nCopyright (c) 2020 Nobody Ltd.\n\n{MIT}", ["MIT"]),
        (f"© Someone\r\n{textwrap.indent(rewrapped.upper(), ' * ')}", ["MIT"]),
        (f"Copyright 1999 A. Person\nAll rights reserved.\n\n{BSD}", ["BSD-3-Clause"]),
        (f"Some code follows.\n\n{rewrapped}\n\nprint(1)", ["MIT"]),
        ("intro\n// LICENCED under the  Apache Licence v2\nrest", ["Apache-2.0"]),
        ("SPDX-License-Identifier: LGPL-2.1", ["LGPL-2.1"]),
        (
            "Text\n(c) 2024 Nobody. All Rights Reserved",
            ["LicenseRef-All-Rights-Reserved"],
        ),
        (MIT.replace("without restriction", "with restriction"), []),
        (f"{MIT}The Software shall be used for good.", []),
        ("This was not released under the MIT License.", []),
        ("Licensed under the Apache License, Version 20", []),
        *((text, []) for text in EDGE_CASE_TEXTS),
    ]
    result_df = scan_licenses(
        create_texts_df(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    expected = [(n, licenses) for n, (_, licenses) in enumerate(cases)]
    assert collect_sorted(result_df.select("doc_id", "licenses")) == expected


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="this system ships no licence texts"
)
def test_matches_long_licenses_by_digest(spark):
    files = {name: name for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-2.0")}
    files |= {f"{name}.0": name for name in ("GPL-2", "GPL-3", "LGPL-3")}
    cases = []
    for license_id, name in files.items():
        text = (SYSTEM_LICENSES / name).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        cases += [
            (text, license_id),
            (textwrap.indent(terms.upper(), "# "), license_id),
        ]
        cases.append((text.replace(" not ", " ", 1), None))
    result_df = scan_licenses(
        create_texts_df(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    full_matches_df = result_df.filter(
        array_contains("matches.scope", "document")
    ).select("doc_id", "license")
    assert collect_sorted(full_matches_df) == [
        (n, name) for n, (_, name) in enumerate(cases) if name
    ]


def test_each_canonical_text_maps_to_one_license():
    licenses_by_text = defaultdict(set)
    for license_id, _, text in known_licenses():
        licenses_by_text[next(canonical_texts(text))[2]].add(license_id)
    assert "" not in licenses_by_text and all(
        len(ids) == 1 for ids in licenses_by_text.values()
    )


def test_selects_most_restrictive_license_and_handles_null_and_duplicate_ids(spark):
    text = (
        "Released under the MIT License.\n"
        + "word " * 100_000
        + "\nLicensed under CC BY-NC 4.0"
    )
    docs = create_texts_df(spark, [(None, text), (1, text), (1, text)]).withColumn(
        "line", lit("x")
    )
    matches = [
        {"line": 0, "scope": "line", "license": "MIT"},
        {"line": 2, "scope": "line", "license": "CC-BY-NC-4.0"},
    ]
    expected = ("CC-BY-NC-4.0", "restricted", ["CC-BY-NC-4.0", "MIT"], matches)
    assert collect_sorted(scan_licenses(docs)) == [(None, *expected), (1, *expected)]


def test_accepts_custom_license_catalog(spark):
    catalog_rows = [("Own", "house", "Share & enjoy."), ("Blank", "house", None)]
    catalog_df = create_df(
        spark, "license string, category string, text string", catalog_rows
    )
    result_df = scan_licenses(
        create_texts_df(spark, [(1, "share and enjoy"), (2, MIT), (3, "")]), catalog_df
    )
    assert collect_sorted(result_df.select("doc_id", "license")) == [
        (1, "Own"),
        (2, None),
        (3, None),
    ]


def test_loads_license_catalog_from_folder(spark, tmp_path):
    # Only the MIT text is real; the others are synthetic.
    files = {
        "MIT.txt": MIT,
        "GPL-3.0-only.txt": "Pass it on.\n\nKeep it open.",
        "Own.txt": "Share & enjoy.",
        "README.md": "About these files",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    docs = create_texts_df(spark, enumerate(text.upper() for text in files.values()))
    result_df = scan_licenses(docs, load_licenses_from_folder(spark, str(tmp_path)))
    assert collect_sorted(result_df.select("doc_id", "license", "category")) == [
        (0, "MIT", "permissive"),
        (1, "GPL-3.0-only", "copyleft"),
        (2, "Own", "unknown"),
        (3, None, None),
    ]


def test_query_finds_license_notices_in_sample_data(spark, sample_dir):
    expected = [
        (
            doc_id,
            " ".join(
                sorted({NOTICES[line] for line in text.split("\n") if line in NOTICES})
            ),
        )
        for doc_id, text in collect_sorted(
            table(spark, sample_dir, "documents").select("doc_id", "text")
        )
    ]
    assert any(licenses for _, licenses in expected)
    assert (
        collect_sorted(license_scan(spark, sample_dir).select("doc_id", "licenses"))
        == expected
    )
