"""Default reference texts and notices for licence detection."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from pathlib import Path

FULL_TEXTS = Path(__file__).with_name("license_texts")
"""Public licence texts and standard headers, each named by its SPDX identifier."""

CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")
"""Ordered from least to most restrictive."""

# SPDX identifier -> (category, pipe-separated aliases used in notices).
_NAMED_LICENSES = {
    "Apache-2.0": (
        "permissive",
        "Apache License Version 2.0|Apache License 2.0|Apache 2.0",
    ),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause|2-Clause BSD|Simplified BSD"),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause|3-Clause BSD|New BSD|Modified BSD"),
    "CC0-1.0": ("public-domain", "CC0|CC0 1.0 Universal|Creative Commons Zero"),
    "ISC": ("permissive", "ISC"),
    "MIT": ("permissive", "MIT|Expat"),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License Version 2.0|Mozilla Public License 2.0",
    ),
    "Unlicense": ("public-domain", "Unlicense"),
}
# GNU licences: (abbreviation, full name, versions).
_GNU_LICENSES = (
    ("GPL", "General Public License", ("2.0", "3.0")),
    ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "Affero General Public License", ("3.0",)),
)
# Creative Commons licences: (terms, full name, category). Versions are listed separately below.
_CC_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)
_CC_VERSIONS = ("2.0", "3.0", "4.0")

# Canonical digests of licences too long to bundle: one for the published text and, if it has an
# appendix, one for the terms alone. Computed with ``licenses.canonical_digest``.
_DIGESTS = {
    "Apache-2.0": "72ef6422015f6323bc0309e4f2365000 e3a7e1f4925b068c0390fc5d5ed7de25",
    "CC0-1.0": "9118eebdb43434f2d019fa4fb89fafce",
    "GPL-2.0": "f781c91de1c5d774c6643821dc5f5961 671ff4a5976d9627814d349970446ebb",
    "GPL-3.0": "ee58fce67ce36a6d224ed96b61c96e7c ce49a626b3d2b613268c5bc11369aacc",
    "LGPL-2.1": "cba43b063ab7fd54a31e434f85e2344f ba51bb81505b5037e6e84f0b0d91d5ca",
    "LGPL-3.0": "2fbe2fe2c76e45b51bb55e510a70d4b4",
    "MPL-2.0": "4fb9c30462f06a6a25e17ef93a1523a5",
}

# Fragments combined to generate one-sentence licence notices.
_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "Content is",
    "Text is",
)
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "the", "a", "the terms of the")
_ENDINGS = ("", "License")


def known_licenses() -> Iterator[tuple[str, str, str]]:
    """Yield ``(identifier, category, text)`` for each known licence text or notice variant."""
    yield "LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved."
    for identifier, category, names in _iter_licenses():
        yield identifier, category, f"SPDX-License-Identifier: {identifier}"
        for parts in product(
            _SUBJECTS, _VERBS, _ARTICLES, [identifier, *names], _ENDINGS
        ):
            yield identifier, category, " ".join(parts)
        for name in (identifier, *names):
            yield identifier, category, f"License: {name}"
        if (text_path := FULL_TEXTS / f"{identifier}.txt").exists():
            yield identifier, category, text_path.read_text(encoding="utf-8")


def known_digests() -> Iterator[tuple[str, str, str]]:
    """Yield ``(identifier, category, digest)`` for each precomputed canonical digest."""
    categories = known_categories()
    for identifier, digests in _DIGESTS.items():
        yield from (
            (identifier, categories[identifier], digest) for digest in digests.split()
        )


def known_categories() -> dict[str, str]:
    """Return a mapping from SPDX identifier to category."""
    return {identifier: category for identifier, category, _ in _iter_licenses()}


def _iter_licenses() -> Iterator[tuple[str, str, list[str]]]:
    for identifier, (category, names) in _NAMED_LICENSES.items():
        yield identifier, category, names.split("|")
    for abbr, title, versions in _GNU_LICENSES:
        for version in versions:
            names = [
                f"{name} version {version}"
                for name in (abbr, f"GNU {abbr}", f"GNU {title}")
            ]
            yield f"{abbr}-{version}", "copyleft", [*names, f"{abbr}v{version}"]
    for (terms, title, category), version in product(_CC_LICENSES, _CC_VERSIONS):
        name = f"Creative Commons {title} {version}"
        yield f"CC-{terms}-{version}", category, [name, f"{name} International"]
