"""License detection by canonical digest.

Copies of a license can differ in case, punctuation, line breaks, spelling and copyright lines.
They are identical after normalization, so detection is a hash join on digests, and its cost does
not depend on the number of known licenses. A match must cover an entire document, paragraph or
line. A license with a modified or added clause does not match, nor does a sentence that only
mentions one.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    create_map,
    lit,
    nullifzero,
    regexp_replace,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from opslens.llm.documents import doc_id, text_bytes
from opslens.llm.frames import map_rows
from opslens.llm.known_licenses import (
    CATEGORIES,
    known_categories,
    known_digests,
    known_licenses,
)
from opslens.operators.joins import lookup_join
from opslens.storage import materialize

# Maps spelling variants to their canonical form.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "organisation": "organization",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "v": "version",
    "whilst": "while",
    "wilful": "willful",
    "&": "and",
}
EQUIVALENT_PHRASES = {
    "copyright owner": "copyright holder",
    "no derivatives": "noderivatives",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "share alike": "sharealike",
    "sub license": "sublicense",
}

_TOKEN = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*|&")
_COPYRIGHT_LINE = re.compile(
    r"\W*(?:copyright\s*(?:\(c\)|©|\d|[<\[{]y)|(?:\(c\)|©)\s*\d{4}|©)"
)
_TITLE_LINE = re.compile(r"\W*(?:\w[\w-]* ){1,3}licen[sc]e(?: \([\w-]+\))?\W*")
_RIGHTS_RESERVED = "all rights reserved"
_SPELLINGS = EQUIVALENT_WORDS | {f"{major}.0": str(major) for major in range(10)}


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Detect the licenses in each document.

    Returns ``doc_id``, ``license``, ``category``, ``licenses`` and ``matches``. ``licenses`` lists
    all detected licenses, and ``license`` and ``category`` describe the most restrictive one, or
    are null. Each match has a zero-based ``line``, a ``scope`` and a ``license``. If the whole
    document matches, paragraph and line matches are omitted. Null or empty text has no matches.
    Rows are deduplicated by ``doc_id`` (including null) and text, and other columns are ignored.

    Args:
        known: Reference table of ``license``, ``category`` and ``text``, with one row per text
            variant. Defaults to the built-in licenses. An unrecognized category is treated as the
            most restrictive. An optional ``canonical_digest`` column takes precedence over the
            text where it is not null.
    """
    known = built_in_licenses(docs.sparkSession) if known is None else known
    if "canonical_digest" not in known.columns:
        known = known.withColumn("canonical_digest", lit(None).cast("string"))
    variants = known.select("license", "category", text_bytes(), "canonical_digest")
    digests = map_rows(
        variants, _known_digests, "digest binary, license string, category string"
    )
    segments = map_rows(
        docs.select(doc_id(), xxhash64("text"), text_bytes()),
        _unit_digests,
        "doc_id long, text_hash long, line long, scope string, digest binary",
    )
    digests = materialize(digests.distinct(), "licenses")
    joined = lookup_join(segments, digests, "digest", "left", spread_by="doc_id")

    position = array_position(lit(list(CATEGORIES)), col("category"))
    severity = coalesce(nullifzero(position), lit(len(CATEGORIES) + 1))
    match = struct(severity, "license", "category", "line", "scope")
    doc_matches = F.filter("found", lambda x: x["scope"] == "document")
    matches = (
        joined.filter("license IS NOT NULL OR scope = 'document'")
        .groupBy("doc_id", "text_hash")
        .agg(collect_set(when(col("license").isNotNull(), match)).alias("found"))
        .withColumn(
            "found", when(size(doc_matches) > 0, doc_matches).otherwise(col("found"))
        )
    )
    return matches.selectExpr(
        "doc_id",
        "array_max(found).license AS license",
        "array_max(found).category AS category",
        "sort_array(array_distinct(found.license)) AS licenses",
        "sort_array(transform(found, one -> struct(one.line, one.scope, one.license))) AS matches",
    )


def built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return notices and short licenses as ``text``, and long licenses as ``canonical_digest``."""
    rows = [(*variant, None) for variant in known_licenses()]
    rows += [(*metadata, None, digest) for *metadata, digest in known_digests()]
    columns = dict(zip(("license", "category", "text", "canonical_digest"), zip(*rows)))
    return spark.createDataFrame(pa.table(columns))


def load_licenses_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load licenses from a folder in the SPDX list layout, one ``<identifier>.txt`` per license.

    Union the result with :func:`built_in_licenses` to also detect short notices. The category comes
    from the built-in license with the same identifier, ignoring any ``-only`` or ``-or-later``
    suffix, and defaults to ``unknown``.
    """
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    identifier = regexp_replace("_metadata.file_name", r"\.txt$", "")
    categories = create_map(*map(lit, chain.from_iterable(known_categories().items())))
    category = try_element_at(
        categories, regexp_replace(identifier, "-(only|or-later)$", "")
    )
    return files.select(
        identifier.alias("license"),
        coalesce(category, lit("unknown")).alias("category"),
        col("value").alias("text"),
        lit(None).cast("string").alias("canonical_digest"),
    )


def canonical_digest(text: str) -> str | None:
    """Return the hex digest of the normalized text, or None if it is empty after normalization."""
    _, _, canonical = next(canonical_texts(text))
    return _digest(canonical).hex() if canonical else None


def canonical_line(line: str) -> str:
    """Return the words of a line with case and spelling normalized.

    A copyright line is reduced to "all rights reserved" if it contains that phrase. Other copyright
    lines, and titles such as ``MIT License``, become an empty string.
    """
    line = unicodedata.normalize("NFKC", line).casefold()
    words = _TOKEN.findall(line)
    canonical = " ".join(map(_SPELLINGS.get, words, words))
    if _COPYRIGHT_LINE.match(line):
        return _RIGHTS_RESERVED if _RIGHTS_RESERVED in canonical else ""
    return "" if _TITLE_LINE.fullmatch(line) and "under" not in words else canonical


def canonical_texts(text: str) -> Iterator[tuple[int, str, str]]:
    """Yield (start line, scope, canonical text) for the document, then its paragraphs and lines.

    The document is always yielded. Paragraphs and lines identical to the document are skipped, as
    are paragraphs identical to one of their lines.
    """
    paragraphs: list[dict[int, str]] = [{}]
    for line_no, line in enumerate(text.split("\n")):
        if canonical := canonical_line(line):
            paragraphs[-1][line_no] = canonical
        elif paragraphs[-1]:
            paragraphs.append({})
    lines = {
        line_no: line for paragraph in paragraphs for line_no, line in paragraph.items()
    }
    document = _join_canonical_lines(lines)
    yield 0, "document", document
    for paragraph in paragraphs:
        if (joined := _join_canonical_lines(paragraph)) not in (
            "",
            document,
            *paragraph.values(),
        ):
            yield min(paragraph), "paragraph", joined
    yield from (
        (line_no, "line", line) for line_no, line in lines.items() if line != document
    )


def _join_canonical_lines(lines: dict[int, str]) -> str:
    """Join lines, dropping "all rights reserved" as copyright boilerplate if other text exists."""
    body = " ".join(line for line in lines.values() if line != _RIGHTS_RESERVED)
    return body or (_RIGHTS_RESERVED if lines else "")


def _digest(canonical: str) -> bytes:
    for phrase, replacement in EQUIVALENT_PHRASES.items():
        canonical = canonical.replace(phrase, replacement)
    return xxhash.xxh3_128_digest(canonical.encode())


def _known_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for identifier, category, text, precomputed_digest in rows:
        if digest := precomputed_digest or canonical_digest(
            text.decode(errors="replace")
        ):
            yield bytes.fromhex(digest), identifier, category


def _unit_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for document_id, text_hash, text in rows:
        for line_no, scope, canonical in canonical_texts(text.decode(errors="replace")):
            yield document_id, text_hash, line_no, scope, _digest(canonical)
