"""Detect licences by the digest of their canonical text.

Text is canonicalised following the SPDX matching guidelines: case, whitespace, punctuation, list
markers, copyright statements and spelling variants are ignored, and all other words are
significant. No rule depends on where a line starts, so line wrapping does not affect matching.
Whole-document digests are joined to a catalogue of known texts. To detect a licence or notice
embedded in other text, the join also includes the digest of every span of lines and sentences with
the same prefix and length as a known text.

A copyright statement consists of the copyright sign or word, the years and the holder. The holder's
name extends to the end of the sentence or paragraph, but stops before a licence title or any of the
``SENTENCE_WORDS``. Terms that follow a name without a full stop are therefore preserved, unless
they contain none of those words.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping
from functools import partial
from importlib import resources
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    lit,
    lower,
    regexp_replace,
    replace,
    transform,
    when,
)

from formcast.llm.arrays import RaggedArray
from formcast.llm.corpus import prepare_texts
from formcast.llm.tasks import map_text_batches
from formcast.operators.frames import broadcast_if_bounded, from_records
from formcast.session import checkpoint

# Maps each spelling variant to its canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "offence": "offense",
    "organisation": "organization",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# Licence names used in one-sentence notices, keyed by SPDX identifier.
LICENSE_NAMES = {
    "0BSD": ("BSD Zero Clause License",),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (),
    "CC-BY-NC-SA-4.0": (),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal", "CC0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("MIT License", "MIT License (MIT)"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "Unlicense": (),
    "Zlib": ("zlib License",),
}
# Titles of packaged licence texts that are not in LICENSE_NAMES.
HEADINGS = ("Creative Commons Legal Code", "Attribution-ShareAlike 4.0 International")
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
)
NOTICE_VERBS = ("licensed", "released", "distributed", "available")
ALL_RIGHTS_RESERVED = ("LicenseRef-All-Rights-Reserved", "All rights reserved.")
# The text after this line only explains how to apply the licence and is often omitted.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
OPTIONAL_ENDINGS = {
    "Unlicense": "For more information, please refer to <http://unlicense.org/>"
}

# Words that indicate licence terms and rarely appear in a copyright holder's name.
SENTENCE_WORDS = """
    all any anyone are available can cannot commercial confidential copying distributed do everyone
    except for forbidden if is it license licensed may must no non noncommercial not only permission
    prohibited proprietary redistribution released see shall spdx subject that these this unless use
    we with without you""".split()
MAX_COPYRIGHT_WORDS = 24
# The catalogue's (prefix, length) pairs are sent to every task. At this limit they take about 5 MB.
MAX_OPENINGS = 100_000

_PREFIX_BYTES = 16

# Java regexes for lowercased text. The copyright sign is the placeholder for a removed statement.
_LETTER, _MARK = r"[\p{L}\p{N}]", r"[^\p{L}\p{N}]"
_MARK_IN_LINE = r"[^\p{L}\p{N}\n]"
_MARK_IN_CLAUSE = r"[^\p{L}\p{N}.,;]"
_TITLES_REGEX = "|".join(
    r"\W+".join(re.findall(r"\w+", title.lower()))
    for title in chain(HEADINGS, *LICENSE_NAMES.values())
)
_COPYRIGHT_SIGN_REGEX = (
    rf"copyright(?={_MARK_IN_CLAUSE}*?(?:\(c\)|[©<\[]|\d{{4}}))"
    rf"|\(c\)(?=(?:\s*copyright)?{_MARK_IN_CLAUSE}*+\d{{4}})"
    rf"|©{_MARK_IN_LINE}*+"
)
_GAP_REGEX = rf"(?![>\])]?[.!?;]\s){_MARK_IN_LINE}*+(?:\n{_MARK_IN_LINE}*+)?"
_NAME_WORD_REGEX = (
    rf"(?!(?:{'|'.join(SENTENCE_WORDS)}|(?:the\W+)?(?:{_TITLES_REGEX}))(?!{_LETTER}))"
    rf"(?:(?:inc|ltd|corp|co|jr|\p{{L}})\.(?=\s)|{_LETTER}++)"
)
_COPYRIGHT_STATEMENT_REGEX = rf"(?:{_COPYRIGHT_SIGN_REGEX})(?:{_GAP_REGEX}{_NAME_WORD_REGEX}){{0,{MAX_COPYRIGHT_WORDS}}}"
_SPACE_REGEX = r"\s[^\p{L}\p{N}©]*+"
_CLAUSE_START_REGEX = (
    rf"[©.:;](?<=©|{_LETTER}[)\"”]?.){_SPACE_REGEX}(?:(?:and|or){_SPACE_REGEX})?"
)
_LIST_MARKER_REGEX = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})(?=[.)]\s)"


def canonicalize_lines(text: Column) -> Column:
    """Normalise ``text`` to lowercase letters and digits, with each sentence starting a new line.

    List markers (a number or letter plus a full stop or bracket, starting a clause) are removed.
    """
    normalized = transform(
        array(replace(lower(text), lit("&"), lit("and"))), _normalize_spelling
    )
    terms = concat(lit("©\n"), transform(normalized, _strip_copyright)[0])
    without_markers = regexp_replace(
        terms, f"({_CLAUSE_START_REGEX}){_LIST_MARKER_REGEX}", "$1"
    )
    lines = replace(without_markers, lit(". "), lit("\n"))
    return regexp_replace(lines, f"{_MARK_IN_LINE}++", "")


def load_builtin_catalog(spark: SparkSession) -> DataFrame:
    """Return the ``license`` and ``text`` of common licences, file headers and notices."""
    records = (
        {"license": name, "text": text} for name, text in _generate_builtin_texts()
    )
    return from_records(spark, records, "license string, text string")


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from the files in ``folder``, using each file name as the licence name."""
    return spark.read.text(folder, wholetext=True).select(
        regexp_replace("_metadata.file_name", r"\.txt$", "").alias("license"),
        col("value").alias("text"),
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each document against a ``catalog`` with ``license`` and ``text`` columns.

    Returns ``doc_id``, the SHA-256 ``digest`` of the canonical text, the ``license`` matching the
    whole text (if any), and the sorted ``licenses`` matching any span of its lines and sentences.
    The latter includes sample notices quoted within a licence.

    Null texts and texts without letters or digits get the digest of the empty string and no
    licence. Long texts are processed whole, using about 10 times their size in memory. If catalogue
    entries have the same canonical text, the name that sorts first is used. Entries with a null
    name or no words are ignored. Documents with a null id are dropped, the rest are deduplicated by
    id, and extra columns are ignored. Empty input produces no rows.

    Raises:
        ValueError: If the catalogue has more than ``MAX_OPENINGS`` distinct (prefix, length) pairs.
    """
    entries = (
        catalog.select("license", canonicalize_lines(col("text")).alias("lines"))
        .selectExpr("license", "binary(replace(lines, '\\n', '')) AS entire")
        .filter("length(entire) > 0")
        .groupBy(
            expr("sha2(entire, 256) AS digest"),
            expr(f"substring(entire, 1, {_PREFIX_BYTES}) AS opening"),
            expr("length(entire) AS size"),
        )
        .agg(F.min("license").alias("license"))
    )
    entries = checkpoint(entries)
    lookup_df = broadcast_if_bounded(
        entries.select("digest", "license"), entries.count()
    )
    canonical_df = prepare_texts(docs).select(
        "doc_id", canonicalize_lines(col("text")).alias("text")
    )
    candidates_df = map_text_batches(
        canonical_df.withColumn("digest", expr("sha2(replace(text, '\\n', ''), 256)")),
        partial(_hash_candidate_spans, sizes=_index_sizes_by_prefix(entries)),
        "doc_id bigint, digest string, is_entire boolean",
    )
    return (
        candidates_df.join(lookup_df, "digest", "left")
        .filter("is_entire OR license IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            expr("max(digest) FILTER (WHERE is_entire) AS digest"),
            expr("max(license) FILTER (WHERE is_entire) AS license"),
            expr("array_sort(collect_set(license)) AS licenses"),
        )
    )


def _index_sizes_by_prefix(entries: DataFrame) -> dict[bytes, list[int]]:
    rows = (
        entries.select("opening", "size").distinct().limit(MAX_OPENINGS + 1).collect()
    )
    if len(rows) > MAX_OPENINGS:
        raise ValueError(
            f"the catalogue has over {MAX_OPENINGS} openings; scan for it in parts"
        )
    sizes: dict[bytes, list[int]] = {}
    for prefix, size in rows:
        sizes.setdefault(bytes(prefix), []).append(size)
    return sizes


def _hash_candidate_spans(
    batch: pa.RecordBatch, sizes: Mapping[bytes, list[int]]
) -> pa.RecordBatch:
    """Return digests of each text and of its line spans whose prefix and size are in ``sizes``."""
    texts = RaggedArray.from_binary(batch["text"])
    line_ends = np.flatnonzero(texts.values == ord("\n"))
    offsets = texts.offsets - np.searchsorted(line_ends, texts.offsets)
    joined = RaggedArray(np.delete(texts.values, line_ends), offsets)
    is_boundary = np.zeros(len(joined.values) + 1, bool)
    is_boundary[offsets] = is_boundary[line_ends - np.arange(len(line_ends))] = True

    candidates = set()
    for start, prefix in _find_known_prefixes(
        joined.values, np.flatnonzero(is_boundary), list(sizes)
    ):
        row = joined.owners_of(start)
        for end in (start + size for size in sizes[prefix]):
            if end <= joined.ends[row] and is_boundary[end]:
                candidates.add(
                    (row, hashlib.sha256(joined.values[start:end]).hexdigest())
                )
    row_indices = np.array([*range(len(batch)), *(row for row, _ in candidates)])
    candidate_digests = pa.array(
        [digest for _, digest in candidates], batch["digest"].type
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "digest": pa.concat_arrays([batch["digest"], candidate_digests]),
            "is_entire": np.arange(len(row_indices)) < len(batch),
        }
    )


def _find_known_prefixes(
    data: np.ndarray, starts: np.ndarray, prefixes: list[bytes]
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(start, prefix)`` for the few ``starts`` where ``data`` matches one of ``prefixes``."""
    for width in set(map(len, prefixes)):
        windows = RaggedArray.from_matrix(
            data[starts[starts + width <= len(data), None] + range(width)]
        )
        prefix_indices = (
            pc.index_in(windows.to_binary(), pa.array(prefixes))
            .fill_null(-1)
            .to_numpy()
        )
        for i in np.flatnonzero(prefix_indices >= 0):
            yield starts[i], prefixes[prefix_indices[i]]


def _normalize_spelling(text: Column) -> Column:
    """Replace spelling variants, allowing any non-alphanumeric characters between a phrase's words.

    A cheap search runs first so that most texts skip the replacements.
    """
    normalized, has_variant = text, lit(False)
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalized = regexp_replace(
            normalized, variant.replace(" ", f"{_MARK}++"), canonical
        )
        has_variant |= text.rlike(variant.split()[0])
    return when(has_variant, normalized).otherwise(text)


def _strip_copyright(text: Column) -> Column:
    has_copyright = text.rlike("copyright") | text.contains("(c)") | text.contains("©")
    return when(
        has_copyright, regexp_replace(text, _COPYRIGHT_STATEMENT_REGEX, "©\n")
    ).otherwise(text)


def _read_packaged_texts(folder: str) -> Iterator[tuple[str, str]]:
    for file in resources.files(__package__).joinpath(folder).iterdir():
        if file.is_file():
            yield file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")


def _generate_builtin_texts() -> Iterator[tuple[str, str]]:
    yield ALL_RIGHTS_RESERVED
    for identifier, body in _read_packaged_texts("license_texts/entire"):
        terms, end_marker, _ = body.partition(END_OF_TERMS)
        for text in {
            terms,
            terms + end_marker,
            body,
            body + OPTIONAL_ENDINGS.get(identifier, ""),
        }:
            yield identifier, text
            # Canonicalisation keeps list markers after headings, so add a variant without them.
            yield identifier, re.sub(rf"\n\W*\n\W*{_LIST_MARKER_REGEX}", "\n\n", text)
    for identifier, body in _read_packaged_texts("license_texts"):
        names = LICENSE_NAMES.get(identifier, ())
        for title in ("", *names, *(f"The {name}" for name in names)):
            for rights_notice in ("", ALL_RIGHTS_RESERVED[1]):
                yield identifier, f"{title}\n{rights_notice}\n{body}"
    for identifier, names in LICENSE_NAMES.items():
        yield identifier, f"SPDX-License-Identifier: {identifier}"
        for name in (identifier, f"{identifier} license", *names):
            for prefix in (
                f"{subject} {verb}"
                for subject in NOTICE_SUBJECTS
                for verb in NOTICE_VERBS
            ):
                for article in ("", "a", "the", "the terms of the"):
                    yield identifier, f"{prefix} under {article} {name}"
