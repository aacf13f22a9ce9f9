import hashlib
import random
import re
import textwrap
from importlib import resources
from itertools import combinations

import pytest

from formcast.llm import licenses, queries
from formcast.llm.corpus import read_table
from formcast.llm.licenses import load_builtin_catalog, read_catalog, scan_licenses
from tests.helpers import make_df
from tests.llm.samples import collect_by_doc_id, documents, generate_text


def read_license_text(name):
    return (
        resources.files("formcast.llm")
        .joinpath(f"license_texts/{name}.txt")
        .read_text()
    )


def test_matching_ignores_formatting_but_requires_exact_wording(spark):
    # The copyright holders and license modifications are fictional.
    mit = read_license_text("MIT")
    bsd = read_license_text("BSD-3-Clause")
    cases = [
        (
            f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2020 A. Nobody\r\n\r\n{mit}",
            "MIT",
        ),
        (textwrap.indent(f"© Nobody\n{textwrap.fill(mit.upper(), 31)}", " * "), "MIT"),
        (
            mit.replace('"', "“")
            .replace(" and ", " & ")
            .replace("sublicense", "sub-licence"),
            "MIT",
        ),
        (
            f"(C) 1999 Nobody\nAll rights reserved.\n{bsd.replace('1. ', '(a) ')}",
            "BSD-3-Clause",
        ),
        (
            bsd.replace("COPYRIGHT HOLDER", "Copyright\nOwner").replace("2. ", "- "),
            "BSD-3-Clause",
        ),
        (read_license_text("BSD-2-Clause"), "BSD-2-Clause"),
        (read_license_text("Apache-2.0").replace("http:", "https:"), "Apache-2.0"),
        (mit.replace("hereby granted", "hereby not granted"), None),
        (f"{mit}\nThe Software shall not be used on Sundays.", None),
        ("Not licensed under the MIT License.", None),
    ]
    texts = {doc_id: text for doc_id, (text, _) in enumerate(cases)}
    actual = collect_by_doc_id(
        scan_licenses(documents(spark, texts), load_builtin_catalog(spark))
    )
    assert [actual[doc_id].license for doc_id in texts] == [name for _, name in cases]


def test_detects_full_license_texts_with_or_without_appendix(spark):
    names = "Apache-2.0 CC-BY-SA-4.0 CC0-1.0 GPL-2.0 GPL-3.0 LGPL-3.0 MPL-2.0 Unlicense".split()
    cases = [
        (textwrap.indent(read_license_text(f"entire/{name}"), "# "), name)
        for name in names
    ]
    apache = read_license_text("entire/Apache-2.0")
    # The modified license is fictional.
    cases += [
        (apache.split("APPENDIX")[0], "Apache-2.0"),
        (apache.replace("perpetual", ""), None),
    ]
    texts = {doc_id: text for doc_id, (text, _) in enumerate(cases)}
    actual = collect_by_doc_id(
        scan_licenses(documents(spark, texts), load_builtin_catalog(spark))
    )
    assert [actual[doc_id].license for doc_id in texts] == [name for _, name in cases]


def scan_texts(spark, texts):
    rows_by_id = collect_by_doc_id(
        scan_licenses(
            documents(spark, dict(enumerate(texts))), load_builtin_catalog(spark)
        )
    )
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


def test_detects_all_builtin_licenses_at_any_line_width(spark):
    license_dir = resources.files("formcast.llm") / "license_texts"
    cases = []
    for path in license_dir.rglob("*.txt"):
        text = f"Copyright (c) 2019-2020 Jane Q. Nobody <jane@example.org>\n\n{path.read_text()}"
        cases.append((" ".join(text.split()), path.stem))
        for width in (1, 23, 40, 60, 72, 100, 10**6):
            wrap = textwrap.TextWrapper(width, break_long_words=False).fill
            wrapped = "\n\n".join(
                wrap(" ".join(paragraph.split())) for paragraph in text.split("\n\n")
            )
            cases += [
                (wrapped, path.stem),
                (textwrap.indent(wrapped.upper(), " * "), path.stem),
            ]
    texts, names = zip(*cases, strict=True)
    assert tuple(row.license for row in scan_texts(spark, texts)) == names


def test_ignores_only_the_copyright_statement(spark):
    # The copyright holders and their additional terms are fictional.
    mit = read_license_text("MIT")
    reserved = licenses.ALL_RIGHTS_RESERVED[0]
    cases = {
        "Copyright 2020 Acme. Licensed under the MIT License.": ("MIT", ["MIT"]),
        "Copyright (c) 2020 Acme. All rights reserved.": (reserved, [reserved]),
        "(c) Copyright 2020 Acme & Co., all rights reserved": (reserved, [reserved]),
        f"Copyright (c) 2020 Acme, Inc. {' '.join(mit.split())}": ("MIT", ["MIT"]),
        f"© 2020 Acme\nCopyright 2021 Bea\nThe MIT License\n{mit}": ("MIT", ["MIT"]),
        f"Copyright (c) 2020 Acme. Commercial use is forbidden.\n{mit}": (
            None,
            ["MIT"],
        ),
        f"Copyright (c) 2020 Acme, not for resale\n{mit}": (None, ["MIT"]),
        f"Copyright (c) 2020 Acme. Bring tea.\n{mit}": (None, ["MIT"]),
        f"Copyright (c) 2020 Acme\n\nBring tea\n\n{mit}": (None, ["MIT"]),
        "Licensed under the GNU General Public License, version\n2.\n": (
            "GPL-2.0",
            ["GPL-2.0"],
        ),
        "Licensed under the GNU General Public License, version\n3.\n": (
            "GPL-3.0",
            ["GPL-3.0"],
        ),
    }
    assert [row[2:] for row in scan_texts(spark, list(cases))] == list(cases.values())


def test_repeated_markers_do_not_cause_catastrophic_backtracking(spark):
    # Synthetic pathological inputs on which a backtracking regex would hang.
    inputs = [
        unit * 200_000
        for unit in (". ", "©", "© ", "a. ", "(c) ", "copyright 2020 ", "x-")
    ]
    actual = scan_texts(
        spark, [f"a{text}\n\nSPDX-License-Identifier: ISC" for text in inputs]
    )
    assert [row.licenses for row in actual] == [["ISC"]] * len(inputs)


def plain_lines(text):
    """Split text into normalized lines and sentences, processing one word at a time.

    This reference implementation assumes the text has no copyright statement.
    """
    text = text.lower().replace("&", "and")
    for variant, canonical in licenses.EQUIVALENT_SPELLINGS.items():
        text = re.sub(variant.replace(" ", r"\W+"), canonical, text)
    lines, at_clause_start = [""], True
    for word, whitespace in re.findall(r"(\S+)(\s*)", text):
        alnum_chars = "".join(filter(str.isalnum, word))
        if not (
            at_clause_start
            and whitespace
            and re.fullmatch(r"\(?(\d\d?|[a-z]|[ivx]{2,4})[.)]", word)
        ):
            lines[-1] += alnum_chars
        if "\n" in whitespace or word.endswith("."):
            lines.append("")
        if alnum_chars and word not in ("and", "or"):
            at_clause_start = word[-1] in ".:;"
    return list(filter(None, lines))


def test_results_match_brute_force_search_over_line_ranges(spark):
    rng = random.Random(4)
    entries = [
        row
        for row in load_builtin_catalog(spark).collect()
        if "Copyright " not in row.text
    ]
    license_by_text = {
        "".join(plain_lines(text)): name for name, text in sorted(entries, reverse=True)
    }
    notices, bodies = (
        [t for _, t in entries if min_len < len(t) < 10 * min_len]
        for min_len in (20, 200)
    )

    def generate_section():
        text = rng.choice(rng.choice([notices, bodies, [generate_text(rng, 9)]]))
        words = text.replace("icense", rng.choice(["icense", "icence"])).split()
        if rng.random() < 0.25:
            del words[rng.randrange(len(words))]
        return textwrap.fill(" ".join(words), rng.randint(50, 120))

    texts = [
        "\n".join(generate_section() for _ in range(1 + i % 4)) for i in range(300)
    ]
    for lines, row in zip(
        map(plain_lines, texts), scan_texts(spark, texts), strict=True
    ):
        spans = {
            "".join(lines[start:end])
            for start, end in combinations(range(len(lines) + 1), 2)
        }
        full_text = "".join(lines)
        names = sorted(
            {license_by_text[span] for span in spans & license_by_text.keys()}
        )
        assert row[1:] == (
            hashlib.sha256(full_text.encode()).hexdigest(),
            license_by_text.get(full_text),
            names,
        )


def test_raises_when_catalog_exceeds_max_openings(spark, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_OPENINGS", 10)
    with pytest.raises(ValueError, match="openings"):
        scan_texts(spark, ["x"])


def test_detects_single_line_and_paragraph_notices(spark, texts):
    header = textwrap.indent(read_license_text("MPL-2.0"), "// ")
    longest_text = max(filter(None, texts.values()), key=len)
    notices = "# SPDX-License-Identifier: Apache-2.0\nLicensed under CC BY-SA 4.0"
    text = f"{header}//\n{longest_text}\n{notices}"
    (row,) = scan_licenses(
        documents(spark, {1: text}), load_builtin_catalog(spark)
    ).collect()
    assert (row.license, row.licenses) == (
        None,
        ["Apache-2.0", "CC-BY-SA-4.0", "MPL-2.0"],
    )


def test_detects_multi_paragraph_licenses_embedded_in_other_text(spark):
    # The surrounding text and license modifications are fictional.
    mit = read_license_text("MIT")
    grant, condition, disclaimer = mit.split("\n\n")
    cases = [
        (
            f"{textwrap.indent(read_license_text('Apache-2.0'), '# ')}import os",
            ["Apache-2.0"],
        ),
        (
            f"Téa timer\n{read_license_text('GPL-3.0-or-later')}\nint main;",
            ["GPL-3.0-or-later"],
        ),
        (
            f"Read me\n\n{mit}\nAlso:\n\n{read_license_text('BSD-3-Clause')}\nThanks",
            ["BSD-3-Clause", "MIT"],
        ),
        ("Read me\n" + "\n".join(mit.split()), ["MIT"]),
        (f"Read me\n{read_license_text('entire/GPL-2.0')}Thanks", ["GPL-2.0"]),
        (f"{grant}\n\n{condition}", []),
        (f"{grant}\n\n{disclaimer}\n\n{condition}", []),
        (f"{grant}\n\nNot on Sundays.\n\n{condition}\n\n{disclaimer}", []),
    ]
    texts = {doc_id: text for doc_id, (text, _) in enumerate(cases)}
    actual = collect_by_doc_id(
        scan_licenses(documents(spark, texts), load_builtin_catalog(spark))
    )
    assert [actual[doc_id][2:] for doc_id in texts] == [
        (None, names) for _, names in cases
    ]


def test_custom_catalog_ignores_duplicate_and_invalid_entries(spark, tmp_path):
    # These licenses are fictional.
    (tmp_path / "Tea-1.0.txt").write_text("Do as you like,\nbut bring tea.")
    edge_cases = [
        ("Zea", "DO AS YOU LIKE BUT BRING TEA"),
        ("Blank", "--"),
        ("Null", None),
        (None, "x"),
    ]
    catalog_df = read_catalog(spark, str(tmp_path)).union(
        make_df(spark, "a string, b string", edge_cases)
    )
    texts = {1: "Do as you like (but bring tea)!", 2: None, 3: "...", 4: "x"}
    actual = collect_by_doc_id(scan_licenses(documents(spark, texts), catalog_df))
    assert [actual[doc_id][1:] for doc_id in texts] == [
        (hashlib.sha256(b"doasyoulikebutbringtea").hexdigest(), "Tea-1.0", ["Tea-1.0"]),
        *(
            (hashlib.sha256(normalized).hexdigest(), None, [])
            for normalized in (b"", b"", b"x")
        ),
    ]


def test_query_detects_notices_in_sample_documents(spark, data_dir):
    actual = collect_by_doc_id(queries.license_matches(spark, data_dir))
    for doc_id, text, *_ in read_table(spark, data_dir, "documents").collect():
        if "Released under the MIT License." in text.split("\n"):
            assert "MIT" in actual[doc_id].licenses.split(",")
        if "licens" not in text.lower() and "rights" not in text:
            assert actual[doc_id].licenses == ""
