"""Test that only substantive edits change a license's digest. Copyright holders are fictional."""

import textwrap
from importlib.resources import files

from playmart.llm import queries
from playmart.llm.license_catalog import NO_LICENSE, load_common_licenses, read_licenses
from playmart.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    digest,
    documents,
    disable_broadcast,
    table,
    with_conflicting_columns,
)
from tests.support import make_df, holds


def read_packaged_texts(directory):
    return {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in files("playmart.llm").joinpath(directory).iterdir()
    }


LICENSE_TEXTS = read_packaged_texts("license_texts")


def find_full_text_matches(spark, texts, catalog=None):
    matches = scan_licenses(
        documents(spark, texts), catalog or load_common_licenses(spark)
    )
    return [
        row.license_id
        for row in matches.filter("line_no = 0").orderBy("doc_id").collect()
    ]


def test_matches_every_license_despite_cosmetic_changes(spark):
    transforms = [
        str.upper,
        lambda text: f"Copyright (c) 2019-2024 Example Ltd.\r\nAll rights reserved.\r\n\r\n{text}",
        lambda text: f"© Ann Example\n(C) 2001 Bo Example\nCopyright The Example Authors\n{text}",
        lambda text: textwrap.indent(f"Copyright 2020 Ann\n{text}", " * "),
        lambda text: text.replace("icense", "icence")
        .replace(" and ", " & ")
        .replace('"', "”"),
        lambda text: text.replace("HOLDER", "OWNER").replace("https:", "http:"),
        lambda text: text.replace("\n1. ", "\n- ").replace("\n2. ", "\n(b) "),
    ]
    licenses = [*LICENSE_TEXTS.items(), *read_packaged_texts("license_headers").items()]
    texts = [transform(text) for _, text in licenses for transform in transforms]
    assert find_full_text_matches(spark, texts) == [
        name for name, _ in licenses for _ in transforms
    ]


def test_matches_long_licenses_by_full_text(spark):
    clauses = {
        "Apache-2.0": "9. Accepting Warranty or Additional Liability.",
        "CC-BY-SA-4.0": "Section 8 -- Interpretation.",
        "CC0-1.0": "4. Limitations and Disclaimers.",
        "GPL-2.0-only": "12. IN NO EVENT UNLESS REQUIRED BY APPLICABLE LAW",
        "GPL-3.0-only": "17. Interpretation of Sections 15 and 16.",
        "LGPL-3.0-only": "6. Revised Versions of the GNU Lesser General Public License.",
        "MPL-2.0": "10. Versions of the License",
        "Unlicense": "relinquishment in perpetuity",
    }
    assert [
        name
        for name, clause in clauses.items()
        if clause not in LICENSE_TEXTS.get(name, "")
    ] == []
    assert find_full_text_matches(spark, [LICENSE_TEXTS[name] for name in clauses]) == [
        *clauses
    ]


def test_match_allows_missing_appendix_but_not_missing_terms(spark):
    apache = LICENSE_TEXTS["Apache-2.0"]
    truncated = [
        apache[: apache.index(end)]
        for end in ("APPENDIX", "END OF TERMS", "9. Accepting")
    ]
    assert find_full_text_matches(spark, truncated) == [
        "Apache-2.0",
        "Apache-2.0",
        None,
    ]


def test_keeps_body_lines_starting_with_copyright(spark):
    widths = range(9, 90)
    rewrapped = [
        textwrap.fill(LICENSE_TEXTS["MIT"], width, break_long_words=False)
        for width in widths
    ]
    assert set(find_full_text_matches(spark, rewrapped)) == {"MIT"}


def test_modified_terms_do_not_match(spark):
    mit = LICENSE_TEXTS["MIT"]
    modified = [
        mit + "The Software shall be used for Good, not Evil.",
        mit.replace("free of charge", "for a fee"),
        mit[: len(mit) // 2],
        "Not licensed under the MIT License.",
        "Licensed under CC BY 3.0.",
    ]
    assert set(find_full_text_matches(spark, modified)) == {None}


def test_finds_notices_on_any_line_of_long_text(spark):
    text = (
        "filler\n" * 50_000
        + "// spdx-license-identifier: apache-2.0\nALL RIGHTS RESERVED"
    )
    with disable_broadcast(spark):
        actual = scan_licenses(documents(spark, [text]), load_common_licenses(spark))
        expected = (0, None), (50_001, "Apache-2.0"), (50_002, NO_LICENSE)
        assert holds(actual.select("line_no", "license_id"), *expected)


def test_handles_edge_case_rows_and_tied_licenses(spark):
    catalog = [
        ("B", "ONE!"),
        ("A", "one"),
        ("A", "one"),
        ("C", None),
        ("D", ""),
        (None, "two words"),
    ]
    catalog = make_df(spark, "license_id string, text string", catalog)
    docs = documents(spark, [*EDGE_CASE_TEXTS[:5], "one"], [0, 1, 2, None, 4, None])
    assert holds(
        scan_licenses(
            with_conflicting_columns(docs), with_conflicting_columns(catalog)
        ),
        *((doc_id, 0, None, None) for doc_id in range(3)),
        *[(None, line_no, digest("one"), "A") for line_no in (0, 1)] * 2,
        (4, 0, digest("twowords"), None),
    )
    assert scan_licenses(docs.limit(0), catalog).isEmpty()
    assert set(find_full_text_matches(spark, EDGE_CASE_TEXTS, catalog.limit(0))) == {
        None
    }


def test_reads_license_catalog_from_directory(spark, tmp_path):
    (tmp_path / "Example-1.0.txt").write_text("Do as you like,\nbut be kind.")
    catalog = read_licenses(spark, str(tmp_path))
    assert find_full_text_matches(spark, ["do as you like but be kind"], catalog) == [
        "Example-1.0"
    ]


def test_finds_all_notices_in_corpus(spark, medium_archive):
    notices = {
        "All rights reserved.": NO_LICENSE,
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    }
    expected = {
        doc["doc_id"]: sorted(
            notices[line] for line in notices.keys() & doc["text"].split("\n")
        )
        for doc in table(medium_archive, "documents")
    }
    actual = queries.document_licenses(spark, medium_archive)
    assert (
        any(expected.values())
        and dict(actual.select("doc_id", "notices").collect()) == expected
    )
