"""Licence scans. The copyright holders are made up for the tests."""

import textwrap
from pathlib import Path

import pytest

from playlog.llm import licences, queries
from playlog.llm.licence_texts import DIGESTS, LICENCE_TEXTS
from tests.llm.samples import EDGE_CASE_TEXTS, read_input_rows, generate_text
from tests.support import NO_BROADCAST, data_folder, collect_sorted_rows, settings

SYSTEM_LICENCES = Path("/usr/share/common-licenses")
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "// SPDX-Licence-Identifier: BSD-3-Clause": "BSD-3-Clause",
}


def found(docs, catalogue=None):
    scanned_df = licences.scan(docs, catalogue)
    return [
        row[1:]
        for row in collect_sorted_rows(scanned_df, "doc_id", "licence", "licences")
    ]


def test_matching_ignores_layout_holder_and_spelling_but_not_wording(documents):
    mit = LICENCE_TEXTS["MIT"]
    bsd = LICENCE_TEXTS["BSD-3-Clause"]
    bulleted_bsd = (
        bsd.replace("1. ", " * ").replace("2. ", "(b) ").replace("HOLDER", "OWNER")
    )
    equivalent_texts = {
        f"The MIT License (MIT)\r\n\r\nCopyright (c) 2024 Example Person\r\n{mit}": "MIT",
        textwrap.indent(textwrap.fill(mit.upper(), 31), "# "): "MIT",
        mit.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & "): "MIT",
        f"© Example Ltd\nAll rights reserved.\n{bulleted_bsd}": "BSD-3-Clause",
    } | {text: name for name, text in LICENCE_TEXTS.items()}
    reworded_texts = [
        mit.replace("free of charge", "for a fee"),
        mit + "Not for evil.",
        mit[:-30],
    ]
    full_text_matches = [
        licence for licence, _ in found(documents(*equivalent_texts, *reworded_texts))
    ]
    assert full_text_matches == [*equivalent_texts.values(), None, None, None]


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(), reason="needs the licence files of Debian"
)
def test_long_licences_are_matched_by_digest(documents):
    def read_licence_text(licence):
        filenames = licence, licence.removesuffix(".0"), licence.partition("-")[0]
        return next(
            filter(Path.exists, map(SYSTEM_LICENCES.joinpath, filenames))
        ).read_text()

    apache = read_licence_text("Apache-2.0")
    gpl = read_licence_text("GPL-3.0")
    expected = {read_licence_text(licence): licence for licence in DIGESTS} | {
        apache.replace(
            "[yyyy] [name of copyright owner]", "2024 Example Ltd"
        ): "Apache-2.0",
        "".join(apache.partition("END OF TERMS AND CONDITIONS")[:2]): "Apache-2.0",
        textwrap.indent(gpl.replace("https:", "http:"), " * "): "GPL-3.0",
        gpl.replace("royalty-free", "paid"): None,
    }
    assert [licence for licence, _ in found(documents(*expected))] == list(
        expected.values()
    )


def test_notice_must_match_entire_line_or_paragraph(documents):
    notice_texts = [
        f"{generate_text(1)}\n{notice}\n{generate_text(2)}" for notice in NOTICES
    ]
    multi_licence_text = f"{generate_text(1)}\n{LICENCE_TEXTS['MPL-2.0']}\nReleased under CC0\n{generate_text(2)}"
    mention_only_text = (
        "It was never released under the MIT License.\nLicensed under CC BY-NC 9.0."
    )
    assert found(documents(*notice_texts, multi_licence_text, mention_only_text)) == [
        *[(None, [name]) for name in NOTICES.values()],
        (None, ["CC0-1.0", "MPL-2.0"]),
        (None, []),
    ]


def test_licence_scan_finds_all_notices_without_false_positives(spark):
    expected = []
    for row in read_input_rows("documents"):
        licence_ids = {
            NOTICES[line] for line in row["text"].split("\n") if line in NOTICES
        }
        expected.append((row["doc_id"], ",".join(sorted(licence_ids))))
    assert any(licence_ids for _, licence_ids in expected)
    scanned_df = queries.licence_scan(spark, data_folder("sf0.01"))
    assert collect_sorted_rows(scanned_df, "doc_id", "licences") == sorted(expected)


def test_file_catalogue_works_without_broadcast_join(
    spark, documents, tmp_path, monkeypatch
):
    texts = {"Own-1": "Do as you please.", "Own-2": "DO AS YOU PLEASE", "Blank": "-"}
    for name, text in texts.items():
        (tmp_path / f"{name}.txt").write_text(text)
    monkeypatch.setattr(licences, "MAX_BROADCAST_BYTES", 0)
    duplicate_row = {"doc_id": None, "text": "Copyright 2020 Nobody\ndo as you\nplease"}
    with settings(spark, NO_BROADCAST):
        catalogue = licences.read_catalogue(spark, str(tmp_path))
        result = found(
            documents(*EDGE_CASE_TEXTS, duplicate_row, duplicate_row), catalogue
        )
    assert result == [(None, [])] * len(EDGE_CASE_TEXTS) + [("Own-1", ["Own-1"])]
