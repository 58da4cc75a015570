import hashlib
import textwrap

from pyspark.sql import functions as F

from studytide.llm import queries
from studytide.llm.license_texts import APACHE_HEADER, BSD, BSD_THIRD_CLAUSE, MIT
from studytide.llm.licenses import build_license_catalogue, scan_licenses
from studytide.session import create_small_df
from tests.llm.texts import (
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

NOTICES = {
    "All rights reserved.": "LicenseRef-all-rights-reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


def test_matching_ignores_only_cosmetic_differences(spark):
    # The copyright holders are fictional, and the license texts are intentionally modified.
    rewrapped = textwrap.fill(
        MIT.replace("sublicense", "sub-licence").replace('"', "”").upper(), 50
    )
    bsd = (
        BSD.format(third_clause=BSD_THIRD_CLAUSE)
        .replace("\n1.", "\n *")
        .replace("HOLDER OR", "OWNER OR")
    )
    cases = {
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2019 A. Nobody\r\n\r\n{rewrapped}": (
            ["MIT"],
            "permissive",
            True,
        ),
        f"© 2001 Nobody & Co.\nAll rights reserved.\n\n{bsd}": (
            ["BSD-3-Clause"],
            "permissive",
            True,
        ),
        textwrap.indent(f"Copyright 2020 Nobody\n{APACHE_HEADER}", "# "): (
            ["Apache-2.0"],
            "permissive",
            True,
        ),
        MIT.replace("free of charge", "for a fee"): ([], "unknown", False),
        f"{MIT} The Software shall be used for Good.": ([], "unknown", False),
        "This is not released under the MIT License.": ([], "unknown", False),
        f"{generate_text(1, 50)}\n\nText is available under\nCC BY-SA 4.0\n\nend": (
            ["CC-BY-SA-4.0"],
            "copyleft",
            False,
        ),
        "\n".join([generate_text(2, 200_000), *NOTICES, *NOTICES]): (
            sorted(NOTICES.values()),
            "proprietary",
            False,
        ),
    }
    scanned_df = scan_licenses(make_documents_df(spark, list(enumerate(cases)))).drop(
        "digest"
    )
    assert collect_sorted_tuples(scanned_df) == sort_rows(
        (n, *expected) for n, expected in enumerate(cases.values())
    )


def test_embedded_license_requires_all_paragraphs_in_order(spark):
    # The copyright holder and source files are fictional, and some license texts are intentionally modified.
    grant, condition, disclaimer = MIT.split("\n\n")
    header = textwrap.indent(
        f"Copyright 2020 Nobody\n\n{APACHE_HEADER}", " * ", lambda line: True
    )
    spaced_bsd = (
        BSD.format(third_clause=BSD_THIRD_CLAUSE)
        .replace("\n2.", "\n\n2.")
        .replace("\n3.", "\n\n\n3.")
    )
    cases = {
        f"/*\n{header}\n */\nint main() {{}}": ["Apache-2.0"],
        "\n\n".join(
            [generate_text(1, 30), MIT, generate_text(2, 30), spaced_bsd, MIT]
        ): ["BSD-3-Clause", "MIT"],
        "\n".join(
            [
                "Readme",
                *(part.replace("\n", " ") for part in (grant, condition, disclaimer)),
            ]
        ): ["MIT"],
        "\n\n".join([MIT, "Another package"] * 2000): ["MIT"],
        "\n\n".join(
            [grant, condition, "The Software shall be used for Good.", disclaimer]
        ): [],
        "\n\n".join([grant, "No condition applies.", disclaimer]): [],
        "\n\n".join([condition, grant, disclaimer]): [],
        grant: [],
    }
    scanned_df = scan_licenses(make_documents_df(spark, list(enumerate(cases)))).select(
        "doc_id", "licenses", "is_license_text"
    )
    assert collect_sorted_tuples(scanned_df) == [
        (n, licenses, False) for n, licenses in enumerate(cases.values())
    ]


def test_each_catalogue_entry_matches_only_its_own_license(spark):
    catalogue_df = build_license_catalogue(spark)
    scanned_df = scan_licenses(
        catalogue_df.withColumn("doc_id", F.xxhash64("license_id"))
    ).filter("is_license_text")
    assert (
        scanned_df.filter(
            "size(licenses) = 1 AND xxhash64(licenses[0]) = doc_id"
        ).count()
        == catalogue_df.count()
    )


def test_handles_edge_case_rows_with_custom_catalogue(spark):
    custom_licenses = [
        ("House", "secret", "For staff only!"),
        ("House", "secret", "FOR STAFF ONLY"),
        ("Blank", None, None),
    ]
    catalogue_df = create_small_df(
        spark, custom_licenses, "license_id string, category string, text string"
    )
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [(1, None), (2, " ."), *[(None, "for staff - only")] * 2]
        )
    )
    empty_digest, staff_digest = (
        hashlib.sha256(text).hexdigest() for text in (b"", b"for staff only")
    )
    assert collect_sorted_tuples(scan_licenses(docs, catalogue_df)) == [
        (1, empty_digest, [], "unknown", False),
        (2, empty_digest, [], "unknown", False),
        (None, staff_digest, ["House"], "secret", True),
    ]
    assert (
        scan_licenses(docs, catalogue_df.limit(0))
        .filter("category = 'unknown'")
        .count()
        == 3
    )
    assert scan_licenses(docs.limit(0), catalogue_df).collect() == []


def test_query_finds_every_notice_line(spark, given_dir):
    docs = (
        queries.read_table(spark, given_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, sorted(map(NOTICES.get, NOTICES.keys() & text.split("\n"))))
        for doc_id, text in docs
    ]
    assert any(licenses for _, licenses in expected)
    assert collect_sorted_tuples(
        queries.license_scan(spark, given_dir).select("doc_id", "licenses")
    ) == sort_rows(expected)
