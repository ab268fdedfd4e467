import re

import pytest

from millrace.llm.license_notices import Notice
from millrace.llm.licenses import LicenseIndex
from millrace.llm.queries import license_report
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    read_stored_rows,
)
from tests.support import collect_rows

NAMES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met"
)
CASES = [
    ("Shared as CC-BY-SA 4.0", {"cc-by", "cc-by-sa"}),
    ("under the GNU GENERAL PUBLIC\nLICENSE, version 3.", {"gpl", "gpl-3.0"}),
    (BSD, {"bsd"}),
    (BSD.replace("without modification", "without any modification"), {"bsd"}),
    (BSD.replace("are permitted", "are not permitted"), set()),
    ("source and binary forms one two three four are permitted", set()),
    ("it ends with all rights", set()),
    ("reserved for the general public, license aside; écc by", {"gpl"}),
    (f"{LONG_TEXT} All rights reserved.", {"reserved"}),
    *((text, set()) for _, text in EDGE_CASE_DOCUMENTS),
]


def test_notice_match_requires_key_phrases_and_most_words(spark):
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(CASES)])

    scans = docs.select(
        "doc_id", LicenseIndex(docs).scan()["matches"]["label"].alias("labels")
    )

    assert [set(labels) for _, labels in sorted(collect_rows(scans))] == [
        expected for _, expected in CASES
    ]


def test_rejects_key_phrase_missing_from_notice(spark):
    with pytest.raises(ValueError, match="no part of its notice"):
        LicenseIndex(
            documents(spark, []), [Notice("own", "some terms", ("other terms",))]
        )


def test_report_matches_reference_phrase_search(spark, larger_corpus):
    expected = []
    for doc_id, text in read_stored_rows(larger_corpus, "documents", "doc_id", "text"):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        normalized_text = f" {' '.join(words)} "
        matches = [
            (normalized_text.count(" ", 0, match.start()), label)
            for name, label in NAMES.items()
            for match in re.finditer(f" {name}(?= )", normalized_text)
        ]
        positions = [position for position, _ in matches]
        bounds = min(positions, default=None), max(positions, default=None)
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append((doc_id, len(words), len(matches), *bounds, labels))

    report = sorted(collect_rows(license_report(spark, larger_corpus)))

    assert [row[:6] for row in report] == sorted(expected)
    for *_, name_labels, labels, score in report:
        assert set(name_labels.split(",")) - {""} <= set(labels.split(","))
        assert (0.7 <= score <= 1) if labels else score == 0
