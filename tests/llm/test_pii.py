"""All names, numbers and keys here are made up for the tests."""

import hashlib
import random
import re
import time
from collections import Counter

import pytest

from millrace.frames import create_local_df
from millrace.llm.identifiers import (
    FORMATTED_KINDS,
    find_all_spans,
    find_formatted_spans,
)
from millrace.llm.pii import PersonalData
from millrace.llm.queries import personal_data_report
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    read_stored_rows,
)
from tests.support import row_multiset, collect_rows


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    digits = extract_digits(text)[::-1]
    weighted = "".join(
        str(digit * (1 + position % 2)) for position, digit in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and sum(extract_digits(weighted)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text):
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_formatted_spans_match_reference_regexes():
    rng = random.Random(6)
    parts = [
        *"a@.-+ ()09é🙂_",
        "b.c",
        "x@y.z",
        "255",
        "256.",
        "1.2.",
        "4111 1111 ",
        "1111",
        "+49",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(16)))
        assert list(find_formatted_spans(text)) == plain_spans(text), text


def test_formatted_spans_include_credentials():
    secrets = ["0f" * 20, "AKIA" + "MADEUPXX" * 2, "made-up"]
    text = 'token = "{}" or {} or PassWord={}, but not colour=yellow'.format(*secrets)

    assert [text[start:end] for start, end, _ in find_formatted_spans(text)] == secrets


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a.", "a@", "+1", "+1 (", "a-1", "-"]
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_all_spans(unit * 200_000 + " @")
    assert time.process_time() - start_time < 3


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    lines = [f"please dial +49 30 5550 {n:04} today" for n in range(20)]
    lines += [f"badge holder ZX{n:07} entered" for n in range(20)]
    lines += [
        "please dial 030/555-0199 today",
        "nothing but 030/555-0199 here",
        "badge holder QQ7654321 entered",
        "it sold 12345678 copies",
    ]
    texts = [f"{random_text(rng, 9)} {line} {random_text(rng, 9)}" for line in lines]
    return [
        *enumerate(texts),
        *EDGE_CASE_DOCUMENTS,
        (77, f"{LONG_TEXT} 🙂 a@example.org"),
    ]


@pytest.fixture(scope="module")
def found(spark, rows):
    badges = [(f"ZX{n:07}", "badge") for n in range(18)] + [(None, None)]
    seeds = create_local_df(spark, badges, "identifier string, kind string")
    return PersonalData.find(documents(spark, rows), seeds)


def test_context_patterns_discover_identifiers_in_unknown_formats(found, rows):
    result = found.with_spans().collect()

    discovered = {
        (row.doc_id, row.text[span.start : span.end], span.kind)
        for row in result
        for span in row.spans
        if span.discovered and row.doc_id >= 38
    }
    assert len(result) == len(rows)
    assert discovered == {
        (38, "ZX0000018", "badge"),
        (39, "ZX0000019", "badge"),
        (40, "030/555-0199", "phone"),
        (41, "030/555-0199", "phone"),
        (42, "QQ7654321", "badge"),
    }
    assert ("please dial", "phone") in collect_rows(
        found.patterns.select("words", "kind")
    )


def test_redaction_changes_only_detected_spans(found, rows):
    def redact_with_regex(text):
        text = re.sub(r"\+49 30 5550 \d+|030/555-0199", "[PHONE]", text)
        return re.sub(r"(ZX|QQ)\d+", "[BADGE]", text).replace(
            "a@example.org", "[EMAIL]"
        )

    redacted = found.redacted()

    assert redacted.columns == found.documents.columns
    expected = Counter(
        (doc_id, text and redact_with_regex(text)) for doc_id, text in rows
    )
    assert row_multiset(redacted.select("doc_id", "text")) == expected


def test_report_includes_all_formatted_spans(spark, corpus):
    texts = dict(read_stored_rows(corpus, "documents", "doc_id", "text"))

    report = personal_data_report(spark, corpus).collect()

    assert sorted(row.doc_id for row in report) == sorted(texts)
    for row in report:
        spans = plain_spans(texts[row.doc_id])
        serialized = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert set(serialized) <= set(row.spans.split(","))
        counts = Counter(kind for *_, kind in spans)
        assert all(row[f"n_{kind}"] == counts[kind] for kind in FORMATTED_KINDS)
