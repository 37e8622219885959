"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from fitmill.llm import jobs
from fitmill.llm.pii import with_pii_redaction
from tests.llm.corpus import make_documents


def is_card(match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    checksum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(digits)
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(re.findall("[0-9]", match)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        if re.search("[@0-9]", text or "")
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_pii(spark, texts):
    return (
        with_pii_redaction(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )


def test_counts_and_digests_match_reference_regexes(spark, corpus_dir, corpus):
    result = jobs.personal_data(spark, corpus_dir)
    rows_by_id = {row.doc_id: row for row in result.collect()}
    for doc_id, text in corpus:
        spans = reference_spans(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == pii_type for span in spans) for pii_type in REFERENCE_RULES
        ]
        assert rows_by_id[doc_id][1:6] == (
            *counts,
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
        )
    assert not re.search(
        "Python|Arrow|Pandas", result._jdf.queryExecution().executedPlan().toString()
    )


def test_linear_time_regexes_match_reference_spans(spark):
    rng = random.Random(1)
    parts = [*"@.-+ (_😀\n", "a@b.c", "1.2.3.4", "0000000000255.", "256."]
    parts += ["4111 1111 1111 1111", "12345", "+49 30 123456", "0"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1500)] + [
        None,
        "x@y.zz, " * 400,
    ]
    for row in detect_pii(spark, texts):
        assert [
            (s.kind, s.start, s.end) for s in row.spans if s.kind in REFERENCE_RULES
        ] == reference_spans(row.text)


def test_long_repetitive_inputs_do_not_hang_or_overflow_stack(spark):
    texts = [
        "a" * 300_000 + " @",
        "7" * 300_000,
        "1 " * 200_000,
        "a@" + "b." * 200_000,
        "+1" + " " * 300_000,
    ]
    texts.append("é a@b.cc" * 20_000)
    assert [len(row.spans) for row in detect_pii(spark, texts)] == [
        0,
        0,
        0,
        1,
        0,
        20_000,
    ]


def test_redaction_and_scores_use_checksums_and_context(spark):
    redactions = {
        "😀 pay GB82 WEST 1234 5698 7654 32 now": "😀 pay <IBAN> now",
        "pay GB83 WEST 1234 5698 7654 32 now": "pay GB83 WEST 1234 5698 7654 32 now",
        "SSN: 123-45-6789.": "SSN: <SSN>.",
        "part 123-45-6789, SSN": "part <SSN>, SSN",
        "part 123-45-6789": "part 123-45-6789",
        "sample SSN 123-45-6789": "sample SSN 123-45-6789",
        "SSN 666-45-6789": "SSN 666-45-6789",
        "Call (212) 555-0100 or +1 (212) 555-0101": "Call <LOCAL_PHONE> or <PHONE>",
        "to 4111111111111111@10.0.0.1.org!": "to <EMAIL>!",
        "": "",
        None: None,
    }
    assert {
        row.text: row.redacted for row in detect_pii(spark, redactions)
    } == redactions
    scores = [
        row.spans[0].score
        for row in detect_pii(
            spark, ["server 10.0.0.1", "at 10.0.0.1", "version 10.0.0.1"]
        )
    ]
    assert scores == [0.9, 0.6, 0.3]
