"""Detect and redact PII using only built-in Spark functions, in a single pass with no shuffle.

A regex finds candidate spans, a validator such as a checksum confirms them, and context words raise or lower their
confidence score. All patterns are written to run in linear time and constant stack space on texts of any length.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from fitmill.frames import with_expensive_column
from fitmill.llm.columns import let

MIN_SCORE = 0.5
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT_BONUS, DOUBT_PENALTY = 0.3, 0.3
# Context words suggesting that a nearby number or address is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "example",
    "sample",
    "dummy",
    "placeholder",
    "version",
    "build",
    "order",
    "invoice",
    "isbn",
    "sku",
)

_SCAN_BLOCK = 128


@dataclass(frozen=True)
class PiiDetector:
    """Detection rules for one type of PII.

    Attributes:
        pattern: A regex whose leftmost non-overlapping matches are the candidates. A match that fails `is_valid` is
            not retried.
        score: The base confidence of a valid match, before adjusting for context.
        supporting_words: Context words that raise the score when they appear near a match.
        always_report: Whether to report valid matches regardless of their score.
        hint: A substring present in every match, used as a prefilter to skip texts that lack it.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    supporting_words: Sequence[str]
    always_report: bool = False
    hint: str = ""


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string has a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit),
            F.lit(0),
            operator.add,
        )
        % 10
        == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Check whether an IBAN without spaces has valid check digits (ISO 7064)."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: F.length(digits).between(14, 19) & passes_luhn(digits),
    )


def _is_iban(match: Column) -> Column:
    return let(
        F.replace(match, F.lit(" ")),
        lambda iban: F.length(iban).between(15, 34) & passes_mod_97(iban),
    )


# The lookbehinds in the first two patterns only skip start positions that cannot produce the leftmost match.
DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        0.8,
        ("email", "mail", "contact", "write", "correo", "courriel"),
        always_report=True,
        hint="@",
    ),
    PiiDetector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4_address,
        0.6,
        ("ip", "address", "host", "server", "client", "login"),
        always_report=True,
    ),
    PiiDetector(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        _is_card_number,
        0.7,
        (
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "payment",
            "karte",
            "carte",
            "tarjeta",
        ),
        always_report=True,
    ),
    PiiDetector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(10, 15),
        0.6,
        ("phone", "tel", "call", "mobile", "fax", "telefon", "téléphone", "teléfono"),
        always_report=True,
        hint="+",
    ),
    PiiDetector(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        _is_iban,
        0.9,
        ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    ),
    PiiDetector(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
        0.4,
        ("ssn", "social security", "taxpayer"),
        hint="-",
    ),
    PiiDetector(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+][ .(-]{0,2})(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        lambda match: _extract_digits(match).rlike("^[2-9]..[2-9]"),
        0.3,
        ("phone", "tel", "call", "mobile", "fax"),
    ),
)


def find_pii_spans(
    text: Column,
    detectors: Sequence[PiiDetector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans in a text, sorted by start offset and then detector order. Null gives an empty array.

    Each span has a `start` and an exclusive `end` in code points, a `kind` and a `score` from 0 to 1. Spans of
    different kinds may overlap.
    """
    text = F.coalesce(text, F.lit(""))
    spans = F.concat(
        *(
            _detect_spans(text, detector, rank, min_score)
            for rank, detector in enumerate(detectors)
        )
    )
    return F.transform(F.sort_array(spans), lambda span: span.dropFields("rank"))


def with_pii_redaction(
    docs: DataFrame,
    detectors: Sequence[PiiDetector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add columns for the detected PII `spans` and the `redacted` text. Rows are processed independently."""
    with_spans = with_expensive_column(
        docs, "spans", find_pii_spans(F.col("text"), detectors, min_score)
    )
    return with_spans.withColumn("redacted", redact(F.col("text"), F.col("spans")))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a tag for its kind, e.g. `<EMAIL>`. Overlapping spans share one tag. Null stays null."""

    def replace_spans(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.concat_ws("", F.slice(chars, start + 1, end - start))

        def render_segment(span: Column, index: Column) -> Column:
            tag = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= max_ends[index],
                F.concat(slice_text(max_ends[index], span["start"]), tag),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat_ws("", F.transform(spans, render_segment), suffix)

    max_ends = _prefix_scan(
        F.concat(F.array(F.lit(0)), spans["end"]),
        lambda left, right: F.greatest(left, right),
    )
    redacted = let(
        F.split(text, ""),
        lambda chars: let(max_ends, lambda ends: replace_spans(chars, ends)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _detect_spans(
    text: Column, detector: PiiDetector, rank: int, min_score: float
) -> Column:
    """Find, validate and score the spans for one detector.

    Spark's regex functions don't return every match offset, so offsets are running sums of match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            before = F.right(gaps[index], F.lit(CONTEXT_BEFORE))
            after = F.left(gaps[index + 1], F.lit(CONTEXT_AFTER))
            fields = {
                "start": end - F.length(matches[index]),
                "rank": F.lit(rank),
                "end": end,
                "kind": F.lit(detector.kind),
                "score": let(
                    F.concat_ws(" ", before, after),
                    lambda context: _score_match(detector, context),
                ),
            }
            span_struct = F.struct(
                *(value.alias(name) for name, value in fields.items())
            )
            return F.when(detector.is_valid(matches[index]), span_struct)

        ends = _prefix_scan(
            F.transform(matches, lambda match, i: F.length(gaps[i]) + F.length(match)),
            operator.add,
        )
        threshold = 0.0 if detector.always_report else min_score
        return F.filter(
            F.transform(ends, build_span), lambda span: span["score"] >= threshold
        )

    def locate(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            let(
                F.split(text, detector.pattern), lambda gaps: build_spans(matches, gaps)
            ),
        )

    spans = F.when(
        text.contains(detector.hint),
        let(F.regexp_extract_all(text, F.lit(detector.pattern), 0), locate),
    )
    return F.coalesce(spans, F.array())


def _score_match(detector: PiiDetector, context: Column) -> Column:
    def has_any(words: Sequence[str]) -> Column:
        alternatives = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{alternatives})(?!\p{{L}})").cast(
            "int"
        )

    adjustment = SUPPORT_BONUS * has_any(
        detector.supporting_words
    ) - DOUBT_PENALTY * has_any(NEGATIVE_CONTEXT_WORDS)
    return F.round(
        F.greatest(F.least(detector.score + adjustment, F.lit(1.0)), F.lit(0.0)), 6
    )


def _prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers, in blocks because each append copies the array."""

    def scan(block: Column, initial: Column) -> Column:
        def accumulate(acc: Column, value: Column) -> Column:
            return F.concat(acc, F.array(merge(F.element_at(acc, -1), value)))

        return F.aggregate(block, F.array(initial), accumulate)

    def split_into_blocks(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(_SCAN_BLOCK))
        return F.transform(starts, lambda start: F.slice(array, start, _SCAN_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        return let(
            scan(
                F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), merge)),
                F.lit(0),
            ),
            lambda prefixes: F.transform(
                blocks,
                lambda block, i: F.slice(scan(block, prefixes[i]), 2, _SCAN_BLOCK),
            ),
        )

    return F.flatten(let(let(values, split_into_blocks), scan_blocks))
