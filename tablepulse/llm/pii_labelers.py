"""Candidate PII spans and the labeling functions that vote on them: 1 for, -1 against, 0 to abstain.

The regexes use possessive quantifiers and start only at valid match boundaries, so they run in linear time and
constant stack space on text of any length.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablepulse.llm.expressions import let, index_range, prefix_scan

LABELERS = ("format", "gazetteer", "cue", "border")
CONTEXT_FEATURES = ("after a colon", "opens a sentence", "closes a clause")

# Gazetteers: common top-level domains, calling codes, card issuer prefixes and lengths, IBAN countries,
# non-public IP ranges, street suffixes, given names, and capitalized words that are not personal names.
_DOMAINS = "com org net edu gov info io eu uk us ca au de fr es it nl ch at be se pl ru br mx in jp cn"
_CALLING_CODES = "1 7 20 27 30 31 32 33 34 39 41 43 44 45 46 47 48 49 52 54 55 61 64 81 82 86 90 91 351 353"
_CARD_ISSUER_PATTERN = (
    r"4\d{15}|5[1-5]\d{14}|2[2-7]\d{14}|3[47]\d{13}|35\d{14}|6[025]\d{14}"
)
_IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE"
_NON_PUBLIC_IP_PATTERN = r"(0|10|127|255|169\.254|192\.168)\."
_STREET_SUFFIXES = "Street St Avenue Ave Road Rd Lane Ln Drive Boulevard Blvd Way Court Place Square Terrace"
_GIVEN_NAMES = (
    "Ahmed Alice Ana Andrew Anna Antonio Barbara Bob Carlos Carmen Charles Daniel David Elizabeth Emily Emma Fatima "
    "Hans James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Karen Klaus Laura Linda Lisa Maria "
    "Marie Mark Mary Michael Mohammed Olga Patricia Paul Peter Pierre Priya Richard Robert Sarah Sophie Susan Thomas "
    "Wei William"
)
_NAME_STOPWORDS = (
    "The And Of To In For This That Der Die Das Und Le La Les De Et El Los Que Street Avenue Road University Company "
    "Bank License Public General Version New North South East West United"
)
# Context keywords that precede a card number, a phone number, a name, or a non-PII number.
_CARD_CUES = "card credit debit visa mastercard amex karte carte tarjeta"
_PHONE_CUES = "phone telephone tel mobile fax call telefon"
_TITLES = (
    "Mr Mrs Ms Mx Dr Prof Dear Hello Hi Contact Herr Frau Madame Monsieur Señor Señora"
)
_NON_PII_CUES = (
    "version release build section chapter isbn order invoice serial tracking checksum"
)

_NATIONAL_PHONE_PATTERN = (
    r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}"
)
_CONTEXT_CHARACTERS = 40
_MARK, _MARK_STAND_IN = "\x01", "\x02"


class PiiKind(NamedTuple):
    """Detection rules for one kind of PII.

    ``format`` and ``gazetteer`` return true, false or null for a match of ``pattern``. ``cues`` lists the context
    keywords that typically precede a match.
    """

    name: str
    needs: str
    pattern: str
    cues: str
    format: Callable[[Column], Column]
    gazetteer: Callable[[Column], Column]


def _build_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _abstain(_: Column) -> Column:
    return F.lit(None).cast("boolean")


def _make_pattern_labeler(pattern: str) -> Callable[[Column], Column]:
    return lambda value: F.when(value.rlike(pattern), True)


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    def add_luhn_digit(acc: Column, index: Column, digits: Column) -> Column:
        digit = F.substring(digits, -index - 1, 1).cast("int") * (1 + index % 2)
        return acc + F.when(digit > 9, digit - 9).otherwise(digit)

    def passes_luhn(digits: Column) -> Column:
        checksum = F.aggregate(
            index_range(F.length(digits)),
            F.lit(0),
            lambda acc, i: add_luhn_digit(acc, i, digits),
        )
        return F.length(digits).between(12, 19) & (checksum % 10 == 0)

    return let(_digits(value), passes_luhn)


def _has_known_issuer(value: Column) -> Column:
    """Return true for a known card issuer, false for other grouped digits, and null otherwise.

    A run of short numbers passes the Luhn check one time in ten, so grouped digits require a known issuer.
    """
    return F.when(_digits(value).rlike(f"^({_CARD_ISSUER_PATTERN})$"), True).when(
        value.rlike("[ -]"), False
    )


def _is_iban(value: Column) -> Column:
    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    numbers = F.transform(
        F.regexp_extract_all(rotated, F.lit("."), 0),
        lambda char: F.conv(char, 36, 10).cast("int"),
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


def _is_known_name(value: Column) -> Column:
    words = F.split(value, " ")
    is_excluded = value.rlike(rf"(^| ){_build_alternation(_NAME_STOPWORDS)}( |$)") | (
        F.get(words, 0) == F.get(words, 1)
    )
    return F.when(is_excluded, False).when(
        value.rlike(f"(^| ){_build_alternation(_GIVEN_NAMES)} "), True
    )


# Matches of the first four kinds that pass their format check are treated as PII regardless of the other votes.
# The card and phone patterns greedily consume adjacent numbers and then fail validation, so the next two kinds
# match only known formats.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    PiiKind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "mail email contact write",
        lambda _: F.lit(True),
        _make_pattern_labeler(rf"(?i)\.{_build_alternation(_DOMAINS)}$"),
    ),
    PiiKind(
        "ip",
        "0",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "ip address host client login",
        _is_ip,
        lambda value: F.when(value.rlike(f"^{_NON_PUBLIC_IP_PATTERN}"), False),
    ),
    PiiKind(
        "card",
        "0",
        "[0-9](?:[ -]?[0-9]){11,}+",
        _CARD_CUES,
        _is_card,
        lambda value: _digits(value).rlike(f"^({_CARD_ISSUER_PATTERN})$"),
    ),
    PiiKind(
        "phone",
        "0",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _PHONE_CUES,
        lambda value: F.length(_digits(value)).between(9, 15),
        _make_pattern_labeler(rf"^\+{_build_alternation(_CALLING_CODES)}"),
    ),
    PiiKind(
        "bankcard",
        "0",
        "(?=[0-9])(?<![0-9])(?:[0-9]{13,19}+|[0-9]{4}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5}))(?![0-9])",
        _CARD_CUES,
        _is_card,
        _has_known_issuer,
    ),
    PiiKind(
        "telephone",
        "0",
        rf"(?=[+(0-9])(?:\+(?:[0-9]{{9,15}}+|[0-9]{{1,3}}[ .-]?{_NATIONAL_PHONE_PATTERN})(?![0-9])"
        rf"|(?<![0-9+][ .-]?){_NATIONAL_PHONE_PATTERN}(?![ .-]?[0-9]))",
        _PHONE_CUES,
        _make_pattern_labeler(r"^\+|^(\([2-9]\d\d\) ?|[2-9]\d\d-)\d{3}-\d{4}$"),
        _make_pattern_labeler(rf"^\+{_build_alternation(_CALLING_CODES)}"),
    ),
    PiiKind(
        "mailbox",
        "(",
        r"(?i)(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        "mail email contact write",
        lambda _: F.lit(True),
        _make_pattern_labeler(rf"(?i)\W{_build_alternation(_DOMAINS)}$"),
    ),
    PiiKind(
        "ssn",
        "0",
        "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "ssn security",
        lambda value: ~value.rlike("^(000|666|9)|-00-|0000$"),
        _abstain,
    ),
    PiiKind(
        "iban",
        "0",
        "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?",
        "iban account konto compte cuenta",
        _is_iban,
        lambda value: value.rlike(f"^{_build_alternation(_IBAN_COUNTRIES)}"),
    ),
    PiiKind(
        "address",
        "0",
        r"(?<![0-9.-])[0-9]{1,5}+(?: \p{Lu}\p{Ll}++){2,3}",
        "address live lives living resides deliver",
        _abstain,
        lambda value: value.rlike(f" {_build_alternation(_STREET_SUFFIXES)}( |$)"),
    ),
    PiiKind(
        "name",
        "",
        rf"\p{{Lu}}\p{{Ll}}++(?= \p{{Lu}})(?<!{_build_alternation(_TITLES)})(?: \p{{Lu}}\p{{Ll}}++){{1,2}}",
        f"{_TITLES} name named signed",
        _abstain,
        _is_known_name,
    ),
)


def candidates(text: Column) -> Column:
    """Return candidate spans sorted by ``start`` and kind ``rank``, each with ``end, kind, base, votes, traits``."""

    def find_all_spans(clean_text: Column, char_flags: Column) -> Column:
        spans_by_kind = [
            F.when(
                char_flags.contains(kind.needs),
                _find_candidate_spans(clean_text, rank, kind),
            ).otherwise(F.array())
            for rank, kind in enumerate(KINDS)
        ]
        return F.sort_array(F.concat(*spans_by_kind))

    prefilters = {
        "@": text.contains("@"),
        "0": text.rlike("[0-9]"),
        "(": text.contains("(") | text.contains("["),
    }
    char_flags = F.concat_ws(
        "", *[F.when(condition, flag) for flag, condition in prefilters.items()]
    )
    sanitized = F.replace(text, F.lit(_MARK), F.lit(_MARK_STAND_IN))
    return let(
        sanitized,
        lambda clean_text: let(
            char_flags, lambda flags: find_all_spans(clean_text, flags)
        ),
    )


def _find_candidate_spans(text: Column, rank: int, kind: PiiKind) -> Column:
    """Find candidate spans of one kind by splitting the text into alternating unmatched and matched segments.

    Cumulative segment lengths give the span offsets, and the unmatched segments provide the context.
    """

    def build_span(segments: Column, ends: Column, i: Column) -> Column:
        context_size = F.lit(_CONTEXT_CHARACTERS)
        context_window = F.array(
            F.right(F.get(segments, i - 1), context_size),
            F.get(segments, i),
            F.left(F.get(segments, i + 1), context_size),
        )
        position = (
            F.get(ends, i - 1).alias("start"),
            F.lit(rank).alias("rank"),
            F.get(ends, i).alias("end"),
        )
        return let(
            context_window,
            lambda parts: F.struct(
                *position, *_apply_labelers(kind, parts[0], parts[1], parts[2])
            ),
        )

    def build_spans(segments: Column) -> Column:
        match_indices = index_range(F.shiftright(F.size(segments), 1))
        end_offsets = prefix_scan(
            F.transform(segments, lambda segment: F.length(segment))
        )
        return let(
            end_offsets,
            lambda ends: F.transform(
                match_indices, lambda i: build_span(segments, ends, 2 * i + 1)
            ),
        )

    return let(
        F.split(F.regexp_replace(text, kind.pattern, f"{_MARK}$0{_MARK}"), _MARK),
        build_spans,
    )


def _apply_labelers(
    kind: PiiKind, before: Column, value: Column, after: Column
) -> list[Column]:
    def is_preceded_by(cues: str) -> Column:
        return before.rlike(
            rf"(?iu)\b{_build_alternation(cues)}(\W+\p{{L}}+){{0,2}}\W*\z"
        )

    cue_vote = F.when(is_preceded_by(kind.cues), True).when(
        is_preceded_by(_NON_PII_CUES), False
    )
    boundary_vote = F.when(
        before.rlike(r"[\p{L}\p{N}_]\z") | after.rlike(r"^[\p{L}\p{N}_]"), False
    )
    votes = kind.format(value), kind.gazetteer(value), cue_vote, boundary_vote
    context_features = (
        before.rlike(r"[:=]\s*\z"),
        before.rlike(r"(^|[.!?\n])\s*\z"),
        after.rlike(r"^([.,;\n]|\z)"),
    )
    return [
        F.lit(kind.name).alias("kind"),
        (votes[0] if kind.name in BASE_KINDS else F.lit(False)).alias("base"),
        F.array(
            *[F.coalesce(2 * vote.cast("int") - 1, F.lit(0)) for vote in votes]
        ).alias("votes"),
        F.array(*context_features).cast("array<int>").alias("traits"),
    ]
