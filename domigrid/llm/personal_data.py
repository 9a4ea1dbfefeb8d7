"""Detect and redact personal data (PII) with regexes and a skip-chain conditional random field.

Regexes match fixed-format values. The CRF adds entities that depend on context: names, street
addresses, identity numbers and birth dates, local phone numbers and obfuscated email addresses.
Its skip edges connect mentions of the same capitalised word or number across a document, so a name
that is introduced once is also detected where it appears without context.
"""

import re
from collections.abc import Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame

from domigrid.llm import templates
from domigrid.llm.crf import Example, Feature, Tagger
from domigrid.llm.spans import Span, find_spans, redact_spans
from domigrid.llm.tokens import DIGIT, MARK, UPPER, Tokens, tokenize

PATTERN_KINDS = ("email", "ip", "card", "phone")
TAGGED_KINDS = ("name", "address", "identifier", "phone", "email")
N_SYNTHETIC_EXAMPLES = 2500

_LOCAL_PART_RE = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC_RE = re.compile(r"[0-9+][0-9 ().+-]{6,}")
# A match cannot start after a digit; the explicit lookbehind keeps the search linear.
_IP_RE = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Sentence templates for synthetic personal data, in English, German, French and Spanish.
SLOTS = {
    "text": [
        "{any} {any}\n{any} {any}",
        "{any}\n{named} {any} {again} {any}\n{again}",
        "{again} {any}\n{named}\n{any}",
        "{named} {any} {any}",
        "{prose} {prose}\n{prose}",
    ],
    "any": [
        "{prose}",
        "{prose}",
        "{prose}",
        "{fact}",
        "{fact}",
        "{harmless}",
        "{harmless}",
    ],
    "given": ["{A:1}{a:2-8}"],
    "family": ["{A:1}{a:2-10}"],
    "full": ["{given} {family}"] * 5
    + ["{given} {A:1}. {family}", "{given} {family}-{A:1}{a:3-7}"],
    "either": ["{full}", "{family}"],
    "honorific": [
        "Mr.",
        "Mrs.",
        "Ms.",
        "Dr.",
        "Prof.",
        "Mr",
        "Mrs",
        "Ms",
        "Dr",
        "Miss",
        "Herr",
        "Frau",
        "Monsieur",
        "Madame",
        "Mme",
        "Señor",
        "Señora",
        "Sra.",
    ],
    "named": [
        "{honorific} {name=either} {words}.",
        "{Word} {words} {honorific} {name=either}{stop}",
        "{Word} {word} {honorific} {name=either} {words}.",
        "My name is {name=full}{stop}",
        "{Word}, my name is {name=full} and {words}.",
        "Name: {name=full}\n",
        "Dear {name=full},",
        "Dear {honorific} {name=either},",
        "Regards,\n{name=full}\n",
        "Sincerely,\n{name=full}\n",
        "Please contact {name=full} at {contact}.",
        "Signed by {name=full}.",
        "Author: {name=full}\n",
        "Written by {name=full} {words}.",
        "Patient {name=full} {words}.",
        "Ich heiße {name=full}.",
        "Je m'appelle {name=full}.",
        "Me llamo {name=full}.",
        "From: {name=full} <{email=mailbox}>",
    ],
    "again": [
        "{name=family} {words}.",
        "{Word} {words} {name=family} {words}.",
        "{prose}",
        "{Word} {words} {name=either}{stop}",
        "{Word} {word} {name=given} {words}.",
        "{Word} {word} {name=family}'s {words}.",
    ],
    "user": [
        "{l:3-9}",
        "{l:2-8}.{l:3-8}",
        "{l:3-8}.{9:1-3}",
        "{l:3-8}{9:2}",
        "{l:3-6}_{l:3-6}",
    ],
    "ending": ["com", "org", "net", "edu", "de", "fr", "es"],
    "mailbox": ["{user}@{l:3-9}.{ending}", "{user}@{l:3-6}{9:0-1}.{l:4-9}.{ending}"],
    "spelled": [
        "{user} [at] {l:3-9} [dot] {ending}",
        "{user}(at){l:3-9}.{ending}",
        "{user} (at) {l:3-9} (dot) {ending}",
        "{user}[at]{l:3-9}[dot]{ending}",
    ],
    "number": [
        "({9:3}) {9:3}-{9:4}",
        "{9:3}-{9:3}-{9:4}",
        "+{9:1} ({9:3}) {9:3}-{9:4}",
        "+{9:2} {9:2-3} {9:3-4} {9:4}",
    ],
    "dialled": [
        "{number}",
        "0{9:2-4} {9:6-7}",
        "0{9:1} {9:2} {9:2} {9:2} {9:2}",
        "{9:3}-{9:4}",
        "{9:3}.{9:3}.{9:4}",
        "{9:3} {9:3} {9:3-4}",
        "0{9:9-10}",
    ],
    "contact": [
        "{email=mailbox}",
        "{email=mailbox}",
        "{email=spelled}",
        "{phone=number}",
        "{phone=number}",
    ],
    "call": [
        "Call",
        "Call me at",
        "Phone:",
        "Tel.",
        "Tel:",
        "Telefon:",
        "Mobile:",
        "Fax:",
    ],
    "way": [
        "Street",
        "Avenue",
        "Road",
        "Lane",
        "Drive",
        "Boulevard",
        "Court",
        "Ave",
        "Rd",
    ],
    "place": ["{A:1}{a:2-9}", "{A:1}{a:2-9}", "{A:1}{a:2-7} {A:1}{a:2-7}"],
    "street": [
        "{9:1-4} {place} {way}",
        "{9:1-4} {place} {way}",
        "Calle {place} {9:1-3}",
        "{9:1-4} {place} {way}, {place}, {A:2} {9:5}",
        "{9:1-3} rue {place}",
        "{place} Straße {9:1-3}, {9:5} {place}",
    ],
    "date": ["19{9:2}-0{9:1}-1{9:1}", "{9:2}/{9:2}/19{9:2}", "{9:1-2}.{9:1-2}.19{9:2}"],
    "paper": [
        "Passport",
        "Passport number",
        "Passport no.",
        "ID number",
        "Account number",
        "SSN",
    ],
    "serial": ["{A:1-2}{9:6-8}", "{9:8-12}", "{9:3}-{9:2}-{9:4}"],
    "fact": [
        "{Word} {words} {contact} {words}{stop}",
        "{Word} {words} {contact}{stop}",
        "{Word} {words}. {contact} {Word} {words}.",
        "{call} {phone=dialled}{stop}",
        "{Word} lives at {address=street}{stop}",
        "Address: {address=street}\n",
        "{Word} {words} {address=street} {words}.",
        "{paper} {identifier=serial}{stop}",
        "{paper}: {identifier=serial} {words}.",
        "{Word} {words} {identifier=insured} {words}.",
        "{Word} was born on {identifier=date}.",
        "Date of birth: {identifier=date}\n",
        "IBAN {identifier=iban}{stop}",
    ],
    "insured": ["{9:3}-{9:2}-{9:4}"],
    "iban": ["{A:2}{9:18-22}", "{A:2}{9:2} {9:4} {9:4} {9:4} {9:4} {9:2}"],
    "lookalike": [
        "name",
        "dear",
        "contact",
        "call",
        "street",
        "road",
        "address",
        "number",
        "born",
        "patient",
        "miss",
        "herr",
        "rue",
        "calle",
        "dot",
        "court",
        "author",
        "tel",
    ],
    "harmless": [
        "{Word} {words} {lookalike} {words}{stop}",
        "{Word} {words} {lookalike}. {prose}",
        "{Word} {words}. {figure} {Word} {words}.",
        "Dear {words}.",
        "Herr {words}.",
        "{Common}. {prose}",
        "{Common}. {prose}",
        "{A:1}{a:1-3}. {prose}",
        "{Word} {words}\n{prose}",
        "{Word} {words} {prose}",
        "{Word} {word} {prose}",
    ],
}


def _find_emails(text: str) -> list[Span]:
    """Find email addresses by anchoring on the @ sign, which keeps the search linear on long words."""
    spans, search_start = [], 0
    for domain in _DOMAIN_RE.finditer(text):
        local_length = _LOCAL_PART_RE.match(
            text[search_start : domain.start()][::-1]
        ).end()
        if local_length:
            spans.append(("email", domain.start() - local_length, domain.end()))
        search_start = domain.end() if local_length else domain.start()
    return spans


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = [int(digit) for digit in reversed(text) if digit.isdigit()]
    luhn = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and luhn % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= sum(map(str.isdigit, text)) <= 15


def match_patterns(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, dropping any that fail validation."""
    spans = _find_emails(text)
    numeric_ranges = [match.span() for match in _NUMERIC_RE.finditer(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP_RE, _is_ip),
        ("card", _CARD_RE, _is_card),
        ("phone", _PHONE_RE, _is_phone),
    ):
        matches = (
            match
            for bounds in numeric_ranges
            for match in pattern.finditer(text, *bounds)
        )
        spans += [(kind, *match.span()) for match in matches if is_valid(match[0])]
    return spans


def _name_features(tokens: Tokens) -> list[Feature]:
    """Flag words that follow an honorific, and words repeated nearby, which are unlikely names."""
    titles = tokenize(SLOTS["honorific"])
    is_word = titles.first != MARK
    is_abbreviated = is_word & (np.roll(titles.text, -1) >= 0)
    is_title = np.isin(tokens.word, titles.word[is_word]) & (tokens.first & UPPER > 0)
    is_period = tokens.spelling[tokens.place] == ord(".")
    is_title |= is_period & np.roll(
        is_title & np.isin(tokens.word, titles.word[is_abbreviated]), 1
    )
    follows_title = np.roll(is_title, 1) & (tokens.first & UPPER > 0)
    neighbour_matches = [
        np.roll(tokens.word, shift) == tokens.word for shift in (-2, -1, 1, 2)
    ]
    is_repeated = np.any(neighbour_matches, axis=0) & (tokens.first != MARK)
    return [
        Feature(flag.astype(np.intp), 2)
        for flag in (follows_title & ~is_repeated, is_repeated)
    ]


def _is_mention(tokens: Tokens) -> np.ndarray:
    """Flag capitalised words of at least three letters and numbers of at least five digits."""
    length = tokens.end - tokens.start
    return (tokens.first & UPPER > 0) & (length >= 3) | (tokens.rest & DIGIT > 0) & (
        length >= 5
    )


def generate_synthetic_examples(
    n_examples: int = N_SYNTHETIC_EXAMPLES, seed: int = 0
) -> list[Example]:
    return templates.made_up_examples(SLOTS, n_examples, ["given", "family"], seed)


def fit_tagger(examples: Sequence[Example]) -> Tagger:
    """Fit a skip-chain CRF for ``TAGGED_KINDS``. Use ``spans.sample_examples`` for real examples."""
    return Tagger(
        TAGGED_KINDS, templates.extract_cue_tokens(SLOTS), _name_features, _is_mention
    ).fit(examples)


@cache
def default_tagger() -> Tagger:
    """Return the CRF trained on synthetic examples. The model is deterministic across runs."""
    return fit_tagger(generate_synthetic_examples())


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Add the ``spans`` of personal data found in each row's full ``text``, without a shuffle.

    Each span has ``kind``, ``start``, ``end`` and ``tagged``, which is true if the CRF added it.
    Regex matches are always kept. Null or empty texts have no spans, duplicate rows get identical
    spans, and empty input returns an empty DataFrame.
    """
    return docs.withColumn(
        "spans", find_spans("text", match_patterns, tagger or default_tagger())
    )


def redact_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Replace personal data in ``text`` with its kind. All rows are kept, and nulls stay null."""
    return docs.withColumn(
        "text", redact_spans("text", match_patterns, tagger or default_tagger())
    )
