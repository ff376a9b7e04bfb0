"""Generate synthetic PII training data by inserting fake entities and hard negatives into unlabelled corpus text.

All values are randomly generated. In a template, {d4} expands to four digits, {h4} to four hex digits, {a4} to four
alphanumerics and {u4} to four uppercase letters. Other placeholders are sampled from the lists in `_TemplateFiller`.
"""

import random
import re
import string
from collections.abc import Sequence

from stepwell.llm.pii_patterns import KINDS, Span, find_pattern_spans
from stepwell.llm.span_features import GIVEN_NAMES, MONTHS, STREET_SUFFIXES, TITLES

Example = tuple[str, list[Span]]

DATE_TEMPLATES = [
    "{year}-{mm}-{dd}",
    "{dd}/{mm}/{year}",
    "{dd}.{mm}.{year}",
    "{month} {day}, {year}",
    "{day} {month} {year}",
]

# Each entry is (kind, value templates, context templates). A kind can have multiple entries.
ENTITY_TEMPLATES = [
    (
        "email",
        [
            "{word}@{word}.{domain}",
            "{word}.{word}@{word}.{domain}",
            "{given}.{Word}@{word}.{domain}",
            "{word}_{word}{d2}@{word}-{word}.{domain}",
            "{word}+{word}@{word}.{word}.{domain}",
            "{word} @ {word}.{domain}",
            "{word} at {word} dot {domain}",
            "{word} dot {word} at {word} dot {domain}",
            "{word} [at] {word} [dot] {domain}",
            "{word}.{word} (at) {word} (dot) {domain}",
        ],
        ["{}", "{}", "{}", "Email: {}", "write to {}", "<{}>", "mailto:{}"],
    ),
    (
        "ip",
        [
            *["{byte}.{byte}.{byte}.{byte}"] * 2,
            "2001:{h4}:{h4}:{h4}:{h4}:{h4}:{h4}:{h4}",
            "fe80::{h4}:{h4}:{h4}:{h4}",
        ],
        ["{}", "{}", "{}", "IP {}", "from {}", "host={}"],
    ),
    (
        "card",
        [
            "{d16}",
            "{d16}",
            "{d4} {d4} {d4} {d4}",
            "{d4}-{d4}-{d4}-{d4}",
            "3{d3} {d6} {d5}",
        ],
        ["{}", "{}", "{}", "{}", "card {}", "Visa: {}", "card number {}"],
    ),
    (
        "phone",
        [
            "+1 ({d3}) {d3}-{d4}",
            "+1-{d3}-{d3}-{d4}",
            "+{d2} {d2} {d4} {d4}",
            "+{d2} {d1} {d2} {d2} {d2} {d2}",
            "+{d2} {d3} {d7}",
            "+{d11}",
            "({d3}) {d3}-{d4}",
            "{d3}-{d3}-{d4}",
            "{d3}.{d3}.{d4}",
            "0{d2} {d4} {d4}",
            "0{d1} {d2} {d2} {d2} {d2}",
        ],
        ["{}", "{}", "{}", "call {}", "Tel: {}", "phone {}"],
    ),
    (
        "phone",
        ["{d10}", "{d3} {d3} {d4}", "{d3}-{d4}", "0{d3}/{d7}"],
        ["call {}", "Tel. {}", "Phone: {}", "fax {}"],
    ),
    (
        "secret",
        ["{h32}", "{h40}", "{h64}", "{a20}", "{a32}", "{a40}", "{word}{d3}"],
        [
            'token = "{}"',
            "token={}",
            "api_key: {}",
            "secret = '{}'",
            '"key": "{}"',
            "password: {}",
            "Bearer {}",
        ],
    ),
    (
        "secret",
        ["sk-{a32}", "ghp_{a36}", "sk_live_{a24}"],
        ["{}", "key {}", 'token = "{}"'],
    ),
    (
        "bank_account",
        [
            "{u2}{d20}",
            "{u2}{d2} {d4} {d4} {d4} {d4} {d2}",
            "{u2}{d2} {u4} {d4} {d4} {d4} {d2}",
            "{u2}{d2}{u4}{d14}",
        ],
        ["{}", "IBAN {}", "IBAN: {}", "account {}"],
    ),
    ("national_id", ["{d3}-{d2}-{d4}"], ["{}", "{}", "SSN {}", "SSN: {}"]),
    (
        "national_id",
        ["{d9}", "{u1}{d8}", "{d8}{u1}"],
        ["SSN {}", "passport {}", "Passport no. {}", "DNI {}"],
    ),
    (
        "name",
        ["{given} {Word}", "{given} {Word}", "{given} {u1}. {Word}"],
        ["{}", "{}", "by {}", "Contact {}"],
    ),
    (
        "name",
        ["{Word}", "{Word} {Word}", "{given} {Word}"],
        ["{title}. {}", "{title} {}"],
    ),
    (
        "name",
        ["{Word} {Word}", "{given} {Word}"],
        ["my name is {}", "Name: {}", "Dear {},", "signed {}"],
    ),
    (
        "address",
        [
            "{byte} {Word} {street}",
            "{d4} {Word} {street}",
            "{byte} {Word} {Word} {street}",
            "{day} rue {Word}",
        ],
        ["{}", "{}", "lives at {}", "Address: {}", "ship to {}"],
    ),
    (
        "birth_date",
        DATE_TEMPLATES,
        ["born {}", "born on {}", "DOB: {}", "date of birth {}", "Birthday: {}"],
    ),
]

# Values that resemble PII but are not.
HARD_NEGATIVE_TEMPLATES = [
    *DATE_TEMPLATES,
    *(f"{prefix} {date}" for prefix in ("on", "Updated:") for date in DATE_TEMPLATES),
    *(
        "{d1}",
        "{d2}",
        "{byte}",
        "{year}",
        "{d5}",
        "{d7}",
        "{d9}",
        "{d10}",
        "{d12}",
        "{d22}",
        "{d1}.{d1}",
        "{d1}.{d14}",
    ),
    *(
        "version {d1}.{d2}.{d1}",
        "v{d1}.{d1}",
        "{d1}.{d1}.{d4}.{d5}",
        "{d2}:{d2}:{d2}",
        "{year}-{year}",
        "({year})",
    ),
    *(
        "${byte}.{d2}",
        "{byte},{d3},{d3}",
        "{d2}%",
        "+{d2}",
        "pages {d3}-{d3}",
        "{byte} {byte} {byte}",
        "{d4} {d4}",
    ),
    *(
        "order {d16}",
        "tracking {d16}",
        "ISBN 978-{d1}-{d3}-{d5}-{d1}",
        "invoice {u2}{d6}",
        "{word}{d2}",
    ),
    *(
        "commit {h40}",
        "md5 {h32}",
        "sha256: {h64}",
        "{h8}-{h4}-{h4}-{h4}-{h12}",
        "#{h6}",
        "{h40}",
        "{u2}-{u2} {d1}",
    ),
    *(
        "{word} = {d2}",
        '{word} = "{word}"',
        "{word}={word}",
        "@{word}",
        "{d2} @ ${d2}",
        "a dot {word}",
        "at {word}",
    ),
    *(
        "https://{word}.{domain}/{word}/{d4}",
        "www.{word}{d1}.{domain}",
        "{word}_{d2}.{word}",
        "{byte} {word}",
    ),
    *(
        "{Word} {Word}",
        "{Word} {Word}",
        "{Word} {Word} {Word}",
        "the {Word} {Word}",
        "{Word} {Word} {Word} {Word}",
    ),
    *(
        "{Word} {u1}",
        "{Word} {u4}",
        "{byte} {Word} {Word}",
        "{Word} {street}",
        "is {Word} {Word}",
        "by {Word} {Word}",
    ),
]

_FALLBACK_TEXT = "Please see the note below, and let us know if this is right. We will get back to you as soon as we can."
_POSSIBLE_PII_WORD = re.compile(
    rf"[0-9@=]|\b(?:{'|'.join(GIVEN_NAMES + TITLES)})\b|.{{25}}"
)


def generate_synthetic_examples(
    texts: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Return short lines of words from `texts`, each with one or two entities or hard negatives, and the entity spans.

    Words that could themselves be PII are excluded from the surrounding text. Validated regex matches from `texts` are
    mixed in with the synthetic entities so that the model learns corpus-specific formats.
    """
    rng = random.Random(seed)
    words = [
        word
        for text in (_FALLBACK_TEXT, *texts)
        for word in text.split()
        if not _POSSIBLE_PII_WORD.search(word)
    ]
    corpus_entities = [
        (span.kind, text[span.start : span.end])
        for text in texts
        for span in find_pattern_spans(text)
    ]
    filler = _TemplateFiller(
        rng, [word.lower() for word in words if word.isalpha() and len(word) > 1]
    )

    def sample_words() -> list[str]:
        start = rng.randrange(len(words))
        return words[start : start + rng.choice((0, 1, 2, 3, 3))]

    def generate_example() -> Example:
        parts, spans = sample_words(), []
        for _ in range(rng.choice((1, 1, 2))):
            if rng.random() < 0.4:
                phrase = rng.choice(HARD_NEGATIVE_TEMPLATES).format_map(filler)
            else:
                kind_name, value_templates, context_templates = rng.choice(
                    ENTITY_TEMPLATES
                )
                kind = KINDS.index(kind_name)
                entity = rng.choice(value_templates).format_map(filler)
                prefix, suffix = (
                    affix.format_map(filler)
                    for affix in rng.choice(context_templates).split("{}")
                )
                if corpus_entities and rng.random() < 0.1:
                    (kind, entity), prefix, suffix = rng.choice(corpus_entities), "", ""
                start = len(" ".join([*parts, prefix]))
                spans.append(Span(start, kind, start + len(entity)))
                phrase = prefix + entity + suffix
            parts += [
                phrase + rng.choice(("", "", "", "", ".", ",", ";", "!")),
                *sample_words(),
            ]
        return " ".join(parts), spans

    return [generate_example() for _ in range(count)]


class _TemplateFiller:
    """A mapping for `str.format_map` that generates a new random value on each placeholder lookup."""

    def __init__(self, rng: random.Random, words: list[str]) -> None:
        self._draw = rng
        self._alphabets = {
            "d": string.digits,
            "h": string.digits + "abcdef",
            "a": string.ascii_letters + string.digits,
            "u": string.ascii_uppercase,
        }
        self._words = {
            "word": words,
            "Word": [word.capitalize() for word in words],
            "given": GIVEN_NAMES,
            "title": TITLES,
            "month": MONTHS,
            "street": STREET_SUFFIXES,
            "domain": ["com", "com", "org", "net", "edu", "io", "de", "fr", "es"],
            "byte": range(256),
            "year": range(1930, 2030),
            "day": range(1, 29),
            "dd": [f"{day:02}" for day in range(1, 29)],
            "mm": [f"{month:02}" for month in range(1, 13)],
        }

    def __getitem__(self, name: str) -> str:
        if name in self._words:
            return str(self._draw.choice(self._words[name]))
        return "".join(self._draw.choices(self._alphabets[name[0]], k=int(name[1:])))
