"""Synthetic labelled training data for the PII tagger, used in place of an annotated corpus.

All names, numbers and keys are randomly generated, since the tagger's only features are token
shapes and the classes of a few cue words.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm.crf import Span

SPANS_SCHEMA = "array<struct<kind string, start int, end int>>"

# In value templates, each wildcard expands to a random character from its character set.
WILDCARDS = {
    "9": string.digits,
    "X": string.ascii_uppercase,
    "&": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "%": string.digits + "abcdef",
    "?": string.ascii_letters + string.digits,
}
# Expands to a random word-length sequence of lowercase letters.
LETTERS_WILDCARD = "~"

# Positive and negative PII cue words, grouped by class. The tagger only sees the class, so what
# it learns from one word generalizes to the rest of that class.
CUE_CLASSES = {
    "title": "mr mrs ms miss prof professor doctor herr frau madame monsieur sr sra",
    "dr": "dr",
    "greeting": "dear hello hi regards sincerely",
    "field": "name attn author contact owner patient sender",
    "deed": "approved prepared reviewed signed witnessed written",
    "by": "by",
    "is": "is",
    "anyone": "all colleagues customer everyone friend madam reader sir team user world",
    "given": "anna david emma james jane john laura maria mary michael paul peter robert sarah",
    "dial": "call cell fax mobile phone tel telephone",
    "ssn": "ssn",
    "lock": "api_key bearer passphrase passwd password pwd secret token",
    "key": "key",
    "street": "ave avenue blvd boulevard court drive lane place rd road st street terrace way",
    "dated": "in since the",
}
CUES = {word: name for name, words in CUE_CLASSES.items() for word in words.split()}

# Templates for labelled values, by kind. <Street> expands to a capitalized word from that class.
PII_TEMPLATES = {
    "phone": ["(999) 999-9999", "999-999-9999", "999.999.9999", "+9 (999) 999-9999"],
    "dialled": [
        "999 999 9999",
        "999-9999",
        "99999 999999",
        "9999999999",
        "999 9999 9999",
    ],
    "name": ["X~ X~", "X~ X~", "X~", "X~ X~-X~", "<Given> X~"],
    "full_name": ["X~ X~", "X~ X~", "<Given> X~", "X~ X. X~"],
    "known_name": [
        "<Given> X~",
        "<Given> X~",
        "<Given> X~-X~",
        "<Given> X'X~",
        "<Given> X. X~",
    ],
    "address": [
        f"{number} {name} <Street>"
        for number in ("9", "99", "999", "9999", "99X")
        for name in ("X~", "X~", "X~ X~")
    ],
    "bare_id": ["9" * 9, "999-99-9999"],
    "spoken": ["~9~", "~99", "X~9~9~", "~9X~", "X~9999"],
    "national_id": ["999-99-9999"],
    "secret": ["AKIA" + "^" * 16, "^" * 20, "ghp_" + "?" * 36, "sk-" + "?" * 32],
    "password": ["%" * 12, "%" * 18, "%" * 32, "%" * 40, "?" * 10, "?" * 24, "~99"],
}
LABEL_ALIASES = {
    "dialled": "phone",
    "full_name": "name",
    "known_name": "name",
    "bare_id": "national_id",
    "spoken": "secret",
    "password": "secret",
}

# Unlabelled hard negatives. Emails, IP addresses and card numbers are handled by regex matching.
NON_PII_TEMPLATES = {
    "number": (
        [
            "9",
            "99",
            "999",
            "9999",
            "99999",
            "9.9",
            "9.99.9",
            "$99.99",
            "9,999",
            "99:99",
            "+99 999",
        ]
        + [
            "9999-99-99",
            "99/99/9999",
            "99.99.9999",
            "9999-9999",
            "99-999",
            "(9999)",
            "(99)",
        ]
        + [
            "9" * 8,
            "9" * 16,
            "9999 9999 9999 9999",
            "9999-9999-9999-9999",
            "999-9-99-999999-9",
        ]
        + ["999.99.9.999", "99.999.999.99", "9.9.9.9", "999 999 999"]
    ),
    "code": (
        [
            "v9.9",
            "XX9",
            "~9",
            "XX-99",
            "X9X",
            "~_~",
            "~.99@~9.~.~",
            "~@~.~",
            "https://~.~/~/9999",
        ]
        + [
            "%" * 7,
            "%" * 32,
            "%" * 40,
            "X" * 20,
            "X" * 12 + "~" + "X" * 6,
            "~9~",
            "X~X~",
            "X" * 32,
        ]
    ),
    "heading": [
        "X~",
        "X~",
        "X~ X~",
        "X~ X~ X~ X~",
        "XXX XXXXX!!",
        "XX XX-XX",
        "## X~",
        "X~ | X~",
    ],
    "capital": ["X~"],
    "year": ["9999"],
    "short": [
        "X.",
        "X&.",
        "X&.",
        "X&.",
        "X&&.",
        "X&&&.",
        "X&&&",
        "X&&&,",
        "X~.",
        "X~,",
        "&&.",
    ],
    "word": ["~"] * 12
    + ["~,", "~,", "~. X~", "~. X~", "is", "~~~", "~###", "~.$$$", "-", "~..."],
}

SENTENCE_TEMPLATES = (
    [
        "{phone}",
        "{phone}",
        "<dial> {phone}",
        "<Dial>: {phone}",
        "Tel. {phone}",
        "is {phone}",
    ]
    + [
        "<dial> {dialled}",
        "<Dial> {dialled}",
        "<Dial>: {dialled}",
        "<dial> {word} {dialled}",
    ]
    + [
        "<Title>. {name}",
        "<Title> {name}",
        "<Title> {name},",
        "Dr. {name}",
        "Dr {name}",
    ]
    + [
        "<Greeting> {name},",
        "<Greeting>, {name}",
        "<Field>: {name}",
        "my name is {name}",
    ]
    + ["<Deed> by {full_name}", "<deed> by {full_name}", "<Deed>: {full_name}"]
    + [
        "{known_name}",
        "{known_name},",
        "by {known_name}",
        "({word} {known_name} {word})",
    ]
    + ["{address}", "{address},", "at {address}", "{word}, {address}, {heading}"] * 3
    + ["{national_id}", "is {national_id}", "SSN: {bare_id}", "SSN {bare_id}"]
    + [
        "{secret}",
        "{secret}",
        "{secret}",
        "{secret}",
        "key={secret}",
        "<lock>={password}",
    ]
    + [
        '<lock> = "{password}"',
        "<Lock>: {password}",
        "<LOCK>={password}",
        "<lock>: {spoken}",
    ]
    + [
        "Bearer {password}",
        "<lock>={password}",
        "<lock> is {spoken}",
        "<lock> is: {spoken}",
    ]
    + [
        "{heading} <Street>",
        "the <street>",
        "<greeting> {word}",
        "<Greeting> <Anyone>,",
    ]
    + ["<dated> {year} {heading} <Street>", "<Dated> {year} {capital} <Street>"]
    + ["the <lock> {word}", "<lock> is {word}", "<lock> {word} {number}", "key {word}"]
    + ["<Greeting> <Anyone>", "<Street> <Street> <Street>", "by. {capital}. {short}"]
    + [
        "{short} {capital},",
        "{short} {short} {capital},",
        "XX. {capital},",
        "{short} {short}",
    ]
    + [
        "<dial> {word}",
        "the <field> {word}",
        "name is {word}",
        "is {heading}",
        "is {heading}",
    ]
    + [
        "<Deed> by {word}",
        "by {heading}",
        "<Dated> {word}",
        "<dated> {heading}",
        "<Anyone>",
    ]
    + [
        "<Street> {word}",
        "<street>. {heading}",
        "<Field> | {heading}",
        "<Greeting>. {heading}",
    ]
    + [
        "<Field> {heading}",
        "<greeting>. {heading}",
        "{number} {word} <street>",
        "<dated> {number}",
    ]
    + ["{number} {heading}", "{heading} {number}", "{number} {number}"] * 2
    + ["{number}"] * 12
    + [
        "{code}",
        "{code}",
        "{heading}",
        "{short} {heading}",
        "{short} {short} {heading}",
    ]
    * 6
)


def generate_labelled_examples(
    spark: SparkSession,
    size: int = 4000,
    seed: int = 0,
    sentences: Sequence[str] = SENTENCE_TEMPLATES,
) -> DataFrame:
    """Generate `size` synthetic rows, each with a line of `text` and its PII `spans`."""
    rng = random.Random(seed)
    texts, spans = zip(
        *(_generate_example(rng.choice(sentences), rng) for _ in range(size))
    )
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    table = pa.table({"text": texts, "spans": pa.array(spans, pa.list_(span_type))})
    return spark.createDataFrame(table)


def _generate_example(template: str, rng: random.Random) -> tuple[str, list[Span]]:
    prefix, suffix = (["{word}"] * rng.randrange(4) for _ in range(2))
    template = " ".join([*prefix, template, *suffix]) + rng.choice(["", "."])
    text, spans = "", []
    for literal, slot, _, _ in string.Formatter().parse(template):
        text += _fill_cues(literal, rng)
        if slot:
            value = _fill_cues(
                _fill_wildcards(
                    rng.choice((PII_TEMPLATES | NON_PII_TEMPLATES)[slot]), rng
                ),
                rng,
            )
            if slot in PII_TEMPLATES:
                spans.append(
                    (LABEL_ALIASES.get(slot, slot), len(text), len(text) + len(value))
                )
            text += value
    return text, spans


def _fill_cues(text: str, rng: random.Random) -> str:
    """Replace each <class> placeholder with a random word from that class, matching its case."""

    def sample_cue(match: re.Match) -> str:
        word = rng.choice(CUE_CLASSES[match[1].lower()].split())
        return (
            word.upper()
            if match[1].isupper()
            else word.title() if match[1].istitle() else word
        )

    return re.sub(r"<(\w+)>", sample_cue, text)


def _fill_wildcards(template: str, rng: random.Random) -> str:
    def expand_wildcard(match: re.Match) -> str:
        if match[0] == LETTERS_WILDCARD:
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 11)))
        return rng.choice(WILDCARDS[match[0]])

    return re.sub(
        f"[{re.escape(''.join(WILDCARDS) + LETTERS_WILDCARD)}]",
        expand_wildcard,
        template,
    )
