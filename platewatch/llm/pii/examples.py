"""Generates training data for unlabelled corpora by injecting synthetic mentions into texts assumed to be PII-free.

The background texts teach the CRF what the corpus's own words and numbers look like. The mentions teach it the English
context cues for each PII kind, some Chinese, Arabic and Hindi cues for names, and that a name remains a name after it
has been introduced, regardless of capitalisation.
"""

import random
import re
import string
from collections.abc import Sequence
from itertools import chain, filterfalse, islice, repeat
from typing import NamedTuple

from platewatch.llm.pii.patterns import Span
from platewatch.llm.pii.tagger import Example

# Templates with a name cue, templates without one, and templates with cues for the other PII kinds.
INTRODUCTION_TEMPLATES = (
    "Mr. {surname} called.",
    "Mrs. {name} agreed.",
    "Ms. {surname} wrote back.",
    "Dr. {name} is in.",
    "Ask Dr. {surname} about it.",
    "Prof. {surname} spoke.",
    "Dear {name},",
    "My name is {name}.",
    "Name: {name}",
    "Please contact {name} today.",
    "Signed by {name}.",
    "Regards, {name}",
)
LATER_MENTION_TEMPLATES = (
    "{word} was there.",
    "{word} came later.",
    "We saw {word} again.",
    "It is about {word}, as before.",
    "They left {word} in the spring.",
    "Just ask {word} about it.",
)
DETAIL_TEMPLATES = (
    "She lives at {street}.",
    "Address: {street}",
    "Send it to {street} by noon.",
    "SSN: {identifier}",
    "Passport number {identifier} expired.",
    "His account number is {identifier}.",
    "Customer ID {identifier} is on file.",
    "password: {secret}",
    'api_key = "{secret}"',
    'token = "{secret}"',
    "secret={secret}",
    "Authorization: Bearer {secret}",
)
PASSWORD_TEMPLATES = (
    "password: {password}",
    "My password is {password}.",
    "passwd={password}",
    'secret = "{password}"',
)
# Hard negatives: templates that resemble the above but contain no PII.
NEGATIVE_TEMPLATES = (
    "It sold {number} copies in {year}.",
    "See page {number} of Chapter {digit}.",
    "Version {digit}.{digit} came out on {year}-0{digit}-1{digit}.",
    "The {place} Times opened in New {place}.",
    "Fixed in commit {digest}.",
    "checksum {digest}",
    "{heading}",
    "{stutter}",
)
# Templates in which a cue is followed by non-PII words.
FALSE_CUE_TEMPLATES = (
    "Please contact us today.",
    "Please contact the {plain} office.",
    "The name of the {plain} is long.",
    "My name is not on the list.",
    "It was signed by the {plain} board.",
    "Reset your password before the {plain} ends.",
    "The password is too short.",
    "It is no secret that {plain} sells.",
    "She lives at home.",
    "Send it to the {plain} desk.",
)
STREET_SUFFIXES = ("Street", "Road", "Avenue", "Lane", "Drive", "Boulevard")
STREET_PREFIXES = ("rue de la", "rue du", "avenue des", "calle de", "via della")
SURNAME_PARTICLES = ("van der", "van", "von", "de la", "de", "da", "bin")


class Script(NamedTuple):
    """A writing system and its name templates. ``syllable`` holds one alphabet per character position in a syllable."""

    syllable: Sequence[str]
    is_spaced: bool
    introductions: Sequence[str]
    later_mentions: Sequence[str]


UNCASED_SCRIPTS = (
    Script(
        ("".join(map(chr, range(0x4E00, 0x9FA6))),),
        False,
        ("我叫{name}。", "我的名字是{name}。", "姓名：{name}", "请联系{name}。"),
        ("{word}也在那里。", "我们又见到{word}了。"),
    ),
    Script(
        ("بتجحخدرزسشصطعفقكلمنه", "اويمدرل"),
        True,
        ("اسمي {name}.", "الاسم: {name}", "اتصل السيد {name} اليوم."),
        ("كان {word} هناك.", "رأينا {word} مرة أخرى."),
    ),
    Script(
        ("कगचजतदनपबमयरलवशसह", "ािीुूेो्"),
        True,
        ("मेरा नाम {name} है।", "नाम: {name}", "श्री {name} ने फोन किया।"),
        ("{word} वहाँ था।", "हमने {word} को फिर देखा।"),
    ),
)

_PLACEHOLDER = re.compile(r"\{(\w+)\}")
_CODE = re.compile(r"[0-9][A-Za-z0-9-]{7}")
_SENTENCE_BOUNDARY = re.compile(r"(?<=[.!?] )|(?<=\n)")

# Text segments, each paired with its PII kind or None.
Phrase = list[tuple[str, str | None]]


def generate_synthetic_examples(
    background_texts: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` examples, using each background text once. Any further examples contain only mentions.

    Texts containing a long number or code are skipped, since it may be unlabelled PII.
    """
    rng = random.Random(seed)
    backgrounds = chain(filterfalse(_CODE.search, background_texts), repeat(""))
    return [
        _inject_mentions(background, rng) for background in islice(backgrounds, count)
    ]


def _generate_cased_mentions(rng: random.Random) -> list[Phrase]:
    surname, place = _word(rng), _word(rng)
    phrases = [
        _fill_template(rng.choice(group), surname, rng)
        for group in (INTRODUCTION_TEMPLATES, DETAIL_TEMPLATES, NEGATIVE_TEMPLATES)
    ]
    # Names and non-names share the same templates, so only the skip edges can distinguish them.
    for word, kind in ((surname, "person"), (place, None), (_word(rng), None)):
        for _ in range(rng.randint(1, 3)):
            variant = rng.choice(
                [word] * 6 + [word.upper(), f"{word}s"] + [word.lower()] * 2
            )
            phrases.append(
                _fill_template(
                    rng.choice(LATER_MENTION_TEMPLATES),
                    surname,
                    rng,
                    word=(variant, kind),
                )
            )
    return phrases


def _generate_lowercase_mentions(rng: random.Random) -> list[Phrase]:
    lowercase_all = rng.random() < 0.5
    phrases = _generate_cased_mentions(rng)
    # Odd-indexed segments are placeholder values.
    return [
        [
            (segment.lower() if lowercase_all or i % 2 else segment, kind)
            for i, (segment, kind) in enumerate(phrase)
        ]
        for phrase in phrases
    ]


def _generate_uncased_mentions(rng: random.Random) -> list[Phrase]:
    script = rng.choice(UNCASED_SCRIPTS)
    if rng.random() < 0.3:
        script = script._replace(
            introductions=INTRODUCTION_TEMPLATES, later_mentions=LATER_MENTION_TEMPLATES
        )

    def random_word(n_syllables: int) -> str:
        return "".join(
            rng.choice(letters)
            for _ in range(n_syllables)
            for letters in script.syllable
        )

    first_name, surname, place = (random_word(rng.randint(2, 3)) for _ in range(3))
    name = f"{first_name} {surname}" if script.is_spaced else surname
    phrases = [
        _fill_template(
            rng.choice(script.introductions), surname, rng, name=(name, "person")
        )
    ]
    for word in ((surname, "person"), (place, None)):
        for _ in range(rng.randint(1, 3)):
            phrases.append(
                _fill_template(
                    rng.choice(script.later_mentions), surname, rng, word=word
                )
            )
    return phrases


def _inject_mentions(background: str, rng: random.Random) -> Example:
    phrases = [
        *_generate_cased_mentions(rng),
        *_generate_lowercase_mentions(rng),
        *_generate_uncased_mentions(rng),
    ]
    phrases.append(
        _fill_template(
            rng.choice(rng.choice([PASSWORD_TEMPLATES, FALSE_CUE_TEMPLATES])), "", rng
        )
    )

    sentences = [
        [(sentence, None)] for sentence in _SENTENCE_BOUNDARY.split(f"{background}\n")
    ]
    for phrase in phrases:
        sentences.insert(
            rng.randint(0, len(sentences)), [*phrase, (rng.choice("  \n"), None)]
        )
    text, spans = "", []
    for segment, kind in (segment for sentence in sentences for segment in sentence):
        spans += [Span(kind, len(text), len(text) + len(segment))] if kind else []
        text += segment
    return Example(text, spans)


def _fill_template(
    template: str, surname: str, rng: random.Random, **overrides: tuple[str, str | None]
) -> Phrase:
    def random_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    def random_identifier(pattern: str) -> str:
        return "".join(
            rng.choice(
                {"9": string.digits, "A": string.ascii_uppercase}.get(char, char)
            )
            for char in pattern
        )

    def random_name() -> str:
        particle = f"{rng.choice(SURNAME_PARTICLES)} " if rng.random() < 0.25 else ""
        return f"{_word(rng)} {particle}{surname}"

    def random_address() -> str:
        streets = [f"{_word(rng)} {rng.choice(STREET_SUFFIXES)}"] * 2 + [
            f"{rng.choice(STREET_PREFIXES)} {_word(rng)}"
        ]
        return f"{rng.randint(1, 999)} {rng.choice(streets)}"

    hex_digits = "0123456789abcdef"
    alphanumerics = string.ascii_letters + string.digits
    generators = {
        "surname": lambda: (surname, "person"),
        "name": lambda: (random_name(), "person"),
        "street": lambda: (random_address(), "address"),
        "identifier": lambda: (
            random_identifier(rng.choice(["999-99-9999", "A99999999", "9999999999"])),
            "identifier",
        ),
        "secret": lambda: (
            random_string(rng.choice([hex_digits, alphanumerics]), rng.randint(16, 48)),
            "secret",
        ),
        "password": lambda: ((_word(rng) + _word(rng)).lower(), "secret"),
        "plain": lambda: (_word(rng).lower(), None),
        "digest": lambda: (random_string(hex_digits, rng.choice([8, 32, 40])), None),
        "place": lambda: (_word(rng), None),
        "heading": lambda: (
            rng.choice([str, str.upper])(" ".join(_word(rng) for _ in range(7))),
            None,
        ),
        "stutter": lambda: (" ".join([_word(rng)] * rng.randint(2, 12)), None),
        "number": lambda: (str(rng.randint(1, 10 ** rng.randint(1, 7))), None),
        "year": lambda: (str(rng.randint(1900, 2030)), None),
        "digit": lambda: (str(rng.randint(1, 9)), None),
    }
    parts = _PLACEHOLDER.split(template)
    return [
        (overrides.get(part) or generators[part]()) if i % 2 else (part, None)
        for i, part in enumerate(parts)
    ]


def _word(rng: random.Random) -> str:
    syllables = (
        rng.choice("bcdfghklmnprstvwz") + rng.choice("aeiou")
        for _ in range(rng.randint(1, 4))
    )
    return ("".join(syllables) + rng.choice(["", "n", "r", "ll", "rt"])).capitalize()
