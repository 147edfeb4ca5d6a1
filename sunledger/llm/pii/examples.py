"""Synthetic training examples for the tagger when no annotated data is available. All people and numbers are fake.

Names and ordinary words are generated from the same syllables, so the model can only learn from token shape, context
and repetition.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from random import Random

from sunledger.llm.pii.vocabulary import WORD_CLASSES

Span = tuple[str, int, int]

# Template syntax: `{slot}` is a generated word, `#` is a random digit, and `[kind|...]` marks a labeled span.
_INTRODUCTION_TEMPLATES = (
    "{Title}. [name|{Surname}]",
    "{Title} [name|{Surname}]",
    "{Title}. [name|{Forename} {Surname}]",
    "{Title} [name|{Initial}. {Surname}]",
    "[name|{Given} {Surname}]",
    "[name|{Given} {Initial}. {Surname}]",
    "[name|{Given} {Surname}-{Word}]",
    "{naming} [name|{Forename} {Surname}]",
    "{Naming} [name|{Surname}],",
    "{Naming}: [name|{Forename} {Surname}]",
    "{Naming},\n[name|{Forename} {Surname}]",
    "name is [name|{Forename} {Surname}]",
)
_MENTION_TEMPLATES = (
    "[name|{Surname}]",
    "[name|{Surname}]",
    "[name|{Surname}]'s",
    "[name|{SURNAME}]",
)
_DETAIL_TEMPLATES = (
    "{login}: [handle|{user}]",
    "{Login} is [handle|{user}] {word} {word} {word} {word} [handle|{user}]",
    "{word} @[handle|{user}]",
    "{Numbering}: [number|###-##-####]",
    "{numbering} [number|###-###-####]",
    "{numbering} ([number|###) ###-####]",
    "{numbering} {filler} [number|### ### ####]",
    "{numbering} number is [number|#########]",
    "{Numbering} {filler}. [number|{Initial}########]",
    "{numbering}: [number|########]",
    "{birth} {filler} [birthdate|## {Month} ####]",
    "{birth} [birthdate|##.##.####]",
    "{Birth}: [birthdate|####-##-##]",
    "{birth} {filler} [birthdate|##/##/####]",
    "{dwelling} {filler} [address|## {Word} {Street}]",
    "{Dwelling}: [address|#### {Word} {Word} {Street}]",
    "[address|### {Word} {Street}]",
    "[address|# {Word} {Street}]",
)
# Text that looks like PII but is not.
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "{Topic}",
        "{Topic}'s",
        "{TOPIC}",
        "{Topic} {Word}",
        "{Topic}" + " {Topic}" * 6,
        "{Filler} {Filler} {Filler}",
    ),
    *(
        "{Word} {Word} {Word}",
        "{Word}: {Word}",
        "{Word}-{Word}",
        "{Word}, {Word}",
        "{Common} {Word}",
    ),
    "{Word},\n{Word}",
    *(
        "{Initial}",
        "{Initial}. {Word}",
        "{Initial} {Word}",
        "{TOPIC} {TOPIC}-{TOPIC} #.#",
        "| {Word} | {word}! {Word}",
    ),
    *(
        "##",
        "###",
        "####",
        "########",
        "#.#",
        "###.##.###.#",
        "####-##-##",
        "## {Month} ####",
        "##/##/####",
    ),
    *(
        "{filler} ####",
        "{filler} ###-####",
        "## {Word}",
        "### ###",
        "{word} (####) {word}",
        "+# (###) ###-####",
    ),
    *(
        "{word}##",
        "{word}_{word}",
        '{word} = "#{word}##{word}#"',
        "{word}.##@{word}#.{word}.{word}",
        "{Initial}####",
    ),
    *(
        "{naming} {word}. {Word}",
        "{naming}. {Word}",
        "{naming} {Common}",
        "{numbering} {word} {Word}",
        "{Street}",
    ),
)
_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe ri so tu va wen xi yor zan él ö".split()
)


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate `count` texts with labeled spans. Two thirds introduce a person, who may also appear without a cue."""
    rng = Random(seed)
    return [_generate_example(rng, personal=i % 3 > 0) for i in range(count)]


def _generate_example(rng: Random, personal: bool) -> tuple[str, list[Span]]:
    phrases = (
        rng.choices(_HARD_NEGATIVE_TEMPLATES, k=6)
        + ["{Topic}"] * rng.choice([0, 0, 2, 6])
        + ["{word}"] * 2
    )
    if personal:
        phrases += [
            rng.choice(_INTRODUCTION_TEMPLATES),
            *rng.choices(_MENTION_TEMPLATES, k=rng.choice([0, 1, 2, 4])),
        ]
        phrases += rng.choices(_DETAIL_TEMPLATES, k=2)
    rng.shuffle(phrases)
    template = "".join(_generate_sentence(rng, phrase) for phrase in phrases)
    slot_generators = _build_slot_generators(rng)

    def fill_slot(match: re.Match) -> str:
        if match[1] is None:
            return str(rng.randrange(10))
        word = slot_generators[match[1].lower()]()
        return (
            word.upper()
            if match[1].isupper()
            else word.capitalize() if match[1].istitle() else word
        )

    text, spans = "", []
    for prefix, kind, span_text in re.findall(
        r"([^[]*)(?:\[(\w+)\|([^]]*)\])?", re.sub(r"\{(\w+)\}|#", fill_slot, template)
    ):
        text += prefix + span_text
        if kind:
            spans.append((kind, len(text) - len(span_text), len(text)))
    return text, spans


def _generate_sentence(rng: Random, phrase: str) -> str:
    def sample_slots(count: int) -> list[str]:
        return rng.choices(
            ["{word}", "{common}", "{filler}", "{word},"], [6, 3, 1, 1], k=count
        )

    prefix = [
        rng.choice(["{Word}", "{Word}", "{Common}"]),
        *sample_slots(rng.randint(0, 4)),
    ] * (rng.random() < 0.7)
    suffix = sample_slots(rng.choice([0, 2, 3, 4]))
    return " ".join([*prefix, phrase, *suffix]).rstrip(",") + rng.choice(
        [". ", ". ", ". ", ".\n", "\n"]
    )


def _build_slot_generators(rng: Random) -> dict[str, Callable[[], str]]:
    """Return a value generator for each slot. The person's name, username and topic are fixed within one text."""

    def generate_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    forename = rng.choice([generate_word(), rng.choice(WORD_CLASSES["given"])])
    surname = generate_word()
    topic = generate_word()
    username = generate_word() + rng.choice(
        [f"_{generate_word()}", str(rng.randrange(100))]
    )
    vocabulary_slots = {
        name: lambda words=words: rng.choice(words)
        for name, words in WORD_CLASSES.items()
    }
    fixed_slots = {
        "forename": lambda: forename,
        "surname": lambda: surname,
        "topic": lambda: topic,
        "user": lambda: username,
    }
    return {
        **vocabulary_slots,
        **fixed_slots,
        "word": generate_word,
        "initial": lambda: generate_word()[0],
    }
