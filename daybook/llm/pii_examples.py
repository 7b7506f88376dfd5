"""Generate synthetic training examples for the PII tagger when no labelled data is available.

Corpus passages provide the non-PII background text. Synthetic entities are injected into them, both with
a cue such as a title and without one, alongside hard negatives. A repeated name can then be distinguished
from other capitalised words only through its skip edge, which is what the model has to learn.
"""

import random
import re
import string
from collections.abc import Sequence

from daybook.llm.pii_patterns import Span

# Placeholders: `#` is a digit, `x` a hex digit, `X` an uppercase letter or digit, `?` any letter or digit,
# `~` a synthetic word and `^` a capitalised synthetic word.
FORMATS = {
    "name": ["^", "^", "^ ^", "^ ^", "^ ^", "^-^"],
    "secret": [
        "x" * 18,
        "x" * 24,
        "x" * 32,
        "x" * 40,
        "x" * 64,
        "X" * 40,
        "AKIA" + "X" * 16,
        "?" * 24,
        "?" * 40,
    ],
    "account": [
        "#" * 15,
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "###-##-####",
        "DE" + "#" * 20,
    ],
    "contact": [
        "~@~.com",
        "~.##@~#.~.org",
        "~ [at] ~ [dot] com",
        "~(at)~.net",
        "+# (###) ###-####",
        "+## ## #######",
        "(###) ###-####",
        "###-###-####",
        "1##.##.#.1##",
        "##.1##.1##.##",
    ],
}
# Values that cannot be identified by format alone, and count as PII only after a cue.
AMBIGUOUS_FORMATS = {
    "name": FORMATS["name"],
    "secret": ["~##", "^####"],
    "account": ["#" * 8],
    "contact": ["#" * 10],
}

# Context phrases that introduce an entity in English, German, French and Spanish.
CUES = {
    "name": (
        "Mr. |Mr |Mrs. |Ms. |Dr. |Dr |Prof. |Dear |My name is |her name is |his name is |Name: |Regards,\n|"
        "signed by |Herr |Frau |ich heiße |Monsieur |Madame |Mme |je m'appelle |Sr. |Sra. |Señor |me llamo "
    ).split("|"),
    "secret": (
        'password=|password: |my password is |token = "|token: |api_key=|secret: |Passwort: |contraseña: '
    ).split("|"),
    "account": "account |account number |card: |customer no. |passport |Konto |compte |cuenta ".split(
        "|"
    ),
    "contact": "Tel. |phone: |call |mobile |fax: |Telefon: |téléphone : |teléfono: ".split(
        "|"
    ),
}
NON_PII_FORMATS = [
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "#.#",
        "#.#.#",
        "##.##",
        "#,###",
        "##%",
        "##:##",
        "v#.##",
        "##-##",
    ),
    *(
        "20##-0#-1#",
        "##/##/####",
        "9##.#.#.##",
        "#### ####",
        "### ### ###",
        "~#",
        "~~~~~",
        "^~~~~",
        "~.com",
    ),
]
ENDINGS = [
    " ~ ",
    " ~ ",
    " ~ ",
    " ~ ",
    " ~ ",
    ", ",
    ". ",
    ". ",
    ".\n",
    "\n",
    '" ',
    "! ",
    ") ",
    " | ",
]
SYLLABLES = "a be chi do el fa gor han is jo ka lin mu nor o pe qui ros sten tu vé wa yu zü".split()
ALPHABETS = {
    "#": string.digits,
    "x": string.digits + "abcdef",
    "X": string.ascii_uppercase + "234567",
    "?": string.ascii_letters + string.digits,
}

# Corpus words that could be unlabelled PII are excluded from the background text.
POSSIBLE_PII_PATTERN = re.compile(r"[0-9@=]|AKIA")

Part = tuple[str, str | None]


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate `count` (text, spans) examples, using each passage at most once and synthetic filler for the rest."""
    chance = random.Random(seed)
    backgrounds = [
        *passages[:count],
        *(_generate_filler(chance) for _ in range(count - len(passages))),
    ]
    chance.shuffle(backgrounds)
    return [_generate_example(background, chance) for background in backgrounds]


def _generate_example(background: str, chance: random.Random) -> tuple[str, list[Span]]:
    background = background.upper() if chance.random() < 0.05 else background
    phrases = [
        [(word, None)]
        for word in re.findall(r"\S+\s", background + " ")
        if not POSSIBLE_PII_PATTERN.search(word)
    ]
    for _ in range(chance.randint(1, 3)):
        for phrase in chance.choice(
            [
                _generate_distinctive_value,
                _generate_cued_value,
                _generate_cued_value,
                _generate_hard_negatives,
                _generate_hard_negatives,
            ]
        )(chance):
            ending = _fill_template(chance.choice(ENDINGS), chance)
            phrases.insert(
                chance.choice([0, len(phrases), *range(len(phrases))]),
                [*phrase, (ending, None)],
            )
    text, spans = "", []
    for part, kind in (part for phrase in phrases for part in phrase):
        spans += [(kind, len(text), len(text) + len(part))] if kind else []
        text += part
    return text, spans


def _generate_distinctive_value(chance: random.Random) -> list[list[Part]]:
    kind = chance.choice(["secret", "account", "contact"])
    cue = chance.choice(CUES[kind]) if chance.random() < 0.3 else ""
    return [[(cue, None), (_fill_template(chance.choice(FORMATS[kind]), chance), kind)]]


def _generate_cued_value(chance: random.Random) -> list[list[Part]]:
    kind = chance.choice(["name", "name", *AMBIGUOUS_FORMATS])
    value = _fill_template(chance.choice(AMBIGUOUS_FORMATS[kind]), chance)
    variants = [value, value, *value.split(), value.upper()]
    mentions = [
        [(chance.choice(variants), kind)] for _ in range(chance.choice([0, 1, 1, 2, 4]))
    ]
    return [[(chance.choice(CUES[kind]), None), (value, kind)], *mentions]


def _generate_hard_negatives(chance: random.Random) -> list[list[Part]]:
    """Generate non-PII phrases: mentions without a cue, a cue word without an entity, a heading and numbers."""
    uncued = [phrase[-1][0] for phrase in _generate_cued_value(chance)]
    cue = chance.choice(chance.choice(list(CUES.values())))
    cue_without_entity = chance.choice(re.findall(r"\w+", cue)) + _fill_template(
        " ~", chance
    )
    uncued[0] = (
        chance.choice(["", "", "is ", "by ", "in ", "the ", "it is ", "number "])
        + uncued[0]
    )
    numbers = [_fill_template(chance.choice(NON_PII_FORMATS), chance) for _ in range(2)]
    heading = " ".join(
        chance.choices(_fill_template("^ ^ ^", chance).split(), k=chance.randint(1, 8))
    )
    return [[(text, None)] for text in [*uncued, cue_without_entity, heading, *numbers]]


def _generate_filler(chance: random.Random) -> str:
    sentences = (
        "^" + " ~" * chance.randint(0, 12) + chance.choice([". ", ".\n", "? "])
        for _ in range(6)
    )
    return _fill_template("".join(sentences), chance)


def _fill_template(template: str, chance: random.Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char in "~^":
            word = "".join(
                chance.choices(SYLLABLES, k=chance.randint(1 + (char == "^"), 4))
            )
            return word.capitalize() if char == "^" else word
        return chance.choice(ALPHABETS.get(char, char))

    return "".join(map(expand_placeholder, template))
