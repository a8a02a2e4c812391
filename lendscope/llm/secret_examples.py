"""Stretches of real texts with drawn secrets and ordinary values written into them, to train the secret tagger."""

from __future__ import annotations

import random
import string
import zlib

from lendscope.llm.secret_features import CREDENTIAL_NAMES

# Code points kept on either side of the value.
SIDE = 160
# Secrets, and as many ordinary values, drawn for each text.
DRAWS = 3
_ALPHABETS = [string.ascii_letters, string.ascii_letters + string.digits, string.hexdigits[:16], string.digits + "ABCDEF", string.ascii_uppercase + string.digits,
              string.ascii_lowercase + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "_-"]
_GIVES = [" = ", "=", ": ", ":", " is ", " "]
_QUOTES = ["", "", '"', "'"]
_AFTER = ["", "", ".", ","]

Example = tuple[str, tuple[int, int] | None, int]


def _run(draw: random.Random, alphabet: str, low: int, high: int) -> str:
    return "".join(draw.choices(alphabet, k=draw.randint(low, high)))


def _secret(draw: random.Random, words: list[str]) -> tuple[str, bool]:
    """A drawn secret, and whether it is told by its form alone."""
    form = draw.randrange(5)
    if form == 0:
        return draw.choice(words)[:10] + _run(draw, string.digits, 1, 4) + _run(draw, string.ascii_lowercase, 0, 3), False
    if form == 1:
        return _run(draw, string.ascii_letters, 10, 32), False
    if form == 2:
        return _run(draw, string.ascii_lowercase, 2, 4) + draw.choice("_-") + _run(draw, _ALPHABETS[1], 20, 44), True
    alphabet = draw.choice(_ALPHABETS[1:])
    return (_run(draw, alphabet, 8, 20), False) if form == 3 else (_run(draw, alphabet, 24, 64), True)


def _ordinary(draw: random.Random, words: list[str]) -> str:
    """A drawn value that is no secret: a word, number, date, address, host, version or path."""
    number = draw.randrange
    return draw.choice([
        draw.choice(words), draw.choice(words), draw.choice(words) + str(number(100)), str(number(10 ** number(1, 17))),
        f"{number(1950, 2050)}-{number(1, 13):02}-{number(1, 29):02}", f"{number(1950, 2050)}-{number(1, 13):02}-{number(1, 29):02}T{number(24):02}:{number(60):02}:00",
        ".".join(str(number(256)) for _ in range(4)), f"{draw.choice(words)}{number(10)}.{draw.choice(words)}.com", f"v{number(20)}.{number(20)}.{number(20)}",
        "/".join(["", *draw.choices(words, k=3)]), "_".join(draw.choices(words, k=3)), "-".join(draw.choices(words, k=3)),
    ])


def training_texts(text: str) -> list[Example]:
    """Up to ``2 * DRAWS + 2`` stretches of a text: as it is, around its first assignment, and with drawn values.

    Half of the drawn values are secrets.  Each stretch comes with the place of its drawn
    secret, if any, and the place to look at.  The draws depend on the text alone.
    """
    draw = random.Random(zlib.crc32(text.encode()))
    made: list[Example] = []
    given = text.find("=")
    if given >= 0:
        low = max(0, given - SIDE)
        made.append((text[low:given + SIDE], None, given - low))
    for number in range(DRAWS):
        at = draw.randrange(len(text) + 1)
        while 0 < at < len(text) and not text[at - 1].isspace():
            at -= 1
        # Some of the drawn values stand at the start of a text.
        left, right = text[max(0, at - SIDE):at] if draw.random() < 0.8 else "", text[at:at + SIDE]
        words = [word for word in (left + right).split() if word.isalpha()] or ["word"]
        if not number:
            made.append((left + right, None, len(left)))

        secret, plain_sight = _secret(draw, words)
        name = draw.choice(words) if plain_sight and draw.random() < 0.5 else _name(draw, words)
        quote = draw.choice(_QUOTES)
        before = f"{left}{name}{draw.choice(_GIVES[:5])}{quote}"
        made.append((f"{before}{secret}{quote}{draw.choice(_AFTER)} {right}", (len(before), len(before) + len(secret)), len(before)))

        credential = draw.random() < 0.3
        value = draw.choice(words) if credential else _ordinary(draw, words)
        name = _name(draw, words) if credential else draw.choice(words)
        quote = draw.choice(_QUOTES)
        before = f"{left}{name}{draw.choice(_GIVES)}{quote}"
        made.append((f"{before}{value}{quote}{draw.choice(_AFTER)} {right}", None, len(before)))
    return made


def _name(draw: random.Random, words: list[str]) -> str:
    name = draw.choice(CREDENTIAL_NAMES)
    name = f"{draw.choice(words)}_{name}" if draw.random() < 0.3 else name
    return draw.choice([name, name, name.upper(), name.capitalize()])
