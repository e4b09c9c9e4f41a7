"""Made-up sentences with credentials, and with harmless words that look technical.

Nothing here is a real credential: the characters are drawn at random each time from a
fixed seed, so no secret is stored in this file either.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

_LETTERS = string.ascii_letters + string.digits
#: Characters, least and greatest length of the random part, and what may stand before it.
SECRETS = [
    (_LETTERS, 20, 64, ("", "", "key-", "pk_", "tok_", "live_", "app-", "SG.")),
    (_LETTERS + "+/", 32, 88, ("",)),
    (_LETTERS + "-_", 24, 80, ("", "v1.", "ya.")),
    (string.ascii_lowercase + string.digits, 20, 48, ("", "id_", "s.", "dop_v1_")),
    (string.ascii_uppercase + string.digits, 20, 40, ("", "KEY", "AC")),
]
#: Harmless words; 9 stands for a random digit, a and A for a random letter.
HARMLESS = """
99 999 9,999.99 2099-99-99 99:99 v9.99.9 +99-999-9999 99% 9th aaa.99@example.com aaaaa_aa9@mail9.example.org
https://www.example.com/aaaaa/aaaaaa-aaaa-99 http://example.org/aaaaa?id=9999 www.example.net/Aaaaaa_Aaaaaa
IMG_99999999_999999.jpg report-2099-final.pdf getUserNameById(9) readAllLinesFromFile parse_input_file_9 AA-9999A
ISBN 999-9-99-999999-9 a99bf9c #999999 Aaaaaaaaaaaaaaaaaaaa aaaaaaaaaaaaaaaaaaaaaaaaaa AAAAAAAAAAAAAAAA aaaaaa***
aaaaa### aaaa&&& | -- = : "aaaaaa" (aaaa) 999999999999999999 aaaaaa.aaaaa.aaaaaaaa.Aaaaaaa /usr/lib/aaaaa9/aaaaaa.so
99a99c99-9a9f-499b-a999-99999c99a999 Aaaaaaa-Aaaaaaaaaaa-Aaaaaaaaa H2O COVID-99 MP9 covid99vaccine aaaaaa99
""".split()
PLACES = """
the new key is {} and it works
use {} to log in
I pasted {} here by mistake
export SERVICE_KEY={}
Authorization: Bearer {}
"key": "{}",
login: {} please
the secret {} was sent
mein Schlüssel ist {} bitte löschen
la clé {} pour le serveur
la clave es {} para entrar
{}
""".strip().split("\n")
_FILLER = "the river and Stone, of glass. in paper An orange was Window, to candle garden; silver by morning letter. bridge".split()


def _shaped(draw: random.Random, word: str) -> str:
    kinds = {"9": string.digits, "a": string.ascii_lowercase, "A": string.ascii_uppercase}
    return "".join(draw.choice(kinds.get(c, c)) for c in word)


def examples(count: int, reach: int, seed: int = 1) -> Iterator[tuple[list[str], int | None]]:
    """``count`` rows of 2 * ``reach`` + 1 words with the place of the credential, None in every second row."""
    draw = random.Random(seed)
    for i in range(count):
        if i % 2:
            word = _shaped(draw, draw.choice(HARMLESS))
        else:
            characters, least, most, starts = draw.choice(SECRETS)
            word = draw.choice(starts) + "".join(draw.choices(characters, k=draw.randint(least, most)))
        if draw.random() < 0.3:
            word = draw.choice(["{}.", "{},", '"{}"', "({})", "`{}`", "{}***"]).format(word)
        place = draw.choice(PLACES).split()
        at = next(j for j, part in enumerate(place) if "{}" in part)
        place[at] = place[at].replace("{}", word)
        before = draw.randint(0, 2 * reach + 1 - len(place))
        words = [draw.choice(_FILLER) if draw.random() < 0.9 else _shaped(draw, draw.choice(HARMLESS)) for _ in range(2 * reach + 1)]
        words[before : before + len(place)] = place
        yield words, None if i % 2 else before + at
