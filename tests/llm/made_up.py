"""Invented texts with all the oddities that the text operators have to stand."""

from __future__ import annotations

import random
import re

SPACES = r"[^\x20\x09-\x0D]+"


def words_of(text, pattern=SPACES, lower=True):
    """Plain word splitting, to compare with."""
    text = text or ""
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text) if lower else text)


def made_up_texts() -> dict[int, str | None]:
    """Invented texts: copies, near copies, repeats, very long, very short, empty and NULL ones."""
    draw = random.Random(5)
    vocabulary = ["the", "of", "été", "Straße", "x1", "ñandú", "日本", *(f"w{i}" for i in range(300))]
    texts = {i: " ".join(draw.choices(vocabulary, k=draw.randint(4, 160))) for i in range(60)}
    for i in range(60, 90):      # near copies of a few texts, changed in zero to four words
        words = texts[i % 7].split(" ")
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(len(words))] = "changed"
        texts[i] = " ".join(words)
    texts |= {90: None, 91: "", 92: " \n\t ", 93: "one", 94: "One", 95: "a b a b a b a b", 96: "l1 x\n\nl1 x\n y\nl1 x",
              97: " ".join(draw.choices(vocabulary, k=60_000)), 98: "*** | 12 34", 99: texts[3].upper()}
    return texts
