"""Synthetic training data for the PII detector, for corpora without annotations.

Generated identifiers and hard negatives are inserted among words sampled from the corpus.
"""

import random
import string
from collections.abc import Sequence

from lagline.llm.pii_candidates import (
    CARD,
    COMMON_TLDS,
    PII_KEYWORDS,
    EMAIL,
    IP,
    NON_PII_KEYWORDS,
    PHONE,
    Span,
    passes_luhn,
)

# Identifier formats by PII type. Placeholders: # is a digit, N a digit from 2 to 9, O an octet (0-255), H up to
# four hex digits, X eight hex digits, W a word and T a top-level domain.
PII_TEMPLATES = {
    EMAIL: (
        "W@W.T",
        "W.W@W.W.T",
        "W.##@W#.W.T",
        "W [at] W [dot] T",
        "W.W[at]W[dot]T",
        "W(at)W.T",
        "W (at) W (dot) T",
        "W at W dot T",
        "W.W at W dot W dot T",
        "W @ W.T",
        "W [at] W.T",
    ),
    IP: (
        "O.O.O.O",
        "O.O.O.O",
        "192.168.O.O",
        "2001:H:H:H:H:H:H:H",
        "2001:H::H",
        "fe80::H:H:H:H",
    ),
    CARD: (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "37## ###### #####",
        "34##-######-#####",
        "37#############",
        "4###############",
        "5###############",
    ),
    PHONE: (
        "+1 (###) ###-####",
        "+1-N##-###-####",
        "+N# ### #######",
        "+N# # ## ## ## ##",
        "+N##########",
        "(N##) ###-####",
        "N##-###-####",
        "N##.###.####",
        "1-N##-###-####",
        "0# ## ## ## ##",
        "0#.##.##.##.##",
        "0## #### ####",
        "0### #######",
        "00N# ### ######",
    ),
}
# Non-PII values that resemble identifiers: dates, times, amounts, versions, ISBNs, hashes, etc.
HARD_NEGATIVE_TEMPLATES = (
    "19##-0#-1#",
    "20##-0#-2# 1#:##:##",
    "1#.0#.20##",
    "19##-20##",
    "1#:##:##",
    "N ### ###",
    "N#.###.###",
    "N ### ### ###",
    "N###.####",
    "0.##########",
    "N#.######",
    "N.#.####.###",
    "N.N##.9##.7##",
    "978-#-###-#####-#",
    "978##########",
    "N######",
    "N#######",
    "1#########",
    "1############",
    "20############",
    "N####-####",
    "N# N# N# N# N# N# N#",
    "N N# N N## N# N",
    "19## 19## 20## 20##",
    "XXXX",
    "XXXXX",
    "X-H-H-H-X",
    "W at W.W",
    "W at W.T",
    "W#########W",
    "N#######################",
    "W@N.#.#",
    "################",
    "##################",
)
# Non-PII numbers that can only be distinguished from identifiers by the preceding keyword.
REFERENCE_NUMBER_TEMPLATES = (
    "################",
    "####-####-####-####",
    "N##-###-####",
    "###############",
    "N.#.#.O",
)
# Digit sequences that count as phone numbers only when preceded by a phone keyword.
KEYWORD_PHONE_TEMPLATES = (
    "N#########",
    "0##########",
    "N## ### ###",
    "N##-####",
    "N # # # # # # # # #",
)
# A number that fails the Luhn check is labelled as a card only when preceded by a card keyword.
_CARD_TYPO_RATE = 0.3


def generate_annotated_line(
    context_words: Sequence[str], rng: random.Random
) -> tuple[str, list[Span]]:
    """Return a line mixing ``context_words`` with one to three identifiers or hard negatives, and its PII spans."""
    line, spans = "", []
    for _ in range(rng.randint(1, 3)):
        pii_type, keyword_prefix, text = _generate_identifier(rng)
        leading_words = (
            rng.choices(context_words, k=rng.choice((0, 1, 3, 4, 6)))
            if context_words
            else []
        )
        opening, closing = rng.choice(
            [("", "")] * 6 + [("", "."), ("", ","), ("", "!"), ('"', '"'), ("<", ">")]
        )
        line += "".join(f"{word} " for word in leading_words) + keyword_prefix + opening
        if pii_type is not None:
            spans.append(Span(pii_type, len(line), len(line) + len(text)))
        line += f"{text}{closing} "
    return (line + " ".join(context_words[: rng.randint(0, 2)])).rstrip(), spans


def _generate_identifier(rng: random.Random) -> tuple[int | None, str, str]:
    """Return a random identifier's PII type (None for a hard negative), keyword prefix and text."""
    draw = rng.random()
    if draw < 0.5:
        pii_type = rng.choice(list(PII_TEMPLATES))
        templates, keywords, keyword_rate = (
            PII_TEMPLATES[pii_type],
            PII_KEYWORDS[pii_type],
            0.4,
        )
    elif draw < 0.55:
        pii_type, templates, keywords, keyword_rate = (
            PHONE,
            KEYWORD_PHONE_TEMPLATES,
            PII_KEYWORDS[PHONE],
            1,
        )
    elif draw < 0.65:
        pii_type, templates, keywords, keyword_rate = (
            None,
            REFERENCE_NUMBER_TEMPLATES,
            NON_PII_KEYWORDS,
            1,
        )
    else:
        pii_type, templates, keywords, keyword_rate = (
            None,
            HARD_NEGATIVE_TEMPLATES,
            NON_PII_KEYWORDS,
            0.2,
        )
    text = "".join(_fill_placeholder(symbol, rng) for symbol in rng.choice(templates))
    prefix = (
        rng.choice(keywords) + rng.choice((" ", ": ", " is ", " no. "))
        if rng.random() < keyword_rate
        else ""
    )
    if pii_type == CARD and not (prefix and rng.random() < _CARD_TYPO_RATE):
        digits = "".join(filter(str.isdigit, text[:-1]))
        text = text[:-1] + next(
            check_digit
            for check_digit in string.digits
            if passes_luhn(digits + check_digit)
        )
    return pii_type, prefix, text


def _fill_placeholder(symbol: str, rng: random.Random) -> str:
    match symbol:
        case "#":
            return str(rng.randint(0, 9))
        case "N":
            return str(rng.randint(2, 9))
        case "O":
            return str(rng.randint(0, 255))
        case "H":
            return f"{rng.getrandbits(16):x}"
        case "X":
            return f"{rng.getrandbits(32):08x}"
        case "W":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        case "T":
            return rng.choice(COMMON_TLDS)
    return symbol
