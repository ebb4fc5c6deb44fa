"""Generate training examples for an unlabelled corpus by inserting synthetic entities into its passages."""

from __future__ import annotations

import random
import re
from collections.abc import Mapping, Sequence

from morrowcast.llm.segments import letters_to_digits, luhn_sum
from morrowcast.llm.semi_markov import Example
from morrowcast.llm.word_classes import GIVEN_NAMES, MONTHS, STREETS, TITLES

# Templates for the common formats of each kind. Angle brackets delimit the entity. "#" is a digit, "%" a
# number up to 255, "{w}" a word, "{W}" a capitalised word, "{K}" a country code, and "{G}", "{M}", "{S}" and
# "{T}" are a given name, a month, a street type and an honorific.
FORMATS = {
    "email": (
        "<{w}@{w}.com>",
        "<{w}.{w}@{w}.org>",
        "<{w}.##@{w}#.{w}.com>",
        "<{w}_{w}##@{w}.net>",
        "<{w}###@{w}.{w}>",
        "<{w} [at] {w} [dot] com>",
        "<{w} (at) {w} (dot) org>",
        "<{w}.{w} [at] {w}.com>",
        "<{w}(at){w}.net>",
    ),
    "ip": ("<%.%.%.%>", "host <%.%.%.%>", "<%.%.%.%>:####"),
    "card": (
        "<################>",
        "<#### #### #### ####>",
        "<####-####-####-####>",
        "<3### ###### #####>",
    ),
    "phone": (
        "<+1 (###) ###-####>",
        "<+## ## #### ####>",
        "<+###########>",
        "<(###) ###-####>",
        "<###-###-####>",
        "<###.###.####>",
        "call <### ### ####>",
        "Tel. <0### #######>",
        "<0# ## ## ## ##>",
    ),
    "national_id": ("<###-##-####>", "SSN <###-##-####>", "SSN: <#########>"),
    "iban": (
        "<{K}## #### #### #### #### ##>",
        "IBAN <{K}####################>",
        "<{K}## #### #### #### #### ####>",
    ),
    "birth_date": (
        "born on <19##-0#-1#>",
        "born <1#/0#/19##>",
        "DOB: <0#/2#/19##>",
        "date of birth: <2#.0#.19##>",
        "born on <{M} #, 19##>",
        "born <{M} 2#, 19##>",
        "born on <1# {M} 19##>",
        "geboren am <#. {M} 19##>",
    ),
    "address": (
        "<## {W} {S}>",
        "<### {W} {S}>, {W}",
        "<#### {W} {W} {S}>",
        "<# {W} {S}>",
        "{W}, <###B {W} {S}>",
    ),
    "name": (
        "{T}. <{W} {W}>",
        "{T}. <{W}>",
        "{T} <{W} {W}>",
        "{T} <{W}>",
        "{T}. <{G} {W}>",
        "Dear <{W} {W}>,",
        "Dear <{G}>,",
        "my name is <{W} {W}>",
        "<{G} {W}>",
        "<{G} {W}>",
        "<{G} {W}>, {W}",
        "<{G} {G} {W}>",
    ),
}
# Templates for non-PII numbers and words, in the same notation. Generated values never have a valid checksum.
HARD_NEGATIVES = (
    "Version #.#.",
    "version #.",
    "v#.##.#",
    "#.#.##",
    "CC BY #.#.",
    "in 19##",
    "19##-20##",
    "on 20##-0#-1#",
    "19##-0#-1#",
    "1#/0#/20##",
    "2#.0#.19##",
    "##:##",
    "on {M} #, 19##",
    "{M} 2#, 20##",
    "1# {M} 19##",
    "am #. {M} 19##",
    "20##-0#-1# ##:##:##",
    "20############",
    "#",
    "##",
    "####",
    "######",
    "#########",
    "1#########",
    "1############",
    "#.######",
    "+##",
    "(###)",
    "################",
    "order ################",
    "#### #### #### ####",
    "####-####-####-####",
    "#### ###### #####",
    "######################",
    "1Z###AA##########",
    "{K}## #### #### #### #### ##",
    "{K}####################",
    "$#,###.##",
    "###,###,###",
    "## {w}",
    "### {W} {w}",
    "## {W} {W}",
    "{W} {W} #",
    "page ###",
    "#, ##, ###",
    "## ## ## ### #",
    "ISBN 978-#-###-#####-#",
    "@{w}",
    'token = "#a##f#c###e#b##d####a#c#"',
    "{w}=a#b###c#d##e#f#",
    "{K}{K}#{K}##{K}#",
    "www.{w}.com",
    "{w}.{w}",
    "{w} ({w}) {w}",
    "{w} [{w}] {w}",
    "{W} {W}",
    "{W} {W} {W}",
    "the {W} {W}, {W}",
    "{W}. {W}. {W}",
    "{W} | {W}",
    "{W} {S}",
    "{G} {w}",
    "{T} {w}",
    "born in {W}",
    "born on {w}",
    "Dear {w},",
    "its name is {w}",
    "it is {W} {W}",
)
_FILLER = (
    "and then we wrote to the office about it. They said that a reply would follow soon"
)
_PLACEHOLDER = re.compile(r"[#%]|\{[wWKGMST]\}")
_ACCOUNT = re.compile(r"([A-Z]{2}[0-9]{2})([0-9]{10,})")
_CONTEXT_WORDS = 4


def generate_synthetic_examples(
    passages: Sequence[str],
    count: int,
    seed: int = 0,
    formats: Mapping[str, Sequence[str]] = FORMATS,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
) -> list[Example]:
    """Generate ``count`` examples, each with one or two entities or hard negatives and a few words of context.

    The passages must not contain entities, because the model learns the corpus's non-entity text from them.
    """
    rng, examples = random.Random(seed), []
    contexts = [
        words
        for words in (passage.split(" ") for passage in [_FILLER, *passages])
        if len(words) > 3
    ]
    vocab = sorted(
        {
            word.lower()
            for words in contexts
            for word in words
            if word.isalpha() and word.isascii()
        }
    )
    choices = {
        "#": "0123456789",
        "%": range(256),
        "{w}": vocab,
        "{K}": ("DE", "FR", "ES", "GB", "NL"),
        "{G}": GIVEN_NAMES,
        "{M}": MONTHS,
        "{S}": STREETS,
        "{T}": TITLES,
    }

    def fill_placeholder(match: re.Match) -> str:
        return (
            "".join(rng.choices(vocab, k=2)).title()
            if match[0] == "{W}"
            else str(rng.choice(choices[match[0]]))
        )

    for _ in range(count):
        words = rng.choice(contexts)
        insert_at = rng.randrange(len(words) + 1)
        text = " ".join(words[max(insert_at - _CONTEXT_WORDS, 0) : insert_at])
        spans = []
        for _ in range(rng.choice((1, 1, 2))):
            kind = rng.choice([*formats, *[None] * len(formats)])
            template = rng.choice(formats.get(kind, hard_negatives))
            while _has_card_checksum(
                rendered := _PLACEHOLDER.sub(fill_placeholder, template)
            ) != (kind in ("card", "iban")):
                pass
            text += rng.choice("     \n") * bool(text)
            if kind:
                spans.append(
                    (
                        kind,
                        len(text) + rendered.index("<"),
                        len(text) + rendered.index(">") - 1,
                    )
                )
            text += re.sub("[<>]", "", rendered) + rng.choice(
                ("", "", "", "", ".", ",", "!", ";")
            )
        examples.append(
            Example(
                " ".join([text, *words[insert_at : insert_at + _CONTEXT_WORDS]]), spans
            )
        )
    return examples


def _has_card_checksum(text: str) -> bool:
    if account := _ACCOUNT.search(text.replace(" ", "")):
        return int(letters_to_digits(account[2] + account[1])) % 97 == 1
    return 13 <= sum(map(str.isdigit, text)) <= 19 and luhn_sum(text) % 10 == 0
