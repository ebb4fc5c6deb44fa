"""Tokenise texts, enumerate their segments and extract segment-level features.

A segment is a sequence of up to twelve tokens separated by at most one space. Its features describe its start
boundary, its end boundary and its *form*: the shapes of its tokens, its digit count and its checksums. Prose has
few distinct forms and features are computed once per form, which makes it cheap to score all segments.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from morrowcast.llm.word_classes import CLASS_BY_WORD
from morrowcast.llm.words import GOLDEN_GAMMA, fingerprints, mix64

MAX_TOKENS = 12
# Each feature template is hashed into its own slot range, so word and form features cannot collide.
_SLOT_BITS = 14
_OPENING = range(0, 6)
_CLOSING = range(6, 10)
_FORM = range(10, 21)
FEATURE_SLOTS = _FORM.stop << _SLOT_BITS

_GLUED, _SPACED, _APART, _FIRST = range(4)
# Coarse shapes whose presence anywhere in a segment is a feature. All other shapes share one extra bit.
_COARSE_SHAPES = ("0", "a", "Aa", "A", "A0", "a0", *"@.-/+([,:")
_IBAN_PREFIX = re.compile("[A-Z]{2}[0-9]{2}")
_MAX_NUMBER_LENGTH = 34
_TYPE_FIELDS = np.dtype(
    [
        (name, np.uint64)
        for name in "shape outline bit digits luhn shifted_luhn value scale body lead".split()
    ]
    + [("opens", bool), ("closes", bool)]
)


class SegmentForms(NamedTuple):
    """The forms of all segments of one length. ``numbers`` maps each start token to its index in the other arrays."""

    numbers: np.ndarray
    features: np.ndarray
    is_candidate: np.ndarray


class _PrefixState(NamedTuple):
    """Accumulated state for distinct segment prefixes, updated incrementally as each token is appended."""

    shapes: np.ndarray
    outlines: np.ndarray
    head: np.ndarray
    bits: np.ndarray
    loose_words: np.ndarray
    digits: np.ndarray
    luhn: np.ndarray
    shifted_luhn: np.ndarray
    body: np.ndarray
    lead: np.ndarray
    breaks: np.ndarray

    def extended(
        self, token_attrs: np.ndarray, separators: np.ndarray, length: int
    ) -> _PrefixState:
        is_odd = token_attrs["digits"] % 2 == 1
        shapes = self.shapes * GOLDEN_GAMMA + token_attrs["shape"] + separators
        return _PrefixState(
            shapes=shapes,
            outlines=self.outlines * GOLDEN_GAMMA + token_attrs["outline"] + separators,
            head=shapes if length <= 2 else self.head,
            bits=self.bits | token_attrs["bit"],
            loose_words=self.loose_words
            + (
                (separators == _SPACED)
                & (token_attrs["bit"] == 1 << _COARSE_SHAPES.index("a"))
            ),
            digits=self.digits + token_attrs["digits"],
            luhn=np.where(is_odd, self.shifted_luhn, self.luhn) + token_attrs["luhn"],
            shifted_luhn=np.where(is_odd, self.luhn, self.shifted_luhn)
            + token_attrs["shifted_luhn"],
            body=(
                token_attrs["body"]
                if length == 1
                else (self.body * token_attrs["scale"] + token_attrs["value"]) % 97
            ),
            lead=token_attrs["lead"] if length == 1 else self.lead,
            breaks=self.breaks
            + (~token_attrs["opens"] if length == 1 else separators > _SPACED),
        )

    def checksums(self) -> np.ndarray:
        """Return 1 for a card number that passes the Luhn check, 2 for an IBAN that passes mod-97, and 0 otherwise."""
        is_card = (self.luhn % 10 == 0) & (self.digits >= 13) & (self.digits <= 19)
        is_iban = (
            (self.lead > 0)
            & (self.digits >= 10)
            & ((self.body * 10**6 + self.lead) % 97 == 1)
        )
        return np.where(is_iban, 2, is_card).astype(np.uint64)


class Tokens:
    """The tokens in a batch of texts: alphanumeric runs, plus each remaining non-whitespace character.

    ``owners`` holds the index of each token's text, and ``starts`` and ``ends`` hold its code point offsets in that text.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        joined = "\n".join(["", *texts, ""])
        chars = np.frombuffer(joined.encode("utf-32-le"), "<U1")
        is_word = np.strings.isalnum(chars)
        is_space = np.strings.isspace(chars)
        is_boundary = ~(is_word[1:] & is_word[:-1])
        starts, ends = (
            np.flatnonzero(is_boundary & ~space_mask) + 1
            for space_mask in (is_space[1:], is_space[:-1])
        )
        text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.owners = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, text_offsets))
        )
        self.starts, self.ends = (
            starts - text_offsets[self.owners],
            ends - text_offsets[self.owners],
        )

        encoded = _extract_substrings(joined, starts, ends).dictionary_encode()
        self._types, type_ids = _encode_token_types(encoded.dictionary)
        # Append padding tokens, which also serve as the neighbouring tokens at text boundaries.
        self._ids = np.append(encoded.indices.to_numpy(), [-1] * (MAX_TOKENS + 2))
        self._type_numbers = np.append(type_ids, len(self._types) - 1)
        self._words = np.append(
            fingerprints(pc.utf8_lower(encoded.dictionary)), np.uint64(0)
        )
        self._shapes, self._outlines = (
            self._types[name][self._type_numbers] for name in ("shape", "outline")
        )
        gaps = starts - np.append(0, ends[:-1])
        separators = np.select(
            [gaps == 0, (gaps == 1) & (chars[starts - 1] == " ")],
            [_GLUED, _SPACED],
            _APART,
        )
        separators[np.diff(self.owners, prepend=-1) > 0] = _FIRST
        self._joints = np.append(separators, [_FIRST] * (MAX_TOKENS + 2)).astype(
            np.uint8
        )

    def __len__(self) -> int:
        return len(self.owners)

    def openings(self, positions: np.ndarray) -> np.ndarray:
        """Return the boundary features of segments starting at ``positions``, indexed by template and position."""
        prev_positions = np.where(self._joints[positions] == _FIRST, -1, positions - 1)
        prev2_positions = np.where(
            self._joints[prev_positions] == _FIRST, -1, prev_positions - 1
        )
        token_ids = self._ids[positions]
        prev_ids = self._ids[prev_positions]
        prev2_ids = self._ids[prev2_positions]
        boundary = self._outlines[prev_ids] + self._joints[positions]
        return _feature_slots(
            _OPENING,
            boundary,
            boundary + GOLDEN_GAMMA * self._outlines[token_ids],
            self._shapes[prev_ids]
            + self._joints[positions]
            + GOLDEN_GAMMA * (self._shapes[prev2_ids] + self._joints[prev_positions]),
            self._words[prev_ids],
            self._words[prev2_ids],
            self._words[token_ids],
        )

    def closings(self, positions: np.ndarray) -> np.ndarray:
        """Return the boundary features of segments whose last token is at ``positions``, by template and position."""
        next_positions = np.where(
            self._joints[positions + 1] == _FIRST, -2, positions + 1
        )
        next2_positions = np.where(
            self._joints[next_positions + 1] == _GLUED, next_positions + 1, -1
        )
        token_ids = self._ids[positions]
        boundary = (
            self._outlines[self._ids[next_positions]] + self._joints[next_positions]
        )
        next2_shapes = self._outlines[self._ids[next2_positions]]
        return _feature_slots(
            _CLOSING,
            boundary,
            boundary + GOLDEN_GAMMA * self._outlines[token_ids],
            boundary + GOLDEN_GAMMA * next2_shapes,
            self._words[token_ids],
        )

    def forms(self, positions: np.ndarray) -> Iterator[SegmentForms]:
        """Yield the forms of segments starting at the consecutive ``positions``, for lengths 1 to ``MAX_TOKENS``."""
        token_slice = slice(positions[0], positions[-1] + MAX_TOKENS)
        token_codes = (
            self._type_numbers[self._ids[token_slice]] * 4 + self._joints[token_slice]
        )
        num_codes = 4 * len(self._types)
        form_ids, prefixes = np.zeros(len(positions), np.int64), _PrefixState(
            *np.zeros((11, 1), np.uint64)
        )
        last_shapes = np.zeros(1, np.uint64)
        for length in range(1, MAX_TOKENS + 1):
            codes = token_codes[length - 1 :][: len(positions)]
            encoded = pa.array(
                form_ids * num_codes + (codes if length > 1 else codes & ~3)
            ).dictionary_encode()
            form_ids = encoded.indices.to_numpy().astype(np.int64)
            parent_ids, codes = np.divmod(encoded.dictionary.to_numpy(), num_codes)
            token_attrs = self._types[codes >> 2]
            separators = (codes & 3).astype(np.uint64)
            prefixes = _PrefixState(
                *(field[parent_ids] for field in prefixes)
            ).extended(token_attrs, separators, length)
            digit_features = (
                np.minimum(prefixes.digits, _MAX_NUMBER_LENGTH) * 4
                + prefixes.checksums()
            )
            features = _feature_slots(
                _FORM,
                np.zeros_like(digit_features),
                prefixes.shapes + prefixes.checksums(),
                prefixes.outlines + prefixes.checksums(),
                prefixes.outlines + digit_features,
                digit_features,
                prefixes.checksums() + 4 * np.minimum(prefixes.digits, 1),
                prefixes.bits,
                prefixes.bits + GOLDEN_GAMMA * digit_features,
                np.minimum(prefixes.loose_words, 3),
                prefixes.head,
                last_shapes[parent_ids] * GOLDEN_GAMMA
                + token_attrs["shape"]
                + separators,
            )
            last_shapes = token_attrs["shape"]
            yield SegmentForms(
                form_ids, features, (prefixes.breaks == 0) & token_attrs["closes"]
            )


def _feature_slots(template_ids: range, *features: np.ndarray) -> np.ndarray:
    hashed = (mix64(feature + GOLDEN_GAMMA) >> 64 - _SLOT_BITS for feature in features)
    return np.stack(
        [
            slot.view(np.int64) + (template_id << _SLOT_BITS)
            for template_id, slot in zip(template_ids, hashed, strict=True)
        ]
    )


def _extract_substrings(text: str, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract the given spans from a text. Spans must be in ascending order and exclude its last character."""
    data = text.encode()
    offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    bounds = np.append(0, offsets[np.column_stack([starts, ends]).ravel()])
    with_gaps = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return with_gaps.take(np.arange(1, len(with_gaps), 2))


def _encode_token_types(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct token types (padding last) and each word's type id. Plain words are typed by case alone."""
    is_plain = pc.and_not(
        pc.utf8_is_alpha(words),
        pc.is_in(words, pa.array(list(CLASS_BY_WORD), words.type)),
    )
    case_shapes = pc.if_else(
        pc.utf8_is_title(words), "Aa", pc.if_else(pc.utf8_is_upper(words), "AA", "a")
    )
    normalised = pc.if_else(
        is_plain, case_shapes.cast(words.type), words
    ).dictionary_encode()
    types = np.array(
        [_token_attributes(word) for word in (*normalised.dictionary.to_pylist(), " ")],
        _TYPE_FIELDS,
    )
    return types, normalised.indices.to_numpy().astype(np.int64)


def _token_attributes(word: str) -> tuple:
    digit_count = sum(map(str.isdigit, word))
    if digit_count == len(word):
        coarse_shape, shape = (
            "0",
            f"0{min(digit_count, 20)}{digit_count == 3 and word > '255'}",
        )
    elif word.isalpha():
        coarse_shape = "Aa" if word.istitle() else "A" if word.isupper() else "a"
        shape = CLASS_BY_WORD.get(word, coarse_shape)
    elif word.isalnum():
        coarse_shape = "A0" if word.isupper() else "a0"
        shape = f"{coarse_shape}{word[:2].isalpha()}{word[:-1].isdigit()}"
    else:
        coarse_shape = shape = word
    hashes = (xxh3_64_intdigest(part.encode()) for part in (shape, coarse_shape))
    shape_bit = 1 << (*_COARSE_SHAPES, coarse_shape).index(coarse_shape)
    is_number = digit_count and word.isascii() and len(word) <= _MAX_NUMBER_LENGTH
    checksums = _partial_checksums(word) if is_number else (0,) * 6
    return (
        *hashes,
        shape_bit,
        digit_count,
        *checksums,
        word.isalnum() or word in "+(",
        word.isalnum(),
    )


def luhn_sum(number: str) -> int:
    """Return the Luhn digit sum, doubling every second digit from the right. Non-digit characters are ignored."""
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])


def letters_to_digits(code: str) -> str:
    """Replace the letters in an alphanumeric code with 10 to 35, as in IBAN validation."""
    return "".join(str(int(character, 36)) for character in code)


def _partial_checksums(word: str) -> tuple[int, ...]:
    """Return a token's Luhn and mod-97 terms for any position in a number. An IBAN's first four characters go last."""
    numeric_text = letters_to_digits(word)
    iban_prefix = int(letters_to_digits(word[:4])) if _IBAN_PREFIX.match(word) else 0
    body_remainder = int("0" + letters_to_digits(word[4:])) % 97
    return (
        luhn_sum(word),
        luhn_sum(word + "0"),
        int(numeric_text) % 97,
        pow(10, len(numeric_text), 97),
        body_remainder,
        iban_prefix,
    )
