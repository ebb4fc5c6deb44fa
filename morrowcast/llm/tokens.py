"""Tokenise documents and split the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from morrowcast.errors import require_integer
from morrowcast.kernels.ragged import Ragged
from morrowcast.llm.tables import TEXT
from morrowcast.llm.words import Words, blocks

_WORD_CACHE_SIZE = 1 << 20
_BLOCK_BYTES = 1 << 22
# Most words consist of these letters, optionally followed by these punctuation characters.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?#$%&*"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` file and the end-of-document token id. The file only needs to exist on the driver.

    Set ``splits_at_spaces`` if the tokenizer drops whitespace and never merges across it. Each distinct
    word is then encoded once per task, which gives the same ids several times faster.
    """

    path: str
    end_id: int = 0
    splits_at_spaces: bool = False

    def largest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_file(str(self.path)).get_vocab().values()
        )


def tokenise_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int,
    with_ids: bool = True,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Tokenise each row, append the end-of-document id, and split into pieces of at most ``max_length`` tokens.

    Each output row has the ``doc_id``, the ``piece`` index, its ``start`` offset and ``length`` in the document,
    the token ``ids`` if ``with_ids`` is set, and ``ids_crc32``, their checksum as little-endian 32-bit integers.
    A null or empty text yields one piece containing only the end id. Duplicate rows yield duplicate pieces.
    The integer columns listed in ``carried`` are passed through to each piece.
    """
    require_integer("max_length", max_length, 1)
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(vocabulary.path).read_text(encoding="utf-8")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or _CachingEncoder(tokenizer_json.value)
            for block in blocks(batch["text"], _BLOCK_BYTES):
                texts = batch["text"][block]
                ids = (
                    encoder.by_word(texts)
                    if vocabulary.splits_at_spaces
                    else encoder.by_text(texts)
                )
                with_eos = Ragged(
                    np.insert(ids.values, ids.starts + ids.lengths, vocabulary.end_id),
                    ids.lengths + 1,
                )
                pieces = _split_into_pieces(
                    batch[block].drop_columns("text"), with_eos, max_length
                )
                yield pieces if with_ids else pieces.drop_columns("ids")

    keys = ["doc_id", *carried]
    schema = (
        "".join(f"{name} long, " for name in keys)
        + "piece int, start long, length long, ids_crc32 long"
    )
    texts = docs.selectExpr(
        *(f"bigint({name}) AS {name}" for name in keys), f"{TEXT} AS text"
    )
    return texts.mapInArrow(encode_batches, schema + ", ids array<int>" * with_ids)


def _split_into_pieces(
    keys: pa.RecordBatch, ids: Ragged, max_length: int
) -> pa.RecordBatch:
    doc_pieces = Ragged(ids.values, -(-ids.lengths // max_length))
    starts = doc_pieces.places * max_length
    pieces = Ragged(
        ids.values.astype("<i4"),
        np.minimum(doc_pieces.each(ids.lengths) - starts, max_length),
    )
    keys = keys.take(doc_pieces.each(np.arange(len(keys))))
    return pa.record_batch(
        {
            **dict(zip(keys.column_names, keys.columns)),
            "piece": doc_pieces.places.astype(np.int32),
            "start": starts,
            "length": pieces.lengths,
            "ids_crc32": pa.array(
                map(zlib.crc32, np.split(pieces.values, pieces.starts[1:])), pa.int64()
            ),
            "ids": pieces.to_arrow(),
        }
    )


def _build_char_map(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map letters and punctuation to their preprocessed form, or return None if preprocessing is not per character.

    The map lets plain words skip normalisation and pre-tokenisation, which cost several times as much as encoding.
    """
    characters = _LETTERS + _PUNCTUATION
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if None in (tokenizer.normalizer, tokenizer.pre_tokenizer) or any(
        not token.content.strip(characters) for token in added_tokens
    ):
        return None

    def preprocess(text: str) -> list[str]:
        return [
            piece
            for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(text)
            )
        ]

    mapping = {
        ord(character): "".join(preprocess(character)) for character in characters
    }
    return (
        mapping
        if preprocess(characters)
        == [_LETTERS.translate(mapping), _PUNCTUATION.translate(mapping)]
        else None
    )


class _CachingEncoder:
    """A tokenizer with a bounded cache of encoded words."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._spelling = self._tokenizer.model, _build_char_map(
            self._tokenizer
        )
        self._forget()

    def by_text(self, texts: pa.Array) -> Ragged:
        ids = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return Ragged.of(pa.array(ids, pa.list_(pa.int32())))

    def by_word(self, texts: pa.Array) -> Ragged:
        words = Words(texts)
        cache_indices = self._places_of(words.vocabulary)
        ids = Ragged.of(self._ids.take(cache_indices[words.ids]))
        return Ragged(ids.values, np.bincount(words.owners, ids.lengths, len(texts)))

    def _encode_word(self, word: str) -> list[int]:
        if self._spelling and (match := _PLAIN_WORD.fullmatch(word)):
            parts = filter(None, match.groups())
            return [
                token.id
                for part in parts
                for token in self._model.tokenize(part.translate(self._spelling))
            ]
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _places_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and adding any cache misses."""
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[word_indices] = np.arange(len(word_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(word_indices) + np.arange(len(misses))

        new_words = words.take(misses).cast(pa.string())
        new_ids = pa.array(
            map(self._encode_word, new_words.to_numpy(zero_copy_only=False)),
            self._ids.type,
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, new_ids])
        return cache_indices
