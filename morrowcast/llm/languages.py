"""Language identification with unigram models, marginalised over segmentations.

All languages share one fixed vocabulary of byte strings (pieces), and each has its own piece probabilities.
A text's likelihood is summed over all of its segmentations (Kudo, 2018), so no language is scored on a
segmentation that favours another. Texts are lower-cased and split into words, each prefixed with one space.

Training runs expectation maximisation (EM) on the whole labelled corpus. Spark counts each language's words once.
Each iteration then runs forward-backward over the distinct words and aggregates the expected piece counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from morrowcast.errors import DataError, SettingsError, require_integer
from morrowcast.functions.sql import quote
from morrowcast.kernels.ragged import structs
from morrowcast.llm.lattice import Lattice, PieceTrie
from morrowcast.llm.tables import (
    TEXT,
    scratch_store,
    broadcast_model,
    with_struct_fields,
)
from morrowcast.llm.words import Words, blocks
from morrowcast.operators.frames import summarise

UNDETERMINED = "und"

_BLOCK_BYTES = 1 << 22
_LATTICE_BYTES = 1 << 17
_LANGUAGES_PER_SWEEP = 8


class LanguageModel(NamedTuple):
    """Log probabilities (``log_chances``) of shape (languages, pieces), plus the vocabulary's ``PieceTrie`` fields."""

    languages: tuple[str, ...]
    log_chances: np.ndarray
    edges: np.ndarray
    pieces: np.ndarray

    def lattices(self, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        trie = PieceTrie(self.edges, self.pieces)
        return (
            (block, Lattice(words[block], trie))
            for block in blocks(words, _LATTICE_BYTES)
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods of shape (texts, languages). Each distinct word is evaluated only once."""
        words = Words(pc.utf8_lower(texts))
        word_scores = np.empty((len(self.languages), len(words.vocabulary)))
        for block, lattice in self.lattices(words.vocabulary):
            for start in range(0, len(self.languages), _LANGUAGES_PER_SWEEP):
                language_slice = slice(start, start + _LANGUAGES_PER_SWEEP)
                word_scores[language_slice, block] = lattice.log_likelihoods(
                    self.log_chances[language_slice]
                )
        return np.column_stack(
            [
                np.bincount(words.owners, scores[words.ids], len(texts))
                for scores in word_scores
            ]
        )


def fit_languages(
    docs: DataFrame,
    pieces: Sequence[bytes],
    label_column: str = "lang",
    steps: int = 4,
    smoothing: float = 0.01,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit piece probabilities for each language in ``label_column``, using all of its texts.

    Args:
        pieces: The fixed vocabulary, for example from ``lattice.read_pieces``.
        steps: Number of EM iterations, starting from uniform probabilities.
        smoothing: Interpolation weight of a background distribution shared by all languages. It prevents
            unseen pieces, such as those in a foreign script or a checksum, from favouring any language.
        max_languages: Maximum number of distinct labels; more raise ``DataError``. Only the model is collected
            to the driver, and it takes four bytes per language and piece.

    Rows with a null label or no words are ignored, and duplicate rows count once per occurrence. If no
    usable rows remain, the model has no languages.
    """
    require_integer("steps", steps, 1)
    require_integer("max_languages", max_languages, 1)
    if not 0 < smoothing < 1:
        raise SettingsError(f"'smoothing' must lie between 0 and 1, not {smoothing!r}.")
    spark = docs.sparkSession
    trie = PieceTrie.of(pieces)
    labelled = docs.selectExpr(
        f"make_valid_utf8(string({quote(label_column)})) AS language", f"{TEXT} AS text"
    )
    partial_counts = labelled.filter("language IS NOT NULL").mapInArrow(
        _count_words, "language string, word string, uses long"
    )
    with scratch_store(spark) as store:
        word_counts = store(
            summarise(partial_counts, ["language", "word"], uses="sum(uses)")
        )
        languages = tuple(
            sorted(
                row.language
                for row in word_counts.select("language")
                .distinct()
                .take(max_languages + 1)
            )
        )
        if len(languages) > max_languages:
            raise DataError(
                f"'{label_column}' has over {max_languages} values. Check the column, or raise 'max_languages'."
            )
        model = LanguageModel(
            languages,
            np.full((len(languages), trie.size), -np.log(trie.size), np.float32),
            *trie,
        )
        for _ in range(steps if languages else 0):
            probs = _expected_counts(word_counts, model)
            probs /= probs.sum(axis=1, keepdims=True)
            background = (probs.mean(axis=0) + 1 / trie.size) / 2
            model = model._replace(
                log_chances=np.log(
                    (1 - smoothing) * probs + smoothing * background
                ).astype(np.float32)
            )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of the whole text as ``lang_pred`` and its posterior probability as ``score``.

    Prediction uses only the text, assumes a uniform prior, and breaks ties by language name in ascending
    order. Null texts and texts without letters get ``und`` and a score of 0, as do all texts if the model
    has no languages. No shuffle is required.
    """
    get_model = broadcast_model(docs.sparkSession, model)

    def identify(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict_languages(texts[block], get_model())
                for block in blocks(texts, _BLOCK_BYTES)
            ]
        )

    return with_struct_fields(
        docs, arrow_udf(identify, "lang_pred string, score double")(expr(TEXT))
    )


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    language_ids = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages:
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        log_likelihoods = model.log_likelihoods(texts.filter(has_letter))
        language_ids[has_letter] = log_likelihoods.argmax(axis=1)
        scores[has_letter] = 1 / np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        ).sum(axis=1)
    return structs(
        lang_pred=pa.array([*model.languages, UNDETERMINED]).take(language_ids),
        score=scores,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"], _BLOCK_BYTES):
            words = Words(pc.utf8_lower(batch["text"][block]))
            labels = batch["language"][block].dictionary_encode()
            num_labels = np.int64(len(labels.dictionary))
            pair_ids, counts = np.unique(
                words.ids * num_labels + labels.indices.to_numpy()[words.owners],
                return_counts=True,
            )
            columns = (
                labels.dictionary.take(pair_ids % num_labels),
                words.vocabulary.take(pair_ids // num_labels),
                counts,
            )
            yield pa.record_batch(list(columns), ["language", "word", "uses"])


def _expected_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return the expected piece counts over all word segmentations, with shape (languages, pieces)."""
    partial_counts = word_counts.mapInArrow(
        _make_expectation_step(broadcast_model(word_counts.sparkSession, model)),
        "cell long, uses double",
    )
    totals = summarise(partial_counts, ["cell"], uses="sum(uses)").toArrow()
    counts = np.zeros(model.log_chances.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _make_expectation_step(get_model: Callable[[], LanguageModel]) -> Callable:
    def accumulate_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = get_model()
        log_probs = model.log_chances.ravel()
        counts = np.zeros(model.log_chances.size)
        for batch in batches:
            language_ids = (
                pc.index_in(batch["language"], pa.array(model.languages))
                .to_numpy()
                .astype(np.int64)
            )
            for block, lattice in model.lattices(batch["word"]):
                flat_indices = (
                    language_ids[block][lattice.owners] * model.log_chances.shape[1]
                    + lattice.pieces
                )
                word_counts = batch["uses"][block].to_numpy()[lattice.owners]
                np.add.at(
                    counts,
                    flat_indices,
                    word_counts * lattice.posteriors(log_probs[flat_indices]),
                )
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts != 0]], ["cell", "uses"]
        )

    return accumulate_expected_counts
