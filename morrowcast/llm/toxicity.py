"""Grade the toxicity of documents by ordinal regression on their words and word stems.

Spark draws a bounded sample of labelled documents, counts all their features, and selects every feature
associated with toxicity. Feature hashing into a fixed space bounds the model size. The model is fitted to the
sample's sparse feature matrix and then scores the full text of every document without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr, xxhash64

from morrowcast.errors import require_integer
from morrowcast.functions.sql import quote
from morrowcast.kernels.ragged import Ragged, nested_lists
from morrowcast.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from morrowcast.llm.tables import (
    TEXT,
    unused_column_prefix,
    materialise_shared,
    sample_by_hash,
)
from morrowcast.llm.words import Words, blocks, distinct_per_text, fingerprints
from morrowcast.operators.frames import derive, summarise

FEATURE_BITS = 24

_STEM_LENGTHS = (3, 4, 5, 6, 7)
_PUNCTUATION = string.punctuation + "«»„“”‘’¡¿…"
_BLOCK_BYTES = 1 << 20
_TYPICAL_WORD_COUNT = 400
# Feature selection thresholds: the toxic-to-clean document frequency ratio and the likelihood-ratio statistic.
_MIN_LIFT, _MIN_EVIDENCE = 4, 7


class Cues(NamedTuple):
    """The sorted hashes of the words and stems selected as model features."""

    hashes: np.ndarray

    def find(self, texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
        """Return the sparse feature matrix and the number of words in each text that match a cue.

        Each cue has two columns: log count and log density. An unambiguous cue can therefore contribute in a
        text of any length, while an ambiguous one contributes only where its density is high.
        """
        words = Words(texts)
        features = _word_features(words)
        columns = (
            pc.index_in(features.ravel(), pa.array(self.hashes))
            .fill_null(-1)
            .to_numpy()
            .reshape(features.shape)
        )
        is_cue = (columns >= 0).any(axis=1)[words.ids]
        columns = columns[words.ids[is_cue]]
        text_indices = words.owners[is_cue]
        cues, rows, counts = distinct_per_text(
            columns[columns >= 0], text_indices[np.nonzero(columns >= 0)[0]]
        )
        densities = (
            counts
            * _TYPICAL_WORD_COUNT
            / (words.counts[rows] + _TYPICAL_WORD_COUNT / 4)
        )
        columns = np.stack([2 * cues, 2 * cues + 1], axis=1)
        values = np.log1p(np.stack([counts, densities], axis=1))
        matrix = SparseRows(
            len(texts), np.repeat(rows, 2), columns.ravel(), values.ravel()
        )
        return matrix, np.bincount(text_indices, minlength=len(texts))


class SeverityModel(NamedTuple):
    cues: Cues
    regression: OrdinalModel


def _word_features(words: Words) -> np.ndarray:
    """Hash each lowercased, punctuation-trimmed vocabulary word and its shorter prefixes. Absent prefixes are 0."""
    normalised = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)
    features = [fingerprints(normalised)]
    lengths = pc.utf8_length(normalised).to_numpy()
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(normalised, 0, length).dictionary_encode()
        features.append(
            ~fingerprints(stems.dictionary)[stems.indices.to_numpy()]
            * (lengths > length)
        )
    return (np.stack(features, axis=1) >> 64 - FEATURE_BITS).view(np.int64)


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str,
    cue_steps: Sequence[int] = (),
    max_rows: int = 50_000,
    penalty: float = 0.3,
) -> SeverityModel:
    """Fit a model to at most ``max_rows`` labelled documents, sampled by a hash of their ids.

    ``labels`` has a ``doc_id`` and an integer grade, 0 for clean. For binary labels, ``cue_steps`` derives the
    higher grades: a toxic document's grade increases by one for each threshold its cue word count reaches.

    Labels with a null id, or a null or negative grade, are ignored. Duplicate ids resolve to the maximum
    grade and the lexicographically greatest text. If there are no toxic examples, every severity is 0.
    """
    require_integer("max_rows", max_rows, 1)
    valid_labels = summarise(
        labels, ["doc_id"], grade=f"max(int({quote(grade_column)}))"
    ).filter("grade >= 0")
    matched = materialise_shared(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    selected = (
        sample_by_hash(matched, 2 * max_rows, "xxhash64(doc_id)")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled = docs.selectExpr("doc_id", f"{TEXT} AS text").join(
        broadcast(selected), "doc_id"
    )
    sample = materialise_shared(
        summarise(labelled, ["doc_id", "grade"], text="max(text)")
    )
    cues = _select_cues(sample)

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], _BLOCK_BYTES):
                (matrix, cue_counts), grades = (
                    cues.find(batch["text"][block]),
                    batch["grade"][block].to_numpy(),
                )
                grades = grades + (grades > 0) * np.searchsorted(
                    sorted(cue_steps), cue_counts, "right"
                )
                row_sizes = np.bincount(matrix.rows, minlength=matrix.count)
                list_arrays = (
                    Ragged(part, row_sizes).to_arrow()
                    for part in (matrix.columns, matrix.values)
                )
                yield pa.record_batch(
                    [batch["doc_id"][block], grades, *list_arrays],
                    ["doc_id", "grade", "columns", "values"],
                )

    schema = "doc_id long, grade long, columns array<int>, values array<double>"
    rows = (
        derive(sample, doc_id="bigint(doc_id)")
        .mapInArrow(featurise, schema)
        .toArrow()
        .sort_by("doc_id")
    )
    columns = Ragged.of(rows["columns"])
    features = SparseRows(
        len(rows),
        columns.each(np.arange(len(rows))),
        columns.values,
        Ragged.of(rows["values"]).values,
    )
    return SeverityModel(
        cues,
        fit_ordinal(features, rows["grade"].to_numpy(), 2 * len(cues.hashes), penalty),
    )


def _select_cues(sample: DataFrame) -> Cues:
    """Select all features that are significantly overrepresented in toxic documents, using a G-test."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], _BLOCK_BYTES):
                words = Words(batch["text"][block])
                features = _word_features(words)[words.ids]
                hashes, rows, _ = distinct_per_text(
                    features.ravel(), np.repeat(words.owners, features.shape[1])
                )
                hashes, inverse, doc_counts = np.unique(
                    hashes, return_inverse=True, return_counts=True
                )
                toxic_counts = np.bincount(
                    inverse[batch["grade"][block].to_numpy()[rows] > 0],
                    minlength=len(hashes),
                )
                yield pa.record_batch(
                    [hashes, toxic_counts, doc_counts - toxic_counts],
                    ["feature", "toxic", "clean"],
                )

    n_toxic, n_clean = summarise(
        sample, [], toxic="count_if(grade > 0)", clean="count_if(grade = 0)"
    ).first()
    if not n_toxic or not n_clean:
        return Cues(np.zeros(0, np.int64))
    counts = sample.mapInArrow(count_features, "feature long, toxic long, clean long")
    counts = summarise(
        counts.filter("feature != 0"),
        ["feature"],
        toxic="sum(toxic)",
        clean="sum(clean)",
    )
    g_test_terms = (
        f"if({name} = 0, 0, {name} * ln({name} / (toxic + clean) * {n_toxic + n_clean} / {total}))"
        for name, total in (("toxic", n_toxic), ("clean", n_clean))
    )
    significant = derive(counts, evidence=f"2 * ({' + '.join(g_test_terms)})").filter(
        f"toxic / {n_toxic} >= {_MIN_LIFT} * clean / {n_clean} AND evidence >= {_MIN_EVIDENCE}"
    )
    return Cues(np.sort(significant.select("feature").toArrow()["feature"].to_numpy()))


def grade_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``expected_severity``, the median ``grade``, ``toxic_probability`` for any grade above 0, and ``toxic``.

    Requires no shuffle. A null or empty text gets the same score as any other text without cues, and identical
    texts get identical scores.
    """

    def score(texts: pa.Array) -> pa.Array:
        features = (model.cues.find(texts[block])[0] for block in blocks(texts))
        probabilities = np.concatenate(
            [model.regression.exceedances(matrix) for matrix in features]
        )
        return nested_lists(np.pad(probabilities, ((0, 0), (0, 1))))

    exceedance_column = unused_column_prefix(docs)
    return derive(
        docs.withColumn(
            exceedance_column, arrow_udf(score, "array<double>")(expr(TEXT))
        ),
        expected_severity=f"aggregate({exceedance_column}, 0D, (total, chance) -> total + chance)",
        grade=f"size(filter({exceedance_column}, chance -> chance > 0.5))",
        toxic_probability=f"{exceedance_column}[0]",
        toxic=f"{exceedance_column}[0] > 0.5",
    ).drop(exceedance_column)
