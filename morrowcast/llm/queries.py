"""Queries that apply each corpus operator to a full table, using the same settings as the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from morrowcast.functions.sql import is_in
from morrowcast.llm import (
    credentials,
    languages,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeats,
    search,
    sharding,
    toxicity,
)
from morrowcast.llm.lattice import read_pieces
from morrowcast.llm.tables import format_spans, materialise_shared
from morrowcast.llm.tokens import Vocabulary
from morrowcast.queries.datasets import table
from morrowcast.runtime import work_folder

MIX_CONFIG = {"weights": (5, 2, 1), "budget_share": 1.5, "max_epochs": 2}
SEQUENCE_LENGTH = 2048
SHARD_BYTES = 16 << 20


def word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the lowercase BPE vocabulary with end-of-word markers. The directory defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json",
        end_id=0,
        splits_at_spaces=True,
    )


def multilingual_pieces(tokenizer_dir: str | None = None) -> list[bytes]:
    """Load the multilingual byte-level vocabulary. The directory defaults to ``$TOKENIZER_DIR``."""
    return read_pieces(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix of 150% of the corpus, with source weights 5, 2, 1, 5, ..."""
    return mixing.mix_sources(table(spark, sf_dir, "documents"), **MIX_CONFIG).report()


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for every 20th embedding, quantised to steps of 1/64."""
    vectors = search.quantise(
        table(spark, sf_dir, "embeddings"), "vec_id", "embedding", scale=64
    )
    neighbours = search.search(
        search.build_index(vectors), vectors.filter("id % 20 = 0"), k=20
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents to shards of at most 16 MiB of text and return each document's shard assignment."""
    assignments = sharding.write_shards(
        table(spark, sf_dir, "documents"), work_folder(spark, "shards"), SHARD_BYTES
    )
    return assignments.select("doc_id", "shard", "depth", "n_bytes")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes both the document and source filters."""
    checked_docs = quality.check_rules(
        table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    )
    return quality.with_host_quality(
        materialise_shared(checked_docs.drop("text"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host_failure_rate",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and a checksum of the remainder."""
    size_expr = "bigint(coalesce(octet_length(text), 0))"
    return repeats.remove_repeats(table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        f"{size_expr} AS n_bytes",
        f"{size_expr} - length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack tokenised documents into sequences of at most 2,048 tokens and return the position of each piece."""
    docs = table(spark, sf_dir, "documents")
    return packing.pack_documents(
        docs, word_vocabulary(), SEQUENCE_LENGTH, with_ids=False
    )


def toxicity_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's expected severity from 0 to 3. Flagged training examples are graded by cue word count."""
    docs = table(spark, sf_dir, "documents")
    model = toxicity.fit_severity(
        docs, table(spark, sf_dir, "labels"), "toxic", cue_steps=(4, 8)
    )
    return toxicity.grade_toxicity(docs, model).select(
        "doc_id", "toxic", "toxic_probability", "expected_severity", "grade"
    )


def duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster exact and near duplicates using a weighted similarity threshold of 0.8 over five-word shingles."""
    classes = near_duplicates.find_near_duplicates(table(spark, sf_dir, "documents"))
    return classes.selectExpr(
        "doc_id", "class_id", "class_size", "NOT doc_id <=> class_id AS is_duplicate"
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document's PII spans, as detected by the four base patterns and the tagger."""
    docs = table(spark, sf_dir, "documents")
    tagged_docs = personal_data.find_personal_data(
        docs, personal_data.fit_corpus_tagger(docs)
    )
    return tagged_docs.selectExpr(
        "doc_id",
        *_span_summary_columns("personal_data", personal_data.BASE_KINDS, "s.is_base"),
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets, counting live ones and copied examples. Sources are treated as repositories."""
    return credentials.scan_secrets(table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        *_span_summary_columns("secrets", credentials.BASE_PATTERNS),
        *(
            f"bigint(size(filter(secrets, s -> s.verdict = '{name}'))) AS n_{name}"
            for name in ("live", "example")
        ),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. The third of the documents marked ``held_out`` is excluded from training."""
    docs = table(spark, sf_dir, "documents")
    held_out = "crc32(string(doc_id)) % 3 <=> 1"
    model = languages.fit_languages(
        docs.filter(f"NOT {held_out}"), multilingual_pieces()
    )
    predictions = languages.identify_languages(docs, model)
    return predictions.selectExpr(
        "doc_id", f"{held_out} AS held_out", "lang_pred", "score"
    )


def _span_summary_columns(
    spans: str, base_kinds, is_base: str | None = None
) -> list[str]:
    """Build SQL expressions for the base span counts by kind, a checksum of the base spans, and a list of all spans."""
    base_spans = f"filter({spans}, s -> {is_base or is_in('s.kind', base_kinds)})"
    return [
        *(
            f"bigint(size(filter({base_spans}, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in base_kinds
        ),
        f"sha2({format_spans(base_spans)}, 256) AS base_sha256",
        f"{format_spans(spans)} AS spans",
    ]
