"""Corpus pipeline stages. Every stage except the last returns exactly its input columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from morrowcast.functions.sql import quote, quote_all
from morrowcast.llm.credentials import mask_live_secrets, scan_secrets
from morrowcast.llm.mixing import mix_sources
from morrowcast.llm.near_duplicates import drop_near_duplicates
from morrowcast.llm.quality import check_rules, with_host_quality
from morrowcast.llm.queries import MIX_CONFIG, SEQUENCE_LENGTH, word_vocabulary
from morrowcast.llm.training_order import pack_in_training_order
from morrowcast.operators.frames import column_type
from morrowcast.queries.datasets import table

_READ_COLUMNS = ("doc_id", "text", "source")


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select the columns that operators read, and nest the rest in a struct so operators cannot overwrite them."""
    extra_cols = quote_all(name for name in docs.columns if name not in _READ_COLUMNS)
    return docs.selectExpr(
        *_READ_COLUMNS,
        *([f"struct({', '.join(extra_cols)}) AS others"] if extra_cols else []),
    )


def _apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    columns = (
        name if name in _READ_COLUMNS else f"others.{quote(name)}"
        for name in docs.columns
    )
    return operator(_pack_extra_columns(docs)).selectExpr(*columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty texts) or whose source mostly fails.

    Rules are evaluated twice, for the per-source rates and for the filter, to avoid materialising the corpus.
    """
    return _apply_preserving_columns(
        docs, lambda df: with_host_quality(check_rules(df)).filter("kept")
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact duplicates, near duplicates and repeated rows.

    Null and empty texts all count as duplicates of each other, so one of them is kept.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask live credentials and recompute those texts' ``n_chars``. All rows and copied example secrets are kept.

    Earlier stages have dropped most duplicates, so a secret's owners are also counted in the raw ``documents``
    table if ``sf_dir`` is given. Null and empty texts are unchanged.
    """
    raw_docs = table(spark, sf_dir, "documents") if sf_dir else None

    def mask(df: DataFrame) -> DataFrame:
        masked = mask_live_secrets(scan_secrets(df, witnesses=raw_docs))
        if "n_chars" not in docs.columns:
            return masked
        length_expr = f"cast(length(text) AS {column_type(docs, 'n_chars')})"
        n_chars = expr(
            f"if(array_contains(secrets.verdict, 'live'), {length_expr}, others.n_chars)"
        )
        return masked.withColumn("others", col("others").withField("n_chars", n_chars))

    return _apply_preserving_columns(docs, mask)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source mix, emitting each row zero, one or two times. Texts without words are dropped."""
    return _apply_preserving_columns(
        docs, lambda df: mix_sources(df, **MIX_CONFIG).documents()
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all rows, including repeats and empty texts, and pack them into sequences numbered in mix order."""
    return pack_in_training_order(
        _pack_extra_columns(docs),
        word_vocabulary(),
        SEQUENCE_LENGTH,
        MIX_CONFIG["max_epochs"],
    )
