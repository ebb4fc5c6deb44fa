"""Rule-based quality filtering for documents and their source hosts.

If most of a host's documents fail the rules, its remaining documents are rejected too. Raw failure rates
would reject a small host for one bad page, so they are shrunk towards the corpus-wide rate using a beta
prior fitted across all hosts (empirical Bayes).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from morrowcast.functions.sql import literal
from morrowcast.kernels.ragged import structs
from morrowcast.llm.tables import TEXT, look_up, materialise_shared, with_struct_fields
from morrowcast.llm.words import Words, blocks, mix64
from morrowcast.operators.frames import derive, summarise

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WORDS = 8
# Minimum and maximum prior strength, in pseudo-documents, regardless of the variance between hosts.
_PRIOR_STRENGTHS = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet. The first two are the base rules."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 50
    max_duplicate_line_percent: int = 60


class BetaPrior(NamedTuple):
    """Pseudo-counts of failed and passed documents, added to each host's observed counts."""

    failed: float
    passed: float


def extract_host(url: str) -> str:
    """Build a SQL expression for a URL's lowercase host without a ``www.`` or ``m.`` prefix, or null if it has none."""
    return rf"regexp_replace(lower(try_parse_url({url}, 'HOST')), '^(www|m)\\.', '')"


def check_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics, ``base_failed``, and ``failed`` (any rule violated). No shuffle is needed.

    The metrics count words, code points in words, symbols in ``#*$%&|<>``, non-blank lines, non-blank
    lines that duplicate an earlier one, and words covered by an 8-gram that occurs more than once in the
    text. All are 0 for null or empty text, which therefore fails the minimum word count.
    """
    metrics_udf = arrow_udf(
        _compute_metrics, ", ".join(f"{name} long" for name in METRICS)
    )
    fails_base = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    fails_symbols = f"100 * n_symbols > {rules.max_symbols_per_100_words} * n_words"
    fails_lines = f"100 * n_dup_lines > {rules.max_duplicate_line_percent} * n_lines"
    return derive(
        with_struct_fields(docs, metrics_udf(expr(TEXT))),
        base_failed=fails_base,
        failed=f"{fails_base} OR {fails_symbols} OR {fails_lines}",
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model to per-host ``failures`` and ``documents`` counts by the method of moments."""
    n_hosts, n_docs, n_failures, squared_sizes, squared_rates = summarise(
        hosts,
        [],
        hosts="count(*)",
        documents="sum(documents)",
        failures="sum(failures)",
        squared_sizes="sum(pow(documents, 2))",
        squared_rates="sum(pow(failures, 2) / documents)",
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTHS
    mean = n_failures / n_docs if n_hosts else 0.0
    strength = min_strength
    if 0 < mean < 1 and 1 < n_hosts < n_docs:
        # Sampling noise alone gives an expected chi-square of n_hosts - 1. The excess measures overdispersion.
        excess = (squared_rates - n_docs * mean**2) / (mean * (1 - mean)) - (
            n_hosts - 1
        )
        correlation = excess / (n_docs - squared_sizes / n_docs - (n_hosts - 1))
        strength = max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def evaluate_hosts(
    checked_docs: DataFrame, host: str = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Return ``documents``, ``failures``, the smoothed ``host_failure_rate`` and ``host_kept`` for each ``host``.

    A host is rejected only if both its smoothed and raw rates exceed the threshold, so the prior can prevent
    a rejection but never cause one. Documents with a null host are unrelated, so they are excluded.
    """
    hosts = summarise(
        checked_docs,
        [f"{host} AS host"],
        documents="count(*)",
        failures="count_if(failed)",
    )
    hosts = materialise_shared(hosts.filter("host IS NOT NULL"))
    prior = fit_prior(hosts)
    rate = f"(failures + {literal(prior.failed)}) / (documents + {literal(prior.failed + prior.passed)})"
    return derive(
        hosts,
        host_failure_rate=rate,
        host_kept=f"least({rate}, failures / documents) <= {literal(max_failure_rate)}",
    )


def with_host_quality(
    checked_docs: DataFrame, host: str = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Add ``host_failure_rate``, ``host_kept`` and ``kept`` to the output of ``check_rules``, which is read twice.

    ``host`` is a SQL expression, such as a column or ``extract_host("url")``. A document is kept if it passes
    every rule and its host, if any, is kept. Duplicate rows are each counted and get the same result.
    """
    host_quality = evaluate_hosts(checked_docs, host, max_failure_rate).select(
        "host", "host_failure_rate", "host_kept"
    )
    joined = look_up(checked_docs, host_quality, "host", host)
    return derive(
        joined,
        host_kept="coalesce(host_kept, true)",
        kept="NOT failed AND coalesce(host_kept, true)",
    )


def _compute_metrics(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_compute_block_metrics(texts[block]) for block in blocks(texts)]
    )


def _compute_block_metrics(texts: pa.Array) -> pa.Array:
    words = Words(texts)

    def sum_by_text(text_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)).astype(np.int64)

    ngram_starts, hashes = words.windows(
        mix64(np.arange(1, len(words.vocabulary) + 1, dtype=np.uint64)), _REPEAT_WORDS
    )
    _, ngram_ids, counts = np.unique(
        hashes + words.owners[ngram_starts].astype(np.uint64),
        return_inverse=True,
        return_counts=True,
    )
    repeat_starts = ngram_starts[counts[ngram_ids] > 1]
    newly_covered = np.minimum(
        np.diff(repeat_starts, prepend=-_REPEAT_WORDS), _REPEAT_WORDS
    )
    n_symbols, n_lines, n_distinct_lines = np.array(
        [_count_symbols_and_lines(text) for text in texts.cast(pa.binary()).to_pylist()]
    ).T
    return structs(
        n_words=words.counts,
        word_chars=sum_by_text(
            words.owners, pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        ),
        n_symbols=n_symbols,
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=sum_by_text(words.owners[repeat_starts], newly_covered),
        n_lines=n_lines,
    )


def _count_symbols_and_lines(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(text) - len(text.translate(None, _SYMBOLS)), len(lines), len(set(lines))
