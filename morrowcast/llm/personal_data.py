"""Detect personal data (PII) with four validated regex patterns and a semi-Markov tagger.

The patterns are precise but have limited recall. The tagger scores every segment, predicts boundaries and kinds
jointly, and adds what the patterns miss: local phone numbers, addresses, names, birth dates, accounts and IDs.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, xxhash64

from morrowcast.errors import require_integer
from morrowcast.functions.sql import literal
from morrowcast.llm.personal_examples import generate_synthetic_examples
from morrowcast.llm.segments import luhn_sum
from morrowcast.llm.semi_markov import Span, Tagger, fit_tagger
from morrowcast.llm.tables import TEXT, masked_text, broadcast_model, sample_by_hash
from morrowcast.llm.words import blocks
from morrowcast.operators.frames import derive

BASE_KINDS = ("email", "ip", "card", "phone")

# Base patterns. Lookbehinds and possessive quantifiers keep matching linear-time without changing the matches.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NEXT_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OCTET = re.compile(r"0*(?:1?[0-9]{1,2}|2[0-4][0-9]|25[0-5])")
# Prefilter: every base pattern match contains one of these characters.
_DIGIT_OR_AT = "[0-9@]"

_PASSAGE_CHARACTERS = 120
_BLOCK_BYTES = 1 << 20
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "is_base": pa.bool_(),
        }
    )
)


def fit_corpus_tagger(docs: DataFrame, examples: int = 6000, seed: int = 0) -> Tagger:
    """Train a tagger on synthetic entities inserted into short passages from at most ``examples`` documents.

    No annotations are needed; if you have them, use ``semi_markov.fit_tagger`` instead. If the corpus
    is empty, training falls back to a built-in sentence.
    """
    require_integer("examples", examples, 1)
    hash_expr = f"xxhash64({literal(seed)}, text)"
    start_expr = (
        f"int(pmod({hash_expr}, greatest(length(text) - {_PASSAGE_CHARACTERS}, 1))) + 1"
    )
    passage_expr = f"explode(array(substr({TEXT}, {start_expr}, {_PASSAGE_CHARACTERS}))) AS passage"
    passages = (
        sample_by_hash(docs, 2 * examples, hash_expr)
        .selectExpr(passage_expr)
        .distinct()
    )
    sample = (
        passages.filter(f"NOT passage RLIKE '{_DIGIT_OR_AT}'")
        .orderBy(xxhash64("passage"))
        .limit(examples)
    )
    return fit_tagger(
        generate_synthetic_examples(
            [row.passage for row in sample.collect()], examples, seed
        )
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``personal_data``: spans with ``kind``, ``start`` and ``end`` in code points, and ``is_base``.

    Spans are sorted by kind (base kinds first) and then by start. They include every valid base pattern
    match and every tagger entity not contained in such a match. Null or empty text has no spans, and
    identical texts get identical spans. No shuffle is needed.
    """
    get_tagger = broadcast_model(docs.sparkSession, tagger)

    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_per_text = []
        for block in blocks(texts, _BLOCK_BYTES):
            batch = texts[block].to_pylist()
            may_match = pc.match_substring_regex(texts[block], _DIGIT_OR_AT).to_pylist()
            for text, is_candidate, entities in zip(
                batch, may_match, get_tagger().tag(batch)
            ):
                spans_per_text.append(
                    _merge_spans(
                        list(find_base_spans(text)) if is_candidate else [], entities
                    )
                )
        return pa.array(spans_per_text, _SPANS_TYPE)

    spans_udf = arrow_udf(
        detect_spans,
        "array<struct<kind: string, start: int, end: int, is_base: boolean>>",
    )
    return docs.withColumn("personal_data", spans_udf(expr(TEXT)))


def mask_personal_data(tagged_docs: DataFrame) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a ``[KIND]`` placeholder."""
    return derive(tagged_docs, text=masked_text("personal_data"))


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield each base pattern's leftmost, non-overlapping matches that pass validation."""
    end = 0 if "@" in text else len(text)
    while email := _EMAIL.match(text, end) or _NEXT_EMAIL.search(text, end):
        yield "email", email.start(), (end := email.end())
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_ip(match: str) -> bool:
    return all(map(_OCTET.fullmatch, match.split(".")))


def _is_card(match: str) -> bool:
    return 13 <= sum(map(str.isdigit, match)) <= 19 and luhn_sum(match) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


def _merge_spans(
    base_spans: list[Span], entities: list[Span]
) -> list[tuple[str, int, int, bool]]:
    bounds = sorted(span[1:] for span in base_spans)
    starts = [start for start, _ in bounds]
    max_ends = [0, *accumulate((end for _, end in bounds), max)]
    tagger_spans = [
        (*span, False)
        for span in entities
        if span[2] > max_ends[bisect_right(starts, span[1])]
    ]
    spans = [(*span, True) for span in base_spans] + tagger_spans
    return sorted(spans, key=lambda span: ((*BASE_KINDS, span[0]).index(span[0]), span))
