"""Detect secrets and distinguish copied examples from live credentials, using only DataFrame operations.

A key from a tutorial appears in many repositories across many owners, while a leaked key stays with its
owner. Candidates are therefore classified by their distinct repository and owner counts over the whole corpus.
They are hashed on extraction, so the tables and shuffles of that aggregation never contain a plaintext secret.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from morrowcast.functions.sql import (
    aliased,
    first_matching_label,
    is_in,
    literal,
    struct_of,
)
from morrowcast.llm.tables import (
    DOCUMENT_KEY,
    TEXT,
    join_facts,
    masked_text,
    scratch_store,
    materialise_shared,
)
from morrowcast.operators.frames import derive, summarise


class SecretPattern(NamedTuple):
    """A regex, the trailing capture group that holds the secret, and that group's minimum length.

    Patterns that also match commit ids and checksums set ``needs_cue`` to require a preceding credential keyword.
    """

    pattern: str
    group: int = 0
    min_length: int = 1
    needs_cue: bool = False


# Patterns that are always reported: assignments, access key ids and long hexadecimal strings.
BASE_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": SecretPattern(r"AKIA[A-Z0-9]{16,}"),
    "hex": SecretPattern(r"[0-9a-f]{24,}", needs_cue=True),
}
# Looser patterns, reported only when classified as live: passwords in URLs, bearer tokens, and long
# strings that mix digits with upper- and lowercase letters.
LOOSE_PATTERNS = {
    "url": SecretPattern(r"://[^\s:/@]++:([^\s/@]++)(?![^@])", 1, 6),
    "bearer": SecretPattern(r"Bearer ([A-Za-z0-9+/_.=~-]{16,})", 1),
    "random": SecretPattern(
        r"(?<![\w-])(?=[\w-]{24})(?=[\w-]*?[0-9])(?=[\w-]*?[a-z])(?=[\w-]*?[A-Z])[\w-]++"
    ),
}
# Matches values that contain a placeholder keyword or consist only of a short repeated sequence.
_PLACEHOLDER = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|x{5}|^(.{1,3})\1++$"
# Matches a credential keyword shortly before the candidate, on the same line.
_CONTEXT_KEYWORD = (
    r"(?i)(key|secret|token|passw|auth|credential|bearer|session)[^\n]{0,30}\z"
)


def find_matches(
    docs: DataFrame, repository: str = "doc_id", owner: str = "source"
) -> DataFrame:
    """Return one row per pattern match. Matches are leftmost and non-overlapping within each ``kind``.

    ``secret`` is the SHA-256 of the value, or null if the value is too short. ``looks_live`` means it is not a
    placeholder, and ``is_cued`` that any required context keyword is present. ``place`` is the match index,
    and ``gap`` and ``length`` locate the match relative to the end of the previous one.
    """
    patterns = BASE_PATTERNS | LOOSE_PATTERNS
    key_columns = {**DOCUMENT_KEY, "repository": repository, "owner": owner}
    texts = docs.selectExpr(*aliased(key_columns), f"explode(array({TEXT})) AS text")
    search_exprs = (
        struct_of(
            {
                "kind": literal(kind),
                "found": f"regexp_extract_all(text, {literal(spec.pattern)}, 0)",
            }
        )
        for kind, spec in patterns.items()
    )

    def case_by_kind(get_value: Callable[[SecretPattern], object]) -> str:
        branches = (
            f"WHEN {literal(kind)} THEN {get_value(spec)}"
            for kind, spec in patterns.items()
        )
        return f"CASE kind {' '.join(branches)} END"

    def extract_secret(spec: SecretPattern) -> str:
        return (
            f"regexp_extract(hit.found, {literal(spec.pattern)}, {spec.group})"
            if spec.group
            else "hit.found"
        )

    hits = texts.selectExpr("*", f"inline(array({', '.join(search_exprs)}))").filter(
        "size(found) > 0"
    )
    gaps_expr = case_by_kind(lambda spec: f"split(text, {literal(spec.pattern)})")
    hits = hits.selectExpr(*key_columns, "kind", "found", f"{gaps_expr} AS gaps")
    matches = hits.selectExpr(
        *key_columns, "kind", "posexplode(arrays_zip(found, gaps)) AS (place, hit)"
    )
    return derive(
        matches.filter("hit.found IS NOT NULL"), value=case_by_kind(extract_secret)
    ).selectExpr(
        *key_columns,
        "kind",
        "place",
        "length(hit.gaps) AS gap",
        "length(hit.found) AS length",
        "length(value) AS secret_length",
        f"if(length(value) >= {case_by_kind(lambda spec: spec.min_length)}, "
        "sha2(trim(TRAILING '.' FROM value), 256), NULL) AS secret",
        f"NOT value RLIKE {literal(_PLACEHOLDER)} AS looks_live",
        f"NOT {case_by_kind(lambda spec: spec.needs_cue)} OR right(hit.gaps, 40) RLIKE {literal(_CONTEXT_KEYWORD)} AS is_cued",
    )


def classify_secrets(
    matches: DataFrame, min_owners: int = 3, min_repositories: int = 5
) -> DataFrame:
    """Count the distinct ``repositories`` and ``owners`` of each ``secret`` and assign a ``verdict``.

    The verdict is ``example`` if both counts reach their thresholds. Otherwise it is ``placeholder`` if the value
    looks like one, ``digest`` if every occurrence lacks a required context keyword, or else ``live``. All null
    owners count as one, as do an owner's null repositories. Both counts use map-side partial aggregation, so a
    very common secret does not cause skew.
    """
    valid_matches = matches.filter("secret IS NOT NULL")
    counts = summarise(
        valid_matches,
        ["secret"],
        repositories="count(DISTINCT struct(owner, repository))",
        owners="count(DISTINCT struct(owner))",
        looks_live="bool_or(looks_live)",
        is_cued="bool_or(is_cued)",
    )
    is_example = f"owners >= {min_owners} AND repositories >= {min_repositories}"
    verdict = first_matching_label(
        {
            "example": is_example,
            "placeholder": "NOT looks_live",
            "digest": "NOT is_cued",
        },
        "live",
    )
    return derive(counts, verdict=verdict).drop("looks_live", "is_cued")


def scan_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    min_owners: int = 3,
    min_repositories: int = 5,
    witnesses: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` column of code point spans with their ``classify_secrets`` results, sorted by start and kind.

    ``repository`` and ``owner`` are SQL expressions. Base pattern matches are always included; loose pattern
    matches only if they are live. Null or empty text has no spans. Duplicate rows get the same spans and do
    not inflate the repository or owner counts.

    ``witnesses`` are additional documents used only for those counts, and may overlap with ``docs``. After
    deduplication, pass the original corpus here, because its duplicates are what identifies a secret as an example.
    """
    with scratch_store(docs.sparkSession) as store:
        matches = store(find_matches(docs, repository, owner))
        all_matches = (
            matches
            if witnesses is None
            else matches.union(find_matches(witnesses, repository, owner))
        )
        verdicts = store(classify_secrets(all_matches, min_owners, min_repositories))
        with_offsets = derive(
            matches.drop("repository", "owner", "looks_live", "is_cued").distinct(),
            end="sum(gap + length) OVER (PARTITION BY id, variant, kind ORDER BY place)",
        )
        spans = with_offsets.join(verdicts, "secret").filter(
            f"{is_in('kind', BASE_PATTERNS)} OR verdict = 'live'"
        )
        sort_keys = f"end - length, array_position({literal([*BASE_PATTERNS, *LOOSE_PATTERNS])}, kind)"
        span_expr = "struct(kind, end - length AS start, end, secret_length, verdict, repositories, owners) AS span"
        secrets_by_doc = materialise_shared(
            summarise(
                spans,
                DOCUMENT_KEY,
                secrets=f"sort_array(collect_list(struct({sort_keys}, {span_expr}))).span",
            )
        )
    return derive(
        join_facts(docs, secrets_by_doc, DOCUMENT_KEY),
        secrets="coalesce(secrets, array())",
    )


def mask_live_secrets(scanned_docs: DataFrame) -> DataFrame:
    """Replace live secrets in the text of ``scan_secrets`` output with ``[SECRET]``. Other matches are not masked."""
    span_expr = "struct('secret' AS kind, found.end - found.secret_length AS start, found.end AS end)"
    live_spans = f"transform(filter(secrets, found -> found.verdict = 'live'), found -> {span_expr})"
    return derive(scanned_docs, text=masked_text(live_spans))
