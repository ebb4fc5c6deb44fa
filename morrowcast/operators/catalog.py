"""Query stored sessions in bulk using a listing of their files.

A *listing* has one row per file: ``partition_root``, ``file_path`` relative to that root, ``size_bytes``
and, for JSON files, ``body``. Storage inventories provide this table without a directory traversal.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from morrowcast.functions.sql import first_matching_label, is_in, literal, struct_of
from morrowcast.operators.frames import derive, derive_once, summarise
from morrowcast.operators.skew import rank_descending
from morrowcast.operators.validation import is_valid_role_type
from morrowcast.sources import sessions

SESSION_KEY = ["partition_root", "training_session"]

# Data preparation settings stored in a session manifest, with their SQL types.
MANIFEST_FIELDS = {
    "time_column_name": "string",
    "frequency": "string",
    "target_columns_names": "array<string>",
    "timeseries_identifiers_names": "array<string>",
    "external_features_columns_names": "array<string>",
    "max_timeseries_length": "bigint",
    "prediction_length": "bigint",
}
_COLUMNS_BY_ROLE = {
    "time": "array(time_column_name)",
    "target": "target_columns_names",
    "identifier": "timeseries_identifiers_names",
    "feature": "external_features_columns_names",
}
_HOUR_OF_SESSION = "left(training_session, 13)"


@dataclass(frozen=True)
class SessionLayout:
    """Relative paths of the files that mark a stored model and a completed session."""

    model: str = sessions.PARAMS
    when_complete: tuple[str, ...] = (sessions.MANIFEST,)


def with_sessions(listing: DataFrame) -> DataFrame:
    """Add each file's ``training_session`` (null outside a session) and ``entry`` (the rest of its path)."""
    top_level_dir = "substring_index(file_path, '/', 1)"
    is_session = f"contains(file_path, '/') AND file_path RLIKE {literal('^' + sessions.SESSION_NAME)}"
    relative_path = f"substring(file_path, length({top_level_dir}) + 2)"
    return derive(
        listing,
        training_session=f"if({is_session}, {top_level_dir}, NULL)",
        entry=relative_path,
    )


def latest_sessions(listing: DataFrame, layout: SessionLayout) -> DataFrame:
    """Return each partition's ``session_count``, ``latest_session`` and that session's ``is_complete`` flag."""
    is_complete = " AND ".join(
        f"bool_or(entry = {literal(entry)})" for entry in layout.when_complete
    )
    by_session = summarise(with_sessions(listing), SESSION_KEY, is_complete=is_complete)
    return summarise(
        by_session,
        ["partition_root"],
        session_count="count(training_session)",
        latest_session="max(training_session)",
        is_complete="coalesce(max_by(is_complete, training_session), false)",
    )


def trained_models(
    listing: DataFrame, layout: SessionLayout, labels: Sequence[str]
) -> DataFrame:
    """Return one row per stored model in ``labels``; ``session_rank`` is 1 for a partition's latest session."""

    def model_struct(label: str) -> str:
        size = (
            f"max(if(entry = {literal(f'{label}/{layout.model}')}, size_bytes, NULL))"
        )
        has_params = f"bool_or(entry = {literal(f'{label}/{sessions.PARAMS}')})"
        return struct_of(
            {"model": literal(label), "size_bytes": size, "has_params": has_params}
        )

    files = with_sessions(listing).filter("training_session IS NOT NULL")
    by_session = summarise(
        files, SESSION_KEY, slots=f"array({', '.join(map(model_struct, labels))})"
    )
    ranked = rank_descending(
        by_session,
        "partition_root",
        "training_session",
        _HOUR_OF_SESSION,
        "session_rank",
    )
    models = ranked.selectExpr(*SESSION_KEY, "session_rank", "inline(slots)").filter(
        "size_bytes IS NOT NULL"
    )
    return models.select(
        *SESSION_KEY, "model", "session_rank", "size_bytes", "has_params"
    )


def parse_manifests(files: DataFrame) -> DataFrame:
    """Replace ``body`` with a ``readable`` flag, the parsed manifest fields and ``identifier_count``.

    Only a complete JSON object is readable. Spark's parser stops after the first value, so the
    body is also parsed inside a JSON array, which fails on any trailing content.
    """
    json_options = "map('allowSingleQuotes', 'false')"
    wrapped = f"from_json(concat('[', body, ', null]'), 'array<struct<_: int>>', {json_options})"
    object_start_regex = literal(r"^\s*\{")
    fields = MANIFEST_FIELDS | {"timeseries_identifiers_values": "array<string>"}
    schema = literal(
        ", ".join(f"{name} {type_name}" for name, type_name in fields.items())
    )
    validated = derive_once(
        files,
        readable=f"coalesce(body RLIKE {object_start_regex} AND size({wrapped}) = 2, false)",
    )
    parsed = derive_once(
        validated,
        _manifest=f"from_json(if(readable, body, NULL), {schema}, {json_options})",
    )
    return parsed.selectExpr(
        *(name for name in validated.columns if name != "body"),
        *(f"_manifest.{name} AS {name}" for name in MANIFEST_FIELDS),
        "if(readable, greatest(size(_manifest.timeseries_identifiers_values), 0L), NULL) AS identifier_count",
    )


def session_manifests(listing: DataFrame) -> DataFrame:
    """Parse the manifest of every session that has one. Unreadable manifests have null fields."""
    files = with_sessions(
        listing.filter(f"endswith(file_path, {literal(sessions.MANIFEST)})")
    )
    manifests = files.filter(
        f"training_session IS NOT NULL AND entry = {literal(sessions.MANIFEST)}"
    )
    return parse_manifests(manifests.select(*SESSION_KEY, "body"))


def check_schema(manifests: DataFrame, schema: StructType) -> DataFrame:
    """Validate each column named in a manifest against ``schema`` as ``missing``, ``wrong_type`` or ``ok``."""

    def requirement_struct(role: str) -> str:
        names = f"array_distinct(array_compact({_COLUMNS_BY_ROLE[role]}))"
        valid_columns = literal(
            [field.name for field in schema if is_valid_role_type(field.dataType, role)]
        )
        return struct_of(
            {
                "column_role": literal(role),
                "names": names,
                "fitting": f"cast({valid_columns} AS array<string>)",
            }
        )

    roles = manifests.selectExpr(
        *SESSION_KEY,
        f"inline(array({', '.join(map(requirement_struct, _COLUMNS_BY_ROLE))}))",
    )
    checks = {
        "missing": f"NOT {is_in('column_name', schema.names)}",
        "wrong_type": "NOT array_contains(fitting, column_name)",
    }
    return roles.selectExpr("*", "explode(names) AS column_name").selectExpr(
        *SESSION_KEY,
        "column_role",
        "column_name",
        f"{first_matching_label(checks, 'ok')} AS verdict",
    )
