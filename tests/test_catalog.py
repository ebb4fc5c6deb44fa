import json

import pytest
from pyspark.sql.types import StructType

from morrowcast.operators import catalog
from morrowcast.operators.metrics import AGGREGATED, METRICS
from morrowcast.operators.requests import check_requests, resolve_requests
from morrowcast.operators.selection import best_models, display_sessions
from tests.builders import INF, NAN, make_df
from tests.compare import assert_same_rows, collect_rows

OLD = "2024-01-01T00:00:00.000000Z"
NEW = "2025-01-01T00:00:00.000000Z"
LAYOUT = catalog.SessionLayout(
    model="weights", when_complete=("manifest.json", "metrics.csv")
)
LABELS = ("DeepAR", "NPTS")
MANIFEST = {
    "time_column_name": "day",
    "external_features_columns_names": ["price"],
    "prediction_length": 7,
}


def make_file_listing(spark, bodies_by_path: dict[tuple[str, str], str | None]):
    rows = [(root, path, 10, body) for (root, path), body in bodies_by_path.items()]
    return make_df(
        spark,
        "partition_root string, file_path string, size_bytes bigint, body string",
        rows,
    )


@pytest.fixture(scope="module")
def archive(spark):
    paths = [
        f"{OLD}/NPTS/weights",
        f"{NEW}/NPTS/weights",
        f"{NEW}/DeepAR/weights",
        f"{NEW}/DeepAR/params.json",
    ]
    files = {
        ("north", path): None
        for path in (*paths, f"{NEW}/Homemade/weights", "tmp/NPTS/weights")
    }
    return make_file_listing(
        spark,
        files
        | {
            ("north", f"{NEW}/manifest.json"): json.dumps(MANIFEST),
            ("south", NEW): None,
        },
    )


def test_lists_latest_sessions_and_trained_models(archive):
    latest_df = catalog.latest_sessions(archive, LAYOUT)
    assert_same_rows(
        collect_rows(latest_df), [("north", 2, NEW, False), ("south", 0, None, False)]
    )
    models_df = catalog.trained_models(archive, LAYOUT, LABELS).select(
        "model", "session_rank", "has_params"
    )
    assert sorted(collect_rows(models_df)) == [
        ("DeepAR", 1, True),
        ("NPTS", 1, False),
        ("NPTS", 2, False),
    ]


def test_manifest_is_readable_only_if_valid_json_object(spark):
    # Synthetic manifests, deliberately corrupted.
    valid = json.dumps(
        MANIFEST
        | {"timeseries_identifiers_values": [{"id": 1}, {}], "unknown": {"a": [1]}}
    )
    malformed = [
        valid[:-1],
        valid + " tail",
        valid + "," + valid,
        f"[{valid}]",
        valid.replace('"', "'"),
    ]
    malformed += ["", "null", None]
    bodies = {
        (str(i), f"{NEW}/manifest.json"): body
        for i, body in enumerate([f" {valid}\n", "{}", *malformed])
    }
    manifests_df = catalog.session_manifests(make_file_listing(spark, bodies)).orderBy(
        "partition_root"
    )
    expected = [(True, 7, 2), (True, None, 0), *[(False, None, None)] * len(malformed)]
    assert (
        collect_rows(
            manifests_df.select("readable", "prediction_length", "identifier_count")
        )
        == expected
    )


def test_check_schema_flags_missing_columns_and_type_mismatches(archive):
    result_df = catalog.check_schema(
        catalog.session_manifests(archive), StructType.fromDDL("Day date, price string")
    )
    assert {row.column_name: row.verdict for row in result_df.collect()} == {
        "day": "missing",
        "price": "wrong_type",
    }


def test_best_models(spark):
    sessions = {
        "tie": [("NPTS", 1), ("DeepAR", 1)],
        "skips": [("NPTS", INF), ("DeepAR", NAN), ("Homemade", None)],
        "duplicate_model": [("NPTS", 1), ("NPTS", 1)],
        "no_score": [("NPTS", NAN)],
        "unknown_model": [("NPTS", 2), ("Homemade", 1)],
    }
    rows = [
        (name, AGGREGATED, *score)
        for name, scores in sessions.items()
        for score in scores
    ]
    rows += [
        (name, "sold", "NPTS", 0)
        for name in ("tie", "tie", "no_score", "without_overall")
    ]
    metrics_df = make_df(
        spark, "name string, target_column string, model string, mase double", rows
    )
    best_model_rows = best_models(metrics_df, ["name"], LABELS, ["mase"]).collect()
    actual = {row.name: row.best_model or row.status for row in best_model_rows}
    assert actual == dict(zip(sessions, sessions)) | {
        "tie": "DeepAR",
        "skips": "NPTS",
        "without_overall": "NPTS",
    }


def test_displayed_metrics_depend_on_session_type(spark):
    base_rows = [
        (AGGREGATED, None),
        (AGGREGATED, "0"),
        ("sold", AGGREGATED),
        ("sold", "0"),
    ]
    rows = [("single", None, *row) for row in base_rows] + [
        ("split", "item", *row) for row in base_rows
    ]
    rows += [("windows", "item", *row) for row in (*base_rows, ("sold", "1"))]
    metrics_df = make_df(
        spark,
        "name string, item string, target_column string, rolling_windows_index string",
        rows,
    )
    display_df = display_sessions(metrics_df, ["name"], ["item"]).drop("item")
    expected = [
        ("single", "sold", None, 1),
        ("split", AGGREGATED, None, 1),
        ("split", "sold", None, 2),
    ]
    expected += [
        ("windows", AGGREGATED, AGGREGATED, 1),
        ("windows", "sold", AGGREGATED, 2),
    ]
    assert_same_rows(
        collect_rows(display_df),
        [*expected, ("windows", "sold", "0", 3), ("windows", "sold", "1", 3)],
    )


def make_requests_df(spark, *overrides: dict):
    schema = (
        "request_id int, read_partitions array<string>, selection_mode string, performance_metric string, "
        "session_name string, model_label string, horizon int, confidence_interval int, future_columns array<string>"
    )
    defaults = dict.fromkeys(StructType.fromDDL(schema).names) | {
        "read_partitions": ["north"]
    }
    rows = [
        (defaults | {"request_id": i} | override).values()
        for i, override in enumerate(overrides)
    ]
    return make_df(spark, schema, rows)


def test_resolves_requests_to_stored_models(spark, archive):
    def make_manual_request(session: str | None, label: str) -> dict:
        return {
            "selection_mode": "manual",
            "session_name": session,
            "model_label": label,
        }

    cases = [
        ({}, ["NPTS"]),
        (make_manual_request("latest_session", "all_models"), ["DeepAR", "NPTS"]),
        (make_manual_request(NEW, "Homemade"), ["Homemade"]),
        (make_manual_request(OLD, "DeepAR"), ["no_model"]),
        (make_manual_request(None, "NPTS"), ["no_session"]),
        (make_manual_request("tmp", "NPTS"), ["no_session"]),
        ({"read_partitions": ["south"]}, ["no_session"]),
        ({"read_partitions": ["north", "north"]}, ["bad_partition"]),
        ({"read_partitions": None}, ["bad_partition"]),
        ({"performance_metric": "MASE"}, ["no_best_model"]),
    ]
    schema = "partition_root string, training_session string, target_column string, model string"
    metrics_df = make_df(spark, schema, [("north", NEW, AGGREGATED, "NPTS")])
    metrics_df = metrics_df.selectExpr("*", *(f"1D AS {metric}" for metric in METRICS))
    result_df = resolve_requests(
        make_requests_df(spark, *(override for override, _ in cases)),
        archive,
        metrics_df,
        LAYOUT,
        LABELS,
    )
    expected = [
        (request_id, outcome)
        for request_id, (_, outcomes) in enumerate(cases)
        for outcome in outcomes
    ]
    assert (
        sorted((row.request_id, row.model or row.status) for row in result_df.collect())
        == expected
    )


def test_validates_requests_against_manifest(spark, archive):
    with_features = {"future_columns": ["price", "day", None]}
    cases = [
        (with_features | {"horizon": -1}, ("ok", 7)),
        (with_features | {"horizon": 3}, ("ok", 3)),
        (with_features | {"horizon": 8}, ("bad_horizon", None)),
        ({"confidence_interval": 100}, ("bad_interval", None)),
        ({}, ("features_required", None)),
        ({"future_columns": ["price"]}, ("columns_missing", None)),
        ({"selection_mode": "manual", "session_name": OLD}, ("no_manifest", None)),
    ]
    result_df = check_requests(
        make_requests_df(spark, *(override for override, _ in cases)), archive
    )
    assert [row[1:] for row in sorted(collect_rows(result_df))] == [
        outcome for _, outcome in cases
    ]
