import numpy as np
import pyarrow as pa

from morrowcast.kernels import parcels
from morrowcast.models import FeedForward, Task, sharding
from tests.builders import make_model_inputs, make_weekly_series


def test_serialisation_round_trips_all_rows_per_key(monkeypatch):
    monkeypatch.setattr(parcels, "_WAITING_BYTES", 4_000)
    monkeypatch.setattr(parcels, "_PARCEL_BYTES", 500)
    keys = ["a", "b", None]
    rows = [
        {"key": keys[i % 3], "values": [[i / 7] * (i % 5), [None]]} for i in range(500)
    ]
    table = pa.Table.from_pylist(rows)
    serialised = pa.Table.from_batches(parcels.wrap(table.to_batches(30), "key"))
    for key in keys:
        payloads = serialised.filter(
            [row_key == key for row_key in serialised["key"].to_pylist()]
        )
        actual = parcels.deserialise_payloads(
            payloads, table.drop_columns("key").schema
        )["values"].to_pylist()
        assert actual == [row["values"] for row in rows if row["key"] == key]
    assert list(parcels.wrap([], "key")) == []


def test_training_caches_windows_in_under_a_quarter_of_their_raw_size(
    spark, monkeypatch
):
    cached_bytes = []
    original_cached = sharding.cached
    rng = np.random.default_rng(0)
    monkeypatch.setattr(
        sharding,
        "cached",
        lambda df: cached_bytes.append(df.toArrow().nbytes) or original_cached(df),
    )
    inputs_df = make_model_inputs(
        spark, {str(shop): make_weekly_series(rng, 280).round() for shop in range(20)}
    )
    (epoch,) = FeedForward(epochs=1).fit(inputs_df, Task(14, season=7)).first().epochs
    assert epoch.window_count == 400 and cached_bytes[0] < 400 * (28 + 14) * 8 / 4
