import gzip
import itertools
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from morrowcast import DataError, SettingsError, StorageError
from morrowcast.sources import tables, uploads
from morrowcast.sources.partitions import Partitioning, write_partitions
from tests.builders import INF, NAN, SALES_SCHEMA, day_at, make_df, make_sales_df
from tests.compare import assert_same_rows, collect_rows


def test_compressed_csv_round_trips_edge_case_strings_and_numbers(spark, tmp_path):
    # Synthetic strings: every combination of up to three characters that are problematic in CSV.
    characters = ['"', ",", "\\", "\n", "\r", " ", "#", "é", "\t", "\0"]
    texts = [
        "".join(combination)
        for size in (1, 2, 3)
        for combination in itertools.product(characters, repeat=size)
    ]
    texts += [
        "007",
        "2024-01-01",
        "NULL",
        "text",
        "\N{BYTE ORDER MARK}marked",
        "long" * 10_000,
    ]
    numbers = itertools.cycle(
        [0.1 + 0.2, -0.0, INF, -INF, 5e-324, 1.7976931348623157e308, None]
    )
    rows = [(text, number, text) for text, number in zip(texts, numbers)]
    df = make_df(
        spark, "text string, number double, last string", [*rows, ("", NAN, None)]
    )
    actual = collect_rows(
        tables.write_table(df, f"{tmp_path}/out", "csv", compression="gzip")
    )
    assert sorted(map(repr, actual)) == sorted(map(repr, [*rows, (None, None, None)]))
    assert {
        gzip.decompress(part.read_bytes())[:17] for part in tmp_path.glob("out/part-*")
    } == {b"text,number,last\n"}


@pytest.mark.parametrize("file_format", tables.FORMATS)
def test_tables_round_trip_in_every_format_and_are_never_overwritten(
    spark, folder, file_format
):
    rows = [("007", datetime(2025, 3, 9, 2, 30, 0, 123456), 1.5), ("", day_at(0), None)]
    df = make_df(spark, SALES_SCHEMA, rows)
    path = f"{folder}/out"
    assert_same_rows(
        collect_rows(tables.write_table(df, path, file_format, partition_by=["shop"])),
        rows,
    )
    assert tables.read_table(spark, path, file_format).count() == 2
    with pytest.raises(AnalysisException, match="already exists"):
        tables.write_table(df, path, file_format)
    with pytest.raises(StorageError, match="nothing at"):
        tables.read_written_table(spark, f"{folder}/absent", df.schema, file_format)


def test_upload_lines_are_parsed_strictly(spark, tmp_path):
    # Synthetic lines, most of them intentionally malformed.
    valid_lines = {
        "2024-02-29,-7,1": (datetime(2024, 2, 29), -7, 1.0),
        "2025-03-09T02:30:00.25-05:00,007,-0.50": (
            datetime(2025, 3, 9, 2, 30, 0, 250_000),
            7,
            -0.5,
        ),
        "1969-12-31 23:59:59Z,2147483647,3": (
            datetime(1969, 12, 31, 23, 59, 59),
            2_147_483_647,
            3.0,
        ),
    }
    invalid_lines = {
        "blank_line": [""],
        "wrong_field_count": ["2024-01-01,1", "2024-01-01,1,2,5", "," * 30_000],
        "bad_day": [
            "day,shop,sold",
            "2023-02-29,1,1",
            "2024-01-01Z,1,1",
            "2024-01-01 24:00:00,1,1",
            "2024-1-1,1,1",
        ],
        "bad_shop": [
            f"2024-01-01,{shop},1" for shop in ("2147483648", " 1", "+1", "١", "")
        ],
        "bad_sold": [
            f"2024-01-01,1,{sold}" for sold in ("NaN", "1e3", "1.", '"1"', "9" * 400)
        ],
    }
    (tmp_path / "upload.csv").write_text(
        "\n".join([*valid_lines, *itertools.chain(*invalid_lines.values())]),
        encoding="utf-8",
    )
    lines_df = uploads.stage_raw_lines(
        uploads.read_lines(spark, f"{tmp_path}/upload.csv"), f"{tmp_path}/landed"
    )
    schema = {"day": "timestamp_ntz", "shop": "int", "sold": "double"}
    history_df = uploads.ingest_lines(
        lines_df, schema, f"{tmp_path}/history", f"{tmp_path}/rejected"
    )
    assert_same_rows(
        collect_rows(history_df),
        [("upload.csv", *values) for values in valid_lines.values()],
    )
    expected_rejected = [
        ("upload.csv", line, reason)
        for reason, lines in invalid_lines.items()
        for line in lines
    ]
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/rejected")), expected_rejected
    )


def test_partitioning_builds_directories_and_paths(spark, tmp_path):
    history_df = make_df(
        spark,
        SALES_SCHEMA,
        [("old-town", datetime(2025, 3, 9, 2, 30), 1), ("old-town", None, 2)],
    )
    hourly = Partitioning(["shop"], "day", "hour")
    written_df = write_partitions(
        history_df, hourly, f"{tmp_path}/out", f"{tmp_path}/rejected"
    )
    paths_df = written_df.selectExpr(
        hourly.path(), hourly.path("%Y%M%D/%H/shop_%{shop}/.*")
    )
    assert collect_rows(paths_df) == [
        ("old-town/2025/03/09/02", "20250309/02/shop_old-town/")
    ]
    assert (tmp_path / "out/shop=old-town/hour_label=2025-03-09-02").is_dir()
    assert spark.read.parquet(f"{tmp_path}/rejected").count() == 1
    with pytest.raises(SettingsError, match="%D"):
        Partitioning(["shop"], "day", "month").path("%Y/%D")
    with pytest.raises(DataError, match="region"):
        Partitioning(["region"]).with_label(history_df)


@pytest.mark.parametrize("shop", ["it's", ""])
def test_replace_partition_preserves_other_partitions(spark, folder, shop):
    table_name = f"replaced_{len(shop)}"
    tables.create_catalog_table(
        make_sales_df(spark, {shop: [1, 2], "other": [3]}),
        table_name,
        f"{folder}/table",
        ["shop"],
    )
    for _ in range(2):
        tables.replace_partition(
            make_sales_df(spark, {shop: [9], "other": [8]}), table_name, {"shop": shop}
        )
        assert sorted(
            row.sold for row in tables.read_table(spark, table_name, "table").collect()
        ) == [3, 9]
