"""Tests for capture file ingestion. All files, including the malformed ones, are synthetic."""

import gzip
import os

import pytest

from flowguard.plans import ingest
from flowguard.runtime import local_frame
from flowguard.schema import CAPTURE_FIELDS
from flowguard.sources import text_files
from flowguard.sources.captures import land_deliveries
from tests.support import make_capture_line, column, rows, stopping_at

HEADER = ",".join(f" {name.replace('_', ' ').title()}" for name in CAPTURE_FIELDS)
DELIVERY_SCHEMA = "source_file string, source_day string, csv_text string"


@pytest.fixture
def folder(tmp_path):
    path = tmp_path / "tap 1 + 50%"
    path.mkdir()
    return path


def test_files_and_lines_are_staged_or_quarantined(store, folder):
    lines = [
        "\ufeff" + HEADER,
        make_capture_line(label=' "x '),
        "",
        HEADER,
        "," * 80,
        make_capture_line() + ",",
        " ",
        "1,2",
    ]
    (folder / "Friday-Afternoon-DDos a+b.csv").write_bytes("\r\n".join(lines).encode())
    (folder / "other.csv").write_text(f"a,b\n{make_capture_line()}\n")
    (folder / "blank.csv").write_text("\n\n")
    (folder / "no bytes [1]*.csv").touch()
    (folder / "monday.csv").write_text(f"\n{HEADER}\n")

    staged_df = ingest.load_capture_folder(store, str(folder))
    assert column(staged_df, "label", "record_id") == [' "x ', " Label", None]
    assert rows(ingest.read_committed(store, ingest.LOAD_LOG)) == [
        ("Friday-Afternoon-DDos a+b.csv", "Friday-Afternoon-DDoS", "loaded", 3, 3),
        ("blank.csv", "Unknown", "empty", 0, 0),
        ("monday.csv", "Monday", "loaded", 0, 0),
        ("no bytes [1]*.csv", "Unknown", "empty", 0, 0),
        ("other.csv", "Unknown", "bad_header", 0, 1),
    ]
    assert rows(
        ingest.read_committed(store, ingest.QUARANTINE), "reason", "line_no"
    ) == [
        ("bad_header", None),
        ("bad_header", 2),
        ("empty", None),
        ("empty", None),
        *(("wrong_field_count", line_no) for line_no in (6, 7, 8)),
    ]


def test_file_split_across_partitions_preserves_line_numbers(spark, store, folder):
    (folder / "long.csv").write_text(
        "\n" * 3_000
        + "\n".join(
            [HEADER, *(make_capture_line(source_port=str(i)) for i in range(200))]
        )
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2_000)
    try:
        staged_df = ingest.load_capture_folder(store, str(folder))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows(staged_df, "record_id", "source_port") == [
        ((1 << 32) + 3_002 + i, str(i)) for i in range(200)
    ]


def test_chunked_delivery_preserves_line_numbers(spark, store, monkeypatch):
    monkeypatch.setattr(text_files, "PIECE_LINES", 3)
    text = "\n" * 4 + "\n".join(
        [HEADER, *(make_capture_line(source_port=str(i)) for i in range(10))]
    )
    ingest.load_deliveries(
        store, local_frame(spark, [("long.csv", None, text)], DELIVERY_SCHEMA)
    )
    assert rows(ingest.read_committed(store), "record_id", "source_port") == [
        ((1 << 32) + 6 + i, str(i)) for i in range(10)
    ]


def test_reruns_and_interrupted_loads_do_not_duplicate_rows(store, folder):
    (folder / "b.csv").write_text(f"{HEADER}\n{make_capture_line()}")
    ingest.load_capture_folder(store, str(folder))
    (folder / "a.csv").write_text(f"{HEADER}\n{make_capture_line()}")
    with stopping_at(ingest.LOAD_LOG):
        ingest.load_capture_folder(store, str(folder))
    assert rows(ingest.read_committed(store), "source_file") == [("b.csv",)]
    for _ in range(2):
        assert column(
            ingest.load_capture_folder(store, str(folder)), "source_file", "record_id"
        ) == ["b.csv", "a.csv"]


def test_deliveries_support_arbitrary_file_names(spark, store):
    file_metadata = [("", ""), ("../_up/ü*.csv", None), ("x" * 400, "Monday")]
    files = [
        (*metadata, f"{HEADER}\n{make_capture_line()}")
        for metadata in file_metadata * 2
    ]
    deliveries_df = local_frame(spark, files, DELIVERY_SCHEMA)
    assert (
        rows(
            ingest.load_capture_folder(store, land_deliveries(deliveries_df, store)),
            "source_file",
            "source_day",
        )
        == file_metadata
    )


def test_line_endings_and_bom_are_handled_consistently_across_ingest_paths(
    spark, store, folder
):
    flow = make_capture_line()
    bom = "\N{BYTE ORDER MARK}"
    texts = [
        f"{HEADER}\r\n{flow}\r",
        f"{bom}{HEADER}\r\n{flow}\r",
        f"{HEADER}\n{flow}\r\n",
        f"{HEADER}\n{flow}\n\r",
    ]
    texts += [
        f"{bom}\n{HEADER}\n{flow}",
        f"{bom}\r\n{HEADER}\n{flow}\n",
        f"{bom}\n",
        "\r\n\r",
        "\r\n",
        "",
    ]
    files = [(f"{i}.csv", "Unknown", text) for i, text in enumerate(texts)]
    for name, _, text in files:
        (folder / name).write_bytes(text.encode())
    deliveries_df = local_frame(spark, files, DELIVERY_SCHEMA)
    stores = [store.child(name) for name in "abc"]
    ingest.load_deliveries(stores[0], deliveries_df)
    ingest.load_capture_folder(stores[1], str(folder))
    ingest.load_capture_folder(stores[2], land_deliveries(deliveries_df, store))

    assert (
        column(ingest.read_committed(stores[0]), "label", "record_id")
        == ["BENIGN\r"] * 2 + ["BENIGN"] * 2
    )
    for table in (ingest.STAGING, ingest.QUARANTINE, ingest.LOAD_LOG):
        expected, *actual = (
            rows(ingest.read_committed(child_store, table)) for child_store in stores
        )
        assert actual == [expected] * 2


def test_previously_loaded_files_are_not_reread(store, folder):
    (folder / "m.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{make_capture_line()}".encode())
    )
    ingest.load_capture_folder(store, str(folder))
    (folder / "m.csv.gz").write_text("no longer a valid archive")
    os.utime(folder / "m.csv.gz", (0, 0))
    for name in ("a.csv", "z.csv"):
        (folder / name).write_text(f"{HEADER}\n{make_capture_line()}")
    assert ingest.load_capture_folder(store, str(folder)).count() == 3


def test_empty_folder_stages_no_rows(store, folder):
    assert ingest.load_capture_folder(store, str(folder)).isEmpty()
