"""Landing files and the raw-table loaders."""

import gzip
import json
import os

import pytest

from clipstats.sources import landing, raw as raw_source
from clipstats.plans import pipeline


def records(spark, n=3):
    return spark.createDataFrame([(f"clip-{i}", None if i % 2 else 7**i) for i in range(n)], "video_id string, views bigint")


def test_landed_files_are_arrays_of_all_records(spark, scratch):
    root, names = f"{scratch}/landing", ["Zwölf\n\"Bären\"", "", None, "]", ", {"]
    rows = spark.createDataFrame([(name, i) for i, name in enumerate(names)], "title string, number int").repartition(3)
    key = landing.write_landing(rows, root, "2026-02-28", 1772236800)
    assert key.endswith("/raw/entity=videos/date=2026-02-28/payload_1772236800.json.gz")
    held = []
    for folder, _, files in os.walk(key.replace("file:", "", 1)):
        for name in files:
            if name.endswith(".gz"):
                with gzip.open(os.path.join(folder, name), "rt", encoding="utf-8") as lines:
                    held += [record for line in lines for record in json.loads(line)]
    assert sorted((r["number"], r["title"]) for r in held) == list(enumerate(names))
    back = landing.read_landing(spark, landing.date_paths(spark, root, ["2026-02-28"])).collect()
    assert sorted(json.loads(r["raw_payload"])["number"] for r in back) == list(range(5)) and {r["source_file"] for r in back} == {key}


def test_empty_input_writes_nothing(spark, scratch):
    root = f"{scratch}/landing"
    assert landing.write_landing(records(spark).limit(0), root, "2026-09-06", 1) is None
    assert not os.path.exists(f"{root}/raw")


def test_existing_key_is_refused(spark, scratch):
    root = f"{scratch}/landing"
    landing.write_landing(records(spark), root, "2026-09-06", 7)
    with pytest.raises(landing.LandingKeyExists):
        landing.write_landing(records(spark), root, "2026-09-06", 7)


def test_forced_load_appends_again(spark, scratch):
    root, raw_path = f"{scratch}/landing", f"{scratch}/raw"
    landing.write_landing(records(spark), root, "2026-09-06", 11)
    landing.write_landing(records(spark, 2), root, "2026-09-06", 12)
    first = raw_source.load_landed_date(spark, root, raw_path, "2026-09-06", "2026-09-07 01:00:00").first()
    assert (first["files_loaded"], first["rows_loaded"], first["status"]) == (2, 5, "SUCCESS")
    raw_source.load_landed_date(spark, root, raw_path, "2026-09-06", "2026-09-07 02:00:00")
    table = raw_source.read_raw_table(spark, raw_path)
    assert table.count() == 10
    assert {r["execution_date"].isoformat() for r in table.collect()} == {"2026-09-06"}
    nothing = raw_source.load_landed_date(spark, root, raw_path, "2026-09-05", "2026-09-07 03:00:00").first()
    assert nothing["files_loaded"] == 0 and nothing["rows_loaded"] == 0


def test_malformed_file_fails_whole_load(spark, scratch):
    root, raw_path = f"{scratch}/landing", f"{scratch}/raw"
    landing.write_landing(records(spark), root, "2026-09-06", 21)
    bad_dir = f"{root}/raw/entity=videos/date=2026-09-06/payload_22.json.gz"
    os.makedirs(bad_dir)
    with gzip.open(f"{bad_dir}/part-00000.txt.gz", "wt") as f:
        f.write('{"video_id": "not an array"}\n')  # deliberately corrupt, made up for the test
    with pytest.raises(Exception):
        raw_source.load_landed_date(spark, root, raw_path, "2026-09-06", "2026-09-07 01:00:00")
    assert not os.path.exists(raw_path) or raw_source.read_raw_table(spark, raw_path).count() == 0


def test_landing_key_column(spark):
    from pyspark.sql import functions as F
    from clipstats.functions.columns import landing_key

    row = spark.range(1).select(landing_key(F.lit("2027-01-01").cast("date"), F.lit(1798761599))).first()[0]
    assert row == "raw/entity=videos/date=2027-01-01/payload_1798761599.json.gz"


def test_date_range():
    assert pipeline.date_range("2026-08-30", "2026-09-02") == ["2026-08-30", "2026-08-31", "2026-09-01", "2026-09-02"]


def test_files_manifest(spark, scratch):
    root = f"{scratch}/landing"
    landing.write_landing(records(spark, 3), root, "2026-09-06", 31)
    landing.write_landing(records(spark, 2), root, "2026-09-07", 32)
    rows = {r["landing_key"].rsplit("/", 1)[-1]: r for r in landing.files_manifest(spark, root).collect()}
    assert rows["payload_31.json.gz"]["records_count"] == 3
    assert rows["payload_32.json.gz"]["records_count"] == 2
    assert rows["payload_32.json.gz"]["landing_date"].isoformat() == "2026-09-07"
    assert all(r["compressed_bytes"] > 0 for r in rows.values())
