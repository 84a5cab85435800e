"""Sinks replace only their own partitions; streams survive a restart."""

from capstack.plans import streams
from capstack.sources import sinks
from tests import tables


def two_slates(tmp_path, extra=()):
    rows = tables.golden_rows(1, "500") + tables.golden_rows(2, "600")
    dls = [tables.download(1, "500", 0), tables.download(2, "600", 5)] + list(extra)
    return tables.write_folder(tmp_path, downloads=dls, rows=rows)


def test_snapshot_stream_restart(spark, tmp_path):
    folder = two_slates(tmp_path / "in")
    root = str(tmp_path / "work")
    first = streams.stream_slate_snapshots(spark, folder, root)
    n1 = first.count()
    # A second run on the same progress folder reads no file twice.
    second = streams.stream_slate_snapshots(spark, folder, root)
    assert second.count() == n1 == 38
    batch = sorted(r.draft_group_id for r in
                   spark.read.parquet(f"{root}/landed/csv_downloads").select("draft_group_id").collect())
    assert batch == ["500", "600"]


def test_snapshot_stream_reads_tables_of_several_files(spark, tmp_path):
    folder = two_slates(tmp_path / "in")
    parts = tmp_path / "parts"
    for name in ("csv_downloads", "player_rows"):
        (spark.read.parquet(f"{folder}/{name}.parquet").repartition(3)
         .write.parquet(f"{parts}/{name}.parquet"))
    rows = streams.stream_slate_snapshots(spark, str(parts), str(tmp_path / "work"))
    assert rows.count() == 38


def test_snapshot_stream_records_late_files(spark, tmp_path):
    # Download 3 landed after a list requested later. 4 failed, and 6 came late but found no newer list.
    extra = [tables.download(3, "500", -30, landed_after=600), tables.download(4, "500", -20, outcome="timeout", landed_after=600),
             tables.download(5, "600", 1), tables.download(6, "600", 90, landed_after=600)]
    root = str(tmp_path / "work")
    streams.stream_slate_snapshots(spark, two_slates(tmp_path / "in", extra), root)
    assert [r.download_id for r in spark.read.parquet(f"{root}/ignored_late_files").collect()] == [3]


def test_small_partitions_are_written_by_many_tasks(spark, tmp_path):
    rows = spark.range(60).selectExpr("id", "id % 30 AS slate")
    sinks.write_partitions(rows, str(tmp_path / "out"), ["slate"], "parquet")
    files = list((tmp_path / "out").glob("slate=*/part-*"))
    assert len(files) == 30  # one for each slate
    assert len({file.name.split("-")[1] for file in files}) > 1  # the number of the task
