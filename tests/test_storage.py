"""Test file concatenation on mounted file systems and those accessible only through Hadoop."""

import random

import pytest

from shelfprice.sources import storage
from shelfprice.sources.outputs import Outputs
from shelfprice.sources.storage import concatenate
from tests.conftest import changed_settings

CONTENTS = [random.Random(size).randbytes(size) for size in (5, 0, 300_000, 1, 70_000)]


@pytest.fixture
def parts(tmp_path):
    files = [tmp_path / f"part {i}" for i in range(len(CONTENTS))]
    for file, content in zip(files, CONTENTS):
        file.write_bytes(content)
    return files


def test_concatenate_uses_one_task_per_part_on_mounted_file_system(
    spark, tmp_path, parts
):
    sc = spark.sparkContext
    output_path = tmp_path / "new folder" / "joined"
    sc.setLocalProperty("spark.jobGroup.id", "joining")
    try:
        concatenate(spark, b"head", list(map(str, parts)), str(output_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert output_path.read_bytes() == b"".join([b"head", *CONTENTS])

    tracker = sc.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup("joining")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == len(parts)


def test_concatenate_truncates_output_of_interrupted_run(spark, tmp_path):
    output_path = tmp_path / "joined"
    output_path.write_bytes(b"half of an earlier attempt")
    concatenate(spark, b"head", [], str(output_path))
    assert output_path.read_bytes() == b"head"


def test_concatenate_writes_same_bytes_on_hadoop_file_system(spark, tmp_path, parts):
    dir_uri = "viewfs://joining/data"
    with changed_settings(
        spark, {"fs.viewfs.mounttable.joining.link./data": tmp_path.as_uri()}
    ):
        concatenate(
            spark,
            b"head",
            [f"{dir_uri}/{part.name}" for part in parts],
            f"{dir_uri}/joined",
        )
    assert (tmp_path / "joined").read_bytes() == b"".join([b"head", *CONTENTS])


@pytest.mark.parametrize("rows", [0, 1000])
def test_csv_export_uses_native_concat_when_supported(
    spark, tmp_path, monkeypatch, rows
):
    # Hadoop's RawLocalFileSystem also supports concat, so it stands in for HDFS.
    raw_fs_conf = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    monkeypatch.setattr(storage, "_mounted_path", lambda *_: None)
    streamed_parts = []
    stream_concat = storage._join_in_one_stream

    def stream_concat_spy(spark, header, parts, path):
        streamed_parts.extend(parts)
        stream_concat(spark, header, parts, path)

    monkeypatch.setattr(storage, "_join_in_one_stream", stream_concat_spy)
    (tmp_path / "ids.csv").write_bytes(b"half of an earlier attempt")
    with changed_settings(spark, raw_fs_conf):
        df = spark.range(-200, 1000, numPartitions=12).filter(
            f"id >= 0 and id < {rows}"
        )
        Outputs(spark, tmp_path).write_csv_file("ids.csv", df)
    assert (tmp_path / "ids.csv").read_text("utf-8").split() == [
        "\ufeffid",
        *map(str, range(rows)),
    ]
    assert streamed_parts == []


def test_csv_export_writes_single_file_without_native_concat(spark, tmp_path):
    with changed_settings(
        spark, {"fs.viewfs.mounttable.export.link./data": tmp_path.as_uri()}
    ):
        Outputs(spark, "viewfs://export/data").write_csv_file("ids.csv", spark.range(3))
    assert (tmp_path / "ids.csv").read_text("utf-8") == "\ufeffid\n0\n1\n2\n"
