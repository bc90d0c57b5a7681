"""Tests for settings validation, the shared folder and the CLI."""

import json
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pytest
from pyarrow import fs

from lakeloom.cli import main
from lakeloom.context import RunContext
from lakeloom.errors import SettingsError
from lakeloom.lake import storage
from lakeloom.lake.layout import Lake
from lakeloom.session import get_shared_folder
from lakeloom.settings import (
    DatabaseSource,
    FileFormat,
    FileSource,
    FlattenSpec,
    Rule,
    Target,
    read_entities,
)
from tests.support import files_under, write_files

EXAMPLE_CONFIG_PATH = str(Path(__file__).parent.parent / "examples" / "entities.json")


@pytest.mark.parametrize(
    "make",
    [
        lambda: DatabaseSource("db", "t", mode="incremental"),
        lambda: DatabaseSource("db", "t", mode="customized"),
        lambda: DatabaseSource("db", "t", mode="sometimes"),
        lambda: FileFormat("xml"),
        lambda: FileFormat(splittable=True, skip_rows=1),
        lambda: FileSource("csv", pattern="undated"),
        lambda: FlattenSpec(("corpId", "corpid")),
        lambda: Rule("open", "range", "n"),
        lambda: Target("model", "t", mode="upsert"),
        lambda: RunContext(clock=datetime(2024, 1, 1)),
        lambda: read_entities(
            '[{"domain": "a", "name": "b", "source_system": "c", "mistyped": 1}]'
        ),
        lambda: read_entities(
            '[{"domain": "a", "name": "b", "source_system": "c", "primary_keys": "id"}]'
        ),
        lambda: read_entities(
            '[{"domain": "a", "name": "b", "source_system": "c", "soft_fail": "false"}]'
        ),
    ],
)
def test_invalid_settings_fail_fast(make):
    with pytest.raises(SettingsError):
        make()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir_and_full_lake_uri(master):
    session = mock.Mock(
        **{
            "sparkContext.getCheckpointDir.return_value": None,
            "sparkContext.master": master,
        }
    )
    session.conf.get.return_value = None
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    session.conf.get.return_value = "hdfs://shared/checkpoints"
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs://shared/checkpoints"
    )
    with pytest.raises(SettingsError, match="full URI"):
        Lake(session, "/only/on/this/machine")


def test_remote_uris_never_fall_back_to_local_filesystem(tmp_path):
    with pytest.raises(ValueError, match="Unrecognized filesystem"):
        storage.write_text("unheardof:/lake/file", "x")
    bucket = (fs.LocalFileSystem(), str(tmp_path))
    with mock.patch.dict(storage._file_systems, {"s3://bucket": bucket}):
        storage.write_text("s3a://bucket/a b/file", "x")
        with pytest.raises(ValueError, match="leaves its folder"):
            storage.write_text("s3a://bucket/a/../../file", "x")
    assert files_under(tmp_path) == {"a b/file": b"x"}


def test_cli_runs_exports_from_settings_files(spark, tmp_path, capsys):
    query = "SELECT * FROM {numbers} WHERE id > 0"
    jobs = [
        {"name": "ids", "query": query},
        {"name": "off", "active": False},
        {"name": "fax", "target": "fax"},
    ]
    queries = [{"table": "ids", "query": query}]
    write_files(
        tmp_path, {"jobs.json": json.dumps(jobs), "queries.json": json.dumps(queries)}
    )
    spark.range(0, 3, 1, 1).write.parquet(f"{tmp_path}/numbers")
    common_args = [
        f"--lake={tmp_path}/lake",
        f"--table=numbers={tmp_path}/numbers",
        f"--destination={tmp_path}/out",
    ]
    assert (
        main(
            [
                "export",
                f"--settings={tmp_path}/jobs.json",
                "--load-id=20240101000000",
                *common_args,
            ]
        )
        == 1
    )
    outcomes = [line.split(" rows")[0] for line in capsys.readouterr().out.splitlines()]
    assert outcomes == [
        "outbound.fax: failed, 0",
        "outbound.ids: succeeded, 2",
        "outbound.off: skipped, 0",
    ]
    assert main(["publish", f"--settings={tmp_path}/queries.json", *common_args]) == 0
    assert sorted(files_under(tmp_path / "out")) == [
        "ids.csv.gz",
        "outbound/ids/20240101000000/ids_00001_final.csv",
    ]
