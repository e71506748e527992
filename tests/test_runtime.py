"""Tests for shared storage and concurrent actions."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from regionlens.clustering import kmeans
from regionlens.runtime import scratch
from regionlens.runtime.actions import run_concurrently
from regionlens.runtime.files import SharedPath
from regionlens.sources import payloads, service


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_materialization_is_deleted_on_exit(spark):
    with scratch.materialized_briefly(spark.range(3, numPartitions=1), spark) as df:
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert df.count() == 3 and file.exists()
    assert not file.parent.exists()


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = SharedPath(spark, str(tmp_path)) / "folder/note.json"
    path.publish_text("é")
    with pytest.raises(FileExistsError):
        path.publish_text("other")
    assert path.read_text() == "é"


def test_concurrent_actions_inherit_local_properties_and_finish_before_error_is_raised(
    spark,
):
    context, observed_values = spark.sparkContext, []
    context.setLocalProperty("team", "statistics")
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda: 1 / 0,
            lambda: observed_values.append(context.getLocalProperty("team")),
        )
    assert observed_values == ["statistics"]


@pytest.mark.parametrize(
    "shipped",
    [
        kmeans.ArrayPasses,
        kmeans.best_centres,
        payloads.oversized_json.rewrite_bodies,
        service.http_client.answer_requests,
        service.HttpTransport().get,
    ],
)
def test_executor_code_unpickles_without_library_installed(shipped):
    unpickle_script = "import pickle, sys; sys.modules['regionlens'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(shipped),
        check=True,
    )
