"""Tests that intermediate results are written to the shared folder and settings do not leak."""

from types import SimpleNamespace

import pytest

from quotelake.session import (
    materialize,
    materialized,
    session_settings,
    get_shared_folder,
)
from tests.support import local_path


def test_materialize_writes_to_shared_folder(spark):
    (file_uri,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert local_path(file_uri).is_relative_to(local_path(get_shared_folder(spark).uri))


def test_materialized_context_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(2))
    with materialized(spark.range(3, numPartitions=1)) as scoped_df:
        (file_uri,) = scoped_df.inputFiles()
        assert scoped_df.count() == 3
    assert not local_path(file_uri).exists()
    assert outer_df.count() == 2


def test_settings_are_restored_after_a_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": "77", "spark.quotelake.example": "on"}
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    with pytest.raises(KeyError), session_settings(spark, overrides):
        raise KeyError
    assert {key: spark.conf.get(key, None) for key in overrides} == original_conf


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
