"""Tests that intermediate tables use the shared checkpoint folder and cleanup deletes nothing else."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from almoner.session import SCALE_SETTINGS, apply_scale_settings, run_concurrently
from almoner.sources.files import Location
from almoner.sources.scratch import (
    IterationCheckpoint,
    materialize,
    scratch_scope,
    get_checkpoint_folder,
)
from tests.support.settings import session_settings


def get_table_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialize_writes_to_checkpoint_folder(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_folder(spark).uri()).path)
    assert checkpoint_dir in get_table_folder(materialize(spark.range(3))).parents


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_dir = get_table_folder(materialize(spark.range(3)))
    with scratch_scope(spark):
        inner_dir = run_concurrently(
            spark, lambda: get_table_folder(materialize(spark.range(3)))
        )[0]
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


def test_scale_settings_do_not_override_session_config(spark):
    key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    with session_settings(spark, {key: "9"}):
        apply_scale_settings(spark)
        assert spark.conf.get(key) == "9" != SCALE_SETTINGS[key]


def test_iteration_checkpoint_keeps_only_latest_version(spark):
    checkpoint = IterationCheckpoint()
    first_df = checkpoint.replace(spark.range(3))
    first_files = [Location(spark, file) for file in first_df.inputFiles()]
    second_df = checkpoint.replace(first_df.where("id > 0"))
    assert second_df.count() == 2 and not any(file.exists() for file in first_files)
