from types import SimpleNamespace

import pytest

from daypart.session import (
    SHARED_DIR_SETTING,
    clone_session,
    get_shared_dir,
    new_work_dir,
)
from tests.support import settings


def test_work_dirs_are_unique_and_under_configured_shared_dir(spark):
    assert new_work_dir(spark, "a").startswith(spark.conf.get(SHARED_DIR_SETTING))
    assert new_work_dir(spark, "a") != new_work_dir(spark, "a")


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_cloned_session_inherits_settings_without_modifying_parent(spark):
    with settings(spark, {"spark.daypart.inherited": "yes"}):
        cloned_session = clone_session(
            spark, {"spark.sql.shuffle.partitions": "3", SHARED_DIR_SETTING: "fixed"}
        )
    assert cloned_session.conf.get("spark.daypart.inherited") == "yes"
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
