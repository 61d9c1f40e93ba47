"""The shared checkpoint folder and per-run scratch folders."""

from marketlake.session import DEFAULT_CONF, checkpoint_root, scratch_folder


def test_checkpoint_root_uses_the_session_setting(spark):
    root = checkpoint_root(spark)
    assert root and root.rstrip("/") == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_scratch_folders_are_new_each_time(spark):
    a, b = scratch_folder(spark, "x"), scratch_folder(spark, "x")
    assert a != b and a.startswith(checkpoint_root(spark))


def test_default_settings():
    assert DEFAULT_CONF["spark.sql.adaptive.enabled"] == "true"
    assert DEFAULT_CONF["spark.sql.session.timeZone"] == "UTC"
    assert DEFAULT_CONF["spark.ui.enabled"] == "false"
