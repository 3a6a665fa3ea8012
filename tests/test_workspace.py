"""Scratch space comes from the session's checkpoint folder."""

from __future__ import annotations

from tripmart.plans.workspace import checkpoint_root, scratch_path


def test_scratch_folders_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    first, second = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert first != second
    assert first.startswith(root.rstrip("/") + "/job-") and second.startswith(root.rstrip("/") + "/job-")
