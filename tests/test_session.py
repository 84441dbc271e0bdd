"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from relata.session import checkpoint_root, work_dir


def test_work_dir_is_under_checkpoint_root(spark):
    root = checkpoint_root(spark)
    path = work_dir(spark, "job", "run1")
    assert path == f"{root}/relata/job/run1"
