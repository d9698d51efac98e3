"""Work folders live under the session's shared checkpoint folder, fresh for every run."""

from mallflow.session import ensure_checkpoint_dir, work_dir


def test_work_dirs_are_fresh_and_shared(spark):
    root = ensure_checkpoint_dir(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b
    assert a.startswith(root.rstrip("/") + "/mallflow/job/") and b.startswith(root.rstrip("/") + "/mallflow/job/")
