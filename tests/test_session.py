"""Session helpers: shuffle sizing and the shared working folder."""

import pytest

from ledgerflow.session import checkpoint_root, job_folder, shuffle_partitions_for


def test_shuffle_partitions_scale_with_input():
    assert shuffle_partitions_for(0, 8) == 24
    assert shuffle_partitions_for(10 * 1024 ** 3, 8) == 40
    assert shuffle_partitions_for(100 * 1024 ** 4, 8000) == 409600


def test_job_folders_are_unique_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = job_folder(spark, "x"), job_folder(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_missing_checkpoint_folder_is_an_error():
    class NoFolder:
        class conf:
            @staticmethod
            def get(key, default=None):
                return default

        class sparkContext:
            @staticmethod
            def getCheckpointDir():
                return None

    with pytest.raises(RuntimeError):
        checkpoint_root(NoFolder())
