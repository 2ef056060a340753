"""Session helpers: shared folders and path checks."""

import os

from triplake.session import new_run_dir, path_exists, shared_dir


def test_path_exists_for_files_and_folders(spark):
    base = shared_dir(spark).replace("file:", "")
    folder = os.path.join(base, "tests")
    os.makedirs(folder, exist_ok=True)
    marker = os.path.join(folder, "marker.txt")
    with open(marker, "w") as f:
        f.write("x\n")
    assert path_exists(spark, folder)
    assert path_exists(spark, marker)
    assert not path_exists(spark, os.path.join(folder, "absent", "nothing"))


def test_run_dirs_are_unique_and_shared(spark):
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b
    assert a.startswith(shared_dir(spark)) and b.startswith(shared_dir(spark))
