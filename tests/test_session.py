"""Session helpers: split sizing and the shared folder."""

from __future__ import annotations

from pricelens.session import run_folder, shared_dir, split_bytes_for


def test_split_sizes_stay_in_bounds():
    assert split_bytes_for(10 << 20, 8) == 1 << 20
    assert split_bytes_for(64 << 20, 8) == 4 << 20
    assert split_bytes_for(1 << 40, 8) == 128 << 20


def test_run_folders_are_fresh_and_shared(spark):
    base = shared_dir(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)
