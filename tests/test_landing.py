from dataclasses import replace

import pytest

from tests.comparison import assert_same_rows, values_of
from tests.samples import (
    build_csv_content,
    csv_line,
    create_df,
    write_landing_files,
    moment,
)
from tillbook.sources import folders
from tillbook.sources.archive import restore_files
from tillbook.sources.csv_files import read_csv
from tillbook.sources.datasets import DATASET_SCHEMAS
from tillbook.sources.landing import LandingFiles

ONE_SALE = build_csv_content(csv_line(1))


def assert_selected(spark, files, expected_keys):
    """Assert that the manifest and the CSV reader both select exactly the expected files."""
    assert values_of(files.manifest(spark), "file_key") == sorted(expected_keys)
    assert values_of(read_csv(spark, files).good, "file_key") == sorted(expected_keys)


def test_prefix_and_suffixes_match_exactly_at_any_depth(spark, tmp_path):
    matched_keys = [
        "raw/a.csv",
        "raw/1/2/3/4/5/b.csv",
        "raw/day=1/c d+e%20f.csv",
        "raw/g[1].txt",
    ]
    unmatched_keys = [
        "raw/a.CSV",
        "raw/a.csv.tmp",
        "raw/g1.txt",
        "raw_old/a.csv",
        "a.csv",
    ]
    root = write_landing_files(
        tmp_path / "land ing", dict.fromkeys(matched_keys + unmatched_keys, ONE_SALE)
    )
    assert_selected(
        spark, LandingFiles(root, "raw/", (".csv", "[1].txt")), matched_keys
    )
    assert_selected(spark, LandingFiles(root, "raw_"), ["raw_old/a.csv"])
    assert_selected(spark, LandingFiles(root, "elsewhere/"), [])


def test_hidden_files_are_read_once_unless_skip_hidden_is_set(
    spark, tmp_path, either_client
):
    hidden = [
        "_b.csv",
        "_late/-c d.csv",
        ".d.csv",
        "1/.2/e[1].csv",
        "_metadata.csv",
        "f._COPYING_/g.csv",
    ]
    visible = ["a.csv", "_day=1/a.csv", "_x=y.csv", "_metadata/a.csv"]
    root = write_landing_files(
        tmp_path / "[x]",
        {f"_raw/{key}": ONE_SALE for key in hidden + visible},
        "2024-01-08",
    )
    write_landing_files(tmp_path / "[x]", {"_raw/_old.csv": ONE_SALE}, "2024-01-01")
    files = LandingFiles(root, "_raw/", (".csv",), modified_after=moment("2024-01-02"))
    assert_selected(spark, files, [f"_raw/{key}" for key in hidden + visible])
    assert set(values_of(read_csv(spark, files).good, "last_modified")) == {
        moment("2024-01-08")
    }
    assert_selected(
        spark, replace(files, skip_hidden=True), [f"_raw/{key}" for key in visible]
    )


def test_wide_and_deep_folders_are_listed_in_small_batches(
    spark, tmp_path, monkeypatch, either_client
):
    monkeypatch.setattr(folders, "ENTRIES_PER_BATCH", 7)
    keys = [f"{index}.csv" for index in range(20)] + [
        "a/" * depth + "x.csv" for depth in range(10)
    ]
    manifest_df = LandingFiles(
        write_landing_files(tmp_path, dict.fromkeys(keys, ""))
    ).manifest(spark)
    assert values_of(manifest_df, "file_key") == sorted(keys)


def test_modified_after_is_exclusive_and_modified_range_is_inclusive(spark, tmp_path):
    for index, time in enumerate(
        ["00:00:00", "00:00:01", "00:00:01.900", "00:00:02", "00:00:03"]
    ):
        write_landing_files(
            tmp_path, {f"{index}.csv": ONE_SALE}, modified=f"2024-01-08 {time}"
        )
    files = LandingFiles(str(tmp_path))
    cutoff = moment("2024-01-08 00:00:01")
    assert_selected(spark, replace(files, modified_after=cutoff), ["3.csv", "4.csv"])
    files_in_range = replace(files, modified_from=cutoff, modified_until=cutoff)
    assert_selected(spark, files_in_range, ["1.csv", "2.csv"])


@pytest.mark.parametrize("named_files", [0, 10])
def test_files_outside_the_time_range_are_never_opened(
    spark, tmp_path, monkeypatch, named_files
):
    monkeypatch.setattr("tillbook.sources.landing.MAX_NAMED_FILES", named_files)
    # Deliberately unreadable: the file has a gzip extension but contains plain text.
    write_landing_files(tmp_path, {"old.gz": "plain text"}, modified="2024-01-01")
    root = write_landing_files(tmp_path, {"new.csv": ONE_SALE}, modified="2024-01-09")
    assert_selected(
        spark, LandingFiles(root, modified_after=moment("2024-01-08")), ["new.csv"]
    )


def test_manifest_reports_size_in_bytes_and_includes_empty_files(spark, tmp_path):
    root = write_landing_files(
        tmp_path, {"empty.csv": "", "marked.csv": "\ufeffé"}, modified="2024-01-08"
    )
    expected = [
        ("empty.csv", 0, moment("2024-01-08")),
        ("marked.csv", 5, moment("2024-01-08")),
    ]
    assert_same_rows(LandingFiles(root).manifest(spark), expected)


def test_missing_landing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, LandingFiles(str(tmp_path / "mistyped")))


def test_restored_files_match_archive(spark, tmp_path):
    files = [
        ("raw/2024/a.csv", moment("2024-01-01 10:00:00"), "\ufeffa\r\n\r\n日本"),
        ("b.gz", moment("1999-12-31 23:59:59"), "not compressed"),
    ]
    restore_files(
        create_df(spark, DATASET_SCHEMAS["landing_files"], *files), str(tmp_path)
    )
    manifest_rows = LandingFiles(str(tmp_path)).manifest(spark).collect()
    restored = [
        (key, mtime, (tmp_path / key).read_bytes()) for key, _, mtime in manifest_rows
    ]
    assert_same_rows(
        restored, [(key, mtime, text.encode()) for key, mtime, text in files]
    )


def test_restore_raises_when_executors_cannot_set_modification_times(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tillbook.sources.archive.arrow_uri", lambda folder: "s3://made-up-bucket"
    )
    with pytest.raises(ValueError, match="times cannot be set"):
        restore_files(create_df(spark, DATASET_SCHEMAS["landing_files"]), str(tmp_path))


def test_restore_rejects_path_traversal(spark, tmp_path):
    archive_df = create_df(
        spark, DATASET_SCHEMAS["landing_files"], ("../a", moment("2024-01-01"), "x")
    )
    with pytest.raises(Exception, match="outside the landing folder"):
        restore_files(archive_df, str(tmp_path / "landing"))
    assert not (tmp_path / "a").exists()
