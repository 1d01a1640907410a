"""Tests that importing a checkout preserves every file."""

import json

from codestrata.plans import maintenance
from codestrata.sources import folders, trees
from tests.building import make_df, rows

FILES = {
    "A.java": "größe",
    "Empty.java": "",
    "_B.java": "b",
    "_gen/deep/C.java": "c",
    ".hidden/[1] 50%.gz": "d\r\n",
}


def write_files(folder, contents):
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content.encode())


def test_raw_snapshots_keep_empty_and_hidden_files(spark, tmp_path):
    write_files(tmp_path / "source_files/ab/1", FILES)
    write_files(tmp_path, {"tag_logs/ab/tags.log": ""})
    assert rows(
        folders.read_raw(spark, str(tmp_path), "source_files"), "path", "content"
    ) == sorted(FILES.items())


def test_reimport_overwrites_only_snapshots_in_manifest(spark, tmp_path, warehouse_dir):
    def import_snapshots(name, *versions):
        manifest_entries = [
            {"project_name": "ab", "version": version, "folder": str(tmp_path / name)}
            for version in versions
        ]
        (tmp_path / f"{name}.jsonl").write_text(
            "\n".join(map(json.dumps, manifest_entries))
        )
        return maintenance.import_snapshot_folders(
            spark, str(tmp_path / f"{name}.jsonl"), warehouse_dir
        )

    write_files(tmp_path / "first", FILES)
    write_files(tmp_path / "second", {"New.JAVA": "n"})
    import_snapshots("first", "1", "2")
    expected = [
        ("1", path, text, len(text.encode()), path.endswith("java"))
        for path, text in sorted(FILES.items())
    ]
    assert rows(import_snapshots("second", "2").drop("project_name")) == [
        *expected,
        ("2", "New.JAVA", "n", 1, True),
    ]


def test_import_skips_cyclic_and_external_symlinks(spark, tmp_path, warehouse_dir):
    write_files(
        tmp_path,
        {
            "checkout/src/deep/A.java": "a",
            "checkout-private/Secret.java": "made-up secret",
        },
    )
    symlinks = {
        "self": ".",
        "src/deep/up": "..",
        "outside": "../checkout-private",
        "src/Stolen.java": "../../checkout-private/Secret.java",
        "src/Broken.java": "missing",
        "src/Alias.java": "deep/A.java",
    }
    for link, target in symlinks.items():
        (tmp_path / "checkout" / link).symlink_to(target)
    manifest_entry = {
        "project_name": "ab",
        "version": "1",
        "folder": str(tmp_path / "checkout"),
    }
    (tmp_path / "manifest.jsonl").write_text(json.dumps(manifest_entry))
    imported_df = maintenance.import_snapshot_folders(
        spark, str(tmp_path / "manifest.jsonl"), warehouse_dir
    )
    assert rows(imported_df, "path", "content") == [
        ("src/Alias.java", "a"),
        ("src/deep/A.java", "a"),
    ]


def test_lists_all_files_in_subtree_spanning_multiple_batches(spark, tmp_path):
    contents = {f"a/b/{i % 3}/{i}": "x" * (i % 5) for i in range(9000)} | {"top": "top"}
    write_files(tmp_path, contents)
    files_df = trees.list_files(
        make_df(spark, "folder string, label int", [(str(tmp_path), 7)])
    )
    assert rows(files_df, "label", "path", "n_bytes") == sorted(
        (7, path, len(text)) for path, text in contents.items()
    )
