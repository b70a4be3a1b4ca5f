"""Watching a folder of responses. All their contents are made up for the tests."""

from rulescope.storage import tables
from rulescope.streaming.layers import watch_folder


def test_every_file_is_landed_or_quarantined_once_even_if_empty(warehouse, tmp_path):
    folder = tmp_path / "responses"
    folder.mkdir()

    def write_and_ingest(contents: dict[str, str]) -> None:
        for name, content in contents.items():
            (folder / name).write_text(content)
        watch_folder(warehouse, str(folder)).awaitTermination()

    def get_source_files(table: tables.Table) -> list[str]:
        return sorted(
            name for (name,) in warehouse.read(table).select("_source_file").collect()
        )

    write_and_ingest(
        {"page.json": '{"results": []}', "cut.json": '{"results": [', "empty.json": ""}
    )
    assert get_source_files(tables.QUARANTINE) == ["cut.json", "empty.json"]

    write_and_ingest({"lone.json": ""})
    assert get_source_files(tables.QUARANTINE) == [
        "cut.json",
        "empty.json",
        "lone.json",
    ]

    write_and_ingest({"second.json": "{}"})
    assert get_source_files(tables.QUARANTINE) == [
        "cut.json",
        "empty.json",
        "lone.json",
    ]
    assert get_source_files(tables.LANDING) == ["page.json", "second.json"]
