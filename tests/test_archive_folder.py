"""Reading an archive folder laid out as raw/{run_date}/{run_id}/{cell}/{type}.json."""

import json
import os

from canvass.sources import archive as A
from tests.builders import doc


def test_folder_reader_keeps_whole_files(spark, tmp_path):
    layout = {
        "raw/2026-05-01/run1/c1/restaurant.json": json.dumps([doc(pid="p1", name="భోజనం"), doc(pid="p2")],
                                                             indent=2, ensure_ascii=False),
        "raw/2026-05-01/run1/c1/hostel.json": "[]",
        "raw/2026-05-02/run2/c2/hostel.json": '[{"id": "p3",',
    }
    for rel, body in layout.items():
        path = tmp_path / rel
        os.makedirs(path.parent, exist_ok=True)
        path.write_text(body, encoding="utf-8")
    listing = A.read_archive_folder(spark, str(tmp_path / "raw"))
    rows = {r["path"]: r for r in listing.collect()}
    assert set(rows) == set(layout)
    assert rows["raw/2026-05-01/run1/c1/restaurant.json"]["cell_id"] == "c1"
    assert str(rows["raw/2026-05-02/run2/c2/hostel.json"]["run_date"]) == "2026-05-02"
    states = {r["path"]: (r["state"], r["n_docs"]) for r in A.file_summary(listing).collect()}
    assert states == {"raw/2026-05-01/run1/c1/restaurant.json": ("good", 2),
                      "raw/2026-05-01/run1/c1/hostel.json": ("empty", 0),
                      "raw/2026-05-02/run2/c2/hostel.json": ("bad", 0)}
    docs = A.read_archive(listing).collect()
    assert sorted(r["place_id"] for r in docs) == ["p1", "p2"]
