"""Exported text, zipped archives, relational tables: rows come back exactly."""

import os
import uuid
import zipfile

from transitlake.plans.network import Network
from transitlake.sources import archives, csv

from conftest import feed_dir
from rows import as_multiset

# Made-up stop rows with export quirks: commas, doubled quotes, padding,
# accents, a leading-zero code and the text NA.
STOP_ROWS = [
    ("S1", "Praça Um, 12", None, "006"),
    ("S2", ' Rua "Nova"  ', "S1", "NA"),
    ("S3", "", None, None),
    ("S4", "Estação São João", "C0001", "A"),
    ("S4", "Estação São João", "C0001", "A"),
]


def _field(v):
    if v is None:
        return ""
    if v == "" or any(c in v for c in ',"\r\n') or v != v.strip():
        return '"' + v.replace('"', '""') + '"'
    return v


def test_read_feed_csv_keeps_text_exactly(spark, scratch):
    header = ["platform_code", "extra_a", "stop_name", "stop_id", "extra_b", "parent_station"]
    lines = ["\ufeff" + ",".join(header)]
    for sid, name, parent, code in STOP_ROWS:
        values = {"stop_id": sid, "stop_name": name, "parent_station": parent,
                  "platform_code": code, "extra_a": "x", "extra_b": None}
        lines.append(",".join(_field(values[h]) for h in header))
    path = os.path.join(scratch, "stops.txt")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\r\n".join(lines) + "\r\n")
    got = csv.read_feed_csv(spark, path, ["stop_id", "stop_name", "parent_station", "platform_code"])
    assert as_multiset(got.collect()) == as_multiset(STOP_ROWS)


def test_unpack_archives_counts_rows_and_refuses_escapes(spark, scratch):
    zips = os.path.join(scratch, "zips")
    os.makedirs(zips)
    expected = []
    for i in range(3):
        name = f"feed-{i}.zip"
        with zipfile.ZipFile(os.path.join(zips, name), "w") as zf:
            zf.writestr("agency.txt", "agency_id,agency_name\n" + "".join(f"{j},A{j}\n" for j in range(i + 1)))
            zf.writestr("stops.txt", "stop_id,stop_name\r\nS1,Um\r\nS2,Dois")
            zf.writestr("../outside.txt", "x\n1\n")
            zf.writestr("/abs.txt", "x\n1\n")
        expected += [(name, "agency.txt", i + 1), (name, "stops.txt", 2)]
    out = os.path.join(scratch, "unpacked")
    got = archives.unpack_feed_archives(spark, os.path.join(zips, "*.zip"), out).collect()
    assert as_multiset(got) == as_multiset(expected)
    assert os.path.exists(os.path.join(out, "feed-1.zip", "agency.txt"))
    for _, _, files in os.walk(scratch):
        assert "outside.txt" not in files and "abs.txt" not in files
    assert archives.safe_member_path("a/../../b") is None
    assert archives.safe_member_path("dir/./x.txt") == "dir/x.txt"


def test_archives_of_equal_names_and_capital_endings_are_kept_apart(spark, scratch):
    names = ["north/feed.zip", "south/feed.zip", "south/OTHER.ZIP", "south/other.zip", "south/my feed 5%.zip"]
    for rows, name in enumerate(names):
        path = os.path.join(scratch, "landed", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with zipfile.ZipFile(path, "w") as zf:
            zf.writestr("agency.txt", "agency_id\n" + "1\n" * rows)
    out = os.path.join(scratch, "unpacked")
    got = archives.unpack_feed_archives(spark, os.path.join(scratch, "landed", "*"), out).collect()
    assert as_multiset(got) == as_multiset([(name, "agency.txt", rows) for rows, name in enumerate(names)])
    for rows, name in enumerate(names):
        with open(os.path.join(out, name, "agency.txt"), encoding="utf-8") as member:
            assert len(member.readlines()) == rows + 1


def test_unpack_refuses_a_used_output_folder(spark, scratch):
    import pytest
    os.makedirs(os.path.join(scratch, "out", "old"))
    with pytest.raises(ValueError):
        archives.unpack_feed_archives(spark, os.path.join(scratch, "*.zip"), os.path.join(scratch, "out"))
