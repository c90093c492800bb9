"""Quoted line breaks across file splits, and archives with damage of several kinds; all rows are made up for the tests."""

import random
import zipfile

import pytest

from ledgerloom.plans import imports
from ledgerloom.sources import archives, quoted_csv

VALUES = [None, "", "x", "a,b", 'q"u"o', "l1\nl2", "\n", "\\", 'é\n\n"', '"\n"', " pad ", "#", "a\rb"]


@pytest.mark.parametrize("split_bytes", ["128m", "2000b", "40b"])
def test_records_are_whole_wherever_files_are_split(spark, tmp_path, split_bytes):
    draw = random.Random(2)
    rows = [(draw.choice(VALUES), draw.choice(VALUES), str(k)) for k in range(300)]
    quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    text = "a,b,c\n" + "".join(",".join(map(quoted, row)) + "\n" for row in rows)
    (tmp_path / "rows.csv").write_bytes(text.encode())
    (tmp_path / "cut.csv").write_text('a,b,c\n"1","2"\n"x","y","never closed\n')
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        got, bad = quoted_csv.read_quoted_csv(spark, str(tmp_path), ["a", "b", "c"])
        assert sorted((tuple(r) for r in got.collect()), key=lambda r: int(r[2])) == rows
        assert sorted(r["record"] for r in bad.collect()) == ['"1","2"', '"x","y","never closed']
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_damaged_archives_give_a_reason_and_no_rows(spark, tmp_path):
    head = "delivery_id,order_id,courier_id,pickup_time,delivery_time,status,delivery_duration_minutes\n"
    row = lambda k, t: f"{k},1,2,2024-01-01T10:00:00,{t},lost,\n"

    def pack(name, *bodies):
        with zipfile.ZipFile(tmp_path / name, "w", zipfile.ZIP_DEFLATED) as z:
            for k, body in enumerate(bodies):
                z.writestr(f"logs/day{k}.csv", head + body)
        return (tmp_path / name).read_bytes()

    pack("good.zip", row(1, "2024-01-01 11:00:00") + row(1, "2024-01-01 11:00:00"), row(2, "2024-02-31 11:00:00"), "")
    half = pack("half.zip", row(3, "") * 50)
    (tmp_path / "half.zip").write_bytes(half[:len(half) // 2])
    late = bytearray(pack("late.zip", row(4, ""), "".join(row(k, "") for k in range(5, 900))))
    late[len(late) // 2] ^= 255  # the second file is damaged, the first is not
    (tmp_path / "late.zip").write_bytes(late)
    locked = bytearray(pack("locked.zip", row(1000, "")))
    for mark, at in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        locked[locked.index(mark) + at] |= 1  # marked as encrypted
    (tmp_path / "locked.zip").write_bytes(locked)
    rows, damaged = imports.import_courier_archives(spark, str(tmp_path), str(tmp_path / "out"))
    assert [(r["delivery_id"], str(r["pickup_time"]), str(r["delivery_time"]), r["file_name"]) for r in rows.orderBy("delivery_id").collect()] == [
        (1, "2024-01-01 10:00:00", "2024-01-01 11:00:00", "day0.csv"), (2, "2024-01-01 10:00:00", "None", "day1.csv")]
    reasons = {r["archive"].rsplit("/", 1)[1]: r["problem"] for r in damaged.collect()}
    assert reasons.keys() == {"half.zip", "late.zip", "locked.zip"} and "encrypted" in reasons["locked.zip"]
    assert archives.archive_members(spark, str(tmp_path)).where("problem is null").count() == 6
