"""CSV files whose records span lines, read by one task or by many. All rows are
made up for the tests."""

from __future__ import annotations

import csv
import os
import random
import tempfile

import pytest

from tagwise.plans import io_jobs
from tagwise.sources import csv_records

PIECES = ['"', "\n", ",", "\r\n", " ", "a", "é", "😀", "word", '""', "\n\n", " ", "'", "\\"]


def texts(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    found = ["".join(draw.choices(PIECES, k=draw.randint(1, 12))) for _ in range(count)]
    return [*found, "x\n" * 3000, '"' * 501, " padded "]


def write_csv(path: str, rows: list[dict], names: list[str], end: str) -> None:
    """Quotes every text, so that an unquoted empty field stands for null."""
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(",".join(names) + end)
        for row in rows:
            fields = ['"' + row[n].replace('"', '""') + '"' if row[n] is not None else "" for n in names]
            out.write(",".join(fields) + end)


@pytest.fixture(scope="module")
def folder():
    base = tempfile.mkdtemp(prefix="csv-records-")
    expected = []
    for number, end in enumerate(["\n", "\r\n", "\n"]):
        rows = [{"who": f"00{i % 7}", "said": text, "other": "x,\ny"} for i, text in enumerate(texts(number, 60))]
        rows += [rows[0], {"who": "", "said": "", "other": None}, {"who": "9", "said": None, "other": "z"}]
        rows += [{"who": None, "said": "nobody's", "other": "z"}]
        write_csv(os.path.join(base, f"{number}.csv"), rows, ["other", "said", "who"], end)
        expected += [(row["who"], row["said"]) for row in rows]
    return base, expected


def read(spark, base: str, part_bytes: str) -> list[tuple]:
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    try:
        return sorted(map(tuple, csv_records.read_headed_csv(spark, base, ["who", "said"]).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_rows_and_ids_do_not_depend_on_how_files_are_cut(spark, folder):
    base, expected = folder
    whole = read(spark, base, "128m")
    assert sorted((row[1:] for row in whole), key=repr) == sorted(expected, key=repr)
    assert len({row[0] for row in whole}) == len(whole)
    for part_bytes in ("2k", "311"):
        assert read(spark, base, part_bytes) == whole


def test_import_keeps_equal_posts_and_sets_userless_ones_aside(spark, folder):
    base, expected = folder
    target = os.path.join(tempfile.mkdtemp(prefix="import-"), "posts")
    posts = io_jobs.import_posts(spark, base, target, "who", "said")
    assert posts.columns == ["post_id", "user_id", "text"]
    found = sorted((row["user_id"], row["text"]) for row in posts.fillna("<null>").collect())
    assert found == sorted((who, "<null>" if said is None else said) for who, said in expected if who is not None)
    assert spark.read.parquet(target).where("not has_user").count() == 3


def test_missing_columns_and_empty_folders(spark, folder):
    with pytest.raises(ValueError, match="no column text among other, said, who"):
        csv_records.read_headed_csv(spark, folder[0], ["text"])
    nothing = tempfile.mkdtemp(prefix="csv-empty-")
    open(os.path.join(nothing, "a.csv"), "w").close()
    assert csv_records.read_headed_csv(spark, nothing, ["who"]).collect() == []


def test_reader_agrees_with_the_csv_module(spark, folder):
    rows = []
    for name in sorted(os.listdir(folder[0])):
        if name.endswith(".csv"):
            with open(os.path.join(folder[0], name), encoding="utf-8", newline="") as lines:
                rows += [(row["who"], row["said"]) for row in csv.DictReader(lines)]
    found = csv_records.read_headed_csv(spark, folder[0], ["who", "said"]).fillna("").collect()
    assert sorted(row[1:] for row in map(tuple, found)) == sorted(rows)
