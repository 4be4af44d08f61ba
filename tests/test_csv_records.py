"""CSV with line breaks in fields: feed files read in splits, and the master export."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.sources import stores
from ledgerline.sources.feed_files import FEED_CSV, _fields, read_feed_files
from ledgerline.sources.records import read_records
from tests.helpers import master
from tests.test_sources import RETAIL_MAP, spec

NAMES = [source for source, _ in RETAIL_MAP]


def _write(path, rows, **options):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, **options).writerows(rows)


@pytest.fixture()
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "997")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_file_is_read_in_splits(spark, scratch, small_splits, end):
    rng = random.Random(2)
    parts = ["a", ",", '"', "\n", "\n", "é", "\\", " ", "\r\n", "b" * 30]
    rows = [["id", "text"]] + [[str(i), "".join(rng.choice(parts) for _ in range(rng.choice([0, 3, 40])))] for i in range(400)]
    rows[200][1] = 'x\n"' * 2000
    _write(f"{scratch}/a.csv", rows, lineterminator=end)
    _write(f"{scratch}/b.csv", [["id", "text"], ["0", "only"]], lineterminator=end)
    assert spark.read.text(scratch).rdd.getNumPartitions() > 10
    found = read_records(spark, scratch)
    assert found.where("is_first").count() == 2
    parsed = found.where("not is_first").select(F.from_csv("record", "id string, text string", {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}).alias("r")).select("r.*")
    assert sorted((r.id, r.text or "") for r in parsed.collect()) == sorted([*map(tuple, rows[1:]), ("0", "only")])


def test_files_with_other_headers(spark, scratch):
    row = ["ST-1", "05/03/2023", 'Lamp "A"\nlong', "Home", "north", "Retail Store", "2", "10.5", "", "Cash", "C1", "0.1", "0"]
    _write(f"{scratch}/a.csv", [NAMES, row])
    _write(f"{scratch}/b.csv", [[*NAMES[::-1], *[f"more{i}" for i in range(9)]], [*row[::-1], *"abcdefghi"]])
    got = read_feed_files(spark, scratch, spec()).collect()
    assert len(got) == 2 and got[0] == got[1]
    assert got[0]["item_name"] == 'Lamp "A"\nlong' and got[0]["price_each"] == 10.5 and got[0]["total_revenue"] is None and got[0]["batch_id"] is None


def test_missing_column_fails(spark, scratch):
    _write(f"{scratch}/a.csv", [NAMES, ["x"] * 13])
    _write(f"{scratch}/b.csv", [NAMES[1:], ["x"] * 12])
    with pytest.raises(ValueError, match="b.csv has no column transaction_id"):
        read_feed_files(spark, scratch, spec())


def test_master_export_keeps_texts(spark, scratch):
    texts = ["a\nb", "\r\n", '"', '"quoted", then\\', "\\n", "\\\\n\n\\", ' both "\n" ', "\\r\\", "plain", None, "a,b", "\\\"", "é\\"]
    rng = random.Random(6)
    texts += ["".join(rng.choice('\\\\"nr\n\r, x') for _ in range(rng.randint(1, 7))) for _ in range(400)]
    rows = master(spark, [{"product_name": t, "customer_id": t} for t in texts])
    stores.write_master_csv(rows, f"{scratch}/csv")
    assert sorted(map(str, stores.read_master_csv(spark, f"{scratch}/csv").collect())) == sorted(map(str, rows.collect()))
    lines = spark.read.text(f"{scratch}/csv").count()
    assert lines - spark.read.text(f"{scratch}/csv").where("value like 'transaction_id,%'").count() == len(texts)


def test_fields_are_those_of_the_csv_parser(spark):
    # Records made up for this test, with and without quotes.
    records = ["a,b,c", ",,", "a,,", " a , b,", 'x,"y,""z""\nw",', '"",b,"c"', "a", "a,b", "a,b\rc,d", "\\,\\n,'"]
    rows = spark.createDataFrame([(r,) for r in records], "record string")
    parsed = F.from_csv("record", "c0 string, c1 string, c2 string", FEED_CSV)
    for row in rows.select("record", _fields("record", 3).alias("fields"), parsed.alias("parsed")).collect():
        assert (row["fields"] + [None] * 3)[:3] == list(row["parsed"]), row["record"]
