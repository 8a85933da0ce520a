"""The rollup as JSON documents, written and read back."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from wirestats import schema as S
from wirestats.plans import loads
from wirestats.session import fresh_dir
from wirestats.sources.rollup_documents import read_documents, to_documents


def plain_document(row):
    """The same document by Python's JSON writer, whose escapes have lower-case digits."""
    def without_nulls(fields):
        return {key: value for key, value in fields.items() if value is not None}

    lver = row.lver if row.lver_scala is None else without_nulls({"java": row.lver_java, "scala": row.lver_scala})
    fr = row.fr if row.fr_name is None else without_nulls({"fname": row.fr_name, "fv": row.fr_version})
    time = f"{row.ts.isoformat(timespec='milliseconds')}Z"
    fields = {"d": row.d, "dv": row.dv, "gid": row.gid and {"$oid": row.gid}, "os": row.os, "osa": row.osa, "p": row.p, "sv": row.sv,
              "day": row.day, "month": row.month, "year": row.year, "ts": {"$date": time}, "c": row.c, "lver": lver, "fr": fr}
    text = json.dumps(without_nulls(fields), ensure_ascii=False, separators=(",", ":"))
    return re.sub(r"(\\\\)|\\u00(..)", lambda m: m[1] or f"\\u00{m[2].upper()}", text)


@pytest.fixture(scope="module")
def odd_rows(spark):
    # Made-up rows with every character that JSON escapes, and some that it doesn't.
    awkward = "".join(map(chr, range(32))) + "\"\\/\x7f<é 🙂 \\u001f"
    ts = dt.datetime(2024, 3, 10, 2, 30, 5, 123456)
    base = dict(d="PyMongo", dv="", gid="a" * 24, os=None, osa="x", p=awkward, sv="4", day=10, month=3, year=2024, ts=ts, c=5)
    rows = [base, base, base | {"gid": None, "p": None, "ts": dt.datetime(2024, 3, 10, 2, 30)},
            base | {"lver": awkward, "fr": '{"fname":"text"}', "parse_status": "parsed"},
            base | {"lver_java": "1.8", "lver_scala": "", "fr_name": ".NET", "fr_version": None, "c": -1},
            base | {"lver_java": None, "lver_scala": "2.12", "fr_name": "Mono", "fr_version": "5"}]
    return spark.createDataFrame([{c: None for c in S.ENRICHED_COLUMNS} | row for row in rows], S.ENRICHED)


def test_documents_equal_plain_json(odd_rows):
    found = [row.doc for row in to_documents(odd_rows).collect()]
    assert sorted(found) == sorted(map(plain_document, odd_rows.collect()))


def test_exported_documents_hold_the_loaded_window(spark, sf_small):
    found = sorted(row.doc for row in loads.export_rollup_documents(spark, sf_small).collect())
    window = loads.load_window(spark, sf_small, "2024-03-01", "2024-04-01")
    assert found == sorted(map(plain_document, window.collect())) and found


def test_imported_documents_equal_the_loaded_window(spark, sf_small):
    path = fresh_dir(spark, "test-documents")
    loads.export_rollup_documents(spark, sf_small, target=path)
    found = loads.import_rollup_documents(spark, sf_small, path)
    milliseconds = F.timestamp_add("MICROSECOND", -(F.date_part(F.lit("SECOND"), "ts") * 1_000_000 % 1000).cast("int"), "ts")
    window = loads.load_window(spark, sf_small, "2024-03-01", "2024-04-01").withColumn("ts", milliseconds)
    assert found.columns == window.columns
    assert found.exceptAll(window).count() == 0 == window.exceptAll(found).count()


def test_odd_documents_are_read(spark, odd_rows, tmp_path):
    allowlist = spark.createDataFrame([("PyMongo", "python")], S.ALLOWLIST)
    written = to_documents(odd_rows).collect()
    more = ['{"_id":{"$oid":"1"},"c":7,"fr":null,"lver":5,"extra":[1],"d":"PyMongo","ts":{"$date":"2024-03-10T02:30:00Z"}}', "no json", "{}"]
    (tmp_path / "docs.txt").write_text("\n".join([row.doc for row in written] + more), encoding="utf-8", newline="\n")
    rows = read_documents(spark, str(tmp_path), allowlist).collect()
    fields = [c for c in S.ENRICHED_COLUMNS if c not in ("ts", "parse_status")]
    want = [tuple(row[c] for c in fields) for row in odd_rows.collect()]
    # A lone part of an object that has no decisive part is not written.
    assert sorted([tuple(row[c] for c in fields) for row in rows if row.c in (5, -1)], key=repr) == sorted(want, key=repr)
    last = next(row for row in rows if row.c == 7)
    assert (last.d, last.lver, last.fr, last.gid, last.ts, last.parse_status) == ("PyMongo", None, None, None, dt.datetime(2024, 3, 10, 2, 30), "no_platform")
    assert len(rows) == 9 and sum(row.d is None for row in rows) == 2
