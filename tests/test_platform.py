"""Platform parsing rules on hand-written cases, one or more per rule."""


import pytest
from pyspark.sql import types as T

from wirestats.operators.enrich import enrich

ALLOWLIST = [
    ("mgo", None), ("mongo-csharp-driver", "csharp"), ("mongo-go-driver", "go"),
    ("mongo-java-driver", "java"), ("mongo-java-driver|mongo-java-driver-reactivestreams", "java"),
    ("mongo-java-driver|mongo-java-driver-rx", "java"), ("mongo-java-driver|mongo-scala-driver", "scala"),
    ("mongo-ruby-driver", "ruby"), ("mongo-rust-driver-prototype", None), ("mongoc", None),
    ("mongoc / ext-mongodb:HHVM", None), ("mongoc / ext-mongodb:PHP", None), ("mongoc / mongocxx", None),
    ("mongoc / MongoSwift", None), ("MongoDB Perl Driver", "perl"), ("MongoKitten", None),
    ("nodejs", "node"), ("nodejs-core", "node"), ("PyMongo", "python"), ("PyMongo|Motor", "python"),
]

# (driver, platform, expected fields); omitted fields are NULL.
CASES = [
    ("PyMongo", "CPython 3.7.3.final.0", "parsed", {"lver": "CPython3.7.3"}),
    ("PyMongo|Motor", "CPython 3.6.8.final.0|Tornado 5.1.1", "parsed", {"lver": "CPython3.6.8", "fr": "Tornado5.1.1"}),
    ("PyMongo", "CPython 3.8.0.candidate.12", "parsed", {"lver": "CPython3.8.02"}),
    ("PyMongo", "CPython 3.8.0.beta.1|", "parsed", {"lver": "CPython3.8.0.beta.1", "fr": ""}),
    ("PyMongo", "CPython 3.9.1.final.٣", "parsed", {"lver": "CPython3.9.1"}),
    ("nodejs", "Node.js v8.11.3, LE, mongodb-core: 3.2.5", "parsed", {"lver": "8.11.3"}),
    ("nodejs-core", "Node.js v10.12.0, LE", "parsed", {"lver": "10.12.0"}),
    ("nodejs", "", "parsed", {"lver": ""}),
    ("mongo-go-driver", "go1.10.8", "parsed", {"lver": "1.10.8"}),
    ("mongo-go-driver", "go1.12 gccgo", "parsed", {"lver": "1.12 gcc"}),
    ("mongo-java-driver", "Java/Oracle Corporation/1.8.0_181-b15", "parsed", {"lver": "1.8.0_181-b15"}),
    ("mongo-java-driver|mongo-java-driver-reactivestreams", "Java/AdoptOpenJDK/11.0.4+11", "parsed", {"lver": "11.0.4+11"}),
    ("mongo-java-driver|mongo-java-driver-rx", "Java/Oracle Corporation/1.8.0_181-b15|Rx/1.0", "parsed", {"lver": "1.8.0_181-b15|Rx"}),
    ("mongo-java-driver", "Java/1.8", "error", {}),
    ("mongo-java-driver|mongo-scala-driver", "Java/Oracle Corporation/1.8.0_202-b08|Scala/2.12.6", "parsed",
     {"lver_java": "1.8.0_202-b08", "lver_scala": "2.12.6"}),
    ("mongo-java-driver|mongo-scala-driver", "Java/Oracle Corporation/1.8.0_202-b08", "error", {}),
    ("mongo-ruby-driver", "mongoid-6.3.0, 2.5.1, x86_64-linux-musl, x86_64-pc-linux-musl", "parsed",
     {"lver": " 2.5.1", "fr": "mongoid-6.3.0"}),
    ("mongo-ruby-driver", "2.4.6, x86_64-linux, x86_64-pc-linux-gnu", "parsed", {"lver": "2.4.6"}),
    ("mongo-ruby-driver", "mongoid-5.2.1", "error", {}),
    ("mongo-ruby-driver", "2.6.3, mongoid-7.0.4", "parsed", {"lver": " mongoid-7.0.4", "fr": "2.6.3"}),
    ("MongoDB Perl Driver", "Perl v5.18.2 x86_64-linux-gnu-thread-multi", "parsed", {"lver": "5.18.2"}),
    ("MongoDB Perl Driver", "Perl", "error", {}),
    ("mongo-csharp-driver", "Mono 5.14.0 (explicit/969357ac02b)", "parsed", {"fr_name": "Mono", "fr_version": "5.14.0"}),
    ("mongo-csharp-driver", ".NET Core 4.6.26926.01", "parsed", {"fr_name": ".NET Core", "fr_version": "4.6.26926.01"}),
    ("mongo-csharp-driver", "NET Framework 4.6.1586.0", "parsed", {"fr_name": "NET Framework", "fr_version": "4.6.1586.0"}),
    ("mongo-csharp-driver", "Mono 6.0-preview 2", "parsed", {"fr_name": "Mono", "fr_version": "6.02"}),
    ("mongo-csharp-driver", "4.7.2", "error", {}),
    ("mongo-csharp-driver", "\rMono 5.0 x", "parsed", {"fr_name": "\rMono", "fr_version": "5.0"}),
    ("mongo-csharp-driver", "\nMono 5.0", "parsed", {"fr_name": "Mono", "fr_version": "\n5.0"}),
    ("nodejs", None, "no_platform", {}),
    ("mgo", None, "no_platform", {}),
    ("mongo-rust-driver-prototype", "rustc 1.36.0", "no_parser", {}),
    ("mongoc", "CC=GCC 7.4.0", "no_parser", {}),
    ("mongoc / ext-mongodb:HHVM", "HHVM 3.18.0", "no_parser", {}),
    ("mongoc / ext-mongodb:PHP", "PHP 7.2.19", "no_parser", {}),
    ("mongoc / mongocxx", "CC=clang 8.0.0", "no_parser", {}),
    ("mongoc / MongoSwift", "Swift 5.0", "no_parser", {}),
    ("MongoKitten", "Swift 4.2", "no_parser", {}),
    ("pymongo", "CPython 3.7.3.final.0", "no_parser", {}),
    ("nodejs|Mongoose", "Node.js v12.7.0, LE", "no_parser", {}),
    (None, "unknown", "no_parser", {}),
]

FIELDS = ["lver", "lver_java", "lver_scala", "fr", "fr_name", "fr_version"]


@pytest.fixture(scope="module")
def allowlist(spark):
    schema = T.StructType([T.StructField("driver_name", T.StringType()), T.StructField("rule", T.StringType())])
    return spark.createDataFrame(ALLOWLIST, schema)


def test_cases(spark, allowlist):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("d", T.StringType()),
                           T.StructField("p", T.StringType())])
    rows = spark.createDataFrame([(i, d, p) for i, (d, p, _, _) in enumerate(CASES)], schema)
    got = {r["id"]: r.asDict() for r in enrich(rows, allowlist).collect()}
    assert len(got) == len(CASES)
    for i, (d, p, status, fields) in enumerate(CASES):
        row = got[i]
        assert row["parse_status"] == status, (d, p, row)
        for f in FIELDS:
            assert row[f] == fields.get(f), (d, p, f, row[f], fields.get(f))


def test_long_csharp_platform_does_not_fail(spark, allowlist):
    long_text = " ".join(["word"] * 15000) + " 1.0"
    df = spark.createDataFrame([("mongo-csharp-driver", long_text)], "d string, p string")
    row = enrich(df, allowlist).first()
    assert row["parse_status"] == "parsed"
    assert row["fr_name"] == long_text[:-4]
    assert row["fr_version"] == "1.0"


def test_unknown_rule_family_has_no_parser(spark):
    allow = spark.createDataFrame([("x", "cobol")], "driver_name string, rule string")
    df = spark.createDataFrame([("x", "anything")], "d string, p string")
    assert enrich(df, allow).first()["parse_status"] == "no_parser"


def test_platform_columns_are_native(spark, allowlist, capsys):
    df = spark.createDataFrame([("PyMongo", "CPython 3.7.3.final.0")], "d string, p string")
    enrich(df, allowlist).explain()
    plan = capsys.readouterr().out
    assert "EvalPython" not in plan and "ArrowEval" not in plan
