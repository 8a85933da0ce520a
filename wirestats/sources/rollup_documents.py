"""The enriched rollup as JSON documents, one per line of text files.

This is the shape of the document collection that the dataset first lived in:
``gid`` and ``ts`` are wrapped, a language version or framework is either text
or an object with its parts, and a field without a value is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirestats import schema as S
from wirestats.functions.dates import iso_to_ntz
from wirestats.operators.enrich import enrich


def to_documents(rows: DataFrame) -> DataFrame:
    """One JSON text ``doc`` per enriched rollup row, times cut to milliseconds."""
    text = F.col("ts").cast("string")
    time = F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."),
                    F.rpad(F.substring(text, 21, 3), 3, "0"), F.lit("Z"))
    plain = ["os", "osa", "p", "sv", "day", "month", "year"]
    fields = [_members("d", "dv", _wrapped("gid", "$oid", F.col("gid")), *plain, _wrapped("ts", "$date", time), "c"),
              _text_or_parts("lver", "lver_scala", java="lver_java", scala="lver_scala"),
              _text_or_parts("fr", "fr_name", fname="fr_name", fv="fr_version")]
    # Two fields change type from row to row, so each is written as a document
    # of its own, and the members of all three are joined.
    return rows.select(F.concat(
        F.lit("{"), F.array_join(F.filter(F.array(*fields), lambda members: members != ""), ","), F.lit("}")).alias("doc"))


def write_documents(rows: DataFrame, path: str) -> None:
    """Write the documents as text files to a new folder."""
    to_documents(rows).write.text(path)


def read_documents(spark: SparkSession, path: str, allowlist: DataFrame) -> DataFrame:
    """Enriched rollup rows from files of documents, repeated ones kept.

    Keys may come in any order, and unknown ones are ignored.  An absent or
    null key, or one of another type, gives NULL.  A line that is no JSON gives
    a row of NULLs, so that no line is lost unseen; ``parse_status`` follows
    from the driver and its platform text as for any other row.
    """
    doc = F.try_parse_json("value")
    values = {c: _text(doc, f"$.{c}") for c in ("d", "dv", "os", "osa", "p", "sv", "lver", "fr")}
    values |= {c: F.try_variant_get(doc, f"$.{c}", S.ROLLUP[c].dataType.simpleString()) for c in ("day", "month", "year", "c")}
    values |= {"gid": _text(doc, '$.gid["$oid"]'), "ts": iso_to_ntz(_text(doc, '$.ts["$date"]')),
               "lver_java": _text(doc, "$.lver.java"), "lver_scala": _text(doc, "$.lver.scala"),
               "fr_name": _text(doc, "$.fr.fname"), "fr_version": _text(doc, "$.fr.fv")}
    rows = spark.read.text(path).select(*(value.alias(name) for name, value in values.items()))
    status = enrich(rows.select("*", F.struct(*values).alias("row")), allowlist)
    return status.select("row.*", "parse_status").select(*S.ENRICHED_COLUMNS)


def _members(*columns) -> Column:
    """The members of a JSON object with these fields, without its braces."""
    text = F.to_json(F.struct(*columns))
    return F.substring(text, F.lit(2), F.length(text) - 2)


def _wrapped(name: str, key: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.struct(value.alias(key))).alias(name)


def _text_or_parts(name: str, decisive: str, **parts: str) -> Column:
    """The member ``name``: an object of ``parts`` if the column ``decisive`` has a value, else text."""
    nested = F.struct(*(F.col(column).alias(key) for key, column in parts.items()))
    return F.when(F.col(decisive).isNotNull(), _members(nested.alias(name))).otherwise(_members(name))


def _text(doc: Column, path: str) -> Column:
    """Text at ``path``; NULL if what stands there is no text."""
    found = F.try_variant_get(doc, path, "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(found, "$", "string"))
