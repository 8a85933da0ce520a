"""Templates behind texts, checked against their rules text by text."""

import re

import pytest
from pyspark.sql import functions as F

from wirestats.operators.templates import platform_templates
from wirestats.plans import usage


def check(templates, strings):
    """Every rule of templates holds for these texts of one driver."""
    assert len(templates) <= 10
    for row in templates:
        assert row.strings >= 2 and row.template.replace("<*>", "").strip(" ")
        assert all(word.count("<*>") <= 1 for word in row.template.split(" "))
        pattern = re.compile("([^ ]*)".join(map(re.escape, row.template.split("<*>"))))
        matches = [found.groups() for text in strings if (found := pattern.fullmatch(text))]
        assert len(matches) >= row.strings and pattern.fullmatch(row.example) and row.example in strings
        if len(matches) == row.strings:
            for behind in zip(*matches):
                assert len({text[:1] for text in behind}) > 1 and len({text[-1:] for text in behind}) > 1
        assert row.share == pytest.approx(row.strings / len(strings))
    if len(strings) >= 20:
        assert sum(row.share for row in templates) >= 0.8


def by_driver(rows):
    found = {}
    for row in rows:
        found.setdefault(row.d, []).append(row)
    return found


def test_templates_of_the_tables(spark, sf_mid):
    strings = by_driver(usage.platform_string_catalog(spark, sf_mid).where(F.col("parse_status") == "no_parser").collect())
    templates = by_driver(usage.platform_templates(spark, sf_mid).collect())
    assert set(templates) <= set(strings)
    for driver, rows in strings.items():
        check(templates.get(driver, []), [row.p for row in rows])
        assert sum(row.connections for row in templates.get(driver, [])) <= sum(row.connections for row in rows)


def test_made_up_texts(spark):
    hosts = [f"node {a}{b} up" for a in "abcdefgh" for b in "xyz"]
    texts = {"versions": [f"go1.{k}" for k in range(30)] + ["", " ", "go", "other text"], "hosts": hosts, "single": ["one", "two words"],
             "numbers": [str(k) for k in range(25)] + [f"v{k}" for k in range(100, 200)], "ends": ["a1b", "a22b", "ab", "a  b", "a  c1"]}
    rows = [(driver, text, 1) for driver, own in texts.items() for text in own] + [("versions", None, 5)]
    templates = by_driver(platform_templates(spark.createDataFrame(rows, "d string, p string, connections long")).collect())
    for driver in ("versions", "hosts", "single", "numbers"):
        check(templates.get(driver, []), texts[driver])
    assert [row.template for row in templates["versions"]] == ["go<*>"] and templates["hosts"][0].template == "node <*> up"
    assert "single" not in templates
    assert platform_templates(spark.createDataFrame([], "d string, p string, connections long")).count() == 0
