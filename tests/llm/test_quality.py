"""Document statistics, boosted trees and the quality classifier."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wirestats.llm import quality, queries, texts
from wirestats.llm.boosting import boost


def plain_statistics(text):
    data = (text or "").encode()
    words, lines = data.lower().split(), [line for line in data.lower().split(b"\n") if line]
    letters, digits = sum(bytes([b]).isalpha() for b in data), sum(bytes([b]).isdigit() for b in data)
    marks, beyond = sum(b in b".,;:!?'\"()-" for b in data), sum(b >= 192 for b in data)
    symbols = sum(33 <= b < 127 for b in data) - letters - digits - marks
    solid = letters + digits + marks + symbols + beyond
    phrases = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]

    def share(part, whole):
        return part / max(whole, 1)

    return [np.log1p(len(data)), np.log1p(len(words)), share(solid, len(words)), np.log1p(max(map(len, words), default=0)),
            np.log1p(share(len(data), len(lines))), share(letters + beyond, solid), share(sum(65 <= b <= 90 for b in data), letters),
            share(digits, solid), share(marks, solid), share(symbols, solid), share(beyond, solid), share(len(lines), len(words)),
            share(len(set(words)), len(words)), share(sum(a == b for a, b in zip(words, words[1:])), len(words)),
            share(len(set(phrases)), len(phrases)), share(len(set(lines)), len(lines))]


def test_statistics_match_plain_counts():
    # Made-up texts, odd ones included.
    samples = ["", None, " \n ", "One two TWO two.\nOne two TWO two.\n\n12 % é", "a", "x" * 600_000 + " " + "x" * 600_000 + " y", "a b a b a b a b", "", "é日本 語"]
    found = quality.statistics(pa.array(samples))
    assert found.shape == (len(samples), len(quality.FEATURES))
    assert np.allclose(found, [plain_statistics(text) for text in samples])


def test_word_hashes_do_not_depend_on_pieces(monkeypatch):
    data, starts = texts.text_bytes(pa.array(["alpha beta", "a-very-long-word " * 3, "alpha"]))
    begins, _, _ = texts.SPACED.words(data, starts)
    whole = texts.SPACED.hashes(data, begins)
    monkeypatch.setattr(texts, "_PIECE", 4)
    assert (texts.SPACED.hashes(data, begins) == whole).all()
    assert whole[0] == whole[-1] and len(set(whole)) == 3


def test_trees_learn_what_no_single_feature_tells():
    random = np.random.default_rng(1)
    rows = random.uniform(-1, 1, (4000, 3))
    labels = (rows[:, 0] * rows[:, 1] > 0).astype(int)
    trees = boost(rows[:3000], labels[:3000])
    assert ((trees.score(rows[3000:]) >= 0.5) == labels[3000:]).mean() > 0.95


def walk(trees, row):
    """One row's score, node by node."""
    total = trees.start
    for feature, threshold, value in zip(trees.feature, trees.threshold, trees.value):
        node = 0
        while node < len(feature):
            node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
        total += value[node - len(feature)]
    return 1 / (1 + np.exp(-total))


def test_scores_match_a_walk_down_each_tree():
    random = np.random.default_rng(2)
    rows = random.integers(0, 5, (300, 4)).astype(float)
    trees = boost(rows, (rows.sum(axis=1) > 9).astype(int), trees=7, depth=3)
    assert np.allclose(trees.score(rows), [walk(trees, row) for row in rows])


@pytest.mark.parametrize("labels,score", [([], 0.5), ([1, 1], 0.75), ([0, 0], 0.25)])
def test_labels_of_one_kind_give_one_score(labels, score):
    trees = boost(np.zeros((len(labels), 2)), np.array(labels, int))
    assert np.allclose(trees.score(np.ones((3, 2))), score)


def test_held_out_documents_are_told_apart(spark, sf_mid):
    scored = queries.quality_scores(spark, sf_mid)
    labels = spark.read.parquet(os.path.join(sf_mid, "labels.parquet")).select("doc_id", "quality")
    hits = scored.where("held_out").join(labels, "doc_id").groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).collect()
    assert len(hits) == 2 and all(share > 0.85 for _, share in hits)


def test_odd_rows_are_scored(spark):
    schema = "doc_id long, text string, score string, label string"
    rows = spark.createDataFrame([(1, None, "x", "y"), (1, "", "x", "y"), (2, "good words here", "x", "y"), (None, "a" * 100_000, "x", "y")], schema)
    labels = spark.createDataFrame([(2, 1), (1, None), (9, 0)], "doc_id long, quality int")
    trees = quality.learn(rows, labels)
    assert sorted(row.score for row in quality.score(rows, trees).collect()) == pytest.approx([2 / 3] * 4)
    assert quality.score(rows.where("false"), quality.learn(rows.where("false"), labels)).count() == 0
