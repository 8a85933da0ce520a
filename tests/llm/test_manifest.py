"""The dataset manifest against a plain version of its tree."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from wirestats.llm import manifest

SCHEMA = "doc_id long, source string, lang string, text string, record string"


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def plain_leaf(row):
    return digest(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in row[:4]])


def plain_tree(leaves):
    """Root and, for each leaf, its siblings from the leaf up."""
    siblings, held = [[] for _ in leaves], [[k] for k in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(k, min(k + 3, len(leaves))) for k in range(0, len(leaves), 3)]
        for run in runs:
            for node in run:
                for leaf in held[node]:
                    siblings[leaf] += [leaves[other] for other in run if other != node]
        held = [[leaf for node in run for leaf in held[node]] for run in runs]
        leaves = [digest(*[leaves[node] for node in run]) for run in runs]
    return leaves[0], siblings


def plain_manifest(rows):
    """(leaf, subroot, root, proof) of every row, as a sorted list."""
    sources = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((row for row in rows if row[1] == source), key=lambda row: (row[0] is not None, row[0] or 0, plain_leaf(row)))
        leaves = [plain_leaf(row) for row in own]
        trees.append((leaves, *plain_tree(leaves)))
    root, above = plain_tree([subroot for _, subroot, _ in trees])
    return sorted((leaf, subroot, root, digest(*path, *rest))
                  for (leaves, subroot, paths), rest in zip(trees, above) for leaf, path in zip(leaves, paths))


def found(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return manifest.witnesses(table.withColumn("leaf", manifest.leaf_digest("doc_id", "source", "lang", "text")))


def check(spark, rows):
    result = found(spark, rows).select("leaf", "subroot", "root", manifest.proof_digest(), manifest.fold("leaf")).collect()
    assert sorted(tuple(row[:4]) for row in result) == plain_manifest(rows)
    assert all(row[4] == row[2] for row in result)


def test_witnesses_match_a_plain_tree(spark):
    # Made-up records: a large source, single ones, null and empty values, repeated rows.
    rows = [(k, "big", "en", f"text {k}\n" * (k % 4), "x") for k in range(3_000)]  # several blocks
    rows += [(900, None, None, None, None), (901, None, "en", "", "x"), (902, "", "en", "é", "x"), (903, "one", "en", "z" * 100_000, "x")]
    rows += [(7, "twins", "en", "same", "x")] * 5 + [(None, "twins", "en", "no id", "x"), (None, "ä", "en", "b", "x"), (3, "z", "en", "b", "x")]
    check(spark, rows)


@pytest.mark.parametrize("count", [1, 2, 3, 4, 27, 28])
def test_trees_of_any_size(spark, count):
    check(spark, [(k, "only", "en", str(k), "x") for k in range(count)])


@pytest.mark.parametrize("count", [9, 10, 81, 82, 250])
def test_block_roots_are_appended_like_leaves(count):
    """Trees of blocks grown apart and then joined have the root and the witnesses of one tree."""
    leaves = [digest(str(k)) for k in range(count)]
    whole, siblings = plain_tree(leaves)
    blocks = [manifest.append_all(leaves[k:k + 9], 2) for k in range(0, count, 9)]
    levels = 0
    while 3 ** levels < len(blocks):
        levels += 1
    above, root = manifest.append_all([block_root for _, block_root in blocks], levels)
    paths = [path + above[k] for k, (own, _) in enumerate(blocks) for path in own]
    assert root == whole
    assert ["".join(before + after for before, after in path) for path in paths] == ["".join(path) for path in siblings]


def test_altered_records_do_not_verify(spark):
    rows = [(k, f"s{k % 3}", "en", f"a\nb{k}", "x") for k in range(40)]
    altered = manifest.leaf_digest("doc_id", "source", "lang", F.when(F.col("doc_id") % 2 == 0, "ab").otherwise(F.col("text")))
    result = found(spark, rows).select("doc_id", manifest.fold(altered).alias("folded"), "root").collect()
    assert len(result) == 40 and all((row.folded == row.root) == (row.doc_id % 2 == 1) for row in result)


def test_no_records(spark):
    assert found(spark, []).count() == 0
