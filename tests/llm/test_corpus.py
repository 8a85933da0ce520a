"""The corpus operators on small made-up rows, each against a plain version of its rule."""

import itertools
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from wirestats.llm import language, leaks, line_dedup, near_copies, nearest, personal_data, preferences, shards, token_files

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, component_id string"


def words(seed, count, pool=400):
    random = np.random.default_rng(seed)
    return [f"w{number}" for number in random.integers(0, pool, count)]


def table(spark, texts):
    """Rows with a column whose name operators use themselves."""
    return spark.createDataFrame([(k, text, "xx", "extra") for k, text in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def copies():
    """Made-up documents: edited copies, texts that share a passage, and odd ones."""
    base, passage = words(1, 120), words(2, 60)
    texts = []
    for seed in range(60):
        random = np.random.default_rng(seed)
        edited = list(base)
        for place in random.integers(0, len(base), seed % 9):
            edited[place] = f"new{seed}-{place}"
        texts.append(" ".join(edited))
    texts += [" ".join(words(100 + k, 10 + k) + passage) for k in range(50)]
    return texts + ["", None, "  \n", "one", "ONE", "a b c d", "a\tB c\nd", texts[0].upper(), "x" * 50_000, "a b c d e a b c d e a b c d e"]


def similar_groups(texts):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set())
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if x == high else x for x in group]
    return {k: (len(sets[k]), group[k]) for k in range(len(sets))}


def test_near_copies_match_all_pairs(spark, copies):
    found = {row[0]: tuple(row[1:]) for row in near_copies.group_near_copies(table(spark, copies)).collect()}
    assert found == similar_groups(copies)


def test_documents_just_outside_a_large_group_are_compared_with_few_of_it(spark, monkeypatch):
    base = words(3, 120, 10_000)
    texts = [" ".join(base)]

    def edited(places, author):
        return " ".join(f"{author}-{place}" if place in places else word for place, word in enumerate(base))

    random = np.random.default_rng(0)
    for k in range(330):  # two edits leave a copy similar to the base, three don't
        texts.append(edited(set((5 + 10 * random.permutation(11)[:2 + k % 11 // 10]).tolist()), f"made{k}"))
    texts += [edited({15, 45}, "joint"), edited({15, 45, 75}, "joint"), edited({15, 45, 75, 105}, "joint")]
    compared, compare = [], near_copies._compared
    monkeypatch.setattr(near_copies, "_compared", lambda pairs, texts: compared.append(pairs.count()) or compare(pairs, texts))
    found = {row[0]: tuple(row[1:]) for row in near_copies.group_near_copies(table(spark, texts)).collect()}
    assert found == similar_groups(texts)
    assert found[333][1] == 0  # over two documents that share edits with it
    assert sum(compared) < 3 * len(texts)  # there are 30 * 300 pairs of a copy inside and one outside


def test_near_copies_of_no_documents(spark, copies):
    assert near_copies.group_near_copies(table(spark, copies).where("false")).count() == 0


@pytest.mark.parametrize("partitions", [1, 40])
def test_repeated_lines_stay_in_the_last_document(spark, partitions):
    common = "this line is in every document"
    texts = [f"{common}\nshort\nline number {k} is here alone\n {common.upper()} " for k in range(30)]
    texts += [None, "", "\n\n", "twice is too few to go", "twice is too few to go", "é" * 19 + "\n" + "é" * 20, "é" * 20, "É" * 20 + "\n" + "é" * 20, "y" * 99_999]
    holders = defaultdict(set)

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    for k, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(k)
    want = {}
    for k, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == k]
        want[k] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    documents, before = table(spark, texts), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)  # 40: the common line spans several
    try:
        bitmaps = line_dedup.keep_bitmaps(documents)
        found = {row[0]: tuple(row[1:]) for row in line_dedup.line_digests(documents, bitmaps).collect()}
        kept = line_dedup.keep_lines(documents, bitmaps)
        assert kept.columns == documents.columns
        assert {row.doc_id: row.text or "" for row in kept.collect()} == {k: text for k, (_, _, text) in want.items()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == {k: (*counts, sha256(text.encode()).hexdigest()) for k, (*counts, text) in want.items()}


def test_languages_of_unseen_texts(spark):
    syllables = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "ei", "st"]}
    rows = []
    for k in range(60):
        name = "aa" if k % 2 else "bb"
        random = np.random.default_rng(k)
        rows.append((k, " ".join("".join(random.choice(syllables[name], 3)) for _ in range(40)), name))
    odd = [(100, None, "aa"), (101, "123 .. 4", None), (102, "", None), (103, "katomi " * 20_000, None), (104, "日本", None)]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    learned = language.learn(documents.where("doc_id < 30 or doc_id >= 100"))
    found = {row.doc_id: row for row in language.identify(documents, learned).collect()}
    assert all(found[k].lang_pred == name for k, _, name in rows)
    assert [found[k].lang_pred for k in (100, 101, 102, 103)] == ["und", "und", "und", "aa"]
    assert all(0 <= row.score <= 1 for row in found.values())
    assert {row.lang_pred for row in language.identify(documents, language.learn(documents.where("false"))).collect()} == {"und"}


def test_edited_benchmark_items_are_found(spark):
    items = [" ".join(words(k, 30, 5000)) for k in range(500, 506)]
    edited = items[1].split()
    edited[4:5], edited[15:17] = ["changed"], []
    texts = ["before " + items[0].upper().replace(" ", ", ") + " after", " ".join(edited), " ".join(words(9, 300, 5000)), None, "", items[2][:60]]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "too short"), (9, items[0])], "item_id long, text string")
    found = {(row.doc_id, row.item_id): row for row in leaks.find_leaks(table(spark, texts), benchmark).collect()}
    assert set(found) == {(0, 0), (0, 9), (1, 1)}
    assert found[0, 0].score == 1 and texts[0][found[0, 0].begin:found[0, 0].end] == texts[0][7:-6]
    assert 0.7 < found[1, 1].score < 1
    assert leaks.find_leaks(table(spark, texts), benchmark.where("false")).count() == 0


def test_items_edited_throughout_are_found(spark):
    """Made-up items with edits so close together that few neighbouring words stay."""
    items = [[f"item{k}word{n}" for n in range(size)] for k, size in enumerate([30, 30, 20])]
    replaced = [f"new{n}" if n % 5 == 4 else word for n, word in enumerate(items[0])]
    added = [part for n, word in enumerate(items[1]) for part in ([word, f"more{n}"] if n % 2 else [word])]
    short = [f"other{n}" if n % 4 == 3 else word for n, word in enumerate(items[2])]
    texts = [" ".join(words(20 + k, 50) + text + words(30 + k, 50)) for k, text in enumerate([replaced, added, short])]
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = {(row.doc_id, row.item_id): round(row.score * len(items[row.item_id])) for row in leaks.find_leaks(table(spark, texts), benchmark).collect()}
    assert found == {(0, 0): 19, (1, 1): 16, (2, 2): 11}


def alignment(item, text):
    """The best Smith-Waterman score: a match adds 1, any difference takes 1 away."""
    best, above = 0, [0] * (len(text) + 1)
    for word in item:
        row = [0]
        for k, other in enumerate(text):
            row.append(max(0, above[k] + (1 if word == other else -1), above[k + 1] - 1, row[k] - 1))
        above, best = row, max(best, *row)
    return best


def test_leaks_match_alignments_of_all_pairs(spark):
    # Made-up items of many lengths, copied with random edits into texts of the same few words.
    random = np.random.default_rng(8)
    items = [words(300 + k, size, 60) for k, size in enumerate([3, 4, 5, 7, 8, 9, 12, 16, 24, 40])]
    texts = []
    for k in range(120):
        copy = [word if random.random() > 0.02 * (k % 12) else f"w{random.integers(60)}" for word in items[k % len(items)]]
        texts.append(words(400 + k, 30, 60) + copy + words(600 + k, 30, 60))
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = {(row.doc_id, row.item_id): round(row.score * len(items[row.item_id]))
             for row in leaks.find_leaks(table(spark, [" ".join(text) for text in texts]), benchmark).collect()}
    scores = {(d, i): alignment(item, text) for d, text in enumerate(texts) for i, item in enumerate(items)}
    assert found == {pair: score for pair, score in scores.items() if score >= max(len(items[pair[1]]) / 2, min(len(items[pair[1]]), 8))}


def test_short_items_are_found_whole_only(spark):
    benchmark = spark.createDataFrame([(1, "What is Python?"), (2, "what is the capital of France")], "item_id long, text string")
    texts = ["I know what is wrong with my car", "so: what is python, then", "what is the capital of Spain", "Tell me, what is the capital of France?"]
    assert {(row.doc_id, row.item_id) for row in leaks.find_leaks(table(spark, texts), benchmark).collect()} == {(1, 1), (3, 2)}


def test_nearest_match_all_products(spark):
    random = np.random.default_rng(3)
    vectors = [(k, random.normal(size=8).round(2).tolist()) for k in range(150)]
    vectors += [(200 + k, vectors[0][1]) for k in range(30)]
    odd = [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [None] + [1.0] * 7), (304, [])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for row in nearest.nearest(frame.where("vec_id % 20 = 0"), frame, 5).orderBy("rank").collect():
        found[row.query_id].append((row.vec_id, row.score))
    known = {k: np.array(numbers) for k, numbers in vectors}
    for query in (k for k in known if k % 20 == 0):
        scores = sorted((-round(float(known[query] @ known[k]), 9), k) for k in known if k != query)[:5]
        assert [(k, -score) for score, k in scores] == [(k, round(score, 9)) for k, score in found[query]]
    assert set(found) == {k for k in known if k % 20 == 0}


def test_shards_are_even_and_rebalancing_moves_little(spark):
    texts = [None, ""] + ["t" * (k % 97) for k in range(3000)]
    records = shards.into_slots(table(spark, texts))
    loads = shards.slot_loads(records)
    first = shards.slot_map(loads, 7)
    placed = shards.place_records(records, first).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() < 200 and placed["size"].sum() == sum(16 + len(t or "") for t in texts)
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in placed.groupby("shard")["slot"])
    grown = {row.virtual_slot: row.shard for row in shards.slot_map(loads, 8, first).collect()}
    moved = [row for row in first.collect() if grown[row.virtual_slot] != row.shard]
    assert 0 < sum(row.bytes for row in moved) < 1.3 * sizes.sum() / 8


def test_rules_for_personal_data_match_plain_patterns():
    random = np.random.default_rng(5)  # made-up strings of the characters that matter
    patterns = {0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 1: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                3: r"\+[0-9][\x20().0-9-]+[0-9]"}
    for _ in range(5000):
        text = "".join(random.choice(list("a.@1 2+-(9_%"), random.integers(1, 40)))
        want = {(m.start(), kind, m.end()) for kind, pattern in patterns.items() for m in re.finditer(pattern, text)
                if kind == 0 or kind == 1 and all(int(x) < 256 for x in m[0].split(".")) or kind == 3 and 10 <= sum(map(str.isdigit, m[0])) <= 15}
        assert want == {span for span in personal_data.rule_spans(text) if span[1] != 2}
    assert personal_data.rule_spans("card 4111 1111 1111 1111, not 4111 1111 1111 1112") == [(5, 2, 24)]  # a public test number


def test_tagger_learns_spans(spark):
    # Made-up addresses and numbers between words.
    texts = [f"{' '.join(words(k, 9))} name{k}@mail{k % 7}.example.com and 10.{k % 250}.3.{k % 99} {' '.join(words(k + 1, 9))}" for k in range(240)]
    documents = table(spark, [*texts, None, "", "no digits"])
    tagger = personal_data.learn(documents.where("doc_id < 160"), 160)
    tagged = personal_data.tagged_spans(texts[160:], tagger)
    right = sum(len(set(personal_data.rule_spans(text)) & set(spans)) for text, spans in zip(texts[160:], tagged))
    assert right >= 0.9 * 160
    rows = {row.doc_id: row for row in personal_data.find(documents, tagger).collect()}
    assert (rows[0].n_email, rows[0].n_ip, rows[240].n_email, rows[241].spans) == (1, 1, 0, "")


def test_tagger_learns_from_whole_texts(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(personal_data.Tagger, "fit", lambda self, windows, tags: learned.append(tags))
    text = "year 1999 " * 2000 + "name@mail.example.com"  # a made-up address
    personal_data.learn(table(spark, [text]))
    personal_data.learn(table(spark, [text]), text_windows=5)
    # One window of each text holds the address and stands in many variants; the others come as they are.
    assert [len(tags) - personal_data.VARIANTS for tags in learned] == [63, 4] and all((tags == 1).any() for tags in learned)


def test_tagger_finds_other_ways_of_writing(spark, data_root):
    """Spans of documents kept apart, as they are and rewritten, in their own surroundings."""
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    tagger = personal_data.learn(documents.where("doc_id % 2 = 0"))
    held_out = [row.text for row in documents.where("doc_id % 2 = 1 AND text RLIKE '[0-9@]'").orderBy("doc_id").limit(600).collect()]
    random = np.random.default_rng(1)
    for rewrite, least in ((lambda kind, span: span, 0.9), (lambda kind, span: personal_data.altered(kind, span, random), 0.8)):
        texts, wanted = [], []
        for text in held_out:
            for start, kind, end in personal_data.rule_spans(text)[:1]:
                before, written = text[max(0, start - 300):start], rewrite(kind, text[start:end])
                texts.append(before + written + text[end:end + 300])
                wanted.append((len(before), kind, len(before) + len(written)))
        found = personal_data.added_spans(texts, tagger)
        assert sum(span in spans for span, spans in zip(wanted, found)) >= least * len(wanted) > 50
    clean = [text for text in held_out if not personal_data.rule_spans(text)]
    assert sum(map(len, personal_data.added_spans(clean, tagger))) <= 0.02 * len(clean)


class DigitTagger:
    """Tags every run of digits as one span."""

    def decode(self, windows):
        digits = windows == personal_data.classes("0")[0]
        begins = digits & ~np.pad(digits, ((0, 0), (1, 0)))[:, :-1]
        return np.where(begins, 1, np.where(digits, 2, 0)), np.ones(windows.shape)


@pytest.mark.parametrize("size", [10, 48, 60, 96, 300])
def test_tagged_spans_are_whole_wherever_they_stand(size):
    texts = [" " * begin + "1" * size + " " * after for begin in range(100) for after in (0, 150)]
    assert personal_data.tagged_spans(texts, DigitTagger()) == [[(k // 2, 0, k // 2 + size)] for k in range(200)]


def test_preference_pairs_share_their_prompt(spark):
    # Made-up chat turns.
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "why?"), (1, 3, "assistant", "because"), (2, 0, "user", None), (3, 0, "user", "x")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "why?"), (1, 3, "assistant", "no"), (2, 0, "user", None), (2, 1, "assistant", "more")]
    schema = "pair_id long, turn long, role string, text string"
    rows = {row.pair_id: row for row in preferences.format_pairs(
        spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    assert [rows[k].prompt_turns for k in (1, 2, 3)] == [3, 1, 0]
    assert rows[1].prompt.count("<|im_start|>") == 3 and rows[2].chosen == "" and rows[3].rejected == ""
    assert [rows[1].chosen[a:b] for a, b in rows[1].chosen_mask] == ["because<|im_end|>\n"]
    assert [rows[1].rejected[a:b] for a, b in rows[1].rejected_mask] == ["no<|im_end|>\n"]


def test_token_files_are_counted_across_blocks(spark, tmp_path):
    documents = [[5, 6, 7], [], [9] * 40, [258, 513], [1]]
    flat = [token for document in documents for token in [*document, 2]]
    np.array(flat, "<u2").tofile(tmp_path / "a.bin")
    np.array(flat[:-1], "<u2").tofile(tmp_path / "b.bin")  # its last document has no end
    (tmp_path / "empty.bin").touch()
    for block in (2, 16, 1 << 20):
        found = token_files.count_tokens(spark, str(tmp_path), 2, block_bytes=block).orderBy("file", "document").collect()
        assert [row.n_tokens for row in found] == [len(x) for x in documents] * 2
        assert [row.begin for row in found[:5]] == [0, 4, 5, 46, 49]


def test_token_files_larger_than_a_row_are_counted(spark, tmp_path):
    folder = tmp_path / "a b%20c"
    folder.mkdir()
    np.array([5, 6, 2] * 100, "<u2").tofile(folder / "a.bin")
    limit = "spark.sql.sources.binaryFile.maxLength"
    spark.conf.set(limit, 100)
    try:
        found = token_files.count_tokens(spark, str(folder), 2, block_bytes=64).collect()
    finally:
        spark.conf.unset(limit)
    assert sorted((row.document, row.begin, row.n_tokens) for row in found) == [(k, 3 * k, 2) for k in range(100)]


def test_token_files_that_only_spark_reads_are_counted(spark, tmp_path):
    np.array([5, 6, 2] * 100, "<u2").tofile(tmp_path / "a.bin")
    link = "fs.viewfs.mounttable.tokens.link./in"
    spark.conf.set(link, tmp_path.as_uri())
    try:
        found = token_files.count_tokens(spark, "viewfs://tokens/in", 2, block_bytes=64).collect()
    finally:
        spark.conf.unset(link)
    assert sorted((row.document, row.begin, row.n_tokens) for row in found) == [(k, 3 * k, 2) for k in range(100)]
