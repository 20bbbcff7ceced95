"""Operators over small tables with odd rows, against brute force."""

import math
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from registrar.llm import chat_windows, decontamination, jobs, simhash, suffix_tree, token_shards, vector_search

TEXT = "one two three four five six seven eight nine ten eleven twelve"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, TEXT, "a"), (2, TEXT, "b"), (2, TEXT, "b"), (3, None, None), (4, "", "c"), (5, "short", "d"), (None, "lone words here", "e")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_hit string").repartition(3)


def test_near_duplicates_keep_one_row_of_each_group(docs):
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups == {(1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (None, None)}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 5]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_bucket_links_connect_all_near_fingerprints(spark):
    draw = np.random.default_rng(3)
    prints = draw.integers(0, 1 << 62, 60).tolist()
    for p in prints[:30]:
        prints += [p ^ (1 << int(b)) ^ (1 << int(c)) for b, c in draw.integers(0, 62, (3, 2))]
    prints = sorted(set(prints))
    nodes = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    root = list(range(len(prints)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, p in enumerate(prints):
        for j in range(i):
            if (p ^ prints[j]).bit_count() <= 3:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    found = {r.node: r.root for r in simhash.connected_components(simhash.fingerprint_links(nodes)).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == [find(i) for i in range(len(prints))]


def test_large_buckets_are_split_without_losing_links(spark):
    draw = np.random.default_rng(5)
    prints = {0x123456789ABCDEF ^ sum(1 << int(b) for b in draw.choice(62, 5, replace=False)) for _ in range(800)}
    prints = sorted(prints | {p ^ 0b111 << int(draw.integers(0, 59)) for p in sorted(prints)[::4]})
    nodes = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    values = np.array(prints, np.uint64)
    near = np.bitwise_count(values[:, None] ^ values) <= 3
    label = np.arange(len(prints))
    while (label != (label := np.where(near, label, len(prints)).min(1))).any():
        pass
    assert 1 < len(set(label)) < len(prints)
    found = {r.node: r.root for r in simhash.connected_components(simhash.fingerprint_links(nodes, bucket_rows=8)).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == label.tolist()


def test_contamination_marks_every_word_of_a_window(spark, docs):
    items = spark.createDataFrame([(7, "TWO three, four"), (8, None), (9, "lone WORDS"), (10, TEXT)], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.find_contamination(docs, items, 10).collect()}
    assert found == {1: (12, 12, ["10", "7"]), 2: (12, 12, ["10", "7"]), 3: (0, 0, []), 4: (0, 0, []), 5: (1, 0, []), None: (3, 2, ["9"])}
    clean = decontamination.drop_contaminated(docs, items, 10)
    assert sorted(r.doc_id for r in clean.collect()) == [3, 4, 5]
    assert decontamination.find_contamination(docs, items.limit(0)).where("contaminated").count() == 0


def test_chat_windows_learn_each_answer_once(spark):
    # Made-up turns, some of them with control strings.
    turns = [(1, 0, "system", "be <|end|> brief"), *((1, t, ("user", "assistant")[t % 2], f"w{t} <|x|> \\ " * 4) for t in range(2, 30))]
    turns += [(2, 0, None, None), (2, 1, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat_windows.format_conversations(table, chat_windows.Budget(span=40, history=20, history_turns=2))
    read = examples.select(
        "conv_id", "example", "n_context", chat_windows.read_turns(F.col("formatted")).alias("turns"),
        chat_windows.learned_text(F.col("formatted"), F.col("loss")).alias("learned"),
    ).orderBy("conv_id", "example").collect()
    own = [(r.conv_id, t.role, t.text) for r in read for t in r.turns[r.n_context :]]
    assert own == [(c, role or "", text or "") for c, _, role, text in turns]
    assert "".join(r.learned for r in read) == "".join(text for _, _, role, text in turns if role == "assistant")
    assert len(read) > 3 and all(r.turns[0].role == "system" for r in read if r.conv_id == 1)


def test_a_long_turn_costs_one_more_example(spark):
    # Made-up turns; one role holds control strings.
    turns = [(1, 0, "user", "long " * 2000), *((1, t, "a|><|end|>|", "w " * 5) for t in range(1, 41)), (None, 0, "user", "hi")]
    examples = chat_windows.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = examples.orderBy("conv_id", "example").select("n_context", chat_windows.read_turns(F.col("formatted")).alias("turns")).collect()
    assert [len(r.turns) - r.n_context for r in read] == [1, 1, 40]
    assert {(t.role, t.text) for t in read[2].turns[read[2].n_context :]} == {("a|><|end|>|", "w " * 5)}
    assert chat_windows.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_vector_search_is_exact_with_ties(spark):
    draw = np.random.default_rng(4)
    rows = [(i, [float(v) for v in draw.normal(size=8)]) for i in range(300)] + [(i, [0.5] * 8) for i in range(300, 340)]
    bad = [(400, None), (401, [float("nan")] * 8), (402, [None] * 8), (None, [1.0] * 8), (420, [1.0, 2.0])]
    table = spark.createDataFrame(rows + bad, "id long, vector array<double>")
    found = vector_search.top_inner_products(table, F.col("id") % 20 == 0, 5).orderBy("query_id", "rank").collect()
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows}
    wanted = []
    for q in range(0, 340, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        wanted += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == wanted


def test_vector_search_reads_few_exact_vectors(spark):
    draw = np.random.default_rng(6)
    rows = [(i, i, draw.integers(-200, 200, 16).tolist()) for i in range(2000)] + [(i, i, [150] * 16) for i in range(2000, 3000)]
    table = spark.createDataFrame(rows, "row long, id long, vector array<long>")
    limits = vector_search._cell_limits(table)
    file = vector_search.approximation_file(table, limits, 5)
    assert all(len(r.cells) == 16 * len(r.ids) for r in file.collect())
    possible = vector_search.possible_results(file, table.where("id < 20"), limits, 5)
    assert 20 * 5 <= possible.count() < 20 * 100


def test_suffix_tree_scores(spark, docs):
    texts = [(i, "le chat et la souris " * 5 if i % 2 else "the cat and the mouse " * 5, i % 5 != 0) for i in range(200)]
    table = spark.createDataFrame([*texts, (900, None, False)], "doc_id long, text string, train boolean")
    rows = {r.doc_id: r for r in suffix_tree.score_texts(table).collect()}
    assert len(rows) == 201 and rows[900].n_tokens == 1
    assert rows[0].train_tokens == 160 * 26 and rows[0].n_known == rows[0].n_tokens == 26
    assert all(r.score > r.base_score for i, r in rows.items() if i < 200)
    untrained = suffix_tree.score_texts(docs.withColumn("train", F.lit(False))).collect()
    assert len(untrained) == 7 and all(math.isclose(r.score, r.base_score) and r.n_known == 0 for r in untrained)


def test_suffix_tree_keeps_contexts_of_a_growing_corpus(spark):
    phrase = "north wind brings early snow"
    common = [(i, " ".join(f"w{(i * 7 + j * j) % 50}" for j in range(50_000)), True) for i in range(40)]
    table = spark.createDataFrame([*common, *((100 + i, phrase, i > 0) for i in range(13))], "doc_id long, text string, train boolean")
    held_out = suffix_tree.score_texts(table).where("doc_id = 100").first()
    assert held_out.train_tokens > 2_000_000 and held_out.score > held_out.base_score + 10


def test_suffix_tree_looks_back_more_than_two_words(spark):
    rows = [(i, ("red and then stop", "green and then go")[i % 2], True) for i in range(100)]
    asked = [(200, "red and then stop", False), (201, "red and then go", False)]
    table = spark.createDataFrame(rows + asked, "doc_id long, text string, train boolean")
    right, wrong = (r.score for r in suffix_tree.score_texts(table).where("doc_id >= 200").orderBy("doc_id").collect())
    assert right > wrong + 1


def test_suffix_tree_scores_large_blocks_in_little_memory():
    vocabulary = np.arange(1, 11, dtype=np.uint64) << np.uint64(40)
    vocabulary[9] = suffix_tree._END_KEY
    sizes, places = np.full(200_000, 10, np.int32), np.tile(np.arange(10, dtype=np.int32), 200_000)
    docs = pa.table({k: [suffix_tree._squeezed(v)] for k, v in (("keys", vocabulary), ("places", places), ("sizes", sizes))})
    pair = [key[1:2] for _, key, _ in suffix_tree._sequences(vocabulary, 1)][0]
    state = {"keys": suffix_tree._steps(pair), "gain": suffix_tree._squeezed(np.ones(1)), "fall": suffix_tree._squeezed(np.zeros(1))}
    tracemalloc.start()
    sums = suffix_tree._summed(docs, pa.table({k: [v] for k, v in state.items()}), np.arange(10) > 3, np.full(10, -2.0), 4)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (sums == [[6], [-20], [1]]).all()
    assert most < 40 * len(places)


def test_suffix_tree_adds_up_blocks_in_little_memory():
    keys = np.arange(1, 500_001, dtype=np.uint64) << np.uint64(20)
    parts = [keys[k::2] for k in (0, 1, 0, 1)]
    columns = {"range": [0] * 4, "block": [*range(4)], "keys": [suffix_tree._steps(p) for p in parts]}
    rows = pa.table(columns | {"n": [suffix_tree._squeezed(np.full(len(p), k, np.int32)) for k, p in enumerate(parts)]})
    tracemalloc.start()
    answers = suffix_tree._add(rows, 3)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert answers.column("block").to_pylist() == [1, 3]
    assert answers.column("kinds").to_pylist() == [250_000, 0]
    assert (suffix_tree._values(answers, "n", np.int64) == 4).all()
    assert (suffix_tree._all_keys(answers) == np.tile(parts[1], 2)).all()
    assert most < 40 * sum(map(len, parts))


def test_base_scores_equal_plain_counting(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    words = {r.doc_id: [*re.findall(rb"[^\x20\x09-\x0D]+", (r.text or "").encode().lower()), b""] for r in rows}
    fold = lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5
    counts = Counter(w for doc_id, listed in words.items() if fold(doc_id) != 1 for w in listed)
    total = sum(counts.values())
    found = jobs.text_likelihood(spark, odd_dir).collect()
    assert sorted(r.doc_id for r in found) == sorted(words)
    for r in found:
        listed = words[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (fold(r.doc_id) == 1, len(listed), total)
        assert r.n_known == sum(w in counts for w in listed)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in listed))
    held_out = [r for r in found if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_suffix_tree_takes_an_empty_table(docs):
    assert suffix_tree.score_texts(docs.limit(0).withColumn("train", F.lit(True))).count() == 0


def test_token_shards_give_back_every_document(docs):
    shards = token_shards.write_token_shards(docs, token_shards.tokenizer_file(), shard_tokens=10)
    rows = token_shards.read_token_shards(shards).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 2, 2, 3, 4, 5]
    assert [r.start for r in rows] == np.cumsum([0, *(len(r.ids) // 4 for r in rows[:-1])]).tolist()
    assert all(r.ids[-4:] == b"\x01\0\0\0" for r in rows)


def test_quality_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality in (0, 1)")
    judged = jobs.quality_scores(spark, sf001).where("held_out").join(labels, "doc_id")
    assert judged.select(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0] > 0.93
