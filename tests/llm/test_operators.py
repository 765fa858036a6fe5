"""Each training-data operator against a brute-force version, on small made-up texts with odd rows."""

import collections
import hashlib
import json
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from factorlake.llm import jaccard_join
from factorlake.llm.components import component_labels
from factorlake.llm.decontaminate import best_distance, contaminated, without_test_items
from factorlake.llm.exact_search import top_k
from factorlake.llm.jaccard_join import near_duplicate_classes, without_near_duplicates
from factorlake.llm.packing import packed
from factorlake.llm.quality import quality_scores
from factorlake.llm.queries import document_bins
from factorlake.llm.repeated_text import removal_report, without_repeated_text
from factorlake.llm.suffix_tree_lm import language_model_scores
from factorlake.llm.token_counts import TokenCounter
from factorlake.llm.toxicity import toxicity_scores
from factorlake.llm.training_order import encoding, feistel, write_training_order

SCHEMA = "doc_id long, text string, source string, id string, label int"  # the last two clash with inner names


def made_up_texts():
    """Invented words: a family of near copies, a shared passage, exact copies, and odd rows."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abdeilnorstu") for _ in range(rng.randint(2, 7)))
    base, passage = [word() for _ in range(120)], " ".join(word() for _ in range(60))
    texts = [" ".join(base)]
    for _ in range(14):
        copy = list(base)
        for _ in range(rng.randint(1, 6)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += [" ".join([*(word() for _ in range(30)), passage, *(word() for _ in range(30))]) for _ in range(8)]
    texts += [texts[3], texts[3].upper(), "", None, " \n\t ", "One", "one two", "é" * 80, "é" * 90, "x" * 300, " ".join(word() for _ in range(9000))]
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(7 * i % 101, text, None if i % 5 == 0 else f"s{i % 3}", "x", 1) for i, text in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


def shingles(text):
    w = words(text)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {r[0]: shingles(r[1]) for r in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r[0]: (r[1], r[2]) for r in near_duplicate_classes(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())


def test_large_family_split_into_blocks_loses_no_link(spark, monkeypatch):
    """Made-up copies of one text with one to six words changed, compared in blocks of a few members."""
    monkeypatch.setattr(jaccard_join, "BLOCK", 7)
    draw = random.Random(5)
    base = [f"w{i}" for i in range(90)]
    texts = []
    for i in range(60):
        copy = list(base)
        for at in draw.sample(range(90), 1 + i % 6):
            copy[at] = f"x{draw.randrange(10**6)}"
        texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    group = list(range(60))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))


def test_common_sentences_bring_few_texts_together_and_lose_no_link(spark, monkeypatch):
    """Made-up texts that share an opening line, of which every fifth has a near copy."""
    draw = random.Random(6)
    opening = [f"o{i}" for i in range(16)]
    texts = []
    for i in range(300):
        own = [f"t{i}w{j}" for j in range(draw.choice((4, 12, 20, 40, 90, 300)))]
        texts.append(" ".join(opening + own))
        if i % 5 == 0:
            texts.append(" ".join([*opening, *own[:-1], "other"]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for _ in range(3):
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])

    monkeypatch.setattr(jaccard_join, "SAMPLED", 1)
    known = np.unpackbits(np.frombuffer(jaccard_join.common_shingles(docs), np.uint8))
    assert known.sum() == 12  # those of the opening line
    plan = tuple(np.array([1, *x]) for x in zip(*(jaccard_join.allocate(b) for b in range(1, 40)), strict=True))
    long = pa.array([t for t in texts if len(t.split()) > 100])
    _, _, data, offsets = next(jaccard_join.runs(long))
    doc, element, size = jaccard_join.shingle_sets(data, offsets)
    common = known.astype(bool)[jaccard_join.slots(element)]
    owner, signature = jaccard_join.signatures(doc, element, size, plan, common)
    held = np.unique(np.stack([signature.view(np.int64), owner]), axis=1)[0]
    assert np.unique(held, return_counts=True)[1].max() == 2  # a text and its near copy
    assert {r.doc_id: r.component_id for r in near_duplicate_classes(docs).collect()} == dict(enumerate(group))


def test_short_texts_that_differ_at_an_end_are_linked(spark):
    """Made-up texts of 7 to 40 words, each with copies that have one to three words more, fewer or changed at an end."""
    texts = []
    for n in range(7, 41):
        for k in (1, 2, 3):
            base = [f"t{n}k{k}w{i}" for i in range(n)]
            more = [f"x{n}k{k}w{i}" for i in range(k)]
            texts += [" ".join(x) for x in (base, base + more)]
            texts += [" ".join(f"other{w}" for w in x) for x in (base, more + base[k:])]
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(0, len(texts), 2):
        if 100 * len(sets[a] & sets[a + 1]) >= 75 * len(sets[a] | sets[a + 1]):
            group[a + 1] = a
    found = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))


def test_repeated_text_equals_byte_by_byte_removal(docs, rows):
    seen, expected = {}, {}
    for i, text in sorted((r[0], (r[1] or "").encode()) for r in rows):
        gone = bytearray(len(text))
        for p in range(len(text) - 49):
            if seen.setdefault(text[p : p + 50], i) < i:
                gone[p : p + 50] = b"\1" * 50
        left = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        expected[i] = (len(text), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(left).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in removal_report(docs).collect()} == expected
    cut = without_repeated_text(docs)
    assert cut.columns == docs.columns and cut.count() == len(rows)


def test_edited_benchmark_items_are_found(spark, docs):
    item = "the made up question asks which invented river runs past the third imaginary town"
    leaks = [(900, f"Before it. {item.upper()} After."), (901, "x " + item.replace("river", "rivr").replace("third", "thirdd")), (902, item[:40])]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(leaks, "doc_id long, text string"))
    items = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id long, text string")
    assert sorted(map(tuple, contaminated(both, items).collect())) == [(900, 1, 0), (901, 1, 2)]
    assert without_test_items(both, items).count() == both.count() - 2
    assert contaminated(both, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_as_whole_words(spark):
    """Made-up texts around a short made-up question."""
    texts = [(1, "He asked: Who built  it? Nobody knew."), (2, "who builds it?"), (3, "somewho built it?"), (4, "who built it?")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(7, "Who built it?"), (8, " ")], "item_id long, text string")
    assert sorted(map(tuple, contaminated(docs, items).collect())) == [(1, 7, 0), (4, 7, 0)]
    assert sorted(r.doc_id for r in without_test_items(docs, items).collect()) == [2, 3]


def test_bit_parallel_distance_equals_table():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ("".join(rng.choice("abc") for _ in range(n)) for n in (rng.randint(1, 9), rng.randint(0, 14)))
        row = list(range(len(a) + 1))
        best = row[-1]
        for char in b:
            new = [0]
            for i, x in enumerate(a):
                new.append(min(row[i] + (x != char), row[i + 1] + 1, new[i] + 1))
            row, best = new, min(best, new[-1])
        bits = {c: sum(1 << i for i, x in enumerate(a) if x == c) for c in set(a)}
        assert best_distance(bits, len(a), b) == best


def test_packing_keeps_every_byte_and_every_conflict_apart(docs, rows):
    out = packed(docs, capacity=1000).toPandas()
    assert out.groupby("doc_id")["size"].sum().to_dict() == {r[0]: len((r[1] or "").encode()) for r in rows}
    assert out.groupby("bin_id")["size"].sum().max() <= 1000
    assert not out.duplicated(["bin_id", "cluster"]).any() and not out.duplicated(["bin_id", "source"]).any()


def test_near_copies_of_different_sources_get_different_bins(spark, tmp_path):
    """Made-up texts, each with a copy that has one more word and comes from another source."""
    texts = [" ".join(f"t{n}w{i}" for i in range(40)) for n in range(30)]
    rows = [(2 * n + k, text + " more" * k, f"s{2 * n + k}") for n, text in enumerate(texts) for k in (0, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    out = document_bins(spark, str(tmp_path)).toPandas()
    assert sorted(out.doc_id) == list(range(60))
    assert not out.assign(family=out.doc_id // 2).duplicated(["bin_id", "family"]).any()


def test_search_equals_full_sort(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.integers(-3, 4, 5) / 7]) for i in range(90)]
    odd = [(100, None), (120, [1.0, None, 0.0, 0.0, 0.0]), (140, [float("nan")] * 5), (160, [float("inf")] * 5)]
    got = collections.defaultdict(list)
    for r in top_k(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"), F.expr("vec_id % 20 = 0"), k=7).collect():
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    whole = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors}
    for q in range(0, 90, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        assert sorted(got.pop(q)) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert not got


def test_token_counts_equal_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    special = json.loads(definition)["added_tokens"][0]["content"]
    counter, rng = TokenCounter(definition), random.Random(3)
    parts = ["'", "s", "re", "ll", "l", " ", "\n", "1", ",", "É", "é", "the", "\x1c", "²", "中", special, "\xa0", "'S"]
    texts = ["", *("".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(800))]
    assert counter.count(texts).tolist() == [len(counter.tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]


def test_token_shards_give_back_every_text(docs, rows, tmp_path):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    index = write_training_order(docs, ranks, str(tmp_path), length=32, shard_bytes=20_000).toPandas()
    assert sorted(index.slot) == list(range(len(index))) and index.shard.nunique() > 1
    found = collections.defaultdict(list)
    for r in index.sort_values("piece").itertuples():
        data = (tmp_path / f"shard-{r.shard:08d}.bin").read_bytes()[64 * r.step : 64 * (r.step + 1)]
        assert zlib.crc32(data) == r.crc32
        found[r.doc_id] += np.frombuffer(data, np.uint16)[: r.n_tokens].tolist()
    with open(ranks, "rb") as file:
        tokens = encoding(file.read())
    assert {i: tokens.decode(ids[:-1]) for i, ids in found.items()} == {r[0]: r[1] or "" for r in rows}
    assert all(sorted(feistel(np.arange(n), n, 9)) == list(range(n)) for n in (1, 2, 17, 1000))


def test_word_model_is_exact_and_tree_beats_it(docs, rows):
    counts = collections.Counter(w for r in rows for w in [*words(r[1]), None])
    total, kinds = sum(counts.values()), len(counts)
    scores = language_model_scores(docs, F.lit(True)).collect()
    for r, text in ((r, dict((x[0], x[1]) for x in rows)[r.doc_id]) for r in scores):
        own = [*words(text), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), len(own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own), rel=1e-6)
    assert sum(r.score for r in scores) > sum(r.base_score for r in scores)


def test_tree_keeps_rare_runs_of_a_large_corpus(spark):
    """Eight made-up texts hold a phrase, among three million other words."""
    filler = spark.range(750).select("id", F.expr("repeat('pad ', 4000)").alias("text"))
    phrase = [(1000 + i, "red fox jumps") for i in range(8)]
    asked = [(2000, "red fox jumps"), (2001, "jumps fox red")]
    docs = filler.unionAll(spark.createDataFrame(phrase + asked, "id long, text string"))
    score = {r.id: r.score for r in language_model_scores(docs, F.col("id") < 2000, "id").where("id >= 2000").collect()}
    assert score[2000] > score[2001] + 5


@pytest.mark.parametrize(("scorer", "label", "least"), [(toxicity_scores, "toxic", 0.75), (quality_scores, "quality", 0.85)])
def test_classifiers_on_held_out_rows(spark, data_root, scorer, label, least):
    docs, labels = (spark.read.parquet(str(data_root / "sf0.01" / f"{t}.parquet")) for t in ("documents", "labels"))
    scores = scorer(docs, labels)
    seen = scores.where("held_out").join(labels, "doc_id").selectExpr("score", f"{label} AS truth").toPandas()
    good, bad = (seen.score[seen.truth == v].to_numpy() for v in (1, 0))
    assert (good[:, None] > bad[None, :]).mean() >= least


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for result in (near_duplicate_classes(none), removal_report(none), packed(none), language_model_scores(none, F.lit(True))):
        assert result.count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(3, 99), (99, 50)]
    got = {r.node: r.component for r in component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 41)}, 3: 3, 99: 3, 50: 3}
