"""The corpus operators against brute force, on small rows built here."""

import os
import random
import tempfile
import tracemalloc
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martwright.llm import decontaminate, fixity, katz, near_dedup, neighbours, packing, passages, quality
from martwright.llm import sharding, token_store
from martwright.llm.fingerprint import edits, fingerprint, likeness
from martwright.llm.tokens import Encoder
from martwright.llm.words import item_words, lower_words, plain_words

SCHEMA = "doc_id long, text string, score double, removed string, positions int"


def _texts(seed=1, n=60):
    """Made-up texts with copies, near copies, shared passages and odd rows."""
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Été", "ÀB", "x.", "Über"]
    make = lambda k: [rnd.choice(words) for _ in range(k)]
    shared, texts = make(30), []
    for i in range(n):
        text = make(rnd.randrange(1, 120))
        if i % 5 == 0:
            text[len(text) // 2 : len(text) // 2] = shared
        if i % 7 == 6:
            text = texts[i - 3].split()[:]
            text[rnd.randrange(len(text))] = "edited"
        texts.append(rnd.choice([" ", "\n", "  "]).join(text))
    return texts + [None, "", " \t ", "one two", texts[0], texts[0], " ".join(make(20_000))]


@pytest.fixture(scope="module")
def rows():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    df = spark.createDataFrame([(i, t, None, "r", 1) for i, t in rows.items()], SCHEMA)
    return df.repartition(5).checkpoint()


def test_contamination_equals_brute_force(spark, docs, rows):
    items = {1: " ".join(rows[3].split()[:25]), 2: "one TWO", 3: None, 4: "?!", None: " ".join(rows[5].split()[:12])}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    windows = {}
    for item, text in items.items():
        words = item_words((text or "").encode())
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).update([str(item)] if item else [])
    want = {}
    for i, text in rows.items():
        words, hit, found = item_words((text or "").encode()), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found |= windows[tuple(words[at : at + size])]
        want[i] = (len(words), sorted(hit), sorted(found))
    for block in (500_000, 5):
        got = decontaminate.find_contamination(docs, benchmark, block_windows=block).collect()
        assert {r.doc_id: (r.n_words, r.hit_words, r["items"]) for r in got} == want
    clean = decontaminate.remove_documents(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, w in want.items() if not w[1]}
    cut = decontaminate.remove_spans(docs, benchmark)
    assert decontaminate.find_contamination(cut, benchmark).where(F.size("hit_words") > 0).count() == 0


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {}
    for i, text in rows.items():
        w = lower_words((text or "").encode())
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in rows}
    for a in rows:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), g, g == i) for i, g in group.items()}
    kept = near_dedup.keep_one(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group.values()))


def test_large_group_is_compared_in_blocks(spark, monkeypatch):
    base = [f"v{i}" for i in range(60)]
    texts = [" ".join([*base[:i], f"new{i}", *base[i + 1 :]]) for i in range(40)]
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in near_dedup.near_duplicates(df).collect()} == {0}


@pytest.mark.parametrize("block_bytes", [passages.BLOCK_BYTES, 500])
def test_repeated_passages_equal_brute_force(docs, rows, monkeypatch, block_bytes):
    monkeypatch.setattr(passages, "BLOCK_BYTES", block_bytes)
    first, want = {}, {}
    for i, text in rows.items():
        words, gone = plain_words((text or "").encode()), set()
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at : at + 13]), i) != i:
                gone |= set(range(at, at + 13))
        want[i] = (len(words), len(gone), [w for j, w in enumerate(words) if j not in gone])
    result = passages.remove_repeats(docs, added="counts")
    assert result.columns == [*docs.columns, "counts"]
    for r in result.collect():
        assert (r.counts.words, r.counts.removed, plain_words((r.text or "").encode())) == want[r.doc_id]
        assert want[r.doc_id][1] or r.text == rows[r.doc_id]


def test_passage_of_all_documents_is_split(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(passages, "BLOCK_BYTES", 10_000)
    quoted = " ".join(f"q{i}" for i in range(40))
    df = spark.createDataFrame([(i, f"a{i} {quoted} b{i}") for i in range(2000)], "doc_id long, text string")
    blocks = passages._blocks

    def measured(candidates):
        dealt = blocks(candidates)
        sizes.extend(r.n for r in dealt.groupBy("first", "block").agg(F.sum(F.length("words")).alias("n")).collect())
        return dealt

    monkeypatch.setattr(passages, "_blocks", measured)
    removed = {r.doc_id: r.removed.removed for r in passages.remove_repeats(df).collect()}
    assert removed == {i: 40 * (i > 0) for i in range(2000)}
    assert len(sizes) > 20 and max(sizes) < 20_000


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _encoded(name, text, end):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(_tokenizer(name)).encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encoded_apart_equal_whole_texts(name):
    rnd = random.Random(2)
    parts = [*"aB'sÉßñ.,!…_  \n\n\t09²½»-<|Σ한ᄒ中İſ", "'ll", "e\u0301", "\u0338", "\u00a0", "<|endoftext|>"]
    texts = ["".join(rnd.choices(parts, k=rnd.randrange(12))) for _ in range(5_000)]
    with open(_tokenizer(name), encoding="utf-8") as f:
        encoder = Encoder(f.read(), 1)
    for text, whole in zip(texts, encoder.tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encoder(text.encode()), "<u4").tolist() == [*whole.ids, 1]


def test_token_store_round_trip(spark, docs, rows):
    folder = tempfile.mkdtemp(prefix="tokens-") + "/store"
    store = token_store.write_store(docs, folder, _tokenizer("byte_bpe_50k.json"), 2, id_width=2)
    start = 0
    for r in token_store.read_store(spark, store).orderBy("doc_id").collect():
        ids = _encoded("byte_bpe_50k.json", rows[r.doc_id], 2)
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert start == sum(tokens for _, _, tokens in store.files)


def test_packing_fills_sequences_without_gaps(docs, rows):
    pieces = packing.token_pieces(docs, _tokenizer("word_bpe_49k.json"), 1, 256)
    placed = packing.pack(pieces, 256, groups=8).collect()
    sequences = {}
    for r in placed:
        ids = _encoded("word_bpe_49k.json", rows[r.doc_id], 1)[r.start : r.start + r.length]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 256
    assert len(sequences) <= 1.05 * sum(r.length for r in placed) / 256 + 2


def test_shards_have_equal_weight_despite_ties(spark):
    df = spark.range(4000).select("id", F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("s"))
    placed = sharding.kd_shards(df, F.lit(1), {"s": F.col("s"), "n": F.lit(None).cast("int")}, 7, columns={"id": F.col("id")})
    shards = placed.groupBy("shard").agg(F.count("*").alias("n"), F.count_distinct("slot").alias("d"), F.max("slot").alias("m"))
    for r in shards.collect():
        assert r.n == r.d == r.m + 1 and abs(r.n - 4000 / 7) < 6


@pytest.mark.parametrize("broadcast", [sharding.BROADCAST_VALUES, 0])
def test_shards_tell_strings_with_a_common_beginning_apart(spark, monkeypatch, broadcast):
    monkeypatch.setattr(sharding, "BROADCAST_VALUES", broadcast)
    df = spark.range(4000).withColumn("s", F.concat(F.lit("common_crawl_"), F.col("id") % 4))
    placed = sharding.kd_shards(df, F.lit(1), {"s": F.col("s")}, 4, columns={"s": F.col("s")})
    assert sorted(tuple(r) for r in placed.groupBy("s", "shard").count().collect()) == [
        (f"common_crawl_{i}", i, 1000) for i in range(4)
    ]


def test_katz_model_is_normalised_and_beats_unigrams(spark):
    rnd = random.Random(4)
    follow = {i: [rnd.randrange(50) for _ in range(3)] for i in range(50)}

    def walk():
        at, out = rnd.randrange(50), []
        for _ in range(40):
            out.append(f"t{at}")
            at = rnd.choice(follow[at])
        return " ".join(out)

    df = spark.createDataFrame([(i, walk()) for i in range(300)] + [(300, None), (301, "unseen")], "doc_id long, text string")
    model = katz.fit(df.where("doc_id < 250"))
    words = {r.word: r for r in model.words.collect()}
    unigram = {w: (r.n + katz.ADDED) / model.total for w, r in words.items()}
    seen, lower = Counter(), Counter()
    for r in model.bigrams.collect():
        seen[r.context] += unigram[r.word] * 10 ** (r.ratio + words[r.context].backoff)
        lower[r.context] += unigram[r.word]
    assert all(abs(seen[c] + 10**r.backoff * (1 - lower[c]) - 1) < 1e-5 for c, r in words.items())
    counts = Counter(w for r in df.where("doc_id < 250").collect() for w in [*r.text.split(), None])
    scored = {r.doc_id: r for r in katz.score(df, model).collect()}
    for r in df.collect():
        words = [*(r.text or "").split(), None]
        base = sum(np.log10((counts[w] + 0.1) / model.total) for w in words)
        got = scored[r.doc_id]
        assert got.n_tokens == len(words) and got.n_known == sum(counts[w] > 0 for w in words)
        assert abs(got.base_score - base) < 1e-6
        assert r.doc_id < 250 or r.doc_id >= 300 or got.score > got.base_score


def test_katz_model_counts_bigrams_of_rare_words(spark, monkeypatch):
    # 6,000 made-up words, each always followed by the same one.
    rows = [(i, " ".join(f"w{(i * 40 + j) % 6000}" for j in range(60))) for i in range(150)]
    df = spark.createDataFrame([*rows, (150, " ".join(f"w{i * 7 % 6000}" for i in range(60)))], "doc_id long, text string")
    whole = katz.fit(df.where("doc_id < 150"))
    assert whole.types == 6001 and whole.bigrams.count() == 6000 + 150 + 150
    scored = {r.doc_id: r for r in katz.score(df, whole).collect()}
    gain = {i: (r.score - r.base_score) / r.n_tokens for i, r in scored.items()}
    assert min(gain[i] for i in range(150)) > 2.5 > 0.5 > gain[150]

    # What is broadcast and what is joined makes no difference.
    monkeypatch.setattr(katz, "FREQUENT_WORDS", 100)
    monkeypatch.setattr(katz, "FREQUENT_BIGRAMS", 100)
    for r in katz.score(df, katz.fit(df.where("doc_id < 150"))).collect():
        same = scored[r.doc_id]
        assert (r.n_tokens, r.n_known) == (same.n_tokens, same.n_known)
        assert abs(r.base_score - same.base_score) < 1e-6 and abs(r.score - same.score) < 1e-3


def test_katz_scores_come_from_the_stored_tables(spark, monkeypatch):
    monkeypatch.setattr(katz, "FREQUENT_BIGRAMS", 0)
    df = spark.createDataFrame([(0, "a b a b a c")], "doc_id long, text string")
    model = katz.fit(df)
    assert all("/katz-" in f for t in (model.words, model.bigrams) for f in t.inputFiles())
    ratios = sum(r.n * r.ratio for r in model.bigrams.collect())
    weights = sum(r.n * r.backoff for r in model.words.collect())
    whole = katz.score(df, model).first()
    backed_off = katz.score(df, replace(model, bigrams=model.bigrams.limit(0))).first()
    assert abs(whole.score - whole.base_score - weights - ratios) < 1e-5
    assert abs(backed_off.score - backed_off.base_score - weights) < 1e-5


def test_katz_counts_bigrams_in_bounded_memory():
    # Made-up texts, 16 MB in one batch.
    text = " ".join(f"w{i * i % 9973}" for i in range(18_000)).encode()
    batch = pa.RecordBatch.from_pydict({"text": [text] * (16_000_000 // len(text))})
    tracemalloc.start()
    try:
        counted = sum(np.frombuffer(n, np.int64).sum() for r in katz._text_bigrams(iter([batch]), 8) for n in r["n"].to_pylist())
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counted == batch.num_rows * 18_001
    assert peak < 120_000_000


def test_quality_held_out_accuracy(spark):
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdeio") for _ in range(rnd.randrange(2, 8)))
    good = lambda: " ".join(word() for _ in range(50))
    bad = lambda: " ".join(word() + "###" for _ in range(50)) if rnd.random() < 0.5 else " ".join([word()] * 50)
    rows = [(i, good() if i % 4 else bad(), int(i % 4 > 0)) for i in range(600)] + [(600, None, None), (601, "", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(df.drop("quality"), df.where("doc_id < 400").drop("text"))
    scored = quality.score(df, model).join(df, "doc_id").where("doc_id >= 400").collect()
    right = [(r.score >= 0.7) == bool(r.quality) for r in scored if r.doc_id < 600]
    assert sum(right) >= 0.95 * len(right) and all(0 <= r.score <= 1 for r in scored)
    assert quality.keep_good(df, model, 0.0).count() == len(rows)


def test_adjacent_documents(spark, docs, rows):
    got = neighbours.map_adjacent(docs, lambda a, b: (a.decode(), b.decode()), "own string, next string").collect()
    order = sorted(rows, reverse=True)
    text = lambda i: rows[i] or ""
    want = {i: (text(i), text(n)) for i, n in zip(order, order[1:] + order[:1])}
    assert {r.doc_id: (r.own, r.next) for r in got} == want


def test_fingerprints_locate_edits():
    text = b"First one. Second here.\nAnother line, longer.\n\nNew section.\nLast line."
    changed = text.replace(b"longer", b"shorter")
    assert fingerprint(text) == fingerprint(bytes(text)) != fingerprint(changed)
    assert edits(fingerprint(text), fingerprint(changed)) == [(0, 1)]
    assert likeness(fingerprint(text), fingerprint(text)) == 1 > likeness(fingerprint(text), fingerprint(changed)) > 0.5
    assert likeness(fingerprint(b""), fingerprint(text)) == 0


def test_fixity_audit_finds_only_damage(spark):
    pages = spark.createDataFrame([(i, f"u{i}", "x" * (i * 37 % 5000)) for i in range(500)] + [(None, None, None)], "page_id long, url string, html string")
    records = fixity.page_records(pages, 3).checkpoint()
    # Made-up damage: one record changed, one cut short, one lost.
    broken = records.where("record_id != '7'").withColumn(
        "record", F.when(F.col("record_id") == "11", F.expr("substring(record, 1, 50)")).when(F.col("record_id") == "13", F.reverse(F.col("record").cast("string")).cast("binary")).otherwise(F.col("record"))
    )
    found = fixity.audit(fixity.build_tree(records), fixity.build_tree(broken)).collect()
    assert {(r.record_id, r.status) for r in found} == {("7", "missing"), ("11", "changed"), ("13", "changed")}
    assert fixity.audit(fixity.build_tree(records), fixity.build_tree(records)).count() == 0


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_dedup.near_duplicates(none).count() == 0
    assert passages.remove_repeats(none).count() == 0
    assert packing.pack(packing.token_pieces(none, _tokenizer("word_bpe_49k.json"), 1, 256), 256).count() == 0
    assert neighbours.map_adjacent(none, lambda a, b: (1,), "n int").count() == 0
    assert sharding.kd_shards(none, F.lit(1), {"n": F.col("score")}, 4, columns={"id": F.col("doc_id")}).count() == 0
    assert katz.score(none, katz.fit(none)).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.score(none, quality.train(none, labels)).count() == 0
    store = token_store.write_store(none, tempfile.mkdtemp() + "/store", _tokenizer("byte_bpe_50k.json"), 2)
    assert token_store.read_store(spark, store).count() == 0


def test_katz_looks_up_keys_of_seven_bytes():
    keys = np.random.default_rng(3).integers(0, 1 << 64, 3_000, np.uint64)
    packed = [katz._short(k).tobytes() for k in (keys[:2_000], keys[1_000:])]
    assert [len(p) for p in packed] == [14_000, 14_000]
    table = katz.Frequent.of(katz._looked_up(packed[0]), np.arange(2_000))
    found, (values,) = table.find(katz._looked_up(packed[1]))
    assert found.tolist() == [True] * 1_000 + [False] * 1_000
    assert values.tolist() == [*range(1_000, 2_000), *[0] * 1_000]
