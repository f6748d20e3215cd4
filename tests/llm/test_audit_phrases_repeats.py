"""Filter audit, phrase mining and removal of repeated bytes against brute force.

All texts are made up for these tests. They hold nulls, empty and very long texts, copies and ties.
"""

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from martwright.llm import filter_audit, phrases, queries, repeats
from martwright.llm.suffixes import repeated_spans

SCHEMA = "doc_id long, text string, lang string, source string, kept string, phrase int, id int"


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(5)
    words = ["the", "The", "cat", "on", "mat", "$5", "ÀB", "Été", "x"] + [f"w{i}" for i in range(30)]
    text = lambda k: "".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "\t", ". ", ", ", "\n"]) for _ in range(k))
    shared, texts = text(60), [text(rnd.randrange(1, 150)) for _ in range(80)]
    texts = [t + shared + text(3) if i % 6 == 0 else texts[i - 1] if i % 9 == 8 else t for i, t in enumerate(texts)]
    texts += [None, "", " \n", None, "ab" * 300, text(9_000), "é" * 250, "x" + "é" * 240]
    langs, sources = ["en", "en", "fr", None], ["a", "a", "a", "b", "", None]
    return [(i * 7 - 50, t, langs[i % 4], sources[i % 6], "k", 1, 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).checkpoint()


def test_filter_audit_equals_all_orders(spark, docs, rows):
    labels = {r[0]: (n % 2, int(n % 3 == 0)) for n, r in enumerate(rows) if n % 4}
    given = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    fails, parts, seen = {}, defaultdict(list), set()
    for doc_id, text, _, source, *_ in sorted(rows, key=lambda r: r[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[doc_id] = {
            name
            for name, failed in {
                "A": len(words) < 50,
                "B": 100 * len(set(words)) < 65 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                "D": re.search(r"[#$%&*|]", text),
                "E": text in seen,
            }.items()
            if failed
        }
        seen.add(text)
        parts[source or ""].append(doc_id)
    want, total = {}, Counter()
    for (part, ids), order in itertools.product(parts.items(), itertools.permutations("ABCDE")):
        left = set(ids)
        for step, name in enumerate(order, 1):
            failing = {i for i in ids if name in fails[i]}
            gone, left = failing & left, left - failing
            total[part, name] += len(gone)
            lost = [sum(labels.get(i, (0, 0))[k] for i in gone) for k in (0, 1)]
            alone = sum(fails[i] == {name} for i in failing)
            want[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), alone, *lost]
    lists = filter_audit.posting_lists(docs, given, queries.failed_filters, 4)
    got = filter_audit.order_report(filter_audit.interaction_sizes(lists, 4), "ABCDE").collect()
    assert {tuple(r[:3]): list(r[3:9]) for r in got} == want
    assert all(r["shapley"] == total[r["part"], r["filter_order"][r["step"] - 1]] for r in got)
    none = filter_audit.posting_lists(docs.limit(0), given, queries.failed_filters, 4)
    assert filter_audit.order_report(filter_audit.interaction_sizes(none, 4), "ABCDE").count() == 0


@pytest.mark.parametrize("sample", [0.0, 0.4])
def test_phrases_equal_full_counts(docs, rows, sample, monkeypatch):
    """With an empty sample the expansion pass finds everything; slices are cut small."""
    monkeypatch.setattr(phrases, "SLICE_BYTES", 3_000)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                counts.update((lang or "und", *words[i : i + size]) for i in range(len(words) - size + 1))
    want = {(k[0], " ".join(k[1:])): n for k, n in counts.items() if n >= 4}
    frequent = phrases.frequent_phrases(docs, 4, sample=sample).checkpoint()
    got = {(r["lang"], r["phrase"]): r["n"] for r in frequent.collect()}
    assert {k: got.pop((k, ""), 0) for k in total} == total and got == want

    best = phrases.collocations(frequent, 5).collect()
    longer = defaultdict(int)
    for (lang, *words), n in counts.items():
        for size in range(2, len(words)) if n >= 4 else ():
            for i in range(len(words) - size + 1):
                longer[lang, *words[i : i + size]] = max(n, longer[lang, *words[i : i + size]])
    scores = defaultdict(list)
    for (lang, *words), a in counts.items():
        if len(words) > 1 and a >= 4 and 100 * longer[lang, *words] < 80 * a:
            cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, (l, r) = min((2_000_000 * a // sum(c), k, c) for k, c in enumerate(cuts))
            scores[lang].append((-score, -a, " ".join(words).encode(), l, r))
    top = {(lang, i): s for lang, found in scores.items() for i, s in enumerate(sorted(found)[:5], 1)}
    assert {(r["lang"], r["rank"]): (-r["score"], -r["a"], r["phrase"].encode(), r["l"], r["r"]) for r in best} == top
    assert phrases.frequent_phrases(docs.limit(0), 4).count() == 0


def _covered(texts, least):
    """Which bytes lie in a string that starts at more than one place."""
    places = Counter(t[i : i + least] for t in texts for i in range(len(t) - least + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - least + 1):
            if places[t[i : i + least]] > 1:
                gone[i : i + least] = b"\1" * least
        out.append(bytes(gone))
    return out


def test_maximal_repeats_cover_all_repeated_strings():
    for seed in range(300):
        rnd = random.Random(seed)
        letters = rnd.choice([b"a", b"ab", b"abcd\0\xff"])
        make = lambda k: bytes(rnd.choice(letters) for _ in range(k))
        shared, least = make(12), rnd.choice([1, 2, 5, 9])
        texts = [make(rnd.randrange(30)) + shared[rnd.randrange(9) :] + make(rnd.randrange(5)) for _ in range(rnd.randrange(1, 6))]
        got = [bytearray(len(t)) for t in texts]
        for passage, start, length in repeated_spans(texts, least):
            got[passage][start : start + length] = b"\1" * length
        assert [bytes(g) for g in got] == _covered(texts, least)


@pytest.mark.parametrize("group_bytes", [repeats.GROUP_BYTES, 500])
def test_repeated_bytes_equal_brute_force(docs, rows, group_bytes, monkeypatch):
    """Small groups send the strings of common anchors to the counting of single strings."""
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)
    texts = [(r[1] or "").encode() for r in rows]
    gone = _covered(texts, 60)
    want = {
        r[0]: (bytes(b for b, g in zip(t, c) if not g), len(t), sum(c), len(re.findall(b"\1+", c)))
        for r, t, c in zip(rows, texts, gone)
    }
    cleaned = repeats.remove_repeats(docs, 60, added="cut")
    assert cleaned.columns == [c for c in docs.columns if c != "text"] + ["cut"]
    got = {r["doc_id"]: (bytes(r["cut"]["bytes"]), *r["cut"][1:]) for r in cleaned.collect()}
    assert got == want and any(w[3] for w in want.values())
    twice = docs.union(docs.where(F.length("text") > 5_000))  # a repeated row isn't another document
    again = repeats.remove_repeats(twice, 60, added="cut").select("doc_id", "cut.removed").distinct()
    assert {tuple(r) for r in again.collect()} == {(i, w[2]) for i, w in want.items()}
    assert repeats.remove_repeats(docs.limit(0), 60).count() == 0


def test_runs_are_found_once(spark):
    """Texts are read to find their runs and to cut passages out, not for every use of the runs."""
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(i, f"{i} " + "the same words in every text, " * 3) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert repeats.repeats(docs.mapInArrow(count, docs.schema), 60).select("id").distinct().count() == 20
    assert read.value == 40
