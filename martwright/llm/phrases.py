"""Frequent phrases per language and how tightly their words belong together.

Frequent phrases are mined by Toivonen's sampling method. A phrase is frequent only
if its first words and its last words are, so only extensions of frequent phrases
need counting:

1. A sample of the documents proposes frequent phrases, at a lowered threshold.
2. A pass over all documents counts the proposed phrases, and with them their
   negative border: phrases that were not proposed, but whose parts were.
3. Where the border holds a frequent phrase, the sample has missed it, and its
   extensions are uncounted. An expansion pass counts those, and at once their own
   extensions, whether frequent or not. After it no frequent phrase is uncounted.
4. These passes count phrases by a 48-bit hash, which is cheap and can only count too
   many. A last pass counts the few that remain by their words, which is exact,
   whatever the sample was.

Each task counts a few megabytes of text before anything is shuffled. Which phrases
to extend is sent to the tasks as a table of bits of fixed size, in which the
phrases' hashes are set. Where two phrases share a bit, some phrases too many are
counted, which changes no result.

Defined cases: null and empty texts have no words; a null language is `und`;
repeated rows count each time; an empty table has no phrases. Other columns are
not read, whatever their names.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.words import mix, slices, utf8
from martwright.session import new_run_dir

#: Words in the longest phrase.
LONGEST = 4
#: Share of the documents in the sample, and how much the threshold is lowered for it.
SAMPLE, LOWERED = 0.1, 0.8
#: The table of phrases to extend has 2 to the power of this many bits (16 MB).
TABLE_BITS = 27
#: The part of a phrase's hash by which it is counted; shorter numbers shuffle less.
COUNTED_BITS = np.uint64(0xFFFFFFFFFFFF0000)
#: Bytes of text that a task counts at a time.
SLICE_BYTES = 1 << 22
#: Multiplier of `ngram_hashes`.
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: Lower-cases A-Z; whatever ends a piece of text becomes a full stop.
_LETTERS = bytes(46 if chr(b) in ".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
BREAK = b"."


def pieces(text: bytes) -> list[bytes]:
    """The words of a text, with `BREAK` between its pieces."""
    return text.translate(_LETTERS).replace(BREAK, b" . ").split()


def word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh3_64_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))


def _place(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _has(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = _place(hashes)
    return (table[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


class Counted:
    """The distinct phrases of one length in some texts: their hashes and counts, and
    whether they are `new` since the earlier table."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, new: np.ndarray, spell: Callable[[int], bytes]):
        self.hashes, self.counts, self.new, self.spell = hashes, counts, new, spell


def count_phrases(
    lang: str, texts: list[bytes], known: np.ndarray | None = None, before: np.ndarray | None = None
) -> Iterator[Counted]:
    """The phrases in some texts of one language, by length.

    All words are counted, and longer phrases whose first words and last words are
    both in the table `known`; without a table, those that these texts repeat.
    Phrases that were already counted with `before`, an earlier state of the table,
    aren't new; those that are get extended, too.
    """
    ids: dict[bytes, int] = defaultdict(lambda: len(ids))
    words = [ids[BREAK]]
    for text in texts:
        words += map(ids.__getitem__, pieces(text))
        words.append(0)
    vocabulary, word = list(ids), np.array(words, np.int64)
    hashes = word_hashes(lang, vocabulary)
    own, counts = mix(hashes), np.bincount(word, minlength=len(vocabulary))
    counts[0] = 0
    new = np.full(len(own), before is None)
    yield Counted(own, counts, new & (counts > 0), vocabulary.__getitem__)
    number = np.where(word > 0, word, -1)  # which phrase of the present length starts at a word
    for length in range(2, LONGEST + 1):
        extend = counts > 1 if known is None else _has(known, own)
        if before is not None:
            extend |= new
        first, last = number[:-1], number[1:]
        start = np.flatnonzero((first >= 0) & (last >= 0) & extend[first] & extend[last])
        # Two phrases are equal if their first words and their last words are.
        pair = first[start] * len(own) + last[start]
        pair, at, phrase, counts = np.unique(pair, return_index=True, return_inverse=True, return_counts=True)
        if not len(pair):
            return
        at, first, last = start[at], pair // len(own), pair % len(own)
        had = np.zeros(len(own), bool) if before is None else ~new & _has(before, own)
        new = ~(had[first] & had[last])
        own = np.zeros(len(pair), np.uint64)
        for i in range(length):
            own = own * _STEP + hashes[word[at + i]]
        own = mix(own)
        yield Counted(own, counts, new, lambda i: b" ".join([vocabulary[w] for w in words[at[i] : at[i] + length]]))
        number = np.full(len(word), -1)
        number[start] = phrase


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """A few megabytes of texts of one language at a time."""
    for batch in batches:
        langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for begin, end in slices(texts, SLICE_BYTES):
            by_lang = defaultdict(list)
            for lang, text in zip(langs[begin:end], texts[begin:end]):
                by_lang[lang].append(text)
            yield from by_lang.items()


def _packed(table: np.ndarray | None) -> bytes | None:
    """A table as it is sent to the tasks; few bits set make it small."""
    return None if table is None else zlib.compress(table, 1)


def _unpacked(sent: bytes | None) -> np.ndarray | None:
    return None if sent is None else np.frombuffer(zlib.decompress(sent), np.uint8)


def _by_hash(texts: DataFrame, known: np.ndarray | None, before: np.ndarray | None, least: float) -> DataFrame:
    """(hash): phrases counted with `known`, but not with `before`, that may occur `least` times."""
    tables = texts.sparkSession.sparkContext.broadcast((_packed(known), _packed(before)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, earlier = map(_unpacked, tables.value)
        for lang, own in _slices(batches):
            for found in count_phrases(lang, own, now, earlier):
                columns = [pa.array((found.hashes[found.new] & COUNTED_BITS).view(np.int64)), pa.array(found.counts[found.new])]
                yield pa.RecordBatch.from_arrays(columns, names=["hash", "n"])

    counted = texts.mapInArrow(count, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least).select("hash")


def _by_words(texts: DataFrame, known: np.ndarray, least: int) -> DataFrame:
    """(lang, phrase, words, n): the phrases in the table `known` that occur `least` times."""
    sent = texts.sparkSession.sparkContext.broadcast(_packed(known))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _unpacked(sent.value)
        for lang, own in _slices(batches):
            rows = []
            for length, found in enumerate(count_phrases(lang, own, table), 1):
                if length == 1:
                    rows.append((lang, b"", 0, int(found.counts.sum())))
                listed = np.flatnonzero((found.counts > 0) & _has(table, found.hashes))
                rows += [(lang, found.spell(i), length, n) for i, n in zip(listed.tolist(), found.counts[listed].tolist())]
            kinds = (pa.string(), pa.string(), pa.int32(), pa.int64())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "words", "n"])

    counted = texts.mapInArrow(count, "lang string, phrase string, words int, n bigint")
    counted = counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= least) | (F.col("words") == 0))


def _table(hashes: DataFrame) -> np.ndarray:
    """The table with the bits of some hashes set; its size doesn't depend on their number."""
    at = F.shiftrightunsigned("hash", 64 - TABLE_BITS) + 1
    blocks = hashes.groupBy(F.bitmap_bucket_number(at).alias("block"))
    table = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    for row in blocks.agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect():
        begin = (row["block"] - 1) * len(row["bits"])
        table[begin : begin + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return table


def frequent_phrases(
    documents: DataFrame, least: int, text_col: str = "text", lang_col: str = "lang", sample: float = SAMPLE
) -> DataFrame:
    """(lang, phrase, words, n): all phrases of up to `LONGEST` words that occur `least` times.

    The empty phrase of a language holds the number of all its words.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = documents.select(lang.alias("lang"), utf8(text_col).alias("text"))
    proposed = _table(_by_hash(texts.sample(sample, seed=1), None, None, max(2, least * sample * LOWERED)))
    frequent = _table(_by_hash(texts, proposed, None, least))
    if (frequent & ~proposed).any():
        frequent |= _table(_by_hash(texts, frequent | proposed, proposed, least))
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "phrases")
    _by_words(texts, frequent, least).write.parquet(folder)
    return spark.read.parquet(folder)


def collocations(frequent: DataFrame, most: int, contained: int = 80) -> DataFrame:
    """The `most` tightest phrases of each language, from all its frequent ones.

    A phrase of `a` occurrences is cut in two where this gives the lowest score,
    2,000,000 a / (l + r) rounded down, with the occurrences l and r of its parts. A
    phrase is left out if a longer one contains it that is at least `contained` percent
    as frequent.
    """
    total = frequent.where("words = 0").select("lang", F.col("n"))
    known = frequent.where("words > 0").select("lang", "phrase", F.col("n").cast("decimal(20,0)").alias("known"))
    candidates = frequent.where("words > 1").select(
        "lang", "phrase", F.col("n").alias("a"), "words", F.split("phrase", " ").alias("word")
    )
    part = lambda begin, length: F.array_join(F.slice("word", begin, length), " ")

    k = F.col("k")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, k).alias("left"), part(k + 1, F.col("words") - k).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.toDF("lang", side, name), ["lang", side])
    score = F.expr("2000000 * cast(a as decimal(20,0)) div (l + r)")
    lowest = F.min(F.struct(score.alias("score"), "k", F.col("l").cast("bigint").alias("l"), F.col("r").cast("bigint").alias("r")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest.alias("cut")).select("lang", "phrase", "a", "cut.*")

    inner = candidates.where("words > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("k"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - k + 1)).alias("begin"))
    inner = inner.groupBy("lang", part(F.col("begin"), k).alias("phrase")).agg(F.max("a").alias("longer"))
    covered = F.expr(f"100 * cast(longer as decimal(20,0)) >= {contained} * cast(a as decimal(20,0))")
    kept = scored.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~covered)

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
