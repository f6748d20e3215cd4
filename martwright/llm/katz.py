"""A Katz backoff language model of words, and the scores it gives to texts.

Every word and every pair of neighbouring words of the training texts is
counted; a text begins and ends with the same mark. The unigram distribution
adds 0.1 to each count and keeps one place for unseen words. Bigram counts up to
five are discounted by Good-Turing, and the mass set free goes to the unseen
bigrams of the same context in proportion to their unigram probability, so that
every context's probabilities add up to one.

The model is two tables: each word with its count and backoff weight, and each
bigram with the log10 ratio of its probability to the one that backing off would
give. A text's score is the sum over its words of unigram probability and
backoff weight, and over its known bigrams of that ratio.

Both tables grow with the corpus. Frequent words and bigrams are broadcast. All
others are looked up in parts, to which texts and tables are dealt by a hash, packed
into arrays; as those words are rare, no part gets all rows of a common one.

Defined cases: null and empty texts are one end token; repeated rows count and
are scored as often as they occur; without training texts, every token is an
unseen one. Words and bigrams are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.words import WordHashes, lower_words, mix, slices, utf8
from martwright.session import delete_folder, ensure_checkpoint_dir, new_run_dir

#: Words and bigrams that are broadcast, at most; the others are joined.
FREQUENT_WORDS, FREQUENT_BIGRAMS = 1 << 19, 1 << 20
#: Stands for the end of a text among the word hashes.
END_WORD = np.uint64(1)
ADDED = 0.1
LARGEST_DISCOUNTED = 5
#: Training tokens for each part of a count or lookup, about.
PART_TOKENS = 1 << 21
#: Stands for the model where texts have the number of their block.
MODEL = -1


def _tokens(texts: list[bytes], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text followed by its end, and where each text begins."""
    parts = [np.append(hashes.of(lower_words(t)), END_WORD) for t in texts]
    return np.concatenate(parts), np.cumsum([0, *map(len, parts[:-1])])


def _contexts(tokens: np.ndarray) -> np.ndarray:
    """The token before each token."""
    return np.concatenate([[END_WORD], tokens[:-1]])


def _pairs(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(contexts * np.uint64(0x9E3779B97F4A7C15) + words)


@dataclass
class Frequent:
    """Sorted keys and, for each, its values; keys are hashes, so their first bits tell
    nearly where each stands: `begins` has the place for every value of those bits."""

    keys: np.ndarray
    values: np.ndarray
    begins: np.ndarray
    shift: np.uint64

    @classmethod
    def of(cls, keys: np.ndarray, *values: np.ndarray) -> Frequent:
        order, bits = np.argsort(keys), max(len(keys).bit_length(), 1)
        keys, shift = keys[order], np.uint64(64 - bits)
        begins = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << shift).astype(np.int32)
        return cls(keys, np.stack(values)[:, order], begins, shift)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are there, and their values; zeros for the others."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros((len(self.values), len(keys)))
        last = len(self.keys) - 1
        at = np.minimum(self.begins[keys >> self.shift], last)
        there = self.keys[at]
        found, ahead = there == keys, np.flatnonzero(there < keys)
        while len(ahead):
            ahead = ahead[at[ahead] < last]
            at[ahead] += 1
            there = self.keys[at[ahead]]
            found[ahead] = there == keys[ahead]
            ahead = ahead[there < keys[ahead]]
        values = np.zeros((len(self.values), len(keys)))
        values[:, found] = self.values[:, at[found]]
        return found, values


@dataclass
class KatzModel:
    """Totals, the tables `words` (word, n, backoff) and `bigrams` (context, word, n, ratio),
    and the least counts of the words and bigrams that are broadcast."""

    tokens: int
    types: int
    words: DataFrame
    bigrams: DataFrame
    least_word: int
    least_bigram: int

    @property
    def total(self) -> float:
        return self.tokens + ADDED * (self.types + 1)


def _parts(spark: SparkSession, tokens: int) -> int:
    """Parts to deal bigrams to: more for a larger model, so that each stays small."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), tokens // PART_TOKENS)


def _dealt(keys: np.ndarray, parts: int, block: int, /, **columns: np.ndarray) -> pa.RecordBatch:
    """The columns, packed as bytes, in one row for each part that the keys belong to."""
    part = ((keys >> np.uint64(20)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    some, begins = np.unique(part[order], return_index=True)
    ends = [*begins[1:], len(part)]
    packed = [pa.array([c[order[i:j]].tobytes() for i, j in zip(begins, ends)], pa.binary()) for c in columns.values()]
    return pa.RecordBatch.from_arrays(
        [pa.array(some), pa.array(np.full(len(some), block, np.int64)), *packed], names=["part", "block", *columns]
    )


def _unpacked(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _short(keys: np.ndarray) -> np.ndarray:
    """Keys to look up, a byte shorter; the rest still tells apart those of one part."""
    return np.ascontiguousarray(keys.view(np.uint8).reshape(-1, 8)[:, :7]).view("V7").ravel()


def _looked_up(packed: bytes) -> np.ndarray:
    """Short keys as numbers, with the missing byte at the lower end."""
    keys = np.zeros((len(packed) // 7, 8), np.uint8)
    keys[:, 1:] = np.frombuffer(packed, np.uint8).reshape(-1, 7)
    return keys.view(np.uint64).ravel()


def _count_words(texts: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = batch.column(0).to_pylist()
            for begin, end in slices(rows, 1 << 24):
                word, n = np.unique(_tokens(rows[begin:end], hashes)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])

    return texts.mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _distinct(context: np.ndarray, word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each bigram once, with its counts added up; those of a context lie together."""
    order = np.lexsort((word, context))
    context, word = context[order], word[order]
    begins = np.flatnonzero(np.concatenate([[True], (context[1:] != context[:-1]) | (word[1:] != word[:-1])]))
    return context[begins], word[begins], np.add.reduceat(n[order], begins)


def _text_bigrams(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The bigrams of texts, counted and dealt to parts a few megabytes of text at a time.

    Sorting takes about thirty bytes of memory for each byte of text.
    """
    hashes = WordHashes()
    for batch in batches:
        rows = batch.column(0).to_pylist()
        for begin, end in slices(rows, 1 << 22):
            word, _ = _tokens(rows[begin:end], hashes)
            context = _contexts(word)
            keys, half = _pairs(context, word), np.uint64(32)
            # Those of a context lie together, which takes less space.
            order = np.argsort((context >> half << half) | (keys >> half))
            keys = keys[order]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            n = np.diff(first, append=len(keys))
            # Bigrams that occur once come first, as equal counts in a row take no space.
            first, n = (np.concatenate([x[n == 1], x[n > 1]]) for x in (first, n))
            yield _dealt(keys[first], parts, 0, context=context[order[first]], word=word[order[first]], n=n)


def _count_bigrams(texts: DataFrame, parts: int) -> DataFrame:
    """(context, word, n): how often each word follows each other one in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _text_bigrams(batches, parts)

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        context, word, n = _distinct(*(_unpacked(rows[c], np.int64) for c in ("context", "word", "n")))
        return pd.DataFrame({"context": context, "word": word, "n": n})

    counted = texts.mapInArrow(count, "part int, block bigint, context binary, word binary, n binary")
    return counted.groupBy("part").applyInPandas(add, "context bigint, word bigint, n bigint")


def _spectrum(counts: DataFrame) -> dict[int, int]:
    """How many rows have each count."""
    return dict(counts.groupBy("n").count().collect())


def _least(spectrum: dict[int, int], most: int) -> int:
    """The smallest count that, with all larger ones, at most `most` rows have."""
    for n in sorted(spectrum, reverse=True):
        most -= spectrum[n]
        if most < 0:
            return n + 1
    return 1


def _discounts(seen: dict[int, int]) -> list[float]:
    """Katz's factor for counts 1 to 5; where Good-Turing has too little to go by, half a count less."""
    top = LARGEST_DISCOUNTED
    rest = (top + 1) * seen.get(top + 1, 0) / seen[1] if seen.get(1) else 1.0
    factors = []
    for r in range(1, top + 1):
        turing = (r + 1) * seen.get(r + 1, 0) / (r * seen[r]) if seen.get(r) else 0.0
        factor = (turing - rest) / (1 - rest) if rest < 1 else 0.0
        factors.append(factor if 0 < factor < 1 else (r - 0.5) / r)
    return factors


def _with_words(rows: DataFrame, words: DataFrame, on: str, least: int) -> DataFrame:
    """The rows with the columns of their word, whose count is `uses`."""
    often, seldom = words.where(F.col("uses") >= least), words.where(F.col("uses") < least)
    rest = rows.join(F.broadcast(often.select(on)), on, "left_anti")
    return rows.join(F.broadcast(often), on).unionByName(rest.join(seldom, on))


def fit(documents: DataFrame, text_col: str = "text") -> KatzModel:
    """Count all words and bigrams of the documents and store the model in a folder of its own."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    folder = new_run_dir(spark, "katz")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.select(utf8(text_col).alias("text"))
    counts = stored(_count_words(texts), "word_counts")
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    pairs = stored(_count_bigrams(texts, _parts(spark, tokens)), "bigram_counts")
    total = tokens + ADDED * (types + 1)
    least, spectrum = _least(_spectrum(counts), FREQUENT_WORDS), _spectrum(pairs)

    factors = F.array(*map(F.lit, [*_discounts(spectrum), 1.0]))
    kept = F.col("n") * F.element_at(factors, F.least("n", F.lit(LARGEST_DISCOUNTED + 1)).cast("int"))
    priced = _with_words(pairs, counts.withColumnRenamed("n", "uses"), "word", least).select(
        "context", "word", "n", kept.alias("kept"), ((F.col("uses") + ADDED) / total).alias("unigram")
    )
    # Every token is the context of one other, so a word's bigrams add up to its count.
    sums = priced.groupBy("context").agg(
        F.sum("n").alias("n"), F.sum("kept").alias("mass"), F.sum("unigram").alias("lower")
    )
    # A context without small counts still leaves room for one unseen event.
    seen = F.col("n") + F.when(F.col("n") - F.col("mass") < 1e-9, 1).otherwise(0)
    unseen = F.greatest(1 - F.col("lower"), F.lit(ADDED / total))
    backoff = F.log10((1 - F.col("mass") / seen) / unseen)
    words = stored(sums.select(F.col("context").alias("word"), "n", seen.alias("seen"), backoff.alias("backoff")), "words")

    contexts = words.select(F.col("word").alias("context"), F.col("n").alias("uses"), "seen", "backoff")
    gains = priced.select("context", "word", "n", F.log10(F.col("kept") / F.col("unigram")).alias("gain"))
    ratio = F.col("gain") - F.log10("seen") - F.col("backoff")
    bigrams = _with_words(gains, contexts, "context", least).select("context", "word", "n", ratio.cast("float").alias("ratio"))
    model = KatzModel(tokens, types, words, stored(bigrams, "bigrams"), least, _least(spectrum, FREQUENT_BIGRAMS))
    for name in ("word_counts", "bigram_counts"):
        delete_folder(spark, f"{folder}/{name}")
    return model


def _frequent(model: KatzModel) -> tuple[Frequent, Frequent]:
    """Base score and backoff weight of frequent words, and ratios of frequent bigrams."""
    words = model.words.where(F.col("n") >= model.least_word).select("word", "n", "backoff").toArrow()
    pairs = model.bigrams.where(F.col("n") >= model.least_bigram).select("context", "word", "ratio").toArrow()
    word, n, backoff = (c.to_numpy() for c in words.columns)
    context, second, ratio = (c.to_numpy() for c in pairs.columns)
    base = np.log10((n + ADDED) / model.total)
    keys = _pairs(context.view(np.uint64), second.view(np.uint64))
    return Frequent.of(word.view(np.uint64), base, backoff), Frequent.of(keys, ratio)


def _rare(model: KatzModel, parts: int) -> DataFrame:
    """The words and bigrams that aren't broadcast, dealt to parts: their keys, counts
    (of words) and ratios or backoff weights."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, word, n, ratio = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            word = word.view(np.uint64)
            keys = np.where(n > 0, word, _pairs(context.view(np.uint64), word))
            yield _dealt(keys, parts, MODEL, keys=_short(keys), n=n, ratio=ratio)

    words = model.words.where(F.col("n") < model.least_word)
    bigrams = model.bigrams.where(F.col("n") < model.least_bigram)
    zero, ratio = F.lit(0).cast("bigint"), F.col("backoff").cast("float")
    rows = words.select(zero.alias("context"), "word", "n", ratio).union(bigrams.select("context", "word", zero, "ratio"))
    return rows.mapInArrow(pack, "part int, block bigint, keys binary, n binary, ratio binary")


#: A document's sums: of its own, or what a part adds to those of the document at a place in its block.
SUMS = np.dtype([("known", np.int64), ("base", np.float64), ("ratio", np.float64)])
OWN = np.dtype([("id", np.int64), ("has_id", np.bool_), ("n_tokens", np.int64), ("sums", SUMS)])


def score(documents: DataFrame, model: KatzModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id (a bigint), n_tokens, n_known (tokens seen in
    training), base_score (log10 probability by unigrams) and score (by the model)."""
    spark = documents.sparkSession
    shared, parts = spark.sparkContext.broadcast(_frequent(model)), _parts(spark, model.tokens)
    unseen = float(np.log10(ADDED / model.total))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What each block of documents knows of itself, and the keys it has to look up."""
        words, pairs = shared.value
        hashes, block = WordHashes(), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts, ids = batch.column(1).to_pylist(), batch.column(0)
            for begin, end in slices(texts, 1 << 22):
                tokens, begins = _tokens(texts[begin:end], hashes)
                keys = _pairs(_contexts(tokens), tokens)
                known, (base, backoff) = words.find(tokens)
                common, (ratio,) = pairs.find(keys)
                lengths = np.diff([*begins, len(tokens)])
                own = np.zeros(end - begin, OWN)
                own["id"] = ids.slice(begin, end - begin).fill_null(0).to_numpy()
                own["has_id"] = ids.slice(begin, end - begin).is_valid().to_numpy(zero_copy_only=False)
                own["n_tokens"] = lengths
                # Rare words count as unseen here; the lookup adds what they have above that.
                for name, x in (("known", known.astype(np.int64)), ("base", np.where(known, base, unseen)), ("ratio", backoff + ratio)):
                    own["sums"][name] = np.add.reduceat(x, begins)
                owner = np.repeat(np.arange(end - begin, dtype=np.uint32), lengths)
                asked, place = np.concatenate([tokens[~known], keys[~common]]), np.concatenate([owner[~known], owner[~common]])
                rows = _dealt(asked, parts, block, keys=_short(asked), place=place)
                yield rows.append_column("own", pa.nulls(len(rows), pa.binary()))
                itself = {"part": [block % parts], "block": [block], "keys": [b""], "place": [b""], "own": [own.tobytes()]}
                yield pa.RecordBatch.from_pydict(itself, schema=rows.schema.append(pa.field("own", pa.binary())))
                block += 1

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        """What the part's words and bigrams add to the documents of each block."""
        table, asked = rows[rows["block"] == MODEL], rows[rows["block"] != MODEL]
        n, ratio = _unpacked(table["n"], np.int64), _unpacked(table["ratio"], np.float32)
        above = np.where(n > 0, np.log10(n + ADDED) - np.log10(ADDED), 0)
        rare = Frequent.of(_looked_up(b"".join(table["keys"])), n > 0, above, ratio)
        out = []
        for block, keys, place, own in zip(asked["block"], asked["keys"], asked["place"], asked["own"]):
            found, values = rare.find(_looked_up(keys))
            at, inverse = np.unique(np.frombuffer(place, np.uint32)[found], return_inverse=True)
            sums = np.zeros(len(at), SUMS)
            for name, x in zip(SUMS.names, values):
                sums[name] = np.bincount(inverse, x[found], len(at))
            out.append((block, own, at.tobytes(), sums.tobytes()))
        return pd.DataFrame(out, columns=["block", "own", "place", "sums"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        """The scores of a block's documents."""
        own = np.frombuffer(next(o for o in rows["own"] if o is not None), OWN)
        place, sums = _unpacked(rows["place"], np.uint32), _unpacked(rows["sums"], SUMS)
        known, base, ratio = (own["sums"][c] + np.bincount(place, sums[c], len(own)) for c in SUMS.names)
        ids = pd.array(own["id"], "Int64")
        ids[~own["has_id"]] = pd.NA
        return pd.DataFrame(
            {id_col: ids, "n_tokens": own["n_tokens"], "n_known": known.astype(np.int64), "base_score": base, "score": base + ratio}
        )

    texts = documents.select(F.col(id_col).cast("bigint"), utf8(text_col))
    asked = texts.mapInArrow(ask, "part int, block bigint, keys binary, place binary, own binary")
    met = asked.unionByName(_rare(model, parts), allowMissingColumns=True)
    answered = met.groupBy("part").applyInPandas(answer, "block bigint, own binary, place binary, sums binary")
    columns = f"`{id_col}` bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    return answered.groupBy("block").applyInPandas(add, columns)
