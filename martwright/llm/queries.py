"""The corpus operators applied to the tables of a folder.

Each function takes a session and a folder that holds `documents`, `benchmark`
and `labels` as Parquet, runs one operator over the whole table with production
settings and returns its results, with texts and token ids reduced to checksums.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import decontaminate, filter_audit, katz, near_dedup, neighbours, packing, passages, quality, sharding
from martwright.llm import phrases, repeats, token_store
from martwright.llm.fingerprint import likeness, recent_fingerprint
from martwright.llm.words import utf8
from martwright.session import new_run_dir

#: Tokens in a packed sequence, and the ids that end a document in the two vocabularies.
CAPACITY, PACKING_END, STORE_END = 4096, 1, 2
#: Documents that score less are rejected.
GOOD = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """A stable fold of a document, from its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    found = decontaminate.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written to a compressed store and read back."""
    store = token_store.write_store(
        table(spark, folder, "documents"),
        new_run_dir(spark, "tokens"),
        tokenizer("byte_bpe_50k.json"),
        STORE_END,
        id_width=2,
    )
    return token_store.checksums(token_store.read_store(spark, store))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal size, alike in language, source and length."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 16
    placed = sharding.kd_shards(
        table(spark, folder, "documents"),
        weight=size,
        dimensions={"lang": F.col("lang"), "source": F.col("source"), "length": F.log2(size)},
        shards=40,
        columns={"doc_id": F.col("doc_id"), "text_crc32": F.crc32(utf8("text"))},
    )
    return placed.select(
        "doc_id",
        F.col("weight").alias("size"),
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and the place in it of every piece of every document."""
    pieces = packing.token_pieces(
        table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), PACKING_END, CAPACITY
    )
    return packing.pack(pieces, CAPACITY)


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a language model of nine tenths of them."""
    documents = table(spark, folder, "documents")
    model = katz.fit(documents.where(fold(10) != 0))
    return katz.score(documents, model).select(
        "doc_id",
        (fold(10) == 0).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a classifier that never sees a quarter of the labels."""
    documents = table(spark, folder, "documents")
    model = quality.train(documents, table(spark, folder, "labels").where(fold(4) != 2))
    scored = quality.score(documents, model)
    return scored.select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def fingerprint_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose second half is another
    document's beginning, and how like they are to each other and to the neighbour's."""
    def compare(text: bytes, following: bytes) -> tuple:
        chars = text.decode()
        half = len(chars) // 2
        edited = (chars[: len(chars) - half] + following.decode()[:half]).encode()
        own, changed = recent_fingerprint(text), recent_fingerprint(edited)
        near = likeness(own, changed), likeness(own, recent_fingerprint(following))
        return len(chars), sha256(edited).hexdigest(), own, changed, *near

    return neighbours.map_adjacent(
        table(spark, folder, "documents"),
        compare,
        "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and a checksum of the rest."""
    cleaned = passages.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select(
        "doc_id",
        F.col("removed.words").alias("n_words"),
        F.col("removed.removed").alias("n_removed"),
        F.sha2(words, 256).alias("kept_sha256"),
    )


#: Characters that the audited filters take for mark-up.
MARKUP = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def failed_filters(text: bytes) -> int:
    """Bits of the filters that a text fails: too short, repetitive, mostly capitals, mark-up."""
    words = text.split()
    return (
        (len(words) < 50)
        + 2 * (100 * len(set(words)) < 65 * len(words))
        + 4 * (100 * (len(text) - len(text.translate(None, CAPITALS))) > 5 * len(text.decode()))
        + 8 * (len(text.translate(None, MARKUP)) < len(text))
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, in each of their 120 orders.

    A: under 50 words; B: few distinct words; C: many capitals; D: mark-up characters;
    E: a copy of an earlier text.
    """
    lists = filter_audit.posting_lists(table(spark, folder, "documents"), table(spark, folder, "labels"), failed_filters, 4)
    return filter_audit.order_report(filter_audit.interaction_sizes(lists, 4), "ABCDE")


#: Occurrences of a phrase that is considered, and phrases reported per language.
FREQUENT, REPORTED = 30, 2000


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two to four words whose words belong together most, per language."""
    return phrases.collocations(phrases.frequent_phrases(table(spark, folder, "documents"), FREQUENT), REPORTED)


#: Bytes of a string that may occur only once.
REPEAT = 200


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document repeat others, in how many spans, and a checksum of the rest."""
    cleaned = repeats.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"), REPEAT)
    return cleaned.select(
        "doc_id",
        F.col("kept.before").alias("n_bytes"),
        F.col("kept.removed").alias("n_removed"),
        F.col("kept.spans").alias("n_spans"),
        F.sha2("kept.bytes", 256).alias("kept_sha256"),
    )
