"""From raw documents to packed training sequences.

`run` applies the stages to the `documents` table of a folder, one after
another. Each stage works on what the one before has kept, which is written as
Parquet in between, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import decontaminate, near_dedup, packing, passages, quality
from martwright.llm.queries import CAPACITY, GOOD, PACKING_END, fold, table, tokenizer
from martwright.session import new_run_dir


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier trained on the folder's labels finds good."""
    model = quality.train(docs, table(spark, folder, "labels").where(fold(4) != 2))
    return quality.keep_good(docs, model, GOOD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.keep_one(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that an earlier document has."""
    cut = passages.remove_repeats(docs, added="__removed")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the folder's benchmark."""
    return decontaminate.remove_documents(docs, table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of equal length."""
    pieces = packing.token_pieces(docs, tokenizer("word_bpe_49k.json"), PACKING_END, CAPACITY)
    return packing.pack(pieces, CAPACITY)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of a folder's documents."""
    docs, work = table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
