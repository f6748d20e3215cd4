"""Fixity audit of WARC archives by Merkle trees.

The leaves of an archive file's tree are the digests of its records. Higher
nodes cover ranges of byte offsets, each sixteen times as long as the ranges
below, up to the whole file. Two replicas are compared by their roots; only
ranges that differ are looked into, so a sound file costs one comparison and
damage is located by reading a few digests, never the archive again.

Files are taken to have a size that one task can list (a WARC file holds about
a gigabyte); only digests and lengths, not contents, leave the scan.

Defined cases: a null part of a page is empty; records that share an id within
a file are told apart by their digests' order; a record that one replica lacks
is `missing` or `extra`; a record that merely moved is not reported; empty
archives are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.session import ensure_checkpoint_dir

#: Bytes of offset that a node covers, from the lowest level to the whole file.
SPANS = (2**18, 2**22, 2**26, 2**30, 2**62)


def page_records(pages: DataFrame, files: int) -> DataFrame:
    """(file, record_id, record): each page as a WARC response record of one of `files` files."""
    html = F.coalesce("html", F.lit(""))
    return pages.select(
        F.format_string("pages-%05d.warc", F.pmod(F.xxhash64("page_id"), F.lit(files))).alias("file"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("record_id"),
        F.concat(
            F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"),
            F.coalesce(F.col("page_id").cast("string"), F.lit("")),
            F.lit(">\r\nWARC-Target-URI: "),
            F.coalesce("url", F.lit("")),
            F.lit("\r\nContent-Length: "),
            F.octet_length(html).cast("string"),
            F.lit("\r\n\r\n"),
            html,
            F.lit("\r\n\r\n"),
        ).cast("binary").alias("record"),
    )


def build_tree(records: DataFrame) -> list[DataFrame]:
    """The levels of all files' trees, records first: (file, start, digest), for
    records also record_id and copy."""
    ensure_checkpoint_dir(records.sparkSession)
    digests = records.select(
        "file", "record_id", F.octet_length("record").alias("length"), F.sha2("record", 256).alias("digest")
    )
    in_file = Window.partitionBy("file").orderBy("record_id", "digest")
    copies = Window.partitionBy("file", "record_id").orderBy("digest")
    level = digests.select(
        "file",
        "record_id",
        F.row_number().over(copies).alias("copy"),
        (F.sum("length").over(in_file.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")).alias("start"),
        "digest",
    ).checkpoint()
    levels = [level]
    for span in SPANS:
        below = F.array_sort(F.collect_list(F.struct("start", "digest")))
        level = (
            level.groupBy("file", (F.floor(F.col("start") / span) * span).alias("start"))
            .agg(F.sha2(F.to_json(below), 256).alias("digest"))
            .checkpoint()
        )
        levels.append(level)
    return levels


def _differing(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Nodes whose digests differ or that only one side has."""
    left = a.select(*keys, F.struct("start", "digest").alias("a"))
    right = b.select(*keys, F.struct("start", "digest").alias("b"))
    return left.join(right, keys, "full").where(~F.col("a.digest").eqNullSafe(F.col("b.digest")))


def audit(original: list[DataFrame], replica: list[DataFrame]) -> DataFrame:
    """Records of the replica that are `changed`, `missing` or `extra`, with their offsets in both."""
    suspect = None
    for depth in range(len(SPANS), -1, -1):
        sides = [original[depth], replica[depth]]
        if suspect is not None:
            span = SPANS[depth]
            sides = [
                s.withColumn("range", F.floor(F.col("start") / span) * span).join(
                    suspect.select("file", F.col("start").alias("range")), ["file", "range"], "left_semi"
                )
                for s in sides
            ]
        if depth:
            suspect = _differing(*sides, ["file", "start"]).select("file", "start").checkpoint()
    found = _differing(*sides, ["file", "record_id", "copy"])
    status = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("changed")
    return found.select(
        "file",
        "record_id",
        status.alias("status"),
        F.col("a.start").alias("original_offset"),
        F.col("b.start").alias("replica_offset"),
    )
