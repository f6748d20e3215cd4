"""Pairs of adjacent documents in descending id order, without a global sort in one task.

Documents are dealt to id ranges, one task each. The first document of a range
is also sent to the range before it, where it follows the last one; the very
first document follows the very last. Texts are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from martwright.llm.words import utf8

#: Stands for a null id, which sorts below all others.
NO_ID = -(2**63)


def map_adjacent(
    documents: DataFrame,
    pair: Callable[[bytes, bytes], tuple],
    added: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The id (a bigint) and the `added` values that `pair` makes of each text and the next one.

    Null texts are empty; null ids come last; repeated ids follow each other; a
    single document is its own neighbour.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("id"), utf8(text_col).alias("text")
    )
    shares = [i / parts for i in range(1, parts)] or [0.5]
    bounds = np.array(sorted(set(rows.agg(F.percentile_approx("id", shares, 20 * parts)).first()[0] or [])))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(len(bounds) - np.searchsorted(bounds, ids, "left"))

    dealt = rows.withColumn("range", range_of("id"))
    heads = dict(dealt.groupBy("range").agg(F.max("id")).orderBy("range").collect())
    before = dict(zip([*list(heads)[1:], *list(heads)[:1]], heads))
    ghosts = [F.when((F.col("id") == top) & (F.col("range") == r), F.lit(before[r])) for r, top in heads.items()]
    follow = dealt.where(F.col("id").isin(list(heads.values()))).withColumn("range", F.coalesce(*ghosts, F.lit(None)))
    sent = dealt.withColumn("ghost", F.lit(False)).unionByName(
        follow.where("range is not null").withColumn("ghost", F.lit(True))
    )
    new = T.StructType.fromDDL(added)
    types = [pa.int64(), *(to_arrow_type(f.dataType) for f in new.fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, ended = None, False
        for batch in batches:
            out = []
            for doc_id, text, ghost in zip(batch["id"].to_pylist(), batch["text"], batch["ghost"].to_pylist()):
                if ended:
                    break
                text = text.as_py()
                if last is not None:
                    out.append((None if last[0] == NO_ID else last[0], *pair(last[1], text)))
                last, ended = (doc_id, text), ghost
            columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * len(types), types)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *new.names])

    return (
        sent.repartitionById(len(bounds) + 1, F.col("range"))
        .sortWithinPartitions("ghost", F.desc("id"), F.crc32("text"))
        .mapInArrow(run, T.StructType([T.StructField("doc_id", T.LongType()), *new.fields]))
    )
