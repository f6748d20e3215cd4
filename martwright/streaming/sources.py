"""Landed tables read as streams of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.schemas import LANDED_SCHEMAS


def landed_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """New Parquet files of one landed table in `folder`, as a stream.

    By default the stream reads `<table>.parquet` of a landed folder, which may be
    one file or a folder of part files; `file_glob` selects files of `folder` itself
    by name, for example the part files of a folder that receives one file per delivery.
    """
    reader = spark.readStream.schema(LANDED_SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_glob:
        return reader.option("pathGlobFilter", file_glob).parquet(folder)
    # A stream takes a single file only from a pattern; this one matches just the table's own path.
    return reader.parquet(f"{folder.rstrip('/')}/{table}[.]parquet")
