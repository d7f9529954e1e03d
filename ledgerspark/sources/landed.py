"""Raw responses landed as files, one per request, read as the raw tables.

Whatever fetches exchange rates or delivery reports writes each body to a folder
that names the request::

    <folder>/base=EUR/start_date=2021-03-01/end_date=2021-03-31/<request>.json
    <folder>/start_date=2016-03-01/end_date=2016-03-02/run_id=a1/page=1/<request>.json

Only the folders of the periods that a filter asks for are listed and read. Bodies
over a size cap are known by their length and never read. The same files can be read
as a stream, in the order in which they were received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.deliveries import MAX_BODY_BYTES
from ledgerspark.sources.tables import SCHEMAS

FILE = "path string, modificationTime timestamp, length long, content binary"
REQUEST_KEYS = {
    "fx_responses": ["base", "start_date", "end_date"],
    "delivery_reports": ["start_date", "end_date", "run_id", "page"],
}


def landed_responses(spark: SparkSession, folder: str, name: str, max_bytes: int = MAX_BODY_BYTES) -> DataFrame:
    """The files below ``folder`` as table ``name`` (``fx_responses`` or
    ``delivery_reports``), plus ``length``, the size of the body.

    The request is the file's name without ending, and was received when the file
    was written. A landed response is a successful one: its status is 200. Bodies of
    more than ``max_bytes`` are null; their rows stay, to be rejected by length."""
    return _as_table(spark.read.format("binaryFile").load(folder), name, max_bytes)


def landed_stream(
    spark: SparkSession, folder: str, name: str, max_bytes: int = MAX_BODY_BYTES, max_files_per_trigger: int | None = None
) -> DataFrame:
    """:func:`landed_responses` as a stream: files that were written first come
    first, and each is read once. ``folder`` must hold a file when the stream
    starts, because the names of its folders tell the request's columns."""
    keys = [f for f in SCHEMAS[name].fields if f.name in REQUEST_KEYS[name]]
    schema = ", ".join([FILE, *(f"{f.name} {f.dataType.simpleString()}" for f in keys)])
    reader = spark.readStream.format("binaryFile").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _as_table(reader.load(folder), name, max_bytes)


def _as_table(files: DataFrame, name: str, max_bytes: int) -> DataFrame:
    small = files.where(F.col("length") <= max_bytes)
    large = files.where(F.col("length") > max_bytes).withColumn("content", F.lit(None).cast("binary"))
    known = {
        "request_id": F.regexp_extract("path", r"([^/]+?)(\.[^./]*)?$", 1),
        "fetched_at": F.col("modificationTime"),
        "status_code": F.lit(200),
        "body": F.col("content"),
    }
    columns = [known.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields]
    return small.select(*columns, "length").unionByName(large.select(*columns, "length"))
