"""Parallel reads of paginated services.

A page client is any picklable object with ``fetch(request: dict) -> str`` returning
the raw response body. Requests run inside Spark tasks, at most ``max_concurrency`` at
a time. Response bodies are landed once as a committed table before anything parses
them, so a retried task or a restarted job never changes what was fetched; parsing then
runs on the JVM with the declared schema (``from_json`` + ``explode``).

Three request styles are supported:

* offset pages whose first page reports the total (``{content, totalFound}``);
* numbered pages that only say whether another follows (``{items, hasNextPage}``);
* open-data slices answering ``select``/``where``/``order``/``offset``/``limit``, with a
  separate count request.
"""

from __future__ import annotations

import json
import math
import sys
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.session import ship_by_value
from civicflow.sinks.publish import read_table_version, replace_table

ship_by_value(sys.modules[__name__])

#: The row identifier that every open-data dataset has.
ROW_ID = ":id"
BODY_SCHEMA = "slice long, seq long, start long, body string"
#: The most pages that a task requests in one wave, so that one run anew repeats few requests.
MOST_PAGES = 256
#: Response bodies in a landed file: Spark decodes up to 4,096 rows of a file at once, which are large here.
FILE_PAGES = 16


class CapExceeded(RuntimeError):
    """An explicit row cap is smaller than the number of matching rows."""


def _slice_plan(spark: SparkSession, total: int, page_size: int, max_concurrency: int) -> DataFrame:
    """Contiguous ``[start, end)`` slices of ``[0, total)``, one per partition, at most
    ``max_concurrency`` of them, each a whole number of pages."""
    pages = math.ceil(total / page_size)
    n = max(1, min(max_concurrency, pages))
    per = math.ceil(pages / n) * page_size
    slices = math.ceil(total / per)
    return spark.range(slices, numPartitions=slices).select(
        F.col("id").alias("slice"), (F.col("id") * per).alias("start"),
        F.least((F.col("id") + 1) * per, F.lit(total)).alias("end"))


def _range_reader(client, page_size: int, items_key: str, request_of):
    """Read ``[start, end)`` page by page, advancing by the rows actually received."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for sl, start, end in zip(pdf["slice"], pdf["start"], pdf["end"]):
                offset, seq = int(start), 0
                while offset < end:
                    body = client.fetch(request_of(offset, min(page_size, int(end) - offset)))
                    got = len(json.loads(body).get(items_key) or [])
                    if got == 0:
                        break
                    yield pd.DataFrame({"slice": [int(sl)], "seq": [seq], "start": [offset], "body": [body]})
                    offset += got
                    seq += 1

    return read


def _fetch_ranges(plan: DataFrame, client, page_size: int, items_key: str, request_of) -> DataFrame:
    return plan.mapInPandas(_range_reader(client, page_size, items_key, request_of), BODY_SCHEMA)


def _explode_items(bodies: DataFrame, items_key: str, item_schema: T.StructType) -> DataFrame:
    page = T.StructType([T.StructField(items_key, T.ArrayType(item_schema))])
    items = bodies.select(F.explode(F.from_json("body", page)[items_key]).alias("item"))
    return items.select([F.col("item")[f.name].alias(f.name) for f in item_schema.fields])


def read_offset_pages(spark: SparkSession, client, item_schema: T.StructType, landing_root: str,
                      name: str = "pages", page_size: int = 100, items_key: str = "content",
                      total_key: str = "totalFound", max_concurrency: int = 8) -> DataFrame:
    """All rows of an offset-paginated source whose first page reports the total.

    The first page (one request) gives the total; the range is split into contiguous
    slices read in parallel, each advancing by the rows received, since the server may
    return fewer than asked. A slice stops on an empty page. An empty source gives no rows.
    """
    first = json.loads(client.fetch({"offset": 0, "limit": page_size}))
    total = int(first.get(total_key) or 0)
    if total == 0 or not first.get(items_key):
        return spark.createDataFrame([], item_schema)
    bodies = _fetch_ranges(_slice_plan(spark, total, page_size, max_concurrency), client, page_size, items_key,
                           lambda offset, limit: {"offset": offset, "limit": limit})
    replace_table(bodies, landing_root, name)
    return _explode_items(read_table_version(spark, landing_root, name), items_key, item_schema)


def read_numbered_pages(spark: SparkSession, client, item_schema: T.StructType, landing_root: str,
                        name: str = "pages", params: dict | None = None, items_key: str = "items",
                        more_key: str = "hasNextPage", max_concurrency: int = 8) -> DataFrame:
    """All rows of a page-numbered source that only says whether another page follows.

    Pages are requested in waves (page 1 upwards) until a wave holds a page without a
    successor; pages after the first such page are ignored. In a wave ``max_concurrency``
    tasks take turns at the pages, and each stops at a page without a successor. As waves
    double in length, a long source needs few of them. Each wave is landed as it arrives,
    all in one new table, which is read once the last page is in; only the number of the
    last page reaches the driver.
    """
    params = dict(params or {})

    def reader(end: int):
        def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                for first in pdf["page"]:
                    for page in range(int(first), end, max_concurrency):
                        body = client.fetch({**params, "currentPage": page})
                        more = bool(json.loads(body).get(more_key))
                        yield pd.DataFrame({"page": [page], "more": [more], "body": [body]})
                        if not more:
                            break

        return read

    schema = "page long, more boolean, body string"
    landed = f"{landing_root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    last, first_page, turns = None, 1, 1
    while last is None:
        end = first_page + turns * max_concurrency
        firsts = spark.range(first_page, first_page + max_concurrency, numPartitions=max_concurrency)
        fetched = firsts.select(F.col("id").alias("page")).mapInPandas(reader(end), schema)
        wave = f"{landed}/from={first_page}"
        fetched.write.option("maxRecordsPerFile", FILE_PAGES).parquet(wave)
        last = spark.read.schema(schema).parquet(wave).filter(~F.col("more")).agg(F.min("page")).first()[0]
        first_page, turns = end, min(2 * turns, MOST_PAGES)
    bodies = spark.read.schema(schema).parquet(landed).filter(F.col("page") <= last)
    return _explode_items(bodies, items_key, item_schema)


def read_open_data(spark: SparkSession, client, item_schema: T.StructType, landing_root: str,
                   name: str = "rows", select: list[str] | None = None, where: str | None = None,
                   order: str = ROW_ID, max_rows: int | None = None, page_size: int = 1000,
                   max_concurrency: int = 8) -> DataFrame:
    """Every row of an open-data query, read in parallel offset slices.

    A count request comes first. With an explicit ``max_rows`` smaller than the number
    of matches the read fails instead of silently truncating. ``order`` must name a column
    without repeated values: a service may order ties differently from one request to
    the next, and slices would then lose rows.
    """
    select = select or [f.name for f in item_schema.fields]
    base = {"select": select, "where": where, "order": order}
    counted = json.loads(client.fetch({**base, "select": ["count(*)"]}))
    total = int(counted[0]["count"]) if counted else 0
    if max_rows is not None and total > max_rows:
        raise CapExceeded(f"{total} matching rows exceed the cap of {max_rows}")
    if total == 0:
        return spark.createDataFrame([], item_schema)

    def request_of(offset, limit):
        return {**base, "offset": offset, "limit": limit}

    wrapped = _WrapArray(client)
    bodies = _fetch_ranges(_slice_plan(spark, total, page_size, max_concurrency), wrapped, page_size, "rows",
                           request_of)
    replace_table(bodies, landing_root, name)
    return _explode_items(read_table_version(spark, landing_root, name), "rows", item_schema)


class _WrapArray:
    """Presents an open-data response (a bare JSON array) as ``{"rows": [...]}``."""

    def __init__(self, client):
        self.client = client

    def fetch(self, request: dict) -> str:
        return '{"rows": ' + self.client.fetch(request) + "}"
