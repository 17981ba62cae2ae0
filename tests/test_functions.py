"""Column functions: offset text, event ids, images, row keys."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tidelog.functions import format_offset, normalize_image, offset_status, parse_offset, row_key
from tidelog.functions.images import row_image

UTC = dt.timezone.utc


def test_parse_offset_accepts_rfc3339_and_zones(spark):
    df = spark.createDataFrame([(t,) for t in [
        "2024-03-11T18:33:24Z", "2024-03-11T18:33:24.5Z", "2024-03-11T20:33:24+02:00",
        "2024-03-11T18:33:24.123456789Z", "", "junk", None, "2024-03-11 18:33:24Z", "2024-03-11T18:33:24"]], "t string")
    got = [r[0] for r in df.select(F.unix_micros(parse_offset("t"))).collect()]
    base = int(dt.datetime(2024, 3, 11, 18, 33, 24, tzinfo=UTC).timestamp()) * 1_000_000
    assert got == [base, base + 500_000, base, base + 123_456, None, None, None, None, None]


def test_offset_status(spark):
    df = spark.createDataFrame([("2024-03-11T18:33:24Z",), ("",), ("junk",), (None,)], "t string")
    assert [r[0] for r in df.select(offset_status("t")).collect()] == ["valid", "empty", "invalid", "empty"]


def test_format_offset_trims_zeros(spark):
    df = spark.createDataFrame([(x,) for x in ["2024-01-15 07:08:41.560970", "2024-01-15 07:08:41", "2024-01-15 07:08:00.5"]],
                               "t string").select(F.col("t").cast("timestamp").alias("t"))
    assert [r[0] for r in df.select(format_offset("t")).collect()] == [
        "2024-01-15T07:08:41.56097Z", "2024-01-15T07:08:41Z", "2024-01-15T07:08:00.5Z"]


def test_normalize_image(spark):
    df = spark.createDataFrame([(x,) for x in [None, "", "null", "{}", " null", '{"a":1}']], "i string")
    assert [r[0] for r in df.select(normalize_image("i")).collect()] == [None, None, None, "{}", " null", '{"a":1}']


def test_row_key_prefers_after_image(spark):
    df = spark.createDataFrame([('{"id":1}', '{"id":2}'), (None, '{"id":3}'), ('{"x":1}', None), ('{"id":"z"}', None)],
                               "after_data string, before_data string")
    assert [r[0] for r in df.select(row_key()).collect()] == [1, 3, None, None]


def test_row_image_keeps_nulls_and_types(spark):
    df = spark.createDataFrame(
        [(1, None, [], {"city": None}, dt.datetime(2024, 3, 1, 0, 0, 0, 500000))],
        "id bigint, note string, tags array<string>, shipping struct<city:string>, updated_at timestamp")
    img = json.loads(df.select(row_image(df)).first()[0])
    assert img == {"id": 1, "note": None, "tags": [], "shipping": {"city": None},
                   "updated_at": "2024-03-01T00:00:00.500000Z"}
