"""Published snapshot messages decode back to the daily rows."""

import json
import os

from pyspark.sql import functions as F

from candlewick.plans.snapshots import snapshot_messages, snapshot_publish
from tests.conftest import data_dir

COLUMNS = ["place", "name", "symbol", "price", "volume", "top_tier_volume", "market_cap",
           "percentage_change"]


def test_messages_decode_to_daily_rows(spark):
    folder = data_dir("odd")
    daily = spark.read.parquet(os.path.join(folder, "daily_quotes.parquet"))
    expected = [(r.timestamp.strftime("%Y-%m-%d %H:%M:%S.%f"), *[r[c] for c in COLUMNS])
                for r in daily.where(F.col("timestamp").isNotNull()).collect()]
    got = []
    for message in snapshot_messages(spark, folder).collect():
        doc = json.loads(message.value)
        assert doc["timestamp"] == message.timestamp.strftime("%Y-%m-%d %H:%M:%S.%f")
        places = [q["place"] for q in doc["data"]]
        present = [p for p in places if p is not None]
        assert present == sorted(present) and places[:len(present)] == present
        for quote in doc["data"]:
            assert set(quote) == set(COLUMNS)
            got.append((doc["timestamp"], *[quote[c] for c in COLUMNS]))
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_publish_writes_one_line_per_snapshot(spark):
    folder = data_dir("sf0.001")
    published = snapshot_publish(spark, folder)
    assert published.count() == spark.read.parquet(
        os.path.join(folder, "daily_quotes.parquet")).select("timestamp").dropna().distinct().count()
