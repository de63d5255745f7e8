"""Reading history files from storage, and the time labels."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from candlewick.functions import second_label


def _write(folder, name, document):
    with open(os.path.join(folder, name), "w") as handle:
        json.dump(document, handle, indent=4)


def test_second_label_cuts_fractions(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 5, 12, 0, 59, 999999,
                                             tzinfo=dt.timezone.utc),)], "t timestamp")
    assert df.select(second_label("t")).first()[0] == "2024-03-05 12:00:59"
    assert df.select(F.lit(None).cast("timestamp").alias("t")).select(
        second_label("t")).first()[0] is None
