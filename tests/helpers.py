"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

T0 = dt.datetime(2026, 3, 2, 9, 0, 0, tzinfo=dt.timezone.utc)


def lines_df(spark, rows):
    """rows: (line_id, batch_no, value); arrival time inside the batch's 5-second interval."""
    data = [(lid, b, T0 + dt.timedelta(seconds=5 * (b - 1) + 1, microseconds=lid % 1000), v) for lid, b, v in rows]
    return spark.createDataFrame(data, "line_id bigint, batch_no bigint, received_at timestamp, value string")


def envelope(records: dict) -> str:
    return json.dumps({k: {"label": lab, "text": txt} for k, (lab, txt) in records.items()})


def feats_df(spark, rows, n_seq_col=True):
    """rows: (rid, seq, label, {idx: value}) to a featurized table."""
    data = [(rid, seq, lab, [(int(i), float(v)) for i, v in sorted(vec.items())]) for rid, seq, lab, vec in rows]
    df = spark.createDataFrame(data, "_rid bigint, seq bigint, label bigint, features array<struct<idx:int,value:double>>")
    return df.withColumn("batch_no", F.col("seq")).withColumn("ord", F.col("_rid"))


def plan_lines(df):
    """Number of lines in the optimized plan of ``df``."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("\n")
