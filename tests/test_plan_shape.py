"""Plan shape of the batch jobs: no row-at-a-time or Arrow Python evaluation, and
no window without a partition key (that would pull every row into one task)."""

import inspect
import json

import pytest

from stridelake.plans import  quality

# Jobs that call a model, write files or run streams are planned around their side effects.
SKIP = {"run_weekly_reports", "run_generate_plans", "run_train_workout_policy"}


def unpartitioned_windows(df) -> int:
    nodes = json.loads(df._jdf.queryExecution().sparkPlan().toJSON())
    return sum(1 for n in nodes if n.get("class", "").endswith(".WindowExec") and not n.get("partitionSpec"))


def test_check_sees_unpartitioned_windows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(5)
    assert unpartitioned_windows(df.withColumn("r", F.row_number().over(Window.orderBy("id")))) == 1
    assert unpartitioned_windows(df.withColumn("r", F.row_number().over(Window.partitionBy("id").orderBy("id")))) == 0
