"""Tables that jobs write besides the rows they return."""

import os

from stridelake.plans import coaching
from tests.conftest import sf_dir


def same_rows(one, other):
    return one.count() == other.count() and one.exceptAll(other).count() == 0


def test_requests_of_unknown_users_are_routed(spark, scratch_dir):
    out = coaching.run_split_known_requests(spark, sf_dir(), scratch_dir)
    missing = spark.read.parquet(os.path.join(scratch_dir, "not_found"))
    assert same_rows(missing, out.where("NOT known").drop("known")) and missing.count() > 0


def test_contexts_are_stored(spark, scratch_dir):
    out = coaching.run_user_context(spark, sf_dir("0.001"), scratch_dir)
    assert same_rows(spark.read.parquet(os.path.join(scratch_dir, "user_context")), out)
