"""The cleaned event table is laid out so event-type filters prune folders."""

from __future__ import annotations

from pyspark.sql import functions as F

from offerlens import schemas
from offerlens.functions.cleaning import COMPLETED
from offerlens.plans import ingest, profiling
from offerlens.sources import tables


def test_event_filter_becomes_partition_filter(spark, sf0001):
    events = ingest.run_clean_events(spark, sf0001, ingest.paths_for(spark, sf0001))
    assert events.columns == [f.name for f in schemas.CLEAN_EVENTS.fields]
    completions = events.where(F.col("event") == COMPLETED).select("account_id")
    plan = completions._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event" in plan
    direct = ingest.clean_events(tables.read_offer_events(spark, sf0001))
    assert completions.count() == direct.where(F.col("event") == COMPLETED).count()


def test_reports_read_only_the_columns_they_need(spark, sf0001):
    plan = profiling.amount_histogram_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert sf0001 in plan and "amount" in plan
    assert "reward" not in plan.split("ReadSchema")[1]
