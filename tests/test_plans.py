"""Physical plan checks: pruning, pushdown, layout reuse and no Python in batch jobs."""

import os

from conftest import data_root
from skytrail.plans import jobs


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_prune_to_the_day_partition(spark):
    folder = os.path.join(data_root(), "sf0.001")
    for job in (jobs.top_flight_paths, jobs.positions_for_day, jobs.traffic_by_day):
        text = plan_of(job(spark, folder))
        if job is not jobs.traffic_by_day:
            assert "PartitionFilters: [isnotnull(DMG" in text, job.__name__
        assert "Python" not in text and "ArrowEval" not in text


def test_low_segments_read_one_day_without_a_checkpoint(spark):
    from pyspark.sql import functions as F

    from skytrail.operators import tracks
    from skytrail.plans import warehouse

    folder = os.path.join(data_root(), "sf0.001")
    facts = warehouse.flat_facts(spark, folder)
    text = tracks.day_rows(facts, "2026-05-12")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(DMG" in text
    plan = plan_of(jobs.low_altitude_segments(spark, folder))
    assert "Scan ExistingRDD" not in plan and plan.count("FileScan") == plan.count("PartitionFilters: [isnotnull(DMG")


def test_scan_reads_only_needed_columns(spark):
    folder = os.path.join(data_root(), "sf0.001")
    text = plan_of(jobs.top_flight_paths(spark, folder))
    scan = [line for line in text.splitlines() if "transponder_batches[" in line][0]
    assert "CS" not in scan.split("ReadSchema")[-1] and "FID" not in scan.split("ReadSchema")[-1]


def test_sessions_shuffle_messages_once(spark):
    folder = os.path.join(data_root(), "sf0.001")
    text = plan_of(jobs.flat_sessions_replay(spark, folder)).split("== Initial Plan ==")[0]
    # Time spans are found among the few columns that tell them; only one shuffle carries whole messages.
    assert "Scan ExistingRDD" not in text and "Python" not in text
    assert sum("Squawk" in line or "Sq#" in line for line in text.splitlines() if "Exchange hashpartitioning" in line) <= 1


def test_summaries_shuffle_no_message_text(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = jobs.session_summary(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    above = [line for line in plan.split("inline(")[0].splitlines() if "Generate" not in line]
    assert "Join" in "".join(above) and not any("VR#" in line or "GS#" in line for line in above)


def test_top_paths_sort_only_chosen_points(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = jobs.top_flight_paths(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    # The points are collected above the join with the chosen paths, which counts only.
    assert plan.index("collect_list") < plan.index("GlobalLimit 100", plan.index("collect_list"))


def test_nested_paths_need_no_shuffle_of_children(spark):
    folder = os.path.join(data_root(), "sf0.001")
    text = plan_of(jobs.top_flight_paths_nested(spark, folder))
    assert "PartitionFilters: [isnotnull(window_date" in text
    assert "BroadcastExchange" in text


def test_reports_over_the_flat_table_leave_the_nested_one_unbuilt(spark):
    from skytrail.plans import warehouse

    # Another spelling of the folder, so that no other test has built its tables.
    folder = os.path.join(data_root(), "sf0.001", ".")
    jobs.operator_activity(spark, folder).collect()
    assert set(warehouse._built[(spark.sparkContext.applicationId, folder)]) == {"flat", "registry"}
    assert warehouse.nested_facts(spark, folder).count() > 0


def test_reclustering_builds_the_flat_table_only(spark):
    from skytrail.plans import warehouse

    folder = os.path.join(data_root(), "sf0.001", ".", ".")
    jobs.recluster_day(spark, folder).collect()
    assert set(warehouse._built[(spark.sparkContext.applicationId, folder)]) == {"flat"}
