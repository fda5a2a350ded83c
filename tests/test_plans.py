"""Physical plan shape: one JSON parse, a split top-1 for dedup, pruned scans, no Python."""

from ledgerflow.operators.messages import parse_messages
from ledgerflow.operators.staging import dedup_transactions
from ledgerflow.plans.activity import hourly_chain_activity, large_transfers
from ledgerflow.plans.producer import normalized_from_responses
from ledgerflow.sources.tables import read_table, scan_raw_transactions


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_payload_parsed_once(spark, sf001):
    df = parse_messages(read_table(spark, sf001, "topic_messages")).filter("accepted")
    assert plan(df).count("from_json") == 1


def test_dedup_limits_before_shuffle(spark, sf001):
    text = dedup_transactions(scan_raw_transactions(spark, sf001))._jdf.queryExecution().sparkPlan().toString()
    assert text.count("WindowGroupLimit") == 2


def test_report_scan_reads_only_needed_columns(spark, sf001):
    import re

    from ledgerflow.plans.monitoring import reorg_conflicts
    text = plan(reorg_conflicts(scan_raw_transactions(spark, sf001)))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["block_number", "chain", "tx_hash"]
    assert "IsNotNull(block_number)" in text


def test_staged_report_keeps_one_dedup_shuffle(spark, sf001):
    text = plan(hourly_chain_activity(dedup_transactions(scan_raw_transactions(spark, sf001))))
    assert text.count("hashpartitioning(tx_hash") == 1


def test_staged_reports_leave_calldata_unread(spark, sf001):
    from ledgerflow import jobs
    for job in (jobs.hourly_chain_activity, jobs.address_activity, jobs.fee_by_receiver, jobs.late_arrivals):
        assert "input_data" not in plan(job(spark, sf001))


def test_normalisation_has_no_python(spark, sf001):
    text = plan(normalized_from_responses(read_table(spark, sf001, "block_responses")))
    assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text


def test_rank_reads_range_partitions_once(spark, sf001):
    # The range-partitioned rows are checkpointed, so both uses read the same partitions
    # and no second sampling of range bounds appears in the plan.
    text = plan(large_transfers(dedup_transactions(scan_raw_transactions(spark, sf001)), min_eth=0.0))
    assert "ExistingRDD" in text and "rangepartitioning" not in text.lower()


def test_top_k_limits_before_shuffle(spark, sf001):
    from ledgerflow.plans.activity import top_receivers
    text = top_receivers(dedup_transactions(scan_raw_transactions(spark, sf001)))._jdf \
        .queryExecution().sparkPlan().toString()
    assert "row_number(), 10, Partial" in text and "row_number(), 10, Final" in text
