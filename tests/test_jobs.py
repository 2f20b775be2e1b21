"""Tests that every job with a reference SQL query produces the same result as that query."""

import pytest

from queuecast.jobs import (
    audits,
    basics,
    batching,
    failures,
    guarantees,
    limits,
    outbox,
    planning,
    records,
    recovery,
    routes,
)
from tests.support import simulate_large_tables, assert_matches_sql

# These jobs use a separate code path for large groups or large joins.
SCALE_DEPENDENT_JOBS = {
    basics.publish_conversations: basics.CONVERSATION_ORDER_SQL,
    batching.send_shards_in_batches: batching.BATCHED_ENTRIES_SQL,
    batching.send_shards_in_parallel: batching.SHARD_RECEIPTS_SQL,
    batching.send_byte_bounded_requests: batching.BYTE_BOUNDED_REQUESTS_SQL,
    batching.publish_groups_in_creation_order: batching.CREATION_ORDER_SQL,
    failures.summarise_rejections: failures.REJECTION_REASONS_SQL,
    failures.stop_at_null: failures.FIRST_NULLS_SQL,
    failures.retry_after_outage: failures.COPIES_AFTER_RETRY_SQL,
    guarantees.publish_over_failing_connections: guarantees.SENDER_ACCOUNTS_SQL,
    guarantees.archive_delivered: guarantees.ARCHIVED_MESSAGES_SQL,
    guarantees.relay_outbox: guarantees.RELAYED_MESSAGES_SQL,
    guarantees.publish_holding_back: guarantees.HELD_MESSAGES_SQL,
    routes.publish_all_routes: routes.ROUTE_OUTCOMES_SQL,
    records.publish_orders_with_lines: records.ORDER_MESSAGES_SQL,
    limits.halve_refused_requests: limits.SPLIT_REQUESTS_SQL,
    planning.preflight_batch_sizes: planning.BATCH_SIZE_COMPARISON_SQL,
    planning.preflight_fifo_collisions: planning.CONTENT_COLLISIONS_SQL,
    audits.fifo_order_audit: audits.OVERTAKEN_MESSAGES_SQL,
    audits.resend_chain_roots: audits.RESEND_FAMILIES_SQL,
    audits.misrouted_tasks: audits.MISROUTED_TASKS_SQL,
}
JOBS = SCALE_DEPENDENT_JOBS | {
    basics.write_to_queue: basics.BODIES_SQL,
    basics.publish_overlapping: basics.BODIES_SQL,
    basics.publish_documents: basics.DOCUMENT_DIGESTS_SQL,
    basics.publish_tagged_events: basics.EVENT_TAGS_SQL,
    outbox.publish_fifo_groups: outbox.GROUPED_MESSAGES_SQL,
    outbox.publish_with_attributes: outbox.RECEIVED_ATTRIBUTES_SQL,
    outbox.publish_full_messages: outbox.FULL_MESSAGES_SQL,
    outbox.append_only_writes: outbox.APPENDED_TOTALS_SQL,
    outbox.publish_with_stable_dedup_ids: outbox.DEDUP_ID_OFFERS_SQL,
    batching.send_files_with_short_tail: batching.FILE_REQUESTS_SQL,
    failures.stop_at_rejected_message: failures.OFFERS_UNTIL_REJECTION_SQL,
    failures.stop_at_refused_request: failures.REFUSED_REQUESTS_SQL,
    failures.exhaust_retries: failures.EXHAUSTED_RETRIES_SQL,
    guarantees.verify_closed_loads: guarantees.LOAD_VERDICTS_SQL,
    routes.route_by_queue_name: routes.NAMED_QUEUES_SQL,
    routes.route_across_accounts: routes.ACCOUNT_ROUTES_SQL,
    routes.route_by_region: routes.REGION_ROUTES_SQL,
    routes.route_through_endpoint: routes.ENDPOINT_ROUTES_SQL,
    routes.route_with_service_option: routes.SERVICE_ROUTES_SQL,
    routes.route_with_batch_size_option: routes.BATCH_SIZE_ROUTES_SQL,
    records.publish_typed_records: records.RECORD_TEXTS_SQL,
    records.publish_changed_records: records.CHANGED_RECORDS_SQL,
    limits.publish_with_dead_letters: limits.VALIDATION_RESULTS_SQL,
    limits.publish_large_by_pointer: limits.OFFLOADED_PAYLOADS_SQL,
    recovery.resume_unsent: recovery.UNSENT_MESSAGES_SQL,
    recovery.redrive_rejected: recovery.REDRIVE_ACTIONS_SQL,
    recovery.retry_until_drained: recovery.DRAINED_MESSAGES_SQL,
    audits.load_delivery_ledger: audits.DELIVERY_STATES_SQL,
    audits.reconcile_deliveries: audits.RECONCILIATION_SQL,
    audits.retry_cost: audits.RETRY_COST_SQL,
    audits.poison_messages: audits.POISON_MESSAGES_SQL,
    audits.error_report: audits.FAILED_SENDS_SQL,
    audits.hourly_backlog: audits.HOURLY_BACKLOG_SQL,
    audits.peak_rates: audits.PEAK_RATES_SQL,
}


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, request, job, tables):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, input_dir), input_dir, JOBS[job])


@pytest.mark.parametrize("job", SCALE_DEPENDENT_JOBS)
def test_job_matches_reference_sql_with_segmented_groups_and_broadcast_disabled(
    spark, awkward_dir, job
):
    with simulate_large_tables(spark, leg_rows=64):
        assert_matches_sql(job(spark, awkward_dir), awkward_dir, JOBS[job])
