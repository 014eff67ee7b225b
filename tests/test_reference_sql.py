"""Every query that SQL can state, compared with its reference SQL on DuckDB."""

from __future__ import annotations

import os

import pytest

from keygraph.plans import call_jobs, config_jobs, cost_jobs, lock_jobs
from keygraph.streaming import config_streams
from tests.compare import assert_same, duck

CASES = {
    "action_ref_to_int": (cost_jobs.action_ref_to_int, cost_jobs.STRICT_INT_READ_SQL),
    "action_ref_to_long": (cost_jobs.action_ref_to_long, cost_jobs.STRICT_LONG_READ_SQL),
    "cost_text_to_decimal": (cost_jobs.cost_text_to_decimal, cost_jobs.EXACT_DECIMAL_READ_SQL),
    "legacy_code_to_int": (cost_jobs.legacy_code_to_int, cost_jobs.WRAPPED_INT_READ_SQL),
    "cost_nodes_typed": (cost_jobs.cost_nodes_typed, cost_jobs.TYPED_NODES_SQL),
    "cost_nodes_load_job": (cost_jobs.cost_nodes_load_job, cost_jobs.UNREADABLE_VALUES_SQL),
    "cost_graph_validate": (cost_jobs.cost_graph_validate, cost_jobs.GRAPH_PROBLEMS_SQL),
    "cost_graph_vertices": (cost_jobs.cost_graph_vertices, cost_jobs.GRAPH_VERTICES_SQL),
    "cost_endpoints": (cost_jobs.cost_endpoints, cost_jobs.ENDPOINTS_SQL),
    "cost_in_degrees": (cost_jobs.cost_in_degrees, cost_jobs.IN_DEGREES_SQL),
    "cost_out_degrees": (cost_jobs.cost_out_degrees, cost_jobs.OUT_DEGREES_SQL),
    "cost_degrees": (cost_jobs.cost_degrees, cost_jobs.DEGREES_SQL),
    "cost_sources": (cost_jobs.cost_sources, cost_jobs.SOURCES_SQL),
    "cost_triplets": (cost_jobs.cost_triplets, cost_jobs.TRIPLETS_SQL),
    "cost_drop_isolated": (cost_jobs.cost_drop_isolated, cost_jobs.LINKED_NODES_SQL),
    "cost_inflow_one_round": (cost_jobs.cost_inflow_one_round, cost_jobs.ONE_ROUND_INFLOW_SQL),
    "cost_rollup_conserving_job": (cost_jobs.cost_rollup_conserving_job, cost_jobs.CONSERVING_TOTALS_SQL),
    "cost_rollup_by_kind": (cost_jobs.cost_rollup_by_kind, cost_jobs.COST_BY_KIND_SQL),
    "call_degrees": (call_jobs.call_degrees, call_jobs.CALL_DEGREES_SQL),
    "call_scc_labels": (call_jobs.call_scc_labels, call_jobs.SCC_LABELS_SQL),
    "call_component_members": (call_jobs.call_component_members, call_jobs.SCC_MEMBERS_SQL),
    "call_component_edges": (call_jobs.call_component_edges, call_jobs.SCC_EDGES_SQL),
    "call_min_ancestor_label": (call_jobs.call_min_ancestor_label, call_jobs.MIN_ANCESTOR_SQL),
    "call_paths_three": (call_jobs.call_paths_three, call_jobs.THREE_LINK_PATHS_SQL),
    "call_order_job": (call_jobs.call_order_job, call_jobs.RELEASE_ORDER_SQL),
    "call_graph_without_hubs": (call_jobs.call_graph_without_hubs, call_jobs.HUB_FREE_LINKS_SQL),
    "call_cycle_job": (call_jobs.call_cycle_job, call_jobs.SIMPLE_CYCLES_SQL),
    "call_cycle_members": (call_jobs.call_cycle_members, call_jobs.CYCLE_MEMBERS_SQL),
    "config_log_clean": (config_jobs.config_log_clean, config_jobs.CLEAN_LOG_SQL),
    "config_change_feed": (config_jobs.config_change_feed, config_jobs.CHANGE_FEED_SQL),
    "config_versions": (config_jobs.config_versions, config_jobs.VERSIONS_SQL),
    "config_latest_state": (config_jobs.config_latest_state, config_jobs.LATEST_STATE_SQL),
    "config_latest_state_as_of": (config_jobs.config_latest_state_as_of, config_jobs.LATEST_STATE_AT_MIDDLE_SQL),
    "config_scope": (config_jobs.config_scope, config_jobs.TENANT_SCOPE_SQL),
    "config_split_keys": (config_jobs.config_split_keys, config_jobs.KEY_PARTS_SQL),
    "config_list_children": (config_jobs.config_list_children, config_jobs.CHILDREN_SQL),
    "config_lookup": (config_jobs.config_lookup, config_jobs.SNAPSHOT_LOOKUP_SQL),
    "config_insert_if_absent": (config_jobs.config_insert_if_absent, config_jobs.SEEDED_SNAPSHOT_SQL),
    "config_state_drift": (config_jobs.config_state_drift, config_jobs.DRIFT_SQL),
    "config_repeat_writes": (config_jobs.config_repeat_writes, config_jobs.REPEATED_VALUES_SQL),
    "config_first_writer": (config_jobs.config_first_writer, config_jobs.FIRST_WRITERS_SQL),
    "config_hot_paths": (config_jobs.config_hot_paths, config_jobs.WRITE_LOAD_SQL),
    "config_rebuild_state_job": (config_jobs.config_rebuild_state_job, config_jobs.IMPLIED_STORE_SQL),
    "config_apply_updates_job": (config_jobs.config_apply_updates_job, config_jobs.ONE_BATCH_MERGE_SQL),
    "config_rollback_job": (config_jobs.config_rollback_job, config_jobs.ROLLBACK_SQL),
    "config_watch_keys_job": (config_streams.config_watch_keys_job, config_jobs.FIRST_AND_NEW_VALUES_SQL),
    "config_watch_job": (config_streams.config_watch_job, config_jobs.WATCHED_KEY_EVENTS_SQL),
    "config_watch_scoped_stream": (config_streams.config_watch_scoped_stream, config_jobs.SCOPED_EVENTS_SQL),
    "config_watch_snapshot_keys": (config_streams.config_watch_snapshot_keys, config_jobs.LISTED_KEYS_EVENTS_SQL),
    "config_state_stream_job": (config_streams.config_state_stream_job, config_jobs.TOMBSTONE_STATE_SQL),
    "config_feed_stream_job": (config_streams.config_feed_stream_job, config_jobs.CHANGE_FEED_SQL),
    "lock_first_claim": (lock_jobs.lock_first_claim, lock_jobs.FIRST_CLAIMS_SQL),
    "lock_deadlock_job": (lock_jobs.lock_deadlock_job, lock_jobs.DEADLOCKS_SQL),
    "lock_hold_report": (lock_jobs.lock_hold_report, lock_jobs.HOLD_REPORT_SQL),
    "lock_wait_report": (lock_jobs.lock_wait_report, lock_jobs.WAIT_REPORT_SQL),
    "lock_overlap_check": (lock_jobs.lock_overlap_check, lock_jobs.OVERLAPPING_HOLDS_SQL),
    "lock_queue_job": (lock_jobs.lock_queue_job, lock_jobs.QUEUE_SQL),
    "lock_queue_positions_leases": (lock_jobs.lock_queue_positions_leases, lock_jobs.SEMAPHORE_QUEUE_SQL),
    "lock_stress_report_job": (lock_jobs.lock_stress_report_job, lock_jobs.STRESS_REPORT_SQL),
    "span_ranking": (lock_jobs.span_ranking, lock_jobs.SPAN_RANKING_SQL),
    "run_makespan": (lock_jobs.run_makespan, lock_jobs.RUN_MAKESPAN_SQL),
    "worker_busy_time": (lock_jobs.worker_busy_time, lock_jobs.WORKER_BUSY_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, con, name):
    query, sql = CASES[name]
    assert_same(query(spark, folder), con, sql)
