"""Jobs whose results SQL can state, compared with their DuckDB reference statements."""

import pytest

from entityflow.plans import extract_jobs, link_jobs, record_jobs, record_sql, replica_jobs
from entityflow.streaming import replica_stream
from tests.helpers import assert_same_bag, duckdb_rows

TABLES = ["entity_records", "key_lines", "link_requests", "contact_replica", "contact_changes"]

CASES = {
    "scan_entity": (record_jobs.scan_entity, record_sql.SCAN_ENTITY_SQL),
    "filter_equal": (record_jobs.filter_equal, record_sql.FILTER_EQUAL_SQL),
    "filter_in": (record_jobs.filter_in, record_sql.FILTER_IN_SQL),
    "filter_not_null": (record_jobs.filter_not_null, record_sql.FILTER_NOT_NULL_SQL),
    "filter_last_x_days": (record_jobs.filter_last_x_days, record_sql.FILTER_LAST_X_DAYS_SQL),
    "filter_like": (record_jobs.filter_like, record_sql.FILTER_LIKE_SQL),
    "filter_all": (record_jobs.filter_all, record_sql.FILTER_ALL_SQL),
    "number_rows": (record_jobs.number_records, record_sql.NUMBER_ROWS_SQL),
    "drop_rows": (record_jobs.drop_rows, record_sql.DROP_ROWS_SQL),
    "take_rows": (record_jobs.take_rows, record_sql.TAKE_ROWS_SQL),
    "read_keys": (extract_jobs.read_keys, record_sql.READ_KEYS_SQL),
    "batch_keys": (extract_jobs.batch_keys, record_sql.BATCH_KEYS_SQL),
    "associate": (link_jobs.associate, record_sql.ASSOCIATE_SQL),
    "disassociate": (link_jobs.disassociate, record_sql.DISASSOCIATE_SQL),
    "apply_link_requests": (link_jobs.apply_link_requests, record_sql.APPLY_LINK_REQUESTS_SQL),
    "detect_deleted_records": (replica_jobs.detect_deleted_records, record_sql.DETECT_DELETED_RECORDS_SQL),
    "late_changes": (replica_jobs.late_changes, record_sql.LATE_CHANGES_SQL),
    "version_conflicts": (replica_jobs.version_conflicts, record_sql.VERSION_CONFLICTS_SQL),
    "contact_history": (replica_jobs.contact_history, record_sql.CONTACT_HISTORY_SQL),
    "refresh_replica": (replica_jobs.refresh_replica, record_sql.REFRESH_REPLICA_SQL),
    "stream_replica": (replica_stream.stream_replica, record_sql.STREAM_REPLICA_SQL),
    "retrieve_by_reference": (record_jobs.retrieve_by_reference, record_sql.RETRIEVE_BY_REFERENCE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, name, scale):
    tables = f"{data_root}/{scale}"
    job, sql = CASES[name]
    df = job(spark, tables)
    expected = duckdb_rows(tables, sql, TABLES)
    actual = df.collect()
    assert sorted(df.columns) == sorted(expected[0].keys()) if expected else True
    assert_same_bag(actual, expected, df.columns)
