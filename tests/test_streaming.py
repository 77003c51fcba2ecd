"""Streaming jobs over tables landed as many files: end state, restart, arrival order."""

import os

import pyarrow.parquet as pq
import pytest

from entityflow.plans import record_sql
from entityflow.sources.metadata import Catalog
from entityflow.sources.tables import read_table
from entityflow.streaming import replica_stream
from tests.helpers import as_bag, duckdb_rows


def _land_in_files(src: str, dst_dir: str, key: str, order=None, upto=None):
    """Copy a landed table into a folder with one file per distinct ``key`` value."""
    table = pq.read_table(src)
    values = sorted(set(table.column(key).to_pylist()), key=lambda v: (v is None, v))
    if order == "reversed":
        values = values[::-1]
    os.makedirs(dst_dir, exist_ok=True)
    for i, v in enumerate(values[:upto] if upto else values):
        import pyarrow.compute as pc

        part = table.filter(pc.is_null(table.column(key)) if v is None else pc.equal(table.column(key), v))
        pq.write_table(part, f"{dst_dir}/part-{i:05d}.parquet")
    return values


def _stage(data_root, scratch, names):
    src = f"{data_root}/sf0.01"
    for n in names:
        os.symlink(f"{src}/{n}.parquet", f"{scratch}/{n}.parquet")
    return src


def _committed(scratch):
    return len([n for n in os.listdir(f"{scratch}/run/_committed") if not n.startswith(".")])


def _replica_columns_without_id(rows):
    return [{k: v for k, v in r.asDict().items() if k != "auto_id"} for r in rows]


@pytest.mark.parametrize("order", ["forward", "reversed"])
def test_stream_replica_over_many_files_matches_batch_statement(spark, data_root, scratch, order):
    src = _stage(data_root, scratch, ["contact_replica", "key_lines", "org_metadata"])
    _land_in_files(f"{src}/contact_changes.parquet", f"{scratch}/contact_changes.parquet", "change_file", order)
    out = replica_stream.stream_replica(spark, scratch, target=f"{scratch}/run", max_files_per_trigger=4)
    expected = duckdb_rows(src, record_sql.STREAM_REPLICA_SQL, ["contact_replica", "contact_changes"])
    rows = out.collect()
    assert as_bag(_replica_columns_without_id(rows)) == as_bag(
        [{k: v for k, v in e.items() if k != "auto_id"} for e in expected]
    )
    # identities: kept for loaded contacts, new and distinct above the loaded maximum otherwise
    loaded = {}
    for r in read_table(spark, src, "contact_replica").collect():
        loaded[r.contactid] = max(loaded.get(r.contactid, r.auto_id), r.auto_id)
    top = max(loaded.values())
    ids = [r.auto_id for r in rows]
    assert len(ids) == len(set(ids))
    for r in rows:
        assert r.auto_id == loaded[r.contactid] if r.contactid in loaded else r.auto_id > top


def test_stream_replica_resumes_after_stop(spark, data_root, scratch):
    src = _stage(data_root, scratch, ["contact_replica", "key_lines", "org_metadata"])
    files = f"{scratch}/contact_changes.parquet"
    values = _land_in_files(f"{src}/contact_changes.parquet", files, "change_file", upto=3)
    replica_stream.stream_replica(spark, scratch, target=f"{scratch}/run", max_files_per_trigger=1)
    first_batches = _committed(scratch)
    _land_in_files(f"{src}/contact_changes.parquet", files, "change_file")
    resumed = replica_stream.stream_replica(spark, scratch, target=f"{scratch}/run", max_files_per_trigger=1).collect()
    assert _committed(scratch) == len(values)
    assert first_batches == 3
    expected = duckdb_rows(src, record_sql.STREAM_REPLICA_SQL, ["contact_replica", "contact_changes"])
    assert as_bag(_replica_columns_without_id(resumed)) == as_bag(
        [{k: v for k, v in e.items() if k != "auto_id"} for e in expected]
    )
