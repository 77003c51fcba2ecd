import pytest

from entityflow.sources import pages as P
from entityflow.sources.metadata import Catalog
from entityflow.sources.tables import read_table
from tests import xml_reference as ref
from tests.helpers import assert_same_bag


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landed(request, spark, data_root):
    root = f"{data_root}/{request.param}"
    catalog = Catalog.build(read_table(spark, root, "org_metadata"))
    pages = read_table(spark, root, "response_pages")
    return catalog, pages, [r.asDict() for r in pages.collect()]


def test_route_faults_match_reference(landed):
    _, pages, rows = landed
    expected = [
        dict(message_id=r["message_id"], status=s, error_code=c, message=m)
        for r in rows
        for s, c, m in [ref.route_page(r["xml"], r["http_status"])]
    ]
    actual = P.route_faults(pages).select("message_id", "status", "error_code", "message").collect()
    assert_same_bag(actual, expected)


def test_decode_pages_match_reference(landed):
    catalog, pages, rows = landed
    pks = {(r.org, r.entity): r.primary_id for r in catalog.entities.collect()}
    expected = ref.decode_pages(rows, pks)
    actual = P.decode_pages(pages, catalog.entities).collect()
    assert len(actual) == len(expected)
    assert_same_bag(actual, expected)


def test_single_pass_staging_equals_decode_and_routing(landed):
    catalog, pages, _ = landed
    staged = P.decode_with_quarantine(pages, catalog.entities).cache()
    record_cols = ["org", "entity", "shard", "page_no", "position", "record_id", "attrs", "formatted"]
    assert_same_bag(
        staged.where("status = 'ok'").select(*record_cols).collect(),
        [r.asDict() for r in P.decode_pages(pages, catalog.entities).select(*record_cols).collect()],
    )
    route_cols = ["message_id", "status", "error_code", "message"]
    assert_same_bag(
        staged.where("status != 'ok'").select(*route_cols).collect(),
        [r.asDict() for r in P.route_faults(pages).where("status != 'ok'").select(*route_cols).collect()],
    )
    assert staged.where("status != 'ok' and record_id is not null").count() == 0


# Made up for the test: documents with something beside or inside their root.
ROOTS = {
    "<a/><b/>": "malformed", "<a/><a/>": "malformed", "<a/>text": "malformed", "text": "malformed", " ": "malformed", "<a><b></a>": "malformed",
    "<a>x</a><!-- behind -->": "wrong_shape", "<a><a>inside</a></a>": "wrong_shape", "<!-- before --><a/>\n": "wrong_shape",
    "<?xml version='1.0'?><!DOCTYPE html><html/>": "wrong_shape",
}


def test_a_page_has_one_root(spark):
    pages = spark.createDataFrame([("o", "e", 1, 1, 200, None, x, x) for x in ROOTS], "org string, entity string, shard bigint, page_no int, http_status int, fetched_at timestamp, message_id string, xml string")
    routed = P.route_faults(pages)
    assert {r.message_id: r.status for r in routed.collect()} == ROOTS
    assert "Exchange" not in routed._jdf.queryExecution().executedPlan().toString()
