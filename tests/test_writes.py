"""Write requests settled after retries."""

import datetime as dt
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from entityflow.plans import extract_jobs
from entityflow.sources import pages
from tests import xml_reference as x
from tests.helpers import assert_same_bag


def _judge(r):
    root = x.parse(r["xml"])
    status, code, message = x.route_page(r["xml"], r["http_status"])
    out = dict(status=status, error_code=code, message=message, response_name=None, created_id=None, settled_at=r["received_at"])
    if status == "wrong_shape":
        header, result = x.child(root, "Header"), x.child(x.child(x.child(root, "Body"), "ExecuteResponse"), "ExecuteResult")
        if x.child(header, "Action") is not None and x.child(header, "RelatesTo") is not None and x.child(result, "ResponseName") is not None:
            out |= dict(status="ok", response_name=x.text(result, "ResponseName"))
            for kv in x.children(x.child(result, "Results"), "KeyValuePairOfstringanyType"):
                if x.text(kv, "key") == "id":
                    out["created_id"] = x.child(kv, "value").text or ""
    return out


def settled(rows):
    by_message = defaultdict(dict)
    for r in rows:
        by_message[r["message_id"]][r["received_at"]] = _judge(r)
    for message_id, responses in by_message.items():
        latest = max(responses, key=lambda t: (responses[t]["status"] == "ok", t))
        yield dict(message_id=message_id, attempts=len(responses), **responses[latest])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landed_responses(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    expected = list(settled(pq.read_table(f"{tables}/execute_responses.parquet").to_pylist()))
    assert {e["status"] for e in expected} >= {"ok", "fault"} and any(e["attempts"] > 1 for e in expected)
    assert_same_bag(extract_jobs.settle_writes(spark, tables).collect(), expected)


# Made up for the test: one message answered again and again, in any order.
OK = """<s:Envelope xmlns:s="e"><s:Header><Action>a</Action><RelatesTo>m</RelatesTo></s:Header><s:Body><ExecuteResponse><ExecuteResult>
<ResponseName>Create</ResponseName><Results><KeyValuePairOfstringanyType><key>id</key><value>{}</value></KeyValuePairOfstringanyType></Results>
</ExecuteResult></ExecuteResponse></s:Body></s:Envelope>"""
FAULT = "<Envelope><Body><Fault><Reason><Text> late </Text></Reason></Fault></Body></Envelope>"


def test_success_stands_whatever_comes_later(spark):
    at = [dt.datetime(2026, 7, 1, 12, m, tzinfo=dt.timezone.utc) for m in range(6)]
    rows = [("a", 500, at[0], FAULT), ("a", 200, at[1], OK.format("one")), ("a", 200, at[2], OK.format("two")), ("a", 200, at[3], FAULT), ("a", 200, at[3], FAULT)]
    rows += [("b", 503, at[4], "<html><p>busy</p></html>"), ("b", 200, at[2], ""), ("c", 200, at[0], FAULT), ("c", 200, at[5], "<Envelope><Body>")]
    random.Random(3).shuffle(rows)
    got = {r.message_id: r for r in pages.settle_writes(spark.createDataFrame(rows, "message_id string, http_status int, received_at timestamp, xml string")).collect()}
    assert got["a"][1:7] == (4, "ok", "Create", "two", None, None)
    assert got["b"][1:7] == (2, "http_error", None, None, 503, None)
    assert got["c"][1:7] == (2, "malformed", None, None, None, None)
