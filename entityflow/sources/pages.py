"""Landed service responses: fault routing, page decoding and write-result decoding.

Every response body is parsed once, on the executors, with ``from_xml``. Pages are
classified (ok, fault, HTTP error, malformed, wrong shape); ok pages are reduced to
one fetch per (org, entity, shard, page_no) and exploded into one row per record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from entityflow.functions.values import classify_value, keyed_map, pairs_to_map
from entityflow.session import cut_lineage
from entityflow.functions.xml import document, parse_xml, strip_ws, well_formed, with_parsed, xml_bool


def _s(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


#: A decoded ``value`` element: typed text with ``i:type``/``i:nil``, a reference, or an option.
VALUE_SCHEMA = StructType(_s("_VALUE", "_type", "_nil", "Id", "LogicalName", "Value"))
_KV_ANY = StructType([StructField("key", StringType()), StructField("value", VALUE_SCHEMA)])
_KV_STR = StructType(_s("key", "value"))
_ENTITY = StructType(
    [
        StructField("Attributes", StructType([StructField("KeyValuePairOfstringanyType", ArrayType(_KV_ANY))])),
        StructField(
            "FormattedValues", StructType([StructField("KeyValuePairOfstringstring", ArrayType(_KV_STR))])
        ),
    ]
    + _s("Id", "LogicalName")
)
_RESULT = StructType(
    _s("EntityName", "MoreRecords", "PagingCookie", "TotalRecordCount")
    + [StructField("Entities", StructType([StructField("Entity", ArrayType(_ENTITY))]))]
)
_FAULT = StructType(
    [
        StructField("Reason", StructType(_s("_VALUE") + [StructField("Text", StructType(_s("_VALUE")))])),
        StructField("Detail", StructType([StructField("OrganizationServiceFault", StructType(_s("ErrorCode", "Message")))])),
    ]
    + _s("faultstring")
)
_EXECUTE = StructType(
    _s("ResponseName")
    + [StructField("Results", StructType([StructField("KeyValuePairOfstringanyType", ArrayType(_KV_ANY))]))]
)
ENVELOPE_SCHEMA = StructType(
    [
        StructField("Header", StructType(_s("Action", "RelatesTo"))),
        StructField(
            "Body",
            StructType(
                [
                    StructField("Fault", _FAULT),
                    StructField(
                        "RetrieveMultipleResponse", StructType([StructField("RetrieveMultipleResult", _RESULT)])
                    ),
                    StructField("ExecuteResponse", StructType([StructField("ExecuteResult", _EXECUTE)])),
                ]
            ),
        ),
    ]
)

PAGE_KEY = ["org", "entity", "shard", "page_no"]
#: Page numbers are listed in arrays of at most so many.
_STEP = 10_000


def _fault_fields(env: Column) -> tuple[Column, Column, Column]:
    """(has fault, error code, message) of an envelope."""
    fault = env.getField("Body").getField("Fault")
    detail = fault.getField("Detail").getField("OrganizationServiceFault")
    reason = fault.getField("Reason")
    reason_text = strip_ws(F.coalesce(reason.getField("Text").getField("_VALUE"), reason.getField("_VALUE")))
    code = F.when(detail.isNotNull(), strip_ws(detail.getField("ErrorCode")).try_cast("int")).otherwise(F.lit(-1))
    message = F.when(detail.isNotNull(), detail.getField("Message")).otherwise(reason_text)
    return fault.isNotNull(), code, message


def _lean_schema() -> StructType:
    """The envelope without record contents: enough to classify pages and count records."""
    lean_result = StructType(
        _s("EntityName", "MoreRecords", "PagingCookie", "TotalRecordCount")
        + [StructField("Entities", StructType([StructField("Entity", ArrayType(StructType(_s("Id")))) ]))]
    )
    return StructType(
        [
            ENVELOPE_SCHEMA["Header"],
            StructField(
                "Body",
                StructType(
                    [
                        StructField("Fault", _FAULT),
                        StructField("RetrieveMultipleResponse", StructType([StructField("RetrieveMultipleResult", lean_result)])),
                    ]
                ),
            ),
        ]
    )


def classify_responses(pages: DataFrame, records: bool = True) -> DataFrame:
    """Parse every response page once and classify it.

    Adds ``status`` (malformed, fault, http_error, wrong_shape, ok — decided in that
    order), ``error_code``, ``message`` and the decoded ``env``; drops ``xml``. With
    ``records=False`` the record contents are skipped, which is enough to classify
    pages and count their records.
    """
    parsed = parse_xml(F.col("xml"), "Envelope", ENVELOPE_SCHEMA if records else _lean_schema())
    df = with_parsed(pages, "_p", parsed)
    env = document(F.col("_p"), "Envelope")
    header = env.getField("Header")
    result = env.getField("Body").getField("RetrieveMultipleResponse").getField("RetrieveMultipleResult")
    has_fault, fault_code, fault_message = _fault_fields(env)
    ok_http = F.col("http_status").between(200, 299)
    shaped = (
        header.getField("Action").isNotNull()
        & header.getField("RelatesTo").isNotNull()
        & result.getField("EntityName").isNotNull()
        & result.getField("MoreRecords").isNotNull()
    )
    wf = well_formed(F.col("_p"), "Envelope")
    status = (
        F.when(~wf, "malformed")
        .when(has_fault, "fault")
        .when(~ok_http | F.col("http_status").isNull(), "http_error")
        .when(~shaped, "wrong_shape")
        .otherwise("ok")
    )
    error_code = (
        F.when(status == "fault", fault_code).when(status == "http_error", F.col("http_status")).cast("int")
    )
    message = F.when(status == "fault", fault_message).cast("string")
    return (
        df.withColumn("status", status)
        .withColumn("error_code", error_code)
        .withColumn("message", message)
        .withColumn("env", F.when(wf, env))
        .drop("_p", "xml")
    )


def route_faults(pages: DataFrame) -> DataFrame:
    """One row per landed page with its classification (repeats included)."""
    return classify_responses(pages, records=False).select(
        "org", "entity", "shard", "page_no", "message_id", "fetched_at", "status", "error_code", "message"
    )


def winning_fetches(classified: DataFrame) -> DataFrame:
    """Among ok fetches, one per (org, entity, shard, page_no): the latest ``fetched_at``,
    ties broken by the smallest ``message_id``. Window partitions hold the fetches of one
    page, which stay few however large the table grows."""
    ok = classified.where(F.col("status") == "ok")
    w = Window.partitionBy(*PAGE_KEY).orderBy(F.col("fetched_at").desc(), F.col("message_id").asc())
    return ok.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def _result(env: Column) -> Column:
    return env.getField("Body").getField("RetrieveMultipleResponse").getField("RetrieveMultipleResult")


def explode_records(
    fetches: DataFrame, entities: DataFrame, carry: Sequence[str] = (), records: Column | None = None
) -> DataFrame:
    """Decoded fetches → one row per direct ``Entity`` child, in page order.

    ``entities`` is the catalog's ``(org, entity, primary_id)``; it is small and
    broadcast, so a skewed entity never concentrates in one join task. ``carry``
    names fetch columns passed through to every record. ``records`` replaces the
    array of ``Entity`` elements taken from ``env``.
    """
    carry = list(carry)
    recs = fetches.select(
        *PAGE_KEY,
        *carry,
        F.posexplode(_entity_array(F.col("env")) if records is None else records).alias("position", "e"),
    )
    # lambdas are evaluated without codegen: on records without repeated keys, the
    # value classification is the only lambda pass
    pairs = F.coalesce(F.col("e.Attributes.KeyValuePairOfstringanyType"), F.array())
    recs = recs.select(
        *PAGE_KEY,
        *carry,
        F.col("position").cast("int").alias("position"),
        keyed_map(pairs, convert=classify_value).alias("attrs"),
        pairs_to_map(F.coalesce(F.col("e.FormattedValues.KeyValuePairOfstringstring"), F.array())).alias("formatted"),
    )
    pk = entities.select("org", "entity", "primary_id")
    joined = recs.join(pk, ["org", "entity"], "left")
    pk_name = F.coalesce(F.col("primary_id"), F.concat(F.col("entity"), F.lit("id")))
    return joined.select(
        *PAGE_KEY,
        "position",
        F.try_element_at(F.col("attrs"), pk_name).getField("text").alias("record_id"),
        "attrs",
        "formatted",
        *carry,
    )


def _entity_array(env: Column) -> Column:
    return _result(env).getField("Entities").getField("Entity")


def decode_with_quarantine(pages: DataFrame, entities: DataFrame) -> DataFrame:
    """Decoded records and quarantined pages from one parse of each page.

    One window over each page's fetches ranks ok fetches first, so its first row is the
    winning fetch whenever the page has an ok one. The winner yields one row per record
    (``status`` ok); every non-ok fetch yields one row with null record fields and its
    ``status``, ``error_code`` and ``message``; other ok fetches yield nothing. Writing
    this frame once replaces a quarantine pass and a decoding pass over the same pages.
    """
    classified = classify_responses(pages)
    is_ok = F.col("status") == "ok"
    w = Window.partitionBy(*PAGE_KEY).orderBy(is_ok.desc(), F.col("fetched_at").desc(), F.col("message_id").asc())
    ranked = classified.withColumn("_rank", F.row_number().over(w))
    element = ENVELOPE_SCHEMA["Body"].dataType["RetrieveMultipleResponse"].dataType
    element = element["RetrieveMultipleResult"].dataType["Entities"].dataType["Entity"].dataType.elementType
    records = (
        F.when(is_ok & (F.col("_rank") == 1), _entity_array(F.col("env")))
        # one placeholder element, so a quarantined fetch keeps one row
        .when(~is_ok, F.array(F.lit(None).cast(element)))
    )
    carry = ["status", "error_code", "message", "message_id", "fetched_at", "http_status"]
    out = explode_records(ranked, entities, carry=carry, records=records)
    return out.withColumn("record_id", F.when(F.col("status") == "ok", F.col("record_id")))


def decode_fetches(pages: DataFrame) -> DataFrame:
    """One row per landed page with all that later steps need, so that its XML is parsed once.

    Columns: the page key, ``message_id``, ``fetched_at``, ``http_status``, ``status``, ``error_code``,
    ``message``, the paging fields ``more`` and ``cookie``, and the page's ``records`` as parsed.
    """
    result = _result(F.col("env"))
    return classify_responses(pages).select(
        *PAGE_KEY, "message_id", "fetched_at", "http_status", "status", "error_code", "message",
        xml_bool(result.getField("MoreRecords")).alias("more"),
        result.getField("PagingCookie").alias("cookie"),
        _entity_array(F.col("env")).alias("records"),
    )


def decode_pages(pages: DataFrame, entities: DataFrame) -> DataFrame:
    """Landed pages → one row per record of the winning ok fetch of each page."""
    return explode_records(winning_fetches(decode_fetches(pages)), entities, records=F.col("records"))


def count_records(pages: DataFrame) -> DataFrame:
    """``(org, entity, count)``: records on the winning ok fetch of every page, summed.

    Parses only what classification needs plus the record elements themselves.
    """
    counted = F.coalesce(F.array_size(_entity_array(F.col("env"))), F.lit(0)).alias("n")
    # Counted before fetches are ranked, so that only numbers move.
    fetches = classify_responses(pages, records=False).select(*PAGE_KEY, "status", "fetched_at", "message_id", counted)
    return winning_fetches(fetches).groupBy("org", "entity").agg(F.sum("n").cast("bigint").alias("count"))


def page_summaries(classified: DataFrame) -> DataFrame:
    """Per ok fetch: its paging fields, for chain audits."""
    result = _result(F.col("env"))
    return classified.where(F.col("status") == "ok").select(
        *PAGE_KEY,
        "message_id",
        "fetched_at",
        xml_bool(result.getField("MoreRecords")).alias("more"),
        result.getField("PagingCookie").alias("cookie"),
    )


def audit_page_chain(pages: DataFrame) -> DataFrame:
    """Findings per extraction shard: missing, repeated, no_cookie and unfinished pages.

    One shuffle by page key ranks the ok fetches of each page and counts their distinct
    message ids; the paging fields come from the winning fetch, as in decoding.
    """
    return audit_summaries(page_summaries(classify_responses(pages, records=False)))


def audit_summaries(ok: DataFrame) -> DataFrame:
    """As :func:`audit_page_chain`, from the paging fields of ok fetches."""
    shard = ["org", "entity", "shard"]
    by_page = Window.partitionBy(*PAGE_KEY)
    ranked = by_page.orderBy(F.col("fetched_at").desc(), F.col("message_id").asc())
    pages_seen = (
        ok.withColumn("_rank", F.row_number().over(ranked))
        .withColumn("fetches", F.size(F.collect_set("message_id").over(by_page)))
        .where("_rank = 1")
        .select(*PAGE_KEY, "fetches", "more", "cookie")
    )
    pages_seen = cut_lineage(pages_seen)
    top = pages_seen.groupBy(*shard).agg(F.max("page_no").alias("top"))
    # every page number from 1 to the shard's highest ok page, bounded by that page count
    # (in steps, so that a wild page number never makes one huge array)
    steps = top.where("top >= 1").select(*shard, "top", F.explode(F.expr(f"sequence(0L, top div {_STEP}L)")).alias("step"))
    expected = steps.select(
        *shard, F.explode(F.expr(f"sequence(greatest(step * {_STEP}L, 1L), least(step * {_STEP}L + {_STEP - 1}L, top))")).alias("page_no")
    )
    missing = expected.join(pages_seen.select(*PAGE_KEY), PAGE_KEY, "left_anti").select(
        *shard, F.lit("missing").alias("issue"), "page_no"
    )
    repeated = pages_seen.where(F.col("fetches") >= 2).select(*shard, F.lit("repeated").alias("issue"), "page_no")
    no_cookie = pages_seen.where(
        F.col("more") & (F.col("cookie").isNull() | (strip_ws(F.col("cookie")) == ""))
    ).select(*shard, F.lit("no_cookie").alias("issue"), "page_no")
    unfinished = (
        pages_seen.join(top, shard)
        .where((F.col("page_no") == F.col("top")) & F.col("more"))
        .select(*shard, F.lit("unfinished").alias("issue"), "page_no")
    )
    return (
        missing.unionByName(repeated)
        .unionByName(no_cookie)
        .unionByName(unfinished)
        .select("org", "entity", "shard", "issue", F.col("page_no").cast("int").alias("page_no"))
    )


def classify_writes(responses: DataFrame) -> DataFrame:
    """Write responses (copies once) with ``status`` as in :func:`classify_responses`, its
    ``error_code`` and ``message``, and what an ok one returned: ``relates_to``, ``response_name``, ``pairs``."""
    parsed = with_parsed(responses.dropDuplicates(), "_p", parse_xml(F.col("xml"), "Envelope", ENVELOPE_SCHEMA))
    env = document(F.col("_p"), "Envelope")
    header = env.getField("Header")
    result = env.getField("Body").getField("ExecuteResponse").getField("ExecuteResult")
    has_fault, fault_code, fault_message = _fault_fields(env)
    shaped = (
        header.getField("Action").isNotNull() & header.getField("RelatesTo").isNotNull() & result.getField("ResponseName").isNotNull()
    )
    status = (
        F.when(~well_formed(F.col("_p"), "Envelope"), "malformed")
        .when(has_fault, "fault")
        .when(~F.coalesce(F.col("http_status").between(200, 299), F.lit(False)), "http_error")
        .when(~shaped, "wrong_shape")
        .otherwise("ok")
    )
    judged = parsed.withColumn("status", status)
    error_code = F.when(F.col("status") == "fault", fault_code).when(F.col("status") == "http_error", F.col("http_status"))
    return judged.select(
        "message_id",
        "received_at",
        "status",
        error_code.cast("int").alias("error_code"),
        F.when(F.col("status") == "fault", fault_message).cast("string").alias("message"),
        header.getField("RelatesTo").alias("relates_to"),
        result.getField("ResponseName").alias("response_name"),
        result.getField("Results").getField("KeyValuePairOfstringanyType").alias("pairs"),
    )


def _result_text(value: Column) -> Column:
    """The text of a returned value: an id, an option's code, or text; '' for an empty element."""
    text = F.coalesce(value.getField("Id"), value.getField("Value"), value.getField("_VALUE"), F.lit(""))
    return F.when(value.isNotNull(), text)


def decode_results(responses: DataFrame) -> DataFrame:
    """Write responses → one row per returned result pair (or one null pair when none)."""
    kept = classify_writes(responses).where(F.col("status") == "ok")
    key = ["message_id", "received_at", "relates_to", "response_name"]
    return kept.select(*key, F.explode_outer("pairs").alias("kv")).select(
        *key, F.col("kv.key").alias("result_key"), F.when(F.col("kv").isNotNull(), _result_text(F.col("kv.value"))).alias("result_value")
    )


def settle_writes(responses: DataFrame) -> DataFrame:
    """One row per write request (``message_id``): its outcome after all retries.

    A request that succeeded once stays carried out, whatever came later; otherwise its latest
    response tells what to act on. Both are maxima by time, so responses may come in any order
    and a request with very many of them is reduced before it is shuffled.
    """
    judged = classify_writes(responses)
    ids = F.filter("pairs", lambda kv: kv["key"] == "id")
    created = _result_text(F.try_element_at(ids, F.lit(-1))["value"])
    told = judged.select(
        "message_id",
        F.struct(F.col("status") == "ok", "received_at").alias("rank"),
        F.struct(
            "status",
            F.when(F.col("status") == "ok", F.col("response_name")).alias("response_name"),
            F.when(F.col("status") == "ok", created).alias("created_id"),
            "error_code",
            "message",
            F.col("received_at").alias("settled_at"),
        ).alias("outcome"),
    )
    settled = told.groupBy("message_id").agg(F.count("*").alias("attempts"), F.max_by("outcome", "rank").alias("outcome"))
    return settled.select("message_id", "attempts", "outcome.*")
