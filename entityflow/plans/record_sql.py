"""Reference SQL (DuckDB dialect) for the record, key, link and replica jobs whose results
SQL can state exactly. The tables are read as views under their own names. The tests
compare each job with its statement; they are never used by the jobs themselves."""

from __future__ import annotations

#: Current records of cedarprod entity {entity}: distinct rows, latest extraction per id.
_CURRENT = """
WITH landed AS (
  SELECT DISTINCT record_id, attributes, formatted, extracted_at
  FROM entity_records WHERE org = 'cedarprod' AND entity = '{entity}'
), cur AS (
  SELECT * FROM landed r
  WHERE r.record_id IS NULL
     OR r.extracted_at = (SELECT max(x.extracted_at) FROM landed x WHERE x.record_id = r.record_id)
)
"""


def _value(attribute: str) -> str:
    """The last entry of a key, as a column named v."""
    return f"list_filter(attributes, lambda e: e.key = '{attribute}')[-1] AS v"


SCAN_ENTITY_SQL = _CURRENT.format(entity="contact") + "SELECT record_id, attributes, formatted, extracted_at FROM cur"

FILTER_EQUAL_SQL = _CURRENT.format(entity="incident") + f"""
SELECT record_id FROM (SELECT record_id, {_value('prioritycode')} FROM cur)
WHERE v.kind <> 'unset' AND v.text = '1'
"""

FILTER_IN_SQL = _CURRENT.format(entity="incident") + f"""
SELECT record_id, v.text AS value FROM (SELECT record_id, {_value('caseorigincode')} FROM cur)
WHERE v.kind <> 'unset' AND v.text IN ('1', '3', '7')
"""

FILTER_NOT_NULL_SQL = _CURRENT.format(entity="incident") + f"""
SELECT record_id, v.text AS value FROM (SELECT record_id, {_value('customerid')} FROM cur)
WHERE v IS NOT NULL AND v.kind <> 'unset'
"""

_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"

FILTER_LAST_X_DAYS_SQL = _CURRENT.format(entity="contact") + f"""
SELECT record_id, "at" FROM (
  SELECT record_id, CASE WHEN regexp_full_match(v.text, '{_INSTANT}') THEN TRY_CAST(v.text AS TIMESTAMPTZ) END AS "at"
  FROM (SELECT record_id, {_value('modifiedon')} FROM cur) WHERE v.kind <> 'unset'
) WHERE "at" BETWEEN TIMESTAMPTZ '2026-04-20 00:00:00+00' AND TIMESTAMPTZ '2026-05-20 12:00:00+00'
"""

FILTER_LIKE_SQL = _CURRENT.format(entity="contact") + f"""
SELECT record_id, v.text AS value FROM (SELECT record_id, {_value('fullname')} FROM cur)
WHERE v.kind <> 'unset' AND v.text LIKE '%ren%'
"""

FILTER_ALL_SQL = _CURRENT.format(entity="incident") + f"""
SELECT record_id FROM (
  SELECT record_id, {_value('statecode').replace(' AS v', ' AS s')}, {_value('customerid').replace(' AS v', ' AS c')},
         {_value('prioritycode').replace(' AS v', ' AS p')}, {_value('createdon').replace(' AS v', ' AS d')}
  FROM cur
) WHERE s.kind <> 'unset' AND s.text = '0'
  AND c IS NOT NULL AND c.kind <> 'unset'
  AND p.kind <> 'unset' AND p.text IN ('1', '2')
  AND d.kind <> 'unset' AND regexp_full_match(d.text, '{_INSTANT}')
  AND TRY_CAST(d.text AS TIMESTAMPTZ) BETWEEN TIMESTAMPTZ '2025-06-30 00:00:00+00' AND TIMESTAMPTZ '2026-06-30 00:00:00+00'
"""

NUMBER_ROWS_SQL = _CURRENT.format(entity="task") + """
SELECT record_id, row_number() OVER (ORDER BY record_id NULLS LAST) - 1 AS idx FROM cur
"""

DROP_ROWS_SQL = f"SELECT * FROM ({NUMBER_ROWS_SQL}) WHERE idx >= 100"

TAKE_ROWS_SQL = f"SELECT * FROM ({NUMBER_ROWS_SQL}) WHERE idx >= 100 AND idx < 350"

#: Kept key lines of alderprod account files.
READ_KEYS_SQL = """
SELECT file_name, line_no, line AS key FROM (
  SELECT DISTINCT ON (org, file_name, line_no) * FROM key_lines
  WHERE org = 'alderprod' AND entity = 'account'
) WHERE line IS NOT NULL AND NOT regexp_full_match(line, '\\s*') AND NOT starts_with(line, '#')
"""

BATCH_KEYS_SQL = f"""
SELECT batch, count(*)::INTEGER AS n, list(key ORDER BY idx) AS keys FROM (
  SELECT key, idx, idx // 5000 AS batch FROM (
    SELECT key, row_number() OVER (ORDER BY file_name, line_no) - 1 AS idx FROM ({READ_KEYS_SQL})
  )
) GROUP BY batch
"""

_LINK_EVENTS = """
WITH ev AS (
  SELECT DISTINCT request_seq, org, relationship, source_entity, source_id,
         t.entity AS target_entity, t.id AS target_id, lower(trim(action)) AS action
  FROM (SELECT *, unnest(targets) AS t FROM link_requests)
  WHERE lower(trim(action)) IN ('associate', 'disassociate')
)
"""

ASSOCIATE_SQL = _LINK_EVENTS + """
SELECT DISTINCT org, relationship, source_entity, source_id, target_entity, target_id FROM ev WHERE action = 'associate'
"""

DISASSOCIATE_SQL = _LINK_EVENTS + """
SELECT DISTINCT org, relationship, source_entity, source_id, target_entity, target_id FROM (
  SELECT *, lag(action) OVER (
    PARTITION BY org, relationship, source_entity, source_id, target_entity, target_id ORDER BY request_seq) AS prev
  FROM ev
) WHERE action = 'disassociate' AND prev = 'associate'
"""

APPLY_LINK_REQUESTS_SQL = _LINK_EVENTS + """
SELECT org, relationship, source_entity, source_id, target_entity, target_id FROM ev
GROUP BY ALL HAVING arg_max(action, request_seq) = 'associate'
"""

_REPLICA = """
WITH rep AS (
  SELECT * FROM contact_replica QUALIFY row_number() OVER (PARTITION BY contactid ORDER BY auto_id DESC) = 1
)
"""

DETECT_DELETED_RECORDS_SQL = _REPLICA + f""", keys AS ({READ_KEYS_SQL.replace("'alderprod'", "'dogwoodprod'").replace("'account'", "'contact'")})
SELECT contactid, auto_id FROM rep
WHERE (SELECT count(*) FROM keys) > 0 AND contactid NOT IN (SELECT key FROM keys)
"""

LATE_CHANGES_SQL = _REPLICA + """
SELECT c.change_seq, c.change_file, c.contactid, coalesce(c.modifiedon, c.createdon) AS ts,
       coalesce(r.modifiedon, r.createdon) AS replica_ts
FROM (SELECT DISTINCT * FROM contact_changes) c JOIN rep r USING (contactid)
WHERE coalesce(c.modifiedon, c.createdon) < coalesce(r.modifiedon, r.createdon)
"""

_CHANGE_COLUMNS = (
    "contactid, firstname, lastname, fullname, emailaddress1, telephone1, jobtitle, parentcustomerid, "
    "parentcustomerid_target, ownerid, gendercode, gendercode_label, preferredcontactmethodcode, "
    "preferredcontactmethodcode_label, donotemail, creditlimit, numberofchildren, birthdate, statecode, "
    "statecode_label, statuscode, statuscode_label, description, createdon, modifiedon, versionnumber"
)


def _upsert(change_filter: str, keep: str) -> str:
    cols = [c.strip() for c in _CHANGE_COLUMNS.split(",")]
    pick = ", ".join(f"CASE WHEN w.contactid IS NOT NULL AND ({keep}) THEN w.{c} ELSE r.{c} END AS {c}" for c in cols[1:])
    return _REPLICA + f""", win AS (
  SELECT * FROM (
    SELECT {_CHANGE_COLUMNS}, change_seq, coalesce(modifiedon, createdon) AS ts,
           row_number() OVER (PARTITION BY contactid ORDER BY coalesce(modifiedon, createdon) DESC, change_seq DESC) AS rk
    FROM contact_changes {change_filter}
  ) WHERE rk = 1
), merged AS (
  SELECT coalesce(r.contactid, w.contactid) AS contactid, r.auto_id, {pick}
  FROM rep r FULL JOIN win w ON r.contactid = w.contactid
)
SELECT coalesce(auto_id, (SELECT max(auto_id) FROM rep)
         + row_number() OVER (PARTITION BY auto_id IS NULL ORDER BY contactid)) AS auto_id,
       {_CHANGE_COLUMNS}
FROM merged
"""


#: Stream end state: the best change per contact replaces the replica row when its ts
#: is at least the replica row's; no high-water mark, no deletions.
STREAM_REPLICA_SQL = _upsert("", "r.contactid IS NULL OR w.ts >= coalesce(r.modifiedon, r.createdon)")

REFRESH_REPLICA_SQL = (
    "WITH refreshed AS ("
    + _upsert(
        "WHERE coalesce(modifiedon, createdon) >= (SELECT max(coalesce(modifiedon, createdon)) FROM "
        "(SELECT * FROM contact_replica QUALIFY row_number() OVER (PARTITION BY contactid ORDER BY auto_id DESC) = 1))",
        "TRUE",
    )
    + f"), keys AS ({READ_KEYS_SQL.replace(chr(39) + 'alderprod' + chr(39), chr(39) + 'dogwoodprod' + chr(39)).replace(chr(39) + 'account' + chr(39), chr(39) + 'contact' + chr(39))})\n"
    + "SELECT * FROM refreshed WHERE (SELECT count(*) FROM keys) = 0 OR contactid IN (SELECT key FROM keys)"
)

RETRIEVE_BY_REFERENCE_SQL = """
WITH landed AS (
  SELECT DISTINCT entity, record_id, attributes, formatted, extracted_at FROM entity_records WHERE org = 'cedarprod'
), cur AS (
  SELECT * FROM landed r
  WHERE r.record_id IS NULL
     OR r.extracted_at = (SELECT max(x.extracted_at) FROM landed x WHERE x.entity = r.entity AND x.record_id = r.record_id)
), owners AS (
  SELECT record_id AS owner_id, min(name) AS owner_name FROM (
    SELECT record_id, nullif(concat_ws(' ',
      CASE WHEN f.kind <> 'unset' AND f.text <> '' THEN f.text END,
      CASE WHEN l.kind <> 'unset' AND l.text <> '' THEN l.text END), '') AS name
    FROM (SELECT record_id, list_filter(attributes, lambda e: e.key = 'firstname')[-1] AS f,
                 list_filter(attributes, lambda e: e.key = 'lastname')[-1] AS l
          FROM cur WHERE entity = 'systemuser' AND record_id IS NOT NULL)
  ) GROUP BY record_id
)
SELECT c.record_id, c.owner_id, o.owner_name FROM (
  SELECT record_id, CASE WHEN o.kind = 'reference' AND o.target = 'systemuser' THEN o.text END AS owner_id
  FROM (SELECT record_id, list_filter(attributes, lambda e: e.key = 'ownerid')[-1] AS o FROM cur WHERE entity = 'contact')
) c LEFT JOIN owners o USING (owner_id)
"""


def _differs(column: str) -> str:
    """The column's name when its values (null counted as a value) are not all equal."""
    return (
        f"CASE WHEN count(DISTINCT {column}) + max(CASE WHEN {column} IS NULL THEN 1 ELSE 0 END) > 1 "
        f"THEN '{column}' END"
    )


_DATA_COLUMNS = [c.strip() for c in _CHANGE_COLUMNS.split(",")][1:]

VERSION_CONFLICTS_SQL = f"""
WITH c AS (
  SELECT DISTINCT contactid, coalesce(modifiedon, createdon) AS ts, {", ".join(_DATA_COLUMNS)}, change_seq
  FROM contact_changes
), contents AS (
  SELECT contactid, ts, {", ".join(_DATA_COLUMNS)}, min(change_seq) AS first_seq, max(change_seq) AS last_seq
  FROM c GROUP BY ALL
)
SELECT contactid, ts, count(*) AS contents, min(first_seq) AS first_seq, max(last_seq) AS last_seq,
       list_filter([{", ".join(_differs(c) for c in _DATA_COLUMNS)}], lambda x: x IS NOT NULL) AS columns
FROM contents GROUP BY contactid, ts HAVING count(*) > 1
"""

#: Every version of every contact and the period it was current.
CONTACT_HISTORY_SQL = f"""
WITH loaded AS (
  SELECT * FROM contact_replica QUALIFY row_number() OVER (PARTITION BY contactid ORDER BY auto_id DESC) = 1
), versions AS (
  SELECT contactid, coalesce(modifiedon, createdon) AS valid_from, change_seq, {", ".join(_DATA_COLUMNS)} FROM contact_changes
  UNION ALL
  SELECT contactid, coalesce(modifiedon, createdon), NULL, {", ".join(_DATA_COLUMNS)} FROM loaded
), counted AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY contactid, valid_from ORDER BY change_seq DESC NULLS LAST) = 1
)
SELECT contactid, valid_from, lead(valid_from) OVER (PARTITION BY contactid ORDER BY valid_from) AS valid_to,
       change_seq, {", ".join(_DATA_COLUMNS)}
FROM counted
"""

