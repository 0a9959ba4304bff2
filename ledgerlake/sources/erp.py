"""Landed accounting (ERP) API responses: entity records and report trees.

Each landed document is one row ``(seq, tenant_id, provider, kind,
fetched_at, body)`` holding the raw JSON text of one API response.  Two
payload formats are read: the ``quickbooks`` format (entity lists under
``QueryResponse`` or a bare array; reports as ``Rows.Row`` trees) and the
``xero`` format (entity lists under a plural key; reports under
``Reports[0].Rows``).

Bodies are parsed on the executors with ``from_json`` and declared schemas;
list elements are kept as their compact JSON text (key order preserved) so
later steps can read any field without a second schema pass.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


LANDED_DOCUMENT = "seq long, tenant_id string, provider string, kind string, fetched_at timestamp, body string"

# Report kinds; every other kind holds entity records.
REPORT_KINDS = ("profit_and_loss", "balance_sheet", "cash_flow", "ar_aging", "ap_aging", "trial_balance")

# Where each format keeps its record list, and the id field of those records.
QUICKBOOKS_LISTS = ("Invoice", "Bill", "Account", "Vendor", "Customer", "PurchaseOrder")
XERO_LISTS = {
    "Invoices": "InvoiceID",
    "Accounts": "AccountID",
    "Contacts": "ContactID",
    "BankTransactions": "BankTransactionID",
    "PurchaseOrders": "PurchaseOrderID",
}

# One envelope schema covering both formats' record lists; a malformed object lands in _corrupt_record.
_ENVELOPE = "struct<QueryResponse: struct<{}>, {}, _corrupt_record: string>".format(
    ", ".join(f"{k}: array<string>" for k in QUICKBOOKS_LISTS),
    ", ".join(f"{k}: array<string>" for k in XERO_LISTS))
_ENVELOPE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


def is_parseable(body: F.Column) -> F.Column:
    """True when ``body`` is complete, valid JSON."""
    return F.try_parse_json(body).isNotNull()


def split_parseable(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parseable documents, rejected documents with a reason)."""
    tagged = documents.withColumn("_ok", is_parseable(F.col("body")))
    good = tagged.filter("_ok").drop("_ok")
    bad = tagged.filter(~F.col("_ok")).drop("_ok").withColumn("reject_reason", F.lit("body is not valid JSON"))
    return good, bad


def _is_bare_array() -> F.Column:
    return F.ltrim(F.col("body")).startswith("[")


def with_envelope(documents: DataFrame) -> DataFrame:
    """``documents`` with their object bodies parsed into ``envelope``, once for all that is read from it.

    One schema holds both formats' record lists and a corrupt-record column that marks malformed text.
    """
    return documents.withColumn("envelope", F.from_json("body", _ENVELOPE, _ENVELOPE_OPTIONS))


def record_list() -> F.Column:
    """The record list of an entity document as compact JSON texts (null when absent or unparseable).

    Reads ``body`` and its ``envelope``; bare arrays (one quickbooks shape)
    are checked for validity and read as a list.
    """
    body, env = F.col("body"), F.col("envelope")
    qb_list = F.coalesce(*[env["QueryResponse"][k] for k in QUICKBOOKS_LISTS])
    xero_list = F.coalesce(*[env[k] for k in XERO_LISTS])
    bare = F.when(is_parseable(body), F.from_json(body, "array<string>"))
    from_object = F.when(env["_corrupt_record"].isNull(),
                         F.when(F.col("provider") == "quickbooks", qb_list)
                         .when(F.col("provider") == "xero", xero_list))
    return F.when(_is_bare_array(), F.when(F.col("provider") == "quickbooks", bare)).otherwise(from_object)


def entity_records(documents: DataFrame) -> DataFrame:
    """One row per record of every parseable entity document.

    Columns: seq, pos (0-based list index), tenant_id, provider, kind,
    fetched_at, record_id (null when absent) and record (compact JSON text).
    A document landed twice yields its records twice.
    """
    docs = with_envelope(documents.filter(~F.col("kind").isin(*REPORT_KINDS)))
    xero_idf = F.coalesce(*[F.when(F.col("envelope")[k].isNotNull(), F.lit(v)) for k, v in XERO_LISTS.items()])
    # The id's name is found per document: next to posexplode it would be worked out again for every record.
    named = docs.withColumn("_idf", F.when(F.col("provider") == "quickbooks", F.lit("Id")).otherwise(xero_idf))
    exploded = named.select("seq", "tenant_id", "provider", "kind", "fetched_at", "_idf",
                            F.posexplode(record_list()).alias("pos", "record"))
    record_id = F.coalesce(*[F.when(F.col("_idf") == f, F.get_json_object("record", f"$.{f}"))
                             for f in ("Id", *XERO_LISTS.values())])
    return exploded.select("seq", F.col("pos").cast("int"), "tenant_id", "provider", "kind", "fetched_at",
                           record_id.alias("record_id"), "record")


_QB_NODE = ("struct<ColData: array<struct<value: string>>, Header: struct<ColData: array<struct<value: string>>>, "
            "Summary: struct<ColData: array<struct<value: string>>>, Rows: struct<Row: array<string>>>")
_XERO_NODE = "struct<Cells: array<struct<Value: string>>, Rows: array<string>>"

_NODE_FIELDS = {
    # provider: (top-level list of the body, node schema, cells, header, summary, children)
    "quickbooks": ("from_json(body, 'struct<Rows: struct<Row: array<string>>>').Rows.Row", _QB_NODE,
                   "coalesce(transform(n.ColData, c -> c.value), array())",
                   "transform(n.Header.ColData, c -> c.value)",
                   "transform(n.Summary.ColData, c -> c.value)",
                   "n.Rows.Row"),
    "xero": ("get(from_json(body, 'struct<Reports: array<struct<Rows: array<string>>>>').Reports, 0).Rows",
             _XERO_NODE,
             "coalesce(transform(n.Cells, c -> c.Value), array())",
             "CAST(NULL AS array<string>)", "CAST(NULL AS array<string>)", "n.Rows"),
}


def report_nodes(documents: DataFrame) -> DataFrame:
    """Flatten every parseable report document into one row per tree node, any depth.

    Columns: seq, tenant_id, provider, kind, path (array<int> of 0-based
    positions from the top level down), cells, header and summary (text).
    Sorting by (seq, path) gives document pre-order.  The tree is walked by a
    recursive CTE, one level per iteration, so neither depth nor the number of
    rows is bounded.
    """
    spark = documents.sparkSession
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    spark.conf.set("spark.sql.cteRecursionLevelLimit", "-1")
    docs = documents.filter(F.col("kind").isin(*REPORT_KINDS) & is_parseable(F.col("body")))
    parts = []
    for provider, (top, schema, cells, header, summary, children) in _NODE_FIELDS.items():
        view = f"report_docs_{provider}_{uuid.uuid4().hex[:12]}"
        docs.filter(F.col("provider") == provider).select(
            "seq", "tenant_id", "provider", "kind", "body").createOrReplaceTempView(view)
        parts.append(spark.sql(f"""
            WITH RECURSIVE walk(seq, tenant_id, provider, kind, path, cells, header, summary, children) AS (
              SELECT seq, tenant_id, provider, kind, array(t.pos), {cells}, {header}, {summary}, {children}
              FROM (SELECT d.seq, d.tenant_id, d.provider, d.kind, e.pos, from_json(e.node, '{schema}') AS n
                    FROM {view} d LATERAL VIEW posexplode({top}) e AS pos, node) t
              UNION ALL
              SELECT seq, tenant_id, provider, kind, concat(path, array(c.pos)), {cells}, {header}, {summary},
                     {children}
              FROM (SELECT w.seq, w.tenant_id, w.provider, w.kind, w.path, k.pos,
                           from_json(k.node, '{schema}') AS n
                    FROM walk w LATERAL VIEW posexplode(w.children) k AS pos, node) c
            )
            SELECT seq, tenant_id, provider, kind, path, cells, header, summary FROM walk
        """))
    return parts[0].unionByName(parts[1])


def report_headers(documents: DataFrame) -> DataFrame:
    """Per parseable report document: its reporting period text.

    quickbooks: ``Header.StartPeriod + ' to ' + Header.EndPeriod``; xero:
    ``Reports[0].ReportDate``.
    """
    docs = documents.filter(F.col("kind").isin(*REPORT_KINDS) & is_parseable(F.col("body")))
    qb = F.from_json("body", "struct<Header: struct<StartPeriod: string, EndPeriod: string>>")["Header"]
    xero = F.get(F.from_json("body", "struct<Reports: array<struct<ReportDate: string>>>")["Reports"], 0)
    period = (F.when(F.col("provider") == "quickbooks",
                     F.concat(qb["StartPeriod"], F.lit(" to "), qb["EndPeriod"]))
              .otherwise(xero["ReportDate"]))
    return docs.select("seq", "tenant_id", "provider", "kind", "fetched_at", period.alias("period"))


ERP_ENTITY_RECORDS_SQL = r"""
WITH lists AS (
  SELECT seq, tenant_id, provider, kind, fetched_at,
    CASE WHEN provider = 'quickbooks' AND starts_with(ltrim(body), '[') THEN CAST(json(body) AS JSON[])
         WHEN provider = 'quickbooks' THEN CAST(coalesce(json_extract(body, '$.QueryResponse.Invoice'),
              json_extract(body, '$.QueryResponse.Bill'), json_extract(body, '$.QueryResponse.Account'),
              json_extract(body, '$.QueryResponse.Vendor'), json_extract(body, '$.QueryResponse.Customer'),
              json_extract(body, '$.QueryResponse.PurchaseOrder')) AS JSON[])
         ELSE CAST(coalesce(json_extract(body, '$.Invoices'), json_extract(body, '$.Accounts'),
              json_extract(body, '$.Contacts'), json_extract(body, '$.BankTransactions'),
              json_extract(body, '$.PurchaseOrders')) AS JSON[]) END AS recs,
    CASE WHEN provider = 'quickbooks' THEN 'Id'
         WHEN json_extract(body, '$.Invoices') IS NOT NULL THEN 'InvoiceID'
         WHEN json_extract(body, '$.Accounts') IS NOT NULL THEN 'AccountID'
         WHEN json_extract(body, '$.Contacts') IS NOT NULL THEN 'ContactID'
         WHEN json_extract(body, '$.BankTransactions') IS NOT NULL THEN 'BankTransactionID'
         ELSE 'PurchaseOrderID' END AS id_field
  FROM erp_documents
  WHERE json_valid(body)
    AND kind NOT IN ('profit_and_loss', 'balance_sheet', 'cash_flow', 'ar_aging', 'ap_aging', 'trial_balance')),
recs AS (
  SELECT seq, tenant_id, provider, kind, fetched_at, id_field, generate_subscripts(recs, 1) - 1 AS pos,
         unnest(recs) AS r FROM lists)
SELECT seq, CAST(pos AS INTEGER) AS pos, tenant_id, provider, kind, fetched_at,
       json_extract_string(r, '$.' || id_field) AS record_id, CAST(r AS VARCHAR) AS record
FROM recs
"""
