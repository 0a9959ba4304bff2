"""Webhook intake: signature checks, event flattening and sync requests.

The signature is the base64 HMAC-SHA256 of the body bytes as received.  It
is computed with Spark's own ``sha2`` over binary concatenations (the key's
inner and outer pads are binary literals), so verification runs in the JVM
for every delivery without a Python UDF.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_QB_BODY = ("struct<eventNotifications: array<struct<realmId: string, dataChangeEvent: "
            "struct<entities: array<struct<name: string, id: string, operation: string, lastUpdated: string>>>>>>")
_XERO_BODY = ("struct<events: array<struct<resourceId: string, eventDateUtc: string, eventType: string, "
              "eventCategory: string, tenantId: string>>>")

# Entity names (quickbooks) and event categories (xero) that call for a sync, and its mode.
QUICKBOOKS_SYNC_ENTITIES = ("Invoice", "Bill", "Payment", "JournalEntry", "Account")
XERO_SYNC_CATEGORIES = ("Invoice", "CreditNote", "BankTransaction", "Contact")


def _pads(key: str) -> tuple[bytes, bytes]:
    k = key.encode("utf-8")
    if len(k) > 64:
        k = hashlib.sha256(k).digest()
    k = k.ljust(64, b"\0")
    return bytes(b ^ 0x36 for b in k), bytes(b ^ 0x5C for b in k)


def hmac_sha256_base64(message: F.Column, key: str) -> F.Column:
    """Base64 HMAC-SHA256 of the UTF-8 bytes of ``message`` under ``key``, as a column expression."""
    inner_pad, outer_pad = _pads(key)
    inner = F.unhex(F.sha2(F.concat(F.lit(bytearray(inner_pad)), F.encode(message, "UTF-8")), 256))
    outer = F.unhex(F.sha2(F.concat(F.lit(bytearray(outer_pad)), inner), 256))
    return F.base64(outer)


def verify_deliveries(deliveries: DataFrame, keys: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Split webhook deliveries into (accepted, rejected with a reason).

    ``keys`` maps a provider to its webhook verifier key.  A delivery is
    accepted when its signature equals the HMAC of its body under its
    provider's key and the body is valid JSON.
    """
    expected = F.lit(None).cast("string")
    for provider, key in keys.items():
        expected = F.when(F.col("provider") == provider, hmac_sha256_base64(F.col("body"), key)).otherwise(expected)
    reason = (F.when(expected.isNull(), F.lit("no key for provider"))
              .when(F.col("signature").isNull(), F.lit("missing signature"))
              .when(F.col("signature") != expected, F.lit("signature mismatch"))
              .when(F.try_parse_json(F.col("body")).isNull(), F.lit("body is not valid JSON")))
    tagged = deliveries.withColumn("reject_reason", reason)
    accepted = tagged.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = tagged.filter(F.col("reject_reason").isNotNull())
    return accepted, rejected


def flatten_events(accepted: DataFrame) -> DataFrame:
    """One row per changed entity (quickbooks) or event (xero) of each accepted delivery.

    ``pos`` is the element's 0-based position in body order (notifications,
    then their entities, flattened).
    """
    qb = F.from_json("body", _QB_BODY)["eventNotifications"]
    qb_items = F.flatten(F.transform(qb, lambda n: F.transform(
        F.coalesce(n["dataChangeEvent"]["entities"], F.array()),
        lambda e: F.struct(n["realmId"].alias("realm"), e["name"].alias("entity"), e["id"].alias("entity_id")))))
    xero_items = F.transform(F.from_json("body", _XERO_BODY)["events"], lambda e: F.struct(
        e["tenantId"].alias("realm"), e["eventCategory"].alias("entity"), e["resourceId"].alias("entity_id")))
    items = F.when(F.col("provider") == "quickbooks", qb_items).when(F.col("provider") == "xero", xero_items)
    out = accepted.select("seq", "provider", "received_at", F.posexplode(items).alias("pos", "e"))
    return out.select("seq", F.col("pos").cast("int"), "provider", "received_at", "e.realm", "e.entity",
                      "e.entity_id")


def sync_requests(accepted: DataFrame, connections: DataFrame) -> DataFrame:
    """Sync requests from accepted deliveries for tenants with an active connection.

    quickbooks: one incremental request per notification naming a ledger
    entity; xero: one full request per event of a synced category.  The realm
    must be the external id of an active connection of that provider (the
    lowest-id one decides the tenant).  A body delivered again yields
    requests only from its earliest delivery.
    """
    first = accepted.groupBy(F.sha2(F.col("body"), 256).alias("_h")).agg(F.min("seq").alias("seq"))
    deliveries = accepted.join(first.select("seq"), "seq", "left_semi")
    qb = F.transform(F.from_json("body", _QB_BODY)["eventNotifications"], lambda n: F.struct(
        n["realmId"].alias("realm"),
        F.exists(F.coalesce(n["dataChangeEvent"]["entities"], F.array()),
                 lambda e: e["name"].isin(*QUICKBOOKS_SYNC_ENTITIES)).alias("wanted")))
    xero = F.transform(F.from_json("body", _XERO_BODY)["events"], lambda e: F.struct(
        e["tenantId"].alias("realm"), F.coalesce(e["eventCategory"].isin(*XERO_SYNC_CATEGORIES), F.lit(False))
        .alias("wanted")))
    items = F.when(F.col("provider") == "quickbooks", qb).when(F.col("provider") == "xero", xero)
    rows = deliveries.select("seq", "provider", "received_at", F.posexplode(items).alias("pos", "e")).filter(
        F.coalesce(F.col("e.wanted"), F.lit(False)))
    active = (connections.filter(F.col("status") == "active")
              .groupBy("provider", F.col("external_id").alias("realm"))
              .agg(F.min_by("tenant_id", "id").alias("tenant_id")))
    out = rows.select("seq", "pos", "provider", "received_at", F.col("e.realm").alias("realm")).join(
        active, ["provider", "realm"], "inner")
    mode = F.when(F.col("provider") == "quickbooks", F.lit("incremental")).otherwise(F.lit("full"))
    return out.select("seq", F.col("pos").cast("int"), "tenant_id", "provider", mode.alias("mode"), "received_at")
