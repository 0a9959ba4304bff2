"""Live dashboard clients: fold their commands into subscription state and route updates to them.

Commands: ``seq, client_id, tenant_id, op, dashboards (array<int>), role``
with op one of connect, subscribe, unsubscribe, set_role, close.  The state
is reduced per client and per (client, dashboard) with ``max_by`` over
``seq``, so it can be folded micro-batch by micro-batch in any batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.ranking import global_rank
from ledgerlake.streaming.common import file_stream, latest_version, run_to_completion


def command_ops(commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reduce commands to (client ops, client-dashboard ops): the latest relevant command of each kind."""
    life = F.col("op").isin("connect", "close")
    role_set = F.col("op").isin("connect", "set_role") & F.col("role").isNotNull()
    clients = commands.groupBy("client_id").agg(
        F.max_by("tenant_id", "seq").alias("tenant_id"),
        F.max_by(F.struct("seq", "op"), F.when(life, F.col("seq"))).alias("life"),
        F.max(F.when(F.col("op") == "connect", F.col("seq"))).alias("connected_seq"),
        F.max_by(F.struct("seq", "role"), F.when(role_set, F.col("seq"))).alias("role_set"))
    subs = (commands.filter(F.col("op").isin("subscribe", "unsubscribe"))
            .select("client_id", "seq", "op", F.explode("dashboards").alias("dashboard_id"))
            .groupBy("client_id", "dashboard_id").agg(F.max_by(F.struct("seq", "op"), "seq").alias("last")))
    return clients, subs


def fold_ops(previous: tuple[DataFrame, DataFrame], fresh: tuple[DataFrame, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Combine two op states as if all their commands had been reduced together."""
    (pc, ps), (fc, fs) = previous, fresh
    clients = pc.unionByName(fc).groupBy("client_id").agg(
        F.max_by("tenant_id", F.coalesce(F.col("life.seq"), F.col("role_set.seq"))).alias("tenant_id"),
        F.max_by("life", "life.seq").alias("life"), F.max("connected_seq").alias("connected_seq"),
        F.max_by("role_set", "role_set.seq").alias("role_set"))
    subs = ps.unionByName(fs).groupBy("client_id", "dashboard_id").agg(F.max_by("last", "last.seq").alias("last"))
    return clients, subs


def subscription_state(ops: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Live clients (connected and not closed since) with their sorted dashboard set and role.

    Only what a client sent since its last connect counts: a client that never
    connected is not live, and commands that arrive between a close and the next
    connect do nothing.  The dashboard set of one client is bounded by the catalog.
    """
    clients, subs = ops
    live = clients.filter(F.col("life.op") == "connect")
    active = subs.join(live.select("client_id", "connected_seq"), "client_id").filter(
        (F.col("last.op") == "subscribe") & (F.col("last.seq") > F.col("connected_seq")))
    sets = active.groupBy("client_id").agg(F.sort_array(F.collect_set("dashboard_id")).alias("dashboards"))
    role = F.when(F.col("role_set.seq") >= F.col("connected_seq"), F.col("role_set.role"))
    return live.join(sets, "client_id", "left").select(
        "client_id", "tenant_id", role.alias("role"), F.coalesce("dashboards", F.array().cast("array<bigint>")).alias("dashboards"))


def address_updates(updates: DataFrame, subscriptions: DataFrame, access: DataFrame, number: str = "client_id") -> DataFrame:
    """Every update with the clients it is meant for, as bitmaps over the whole ``number`` of each client.

    A dashboard update is for the tenant's clients that subscribed to the dashboard,
    or to none at all, and whose role, if they have one, may see it.  An alert
    (``kind = 'alert'``) is for all the tenant's live clients.  There is one row per
    update and ``block`` of 32,768 client numbers, however many clients that is: the
    bitmaps are built once per tenant and dashboard.  Client n is bit
    ``bitmap_bit_position(n)`` in block ``bitmap_bucket_number(n)``; updates for
    nobody have no row.
    """
    block, bits = F.bitmap_bucket_number(number), F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("clients")
    # Clients without subscriptions get a null dashboard here, which stands for all.
    wishes = subscriptions.select("tenant_id", "role", F.explode_outer("dashboards").alias("dashboard_id"), number).groupBy(
        "tenant_id", "role", "dashboard_id", block.alias("block")).agg(bits)
    updates = updates.select("update_id", "tenant_id", "dashboard_id", "kind").distinct()
    news = updates.filter(F.col("kind") != "alert")
    topics = news.select("tenant_id", "dashboard_id").distinct()
    wished = topics.join(wishes, ["tenant_id", "dashboard_id"]).unionByName(
        topics.join(wishes.filter(F.col("dashboard_id").isNull()).drop("dashboard_id"), "tenant_id"))
    allowed = access.select(F.col("role_name").alias("role"), "dashboard_id")
    audiences = wished.filter(F.col("role").isNull()).unionByName(
        wished.join(allowed, ["role", "dashboard_id"], "left_semi"), allowMissingColumns=True).groupBy(
        "tenant_id", "dashboard_id", "block").agg(F.bitmap_or_agg("clients").alias("clients"))
    everyone = subscriptions.groupBy("tenant_id", block.alias("block")).agg(bits)
    addressed = news.join(audiences, ["tenant_id", "dashboard_id"]).unionByName(
        updates.filter(F.col("kind") == "alert").join(everyone, "tenant_id"))
    return addressed.select("update_id", "tenant_id", "dashboard_id", "kind", "block", "clients",
                            F.bitmap_count("clients").alias("client_count"))


def client_numbers(addressed: DataFrame) -> DataFrame:
    """The rows of :func:`address_updates` once per client, with its positive ``number`` instead of the bitmap."""
    byte = F.expr("explode(filter(sequence(0, length(clients) - 1), i -> substring(clients, i + 1, 1) <> X'00'))")
    value = F.conv(F.hex(F.expr("substring(clients, byte + 1, 1)")), 16, 10).cast("int")
    kept = ["update_id", "tenant_id", "dashboard_id", "kind"]
    return (addressed.select(*kept, "block", "clients", byte.alias("byte")).select(*kept, "block", "byte", value.alias("value"))
            .select("*", F.expr("explode(filter(sequence(0, 7), i -> getbit(value, i) = 1))").alias("bit"))
            .select(*kept, ((F.col("block") - 1) * 32768 + F.col("byte") * 8 + F.col("bit") + 1).alias("number")))


def route_updates(updates: DataFrame, subscriptions: DataFrame, access: DataFrame) -> DataFrame:
    """One delivery row per update and client it is meant for, by the rules of :func:`address_updates`.

    For handing updates over; it grows with updates times clients.  Clients may have
    ids of any type.  Each client gets an update once.
    """
    numbered = global_rank(subscriptions.select("client_id", "tenant_id", "role", "dashboards"),
                           [F.col("tenant_id"), F.col("client_id")], "number")
    routed = client_numbers(address_updates(updates, numbered, access, "number"))
    return routed.join(numbered.select("number", "client_id", "role"), "number").drop("number").dropDuplicates(
        ["kind", "update_id", "client_id"])


def run_subscription_stream(spark, source_path: str, state_dir: str) -> DataFrame:
    """Fold commands landing at ``source_path`` into versioned op state, one version per micro-batch."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = command_ops(batch)
        prev_c = latest_version(spark, f"{state_dir}/clients", before=batch_id)
        prev_s = latest_version(spark, f"{state_dir}/subs", before=batch_id)
        if prev_c is not None:
            fresh = fold_ops((prev_c, prev_s), fresh)
        fresh[0].write.mode("overwrite").parquet(f"{state_dir}/clients/batch={batch_id}")
        fresh[1].write.mode("overwrite").parquet(f"{state_dir}/subs/batch={batch_id}")

    query = (file_stream(spark, source_path).writeStream.option("checkpointLocation", f"{state_dir}/checkpoint")
             .foreachBatch(apply).trigger(availableNow=True).start())
    run_to_completion(query)
    return subscription_state((latest_version(spark, f"{state_dir}/clients"),
                               latest_version(spark, f"{state_dir}/subs")))
