"""Which devices belong to one visitor: those that share an account or email address, directly or in a chain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.plans.workspace import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _given(name: str) -> Column:
    """The field's text, or null where it says that there is none."""
    return F.when(~F.col(name).isin("", "false"), F.col(name))


def _nearer(links: DataFrame, upwards: bool) -> DataFrame:
    """``links`` (node, to; node > to) with each node's neighbours tied to the smallest of them.

    With ``upwards`` those neighbours are the larger ones, else the smaller ones.
    The smallest neighbour comes from an aggregation and is joined back, so an
    account that very many devices share is never one group.
    """
    sides = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to"))) if upwards else links
    nearest = sides.groupBy("node").agg(F.min("to").alias("least")).select(
        F.col("node").alias("of"), F.least("node", "least").alias("nearest")
    )
    met = sides.join(nearest, F.col("node") == F.col("of"))
    if upwards:
        tied = met.filter("to > node").select(F.col("to").alias("node"), F.col("nearest").alias("to"))
    else:
        tied = met.select(F.col("to").alias("node"), F.col("nearest").alias("to")).unionByName(
            met.select("node", F.col("nearest").alias("to"))
        )
    return tied.filter("node > to").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, to): the smallest node that each node of ``links`` reaches, for all but the smallest ones themselves.

    ``links`` has two text columns, node and to, in any direction.  Every round
    ties neighbours to smaller nodes until all of a component hang on its
    smallest; a chain takes about as many rounds as its length has binary digits.
    """
    ends = [F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to")]
    links = stored(links.filter("node <> to").select(*ends).distinct(), "links")
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)")))
    before, now = None, links.agg(state).first()[0]
    while now != before:
        links = stored(_nearer(_nearer(links, upwards=True), upwards=False), "links")
        before, now = now, links.agg(state).first()[0]
    return links


def visitor_identities(events: DataFrame) -> DataFrame:
    """Per device, its visitor (the visitor's first device in byte order) and how many devices that visitor has.

    A device is linked to every account (user_id_db) and email address that its
    events carry, never to each other device directly, so a much shared account
    costs one link a device.  Null, empty and 'false' mean none; the case of A to Z
    does not matter in email addresses.
    """
    known = events.select(
        _given("device_id").alias("device_id"), _given("user_id_db").alias("account"),
        F.translate(_given("email_address"), _UPPER, _LOWER).alias("email"),
    ).filter("device_id IS NOT NULL")
    seen = stored(known.distinct(), "device-accounts")
    # The letter before a text says what it names; devices sort first, so each component's smallest node is one.
    device = F.concat(F.lit("d"), "device_id")
    shared = F.array(F.concat(F.lit("u"), "account"), F.concat(F.lit("m"), "email"))
    links = seen.select(device.alias("node"), F.explode(shared).alias("to")).filter("to IS NOT NULL")
    found = smallest_reachable(links)
    devices = seen.select("device_id", device.alias("node")).distinct().join(found, "node", "left")
    owned = devices.select("device_id", F.substring(F.coalesce("to", "node"), 2, 2**31 - 1).alias("visitor_id"))
    sizes = owned.groupBy("visitor_id").agg(F.count(F.lit(1)).alias("devices"))
    return owned.join(sizes, "visitor_id").select("device_id", "visitor_id", "devices")
