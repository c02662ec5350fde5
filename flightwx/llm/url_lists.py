"""Check captured URLs against filter lists as they stood when each page was fetched.

Method.  A list's dated additions and removals of an address become intervals in which
the address was listed.  Each capture looks up its host, the domains above it and its path
from the top down, and an as-of join by month and fetch time finds the entries that were
active.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightwx.llm.tables import Workspace
from flightwx.operators.asof import interval_join
from flightwx.operators.intervals import validity_intervals

URL = r"^(?i:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^?#]*)"


def listed_intervals(entries: DataFrame) -> DataFrame:
    """When each address was on each list: list_name, address, listed_from, listed_to.

    ``entries`` has list_name, address (a domain, or host/path), listed_at (timestamp
    without zone) and listed (true for an addition, false for a removal).  An entry holds
    until the next one for the same address; of several at one time an addition wins.
    Entries with a null are left out."""
    known = (entries.select("list_name", F.lower(F.rtrim(F.col("address"), F.lit("/"))).alias("address"), "listed_at", "listed")
             .dropna().groupBy("list_name", "address", "listed_at").agg(F.max("listed").alias("listed")))
    return validity_intervals(known, ["list_name", "address"], "listed_at", "listed_from", "listed_to").where(
        "listed").select("list_name", "address", "listed_from", "listed_to")


def lookup_addresses(url: Column) -> Column:
    """Addresses under which a URL may be listed: its host and every domain above it, and
    the host with each leading part of the path."""
    host = F.lower(F.rtrim(F.regexp_extract(url, URL, 1), F.lit(".")))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(F.lower(F.regexp_extract(url, URL, 2)), "/"), lambda s: s != "")
    paths = F.transform(F.slice(F.sequence(F.lit(0), F.size(steps)), F.lit(2), F.size(steps)),
                        lambda i: F.concat_ws("/", host, F.slice(steps, F.lit(1), i)))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def check_captures(work: Workspace, captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Which list entries were active for each of ``captures`` (page_id, url, fetched_at).

    Returns these columns, blocked, and matches: an array of list_name, address and
    listed_from in that order.  A null or malformed URL or a null time matches nothing.  Repeated rows are
    checked one by one; other columns are ignored; without captures there are no rows.
    """
    rows = work.store(captures.select("page_id", "url", "fetched_at").withColumn("row", F.monotonically_increasing_id()),
                      "captures")
    keys = rows.where("fetched_at is not null").select("row", "fetched_at", F.explode(lookup_addresses(F.col("url"))).alias("key"))
    intervals = work.store(listed_intervals(entries), "intervals")
    active = interval_join(keys, intervals, "key", "address", "fetched_at", "listed_from", "listed_to",
                           ["list_name", "address", "listed_from"], unit="MONTH").where("address is not null")
    matches = active.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("list_name", "address", "listed_from"))).alias("matches"))
    return rows.join(matches, "row", "left").select(
        "page_id", "url", "fetched_at", F.col("matches").isNotNull().alias("blocked"),
        F.coalesce("matches", F.array().cast(matches.schema["matches"].dataType)).alias("matches"))
