"""URL filters that change over time.

Lists of hosts and paths come as dated entries: an entry is added on one date
and may be removed on another. These become validity intervals, and each
capture is held against the entries that were in force when it was fetched.
Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: str | Column) -> Column:
    """The host in lower case, without user, port and a closing full stop; null if there is none."""
    host = F.regexp_extract(F.lower(F.col(url) if isinstance(url, str) else url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def url_keys(url: str) -> Column:
    """All patterns that match a URL: its host and each parent domain, and the host with each leading part of the path."""
    host = host_of(url)
    labels = F.split(host, r"\.")
    count = F.size(labels)
    domains = F.transform(F.sequence(F.lit(1), count), lambda i: F.array_join(F.slice(labels, i, count), "."))
    path = F.filter(F.split(F.regexp_extract(F.col(url), r"://[^/?#]*/([^?#]*)", 1), "/"), lambda x: x != "")
    folders = F.transform(F.sequence(F.lit(0), F.size(path)), lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(path, 1, i), "/")))
    return F.when(host.isNotNull(), F.array_distinct(F.concat(domains, folders)))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals [since, until) in which each pattern of a list is in force.

    entries has list, pattern, listed (true: added, false: removed) and dated. Of
    entries for one pattern at one time, a removal wins. Adding a pattern again
    while it is in force changes nothing. until is null while it is still in force.
    """
    dated = entries.where("list is not null and pattern is not null and listed is not null and dated is not null")
    changes = dated.groupBy("list", F.lower("pattern").alias("pattern"), "dated").agg(F.min("listed").alias("listed"))
    order = Window.partitionBy("list", "pattern").orderBy("dated")
    changed = changes.withColumn("before", F.lag("listed", 1, False).over(order)).where("listed != before")
    return changed.withColumn("until", F.lead("dated").over(order)).where("listed").select("list", "pattern", F.col("dated").alias("since"), "until")


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Which captures were blocked when they were fetched, and by what.

    captures has capture_id, url and fetched_at; other columns are ignored. Each
    row gives one row: capture_id, host, fetched_at, blocked, and blocked_by, the
    sorted list/pattern names in force then. Captures are matched by their host,
    its parent domains, and leading parts of the path. A capture without host or
    time is never blocked. Rows with one capture_id count as one capture, which
    is blocked if any of them is; a null capture_id is never blocked.
    """
    keys = captures.where("capture_id is not null").select("capture_id", "fetched_at", F.explode(url_keys("url")).alias("pattern"))
    active = (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    matches = keys.join(validity(entries), "pattern").where(active)
    blocked = matches.groupBy("capture_id").agg(F.sort_array(F.collect_set(F.concat_ws(":", "list", "pattern"))).alias("blocked_by"))
    found = captures.select("capture_id", host_of("url").alias("host"), "fetched_at").join(blocked, "capture_id", "left")
    return found.select("capture_id", "host", "fetched_at", F.col("blocked_by").isNotNull().alias("blocked"), F.coalesce("blocked_by", F.array().cast("array<string>")).alias("blocked_by"))
