"""Judge web captures by the domain lists that held when each page was fetched.

A list is a history of dated changes: a domain is added under a category and
may be removed and added again. The history becomes validity intervals, and
each capture is joined to the intervals that cover its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.operators.dimensions import small_side


def host(url: str | Column) -> Column:
    """The lower-case host of an absolute URL without user, port and final dot; null if there is none."""
    column = F.col(url) if isinstance(url, str) else url
    found = F.regexp_extract(column, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@\s]+)", 1)
    return F.nullif(F.rtrim(F.lower(found), F.lit(".")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated list changes into (``domain``, ``category``, ``since``, ``until``).

    ``entries`` has ``domain``, ``category``, ``changed_at`` and ``action``
    (``add`` or ``remove``). An addition holds from its date to the next
    change of the same domain and category; ``until`` is null while it holds.
    Of changes at one moment a removal wins. Rows with a null domain or date
    or another action are skipped, repeated rows change nothing.
    """
    changes = (entries.filter("domain IS NOT NULL AND changed_at IS NOT NULL AND action IN ('add', 'remove')")
               .groupBy(F.lower("domain").alias("domain"), "category", F.col("changed_at").alias("since"))
               .agg(F.max("action").alias("action")))
    history = Window.partitionBy("domain", "category").orderBy("since")
    return (changes.withColumn("until", F.lead("since").over(history))
            .filter("action = 'add'").select("domain", "category", "since", "until"))


def filter_captures(captures: DataFrame, entries: DataFrame, url: str = "url",
                    fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` with ``host``, ``categories`` and ``blocked``.

    A capture is blocked if its host or a parent domain was listed when it was
    fetched; ``categories`` names the lists, sorted. Captures without a host
    or fetch time are never blocked, an empty list blocks nothing, repeated
    rows are kept, and input columns with these three names are replaced.

    Lists are looked up once for each host and moment, so a host that holds
    many captures isn't joined capture by capture.
    """
    kept = [c for c in captures.columns if c.lower() not in ("host", "categories", "blocked")]
    captures = captures.select(*kept, host(url).alias("host"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    moments = (captures.select("host", F.col(fetched_at).alias("_at"))
               .filter("host IS NOT NULL AND _at IS NOT NULL").distinct())
    held = (F.col("_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("_at") < F.col("until")))
    found = (moments.withColumn("domain", F.explode(parents))
             .join(small_side(validity_intervals(entries)), "domain").filter(held)
             .groupBy(F.col("host").alias("_host"), "_at")
             .agg(F.array_sort(F.collect_set(F.coalesce("category", F.lit("")))).alias("categories")))
    return (captures.join(found, (F.col("host") == F.col("_host")) & (F.col(fetched_at) == F.col("_at")), "left")
            .select(*kept, "host",
                    F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
                    F.col("categories").isNotNull().alias("blocked")))
