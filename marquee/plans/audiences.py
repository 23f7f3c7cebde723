"""How far campaign audiences overlap, so that nobody is written to twice."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.labels import plan_label
from marquee.sources.tables import read_table


def overlaps(audiences: Mapping[str, DataFrame]) -> DataFrame:
    """For each two audiences: members of both, of only one, and of either.

    Each audience is a table with ``user_id``; repeats and missing ids don't count. A user's audiences become the bits of one
    number, so users are shuffled once and everything else is counted from a row for each combination. 62 audiences at most.
    """
    names = list(audiences)
    marked = [table.where("user_id IS NOT NULL").select("user_id", F.lit(1 << i).cast("long").alias("bit")) for i, table in enumerate(audiences.values())]
    groups = reduce(DataFrame.unionByName, marked).groupBy("user_id").agg(F.bit_or("bit").alias("bits")).groupBy("bits").count()
    pairs = F.array(*[
        F.struct(F.lit(names[i]).alias("audience"), F.lit(names[j]).alias("other"), F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in combinations(range(len(names)), 2)
    ])
    rows = groups.select("count", "bits", F.explode(pairs).alias("p")).select("count", "p.*", F.expr("getbit(bits, p.i) = 1").alias("a"), F.expr("getbit(bits, p.j) = 1").alias("b"))
    tally = lambda members: F.sum(F.when(members, F.col("count")).otherwise(0))
    a, b = F.col("a"), F.col("b")
    return rows.groupBy("audience", "other").agg(
        tally(a & b).alias("in_both"), tally(a & ~b).alias("only_audience"), tally(b & ~a).alias("only_other"), tally(a | b).alias("in_either")
    )


def campaign_audience_overlap(spark: SparkSession, base_dir: str, as_of: str = "2027-01-01", days: int = 30) -> DataFrame:
    """Overlap of Premium members, viewers and ticket writers of the last ``days``, and users who rate titles."""
    recent = lambda column: F.col(column).between(F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {days} DAYS"), F.lit(as_of).cast("timestamp"))
    return overlaps({
        "premium": read_table(spark, base_dir, "users", ["user_id", "plan"]).where(plan_label("plan") == "Premium"),
        "viewers": read_table(spark, base_dir, "watch_events", ["user_id", "watch_started"]).where(recent("watch_started")),
        "ticket_writers": read_table(spark, base_dir, "support_tickets", ["user_id", "created_at"]).where(recent("created_at")),
        "raters": read_table(spark, base_dir, "ratings", ["user_id"]),
    })


CAMPAIGN_AUDIENCE_OVERLAP_SQL = """
WITH m AS (
  SELECT 1 AS i, 'premium' AS name, user_id FROM users WHERE lower(trim(plan)) = 'premium'
  UNION SELECT 2, 'viewers', user_id FROM watch_events
        WHERE watch_started BETWEEN TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 30 DAY AND TIMESTAMPTZ '2027-01-01 00:00:00+00'
  UNION SELECT 3, 'ticket_writers', user_id FROM support_tickets
        WHERE created_at BETWEEN TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 30 DAY AND TIMESTAMPTZ '2027-01-01 00:00:00+00'
  UNION SELECT 4, 'raters', user_id FROM ratings),
k AS (SELECT * FROM m WHERE user_id IS NOT NULL),
s AS (SELECT i, name, count(*) AS n FROM k GROUP BY 1, 2),
b AS (SELECT x.i, y.i AS j, count(*) AS n FROM k x JOIN k y ON x.user_id = y.user_id AND x.i < y.i GROUP BY 1, 2)
SELECT x.name AS audience, y.name AS other, coalesce(b.n, 0) AS in_both, x.n - coalesce(b.n, 0) AS only_audience,
       y.n - coalesce(b.n, 0) AS only_other, x.n + y.n - coalesce(b.n, 0) AS in_either
FROM s x JOIN s y ON x.i < y.i LEFT JOIN b ON b.i = x.i AND b.j = y.i
"""
