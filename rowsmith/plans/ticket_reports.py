"""Reports on how tickets travel and what support groups write about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.operators.changelog import pivot_change_log
from rowsmith.operators.ordered import ordered_scan, with_bucket
from rowsmith.plans.tickets import DAY_SECONDS, GROUP_FIELD, TIMELINE_CTE_SQL, read_log, timeline_frame

COMMENT_FIELD = "comment"


def path_variants(frame: DataFrame) -> DataFrame:
    """Every distinct way through the statuses, with its tickets and their mean duration.

    Only changes of status are gathered per ticket, since a path is one value
    of the result anyway; the rows in between stay where they are.
    """
    changed = F.col("status").isNotNull() & ~F.col("status").eqNullSafe(F.col("status_before"))
    steps = F.array_sort(F.collect_list(F.when(changed, F.struct("restime", "status"))))
    per_ticket = frame.groupBy("ticket_id").agg(
        F.transform(steps, lambda step: step["status"]).alias("path"),
        (F.max("restime") - F.min("restime")).alias("seconds"))
    paths = per_ticket.groupBy("path").agg(F.count(F.lit(1)).alias("tickets"), F.sum("seconds").alias("seconds"))
    all_tickets = frame.select("ticket_id").distinct().agg(F.count(F.lit(1)).alias("n"))
    return paths.select("path", "tickets", (F.col("tickets") / all_tickets.scalar()).alias("share"),
                        (F.col("seconds") / F.col("tickets") / F.lit(3600.0)).alias("mean_hours"))


def comments_with_group(log: DataFrame) -> DataFrame:
    """The distinct words of each comment with the support group that held the ticket then.

    Comments written while no group held the ticket are left out.
    """
    comments = log.where((F.lower("fieldname") == COMMENT_FIELD) & F.col("fieldvalue").isNotNull())
    instants = pivot_change_log(log, "objectid", "restime", "fieldname", "fieldvalue",
                                values={"group_value": GROUP_FIELD}, flags={"commented": COMMENT_FIELD})
    held = ordered_scan(with_bucket(instants, "restime", DAY_SECONDS, "bucket"), ["objectid"], "restime", "bucket",
                        carry=["group_value"])
    held = held.where(F.col("commented").isNotNull() & (F.col("group_value_filled") != "")).select(
        "objectid", "restime", F.col("group_value_filled").alias("group_name"))
    words = F.array_distinct(F.transform(F.regexp_extract_all("fieldvalue", F.lit(r"\p{L}+"), F.lit(0)), F.lower))
    return comments.select("objectid", "restime", words.alias("words")).join(held, ["objectid", "restime"])


def group_keywords(log: DataFrame, top: int = 20) -> DataFrame:
    """The words that mark each support group's comments: on many of its tickets, on few of all.

    ``score`` is the group's tickets with the word times ln(all tickets / all tickets with it).
    """
    comments = comments_with_group(log)
    found = comments.select("group_name", "objectid", F.explode("words").alias("word")).distinct()
    of_group = found.groupBy("group_name", "word").agg(F.count(F.lit(1)).alias("tickets"))
    of_all = (found.select("word", "objectid").distinct()
              .groupBy("word").agg(F.count(F.lit(1)).alias("all_tickets")))
    commented = comments.select("objectid").distinct().agg(F.count(F.lit(1)).alias("n"))
    scored = of_group.join(of_all, "word").withColumn(
        "score", F.col("tickets") * F.ln(commented.scalar() / F.col("all_tickets")))
    # Equal scores may differ in their last digits when they come from different counts.
    best = Window.partitionBy("group_name").orderBy(F.round("score", 9).desc(), "word")
    return (scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= top)
            .select("group_name", "word", "tickets", "all_tickets", "score"))


def path_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return path_variants(timeline_frame(read_log(spark, tables_dir)))


def group_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_keywords(read_log(spark, tables_dir))


PATH_VARIANTS_SQL = TIMELINE_CTE_SQL + """,
steps AS (SELECT *, lag(status) OVER (PARTITION BY ticket_id ORDER BY restime) AS before FROM timeline),
tickets AS (
  SELECT ticket_id, max(restime) - min(restime) AS seconds,
         coalesce(list(status ORDER BY restime)
                  FILTER (WHERE status IS NOT NULL AND status IS DISTINCT FROM before), []) AS path
  FROM steps GROUP BY ticket_id)
SELECT path, count(*) AS tickets, count(*) / (SELECT count(*) FROM tickets) AS share, avg(seconds) / 3600 AS mean_hours
FROM tickets GROUP BY path
"""
GROUP_KEYWORDS_SQL = TIMELINE_CTE_SQL + r""",
comments AS (
  SELECT l.objectid, t.group_name, l.fieldvalue
  FROM (SELECT * FROM ticket_log WHERE lower(fieldname) = 'comment' AND fieldvalue IS NOT NULL) l
  ASOF JOIN timeline t ON l.objectid = t.ticket_id AND l.restime >= t.restime
  WHERE t.group_name <> ''),
words AS (SELECT DISTINCT objectid, group_name, lower(unnest(regexp_extract_all(fieldvalue, '\p{L}+'))) AS word
          FROM comments),
of_all AS (SELECT word, count(DISTINCT objectid) AS all_tickets FROM words GROUP BY word),
of_group AS (SELECT group_name, word, count(*) AS tickets FROM words GROUP BY group_name, word)
SELECT group_name, word, tickets, all_tickets,
       tickets * ln((SELECT count(DISTINCT objectid) FROM comments) / all_tickets) AS score
FROM of_group JOIN of_all USING (word)
QUALIFY row_number() OVER (PARTITION BY group_name ORDER BY round(score, 9) DESC, word) <= 20
"""
