"""Guest survey answers: positions, wide score tables, the latest answer per
question, per-region means, and the match between checks and surveys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.joins import merge, sized_broadcast
from tessera.operators.labels import reset_index, row_position
from tessera.operators.reshape import pivot, pivot_table, unstack
from tessera.plans.common import (
    CURRENT_CHECKS_CTE,
    QUESTIONS,
    current_checks,
    distinct_feedback,
    normalized_question,
    table,
)

_ANSWER_ORDER = ["response_id", "question", "answered_at"]
TOP_SCORE = 5


def feedback_reset_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-score answers with their old positions kept and new positions 0..n-1."""
    feedback = table(spark, data_dir, "feedback").select(*_ANSWER_ORDER, "score")
    positioned = row_position(feedback, _ANSWER_ORDER, name="old_pos")
    top = positioned.where(F.col("score") == TOP_SCORE)
    renumbered = reset_index(top, ["old_pos"], name="pos")
    return renumbered.select("pos", "old_pos", "response_id", "question", "score")


FEEDBACK_RESET_INDEX_SQL = f"""
SELECT row_number() OVER (ORDER BY old_pos) - 1 AS pos, old_pos, response_id, question, score FROM (
  SELECT row_number() OVER (ORDER BY response_id, question, answered_at) - 1 AS old_pos, * FROM feedback)
WHERE score = {TOP_SCORE}
"""


def _counted_answers(feedback: DataFrame) -> DataFrame:
    """Distinct answers to the listed questions with a score of 1 to 5."""
    answers = distinct_feedback(feedback).withColumn("question", normalized_question("question"))
    return answers.where(F.col("question").isin(QUESTIONS))


_COUNTED_SQL = """counted AS (
  SELECT response_id, bill_id, lower(regexp_replace(question, '^\\s+|\\s+$', '', 'g')) AS question, score, answered_at
  FROM (SELECT DISTINCT ON (response_id, question, answered_at) * FROM feedback))"""


def feedback_scores_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per survey with the mean counted score per question as columns."""
    answers = _counted_answers(table(spark, data_dir, "feedback"))
    valid = F.when(F.col("score").between(1, 5), F.col("score"))
    scored = answers.withColumn("score", valid.cast("double"))
    wide = pivot_table(scored, ["response_id"], "question", "score", "mean", QUESTIONS)
    counted = scored.groupBy("response_id").agg(F.count("score").alias("n_counted"))
    return wide.join(counted, "response_id").select("response_id", *QUESTIONS, "n_counted")


FEEDBACK_SCORES_WIDE_SQL = f"""
WITH {_COUNTED_SQL},
c AS (SELECT response_id, question, CASE WHEN score BETWEEN 1 AND 5 THEN CAST(score AS DOUBLE) END AS s
      FROM counted WHERE question IN ({', '.join(f"'{q}'" for q in QUESTIONS)}))
SELECT response_id, {', '.join(f"avg(s) FILTER (WHERE question = '{q}') AS {q}" for q in QUESTIONS)},
       count(s) AS n_counted
FROM c GROUP BY response_id
"""


def feedback_latest_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey answers pivoted without aggregating: each question's latest answer.

    Fails if a survey still holds two different answers to one question at
    its latest time, as a pivot cell must hold one value.
    """
    answers = _counted_answers(table(spark, data_dir, "feedback"))
    w = Window.partitionBy("response_id", "question").orderBy(F.col("answered_at").desc())
    latest = (
        answers.withColumn("_rank", F.rank().over(w))
        .where(F.col("_rank") == 1)
        .dropDuplicates(["response_id", "question", "score"])
    )
    wide = pivot(latest, ["response_id"], "question", "score", QUESTIONS, check=True)
    bill = answers.groupBy("response_id").agg(
        F.max_by(F.struct("bill_id"), F.struct("answered_at", "question"))["bill_id"].alias("bill_id")
    )
    return wide.join(bill, "response_id").select("response_id", "bill_id", *QUESTIONS)


FEEDBACK_LATEST_WIDE_SQL = f"""
WITH {_COUNTED_SQL},
c AS (SELECT * FROM counted WHERE question IN ({', '.join(f"'{q}'" for q in QUESTIONS)})),
l AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY response_id, question ORDER BY answered_at DESC) = 1),
b AS (SELECT response_id, bill_id FROM c
      QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY answered_at DESC, question DESC) = 1)
SELECT l.response_id, any_value(b.bill_id) AS bill_id,
       {', '.join(f"max(score) FILTER (WHERE question = '{q}') AS {q}" for q in QUESTIONS)}
FROM l JOIN b ON l.response_id = b.response_id GROUP BY l.response_id
"""


def region_question_unstack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean counted score per region and question, questions moved into columns."""
    answers = _counted_answers(table(spark, data_dir, "feedback")).where(F.col("score").between(1, 5))
    checks = current_checks(table(spark, data_dir, "bills")).select("bill_id", "venue_id")
    venues = table(spark, data_dir, "venues").select("venue_id", "region")
    regional = answers.join(checks, "bill_id", "inner").join(sized_broadcast(venues), "venue_id", "inner")
    means = regional.groupBy("region", "question").agg(F.avg("score").alias("mean_score"))
    return unstack(means, ["region"], "question", "mean_score", QUESTIONS).select("region", *QUESTIONS)


REGION_QUESTION_UNSTACK_SQL = f"""
WITH {_COUNTED_SQL}, {CURRENT_CHECKS_CTE},
c AS (SELECT v.region, a.question, a.score FROM counted a
      JOIN current_checks k ON a.bill_id = k.bill_id JOIN venues v ON k.venue_id = v.venue_id
      WHERE a.score BETWEEN 1 AND 5 AND a.question IN ({', '.join(f"'{q}'" for q in QUESTIONS)}))
SELECT region, {', '.join(f"avg(score) FILTER (WHERE question = '{q}') AS {q}" for q in QUESTIONS)}
FROM c GROUP BY region
"""


def bills_feedback_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current checks outer-joined with surveys on bill_id, marked by origin."""
    checks = current_checks(table(spark, data_dir, "bills")).select("bill_id", "venue_id")
    surveys = table(spark, data_dir, "feedback").select("response_id", "bill_id").distinct()
    joined = merge(checks, surveys, "outer", on=["bill_id"], indicator=True, match_nulls=False)
    return joined.select("bill_id", "venue_id", "response_id", "_merge")


BILLS_FEEDBACK_INDICATOR_SQL = f"""
WITH {CURRENT_CHECKS_CTE},
s AS (SELECT DISTINCT response_id, bill_id FROM feedback)
SELECT coalesce(c.bill_id, s.bill_id) AS bill_id, c.venue_id, s.response_id,
       CASE WHEN c.bill_id IS NOT NULL AND s.response_id IS NOT NULL THEN 'both'
            WHEN c.bill_id IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS _merge
FROM (SELECT bill_id, venue_id FROM current_checks) c FULL JOIN s ON c.bill_id = s.bill_id
"""
