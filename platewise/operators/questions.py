"""Keyword question answering over strictly cleaned listings.

Each question gets the intent of the first keyword it contains.  The four
possible answers are computed once per run (each a top-1 over the
listings) into a table of at most five rows, which is broadcast into a
join with the questions, so answering scales with the number of questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.numbers import exact_mean
from platewise.functions.text import HELP_INTENT, HELP_TEXT, question_intent
from platewise.operators.sql_fragments import STRICT_LISTINGS_CTE


def classify_questions(questions: DataFrame, text_col: str = "question") -> DataFrame:
    return questions.withColumn("intent", question_intent(F.col(text_col)))


def answer_table(strict: DataFrame) -> DataFrame:
    """(intent, answer) for best, cheap, city, popular and help; five rows.

    Each task keeps only its first row in each order, so nothing is sorted
    or shuffled but the cities' exact mean ratings.  With no listings only
    the help text is there.
    """
    spark = strict.sparkSession
    cities = strict.groupBy("city").agg(exact_mean("rating").alias("mean"))
    firsts = {
        "best": (strict, "name", [F.desc("rating"), F.asc("restaurant_id"), F.desc("name")]),
        "cheap": (strict, "name", [F.asc("cost"), F.asc("restaurant_id"), F.asc("name")]),
        "popular": (strict, "name", [F.desc("votes"), F.asc("restaurant_id"), F.desc("name")]),
        "city": (cities, "city", [F.desc("mean"), F.asc("city")]),
    }
    answers = spark.range(1).select(F.lit(HELP_INTENT).alias("intent"), F.lit(HELP_TEXT).alias("answer"))
    for intent, (rows, answer, order) in firsts.items():
        answers = answers.unionByName(rows.orderBy(*order).limit(1).select(F.lit(intent).alias("intent"), F.col(answer).alias("answer")))
    return answers


def answer_questions(strict: DataFrame, questions: DataFrame, text_col: str = "question") -> DataFrame:
    """question_id, intent, answer for every non-empty question."""
    asked = classify_questions(questions, text_col).where(F.col("intent").isNotNull())
    answers = F.broadcast(answer_table(strict))
    return asked.join(answers, "intent", "left").select("question_id", "intent", "answer", text_col)


_S = STRICT_LISTINGS_CTE.strip()

_INTENT_SQL = """
CASE WHEN question IS NULL OR question = '' THEN NULL
     WHEN contains(lower(question), 'best') THEN 'best'
     WHEN contains(lower(question), 'cheap') THEN 'cheap'
     WHEN contains(lower(question), 'city') THEN 'city'
     WHEN contains(lower(question), 'popular') THEN 'popular'
     ELSE 'help' END
"""

# Intent of every question.
QUESTION_INTENT_SQL = f"SELECT question_id, {_INTENT_SQL.strip()} AS intent FROM chat_questions"

# Answer of every non-empty question.
ANSWER_QUESTIONS_SQL = f"""
WITH {_S},
answers AS (
  SELECT 'best' AS intent, (SELECT name FROM strict ORDER BY rating DESC, restaurant_id LIMIT 1) AS answer
  UNION ALL SELECT 'cheap', (SELECT name FROM strict ORDER BY cost ASC, restaurant_id LIMIT 1)
  UNION ALL SELECT 'city', (SELECT city FROM strict GROUP BY city
                            ORDER BY SUM(CAST(rating AS DECIMAL(38,10))) / COUNT(*) DESC, city LIMIT 1)
  UNION ALL SELECT 'popular', (SELECT name FROM strict ORDER BY votes DESC, restaurant_id LIMIT 1)
  UNION ALL SELECT 'help', '{HELP_TEXT}'),
q AS (SELECT question_id, {_INTENT_SQL.strip()} AS intent FROM chat_questions)
SELECT q.question_id, q.intent, a.answer FROM q LEFT JOIN answers a ON q.intent = a.intent
WHERE q.intent IS NOT NULL
"""
