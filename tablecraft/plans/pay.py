"""Pay-history and performance-review jobs over `pay_history` and `reviews`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.dates import parse_strict_date
from tablecraft.operators import windows as wn
from tablecraft.operators.aggregates import pivot_last_n
from tablecraft.operators.dedup import earliest_by_text_date
from tablecraft.operators.ranking import most_occurrences, nth_highest
from tablecraft.plans.common import STAFF_CTE, current_staff
from tablecraft.sources.tables import read_table


def _pay(spark, folder) -> DataFrame:
    """Pay records with exact repeats removed."""
    return read_table(spark, folder, "pay_history").distinct()


def earliest_pay_period(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee's pay record with the earliest period end (dd-MMM-yyyy text parsed; others NULL, last)."""
    pay = read_table(spark, folder, "pay_history").select("emp_id", "pay_year", "period_end")
    parsed = parse_strict_date("period_end", "dd-MMM-yyyy")
    return earliest_by_text_date(pay, ["emp_id"], "period_end", ["pay_year"], parsed)


EARLIEST_PAY_PERIOD_SQL = """
WITH p AS (
  SELECT emp_id, pay_year,
         CASE WHEN regexp_matches(period_end, '^[0-9]{2}-[A-Z][a-z]{2}-[0-9]{4}$')
              THEN CAST(try_strptime(period_end, '%d-%b-%Y') AS DATE) END AS period_end
  FROM pay_history
)
SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY period_end NULLS LAST, pay_year) = 1
"""


def repeated_salary_increases(spark: SparkSession, folder: str) -> DataFrame:
    """Employees whose salary rose from one recorded year to the next at least three times."""
    pay = _pay(spark, folder).where(F.col("salary").isNotNull())
    return wn.repeated_increases(pay, "emp_id", "salary", ["pay_year"], 3, "increase_count")


REPEATED_SALARY_INCREASES_SQL = """
WITH p AS (SELECT DISTINCT * FROM pay_history WHERE salary IS NOT NULL),
r AS (SELECT emp_id, salary > lag(salary) OVER (PARTITION BY emp_id ORDER BY pay_year) AS rise FROM p)
SELECT emp_id, count(*) FILTER (WHERE rise) AS increase_count FROM r GROUP BY emp_id
HAVING count(*) FILTER (WHERE rise) >= 3
"""


def yearly_salary_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per employee and recorded year, the salary change from the previous recorded year (0 for the first)."""
    pay = _pay(spark, folder).where(F.col("salary").isNotNull()).select("emp_id", "pay_year", "salary")
    return wn.previous_delta(pay, "emp_id", "salary", ["pay_year"], "change").withColumn(
        "change", F.col("change").cast("bigint")
    )


YEARLY_SALARY_CHANGE_SQL = """
WITH p AS (SELECT DISTINCT * FROM pay_history WHERE salary IS NOT NULL)
SELECT emp_id, pay_year, salary,
       COALESCE(salary - lag(salary) OVER (PARTITION BY emp_id ORDER BY pay_year), 0) AS change
FROM p
"""


def second_highest_commission(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee's pay records holding their second-highest distinct commission."""
    pay = _pay(spark, folder).where(F.col("commission").isNotNull()).select("emp_id", "pay_year", "commission")
    return nth_highest(pay, ["emp_id"], "commission", 2)


SECOND_HIGHEST_COMMISSION_SQL = """
WITH p AS (SELECT DISTINCT * FROM pay_history WHERE commission IS NOT NULL)
SELECT emp_id, pay_year, commission FROM p
QUALIFY dense_rank() OVER (PARTITION BY emp_id ORDER BY commission DESC) = 2
"""


def _rated(spark, folder) -> DataFrame:
    return read_table(spark, folder, "reviews").where(F.col("rating").isNotNull())


def improving_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Employees whose last three ratings rise strictly, scored by newest minus oldest of the three."""
    scores = wn.rising_last_n(_rated(spark, folder), "emp_id", "rating", ["review_date", "review_id"], 3, "improvement_score")
    names = current_staff(read_table(spark, folder, "staff")).select("emp_id", F.trim("emp_name").alias("emp_name"))
    return scores.join(names, "emp_id").select("emp_id", "emp_name", F.col("improvement_score").cast("int"))


IMPROVING_EMPLOYEES_SQL = f"""
WITH {STAFF_CTE},
r AS (
  SELECT emp_id, rating, row_number() OVER (PARTITION BY emp_id ORDER BY review_date DESC, review_id DESC) AS rn
  FROM reviews WHERE rating IS NOT NULL
),
w AS (
  SELECT emp_id, max(rating) FILTER (WHERE rn = 1) AS r1, max(rating) FILTER (WHERE rn = 2) AS r2,
         max(rating) FILTER (WHERE rn = 3) AS r3
  FROM r GROUP BY emp_id
)
SELECT w.emp_id, trim(cs.emp_name) AS emp_name, CAST(r1 - r3 AS INTEGER) AS improvement_score
FROM w JOIN cs ON cs.emp_id = w.emp_id
WHERE r3 IS NOT NULL AND r1 > r2 AND r2 > r3
"""


def latest_ratings_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee's three most recent ratings side by side, newest first (NULL where fewer)."""
    return pivot_last_n(_rated(spark, folder), "emp_id", "rating", ["review_date", "review_id"], 3, "rating_")


LATEST_RATINGS_PIVOT_SQL = """
WITH r AS (
  SELECT emp_id, rating, row_number() OVER (PARTITION BY emp_id ORDER BY review_date DESC, review_id DESC) AS rn
  FROM reviews WHERE rating IS NOT NULL
)
SELECT emp_id, max(rating) FILTER (WHERE rn = 1) AS rating_1, max(rating) FILTER (WHERE rn = 2) AS rating_2,
       max(rating) FILTER (WHERE rn = 3) AS rating_3
FROM r GROUP BY emp_id
"""


def first_last_rating_improvement(spark: SparkSession, folder: str) -> DataFrame:
    """Employees whose latest rating is above their first, with both."""
    return wn.first_last_improvement(
        _rated(spark, folder), ["emp_id"], "rating", ["review_date", "review_id"], ("first_rating", "latest_rating")
    )


FIRST_LAST_RATING_IMPROVEMENT_SQL = """
WITH g AS (
  SELECT emp_id, arg_min(rating, (review_date, review_id)) AS first_rating,
         arg_max(rating, (review_date, review_id)) AS latest_rating
  FROM reviews WHERE rating IS NOT NULL GROUP BY emp_id
)
SELECT * FROM g WHERE latest_rating > first_rating
"""


def most_top_ratings(rating_lists: DataFrame, key: str = "emp_id", ratings: str = "ratings") -> DataFrame:
    """Employees whose rating lists hold the most 5s, ties kept; none when no 5 occurs.

    `rating_lists` holds one array of ratings per employee.
    """
    return most_occurrences(rating_lists, key, ratings, 5, "five_count")
