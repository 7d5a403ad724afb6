"""HR jobs over `staff` (an extract from two feeds, `hr_core` and `payroll`), `departments`,
`pay_history` and `reviews`.

Jobs about employees use each employee's current record, the staff row with the latest
extracted_at (`current_staff`); jobs about the extract itself use every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.dates import parse_date_formats
from tablecraft.functions.text import exactly_one_at
from tablecraft.operators import graph, joins as jn, rows as rw, text as tx
from tablecraft.operators.aggregates import collect_distinct, group_count, null_profile
from tablecraft.operators.dedup import dedup_by_identity, drop_first_duplicate, dedup_keep_latest
from tablecraft.operators.ordered import record_versions
from tablecraft.operators.ranking import nth_highest_enriched, top_rows_per_group
from tablecraft.plans.common import STAFF_CTE, current_staff
from tablecraft.sources.tables import read_table
from tablecraft.sources.workspace import work_dir


def _staff(spark, folder):
    return read_table(spark, folder, "staff")


def salary_designation(spark: SparkSession, folder: str) -> DataFrame:
    """'Manager' for a salary strictly above 10000, else 'Employee' (NULL salary included)."""
    cs = current_staff(_staff(spark, folder)).select("emp_id", "salary")
    return rw.threshold_label(cs, "salary", "Manager", "Employee", 10000, "designation")


SALARY_DESIGNATION_SQL = f"""
WITH {STAFF_CTE}
SELECT emp_id, salary, CASE WHEN salary > 10000 THEN 'Manager' ELSE 'Employee' END AS designation FROM cs
"""

# Salary bands: above 10000 is A; 5000 to 10000 inclusive is B; anything else, NULL included, is C.
SALARY_BANDS = [("salary > 10000", "A"), ("salary BETWEEN 5000 AND 10000", "B")]


def salary_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Grade A, B or C by the fixed salary bands."""
    cs = current_staff(_staff(spark, folder)).select("emp_id", "salary")
    return rw.band_label(cs, "salary", SALARY_BANDS, "C", "grade")


SALARY_GRADE_SQL = f"""
WITH {STAFF_CTE}
SELECT emp_id, salary,
       CASE WHEN salary > 10000 THEN 'A' WHEN salary BETWEEN 5000 AND 10000 THEN 'B' ELSE 'C' END AS grade
FROM cs
"""


def staff_with_department(spark: SparkSession, folder: str) -> DataFrame:
    """Every staff row (repeats kept) with its department's name and location; unknown departments dropped."""
    staff = _staff(spark, folder).select("emp_id", "emp_name", "dept_id", "source", "extracted_at")
    return jn.enrich_join(staff, read_table(spark, folder, "departments"), ["dept_id"], ["dept_name", "location"]).select(
        "emp_id", "emp_name", "dept_id", "source", "extracted_at", "dept_name", "location"
    )


STAFF_WITH_DEPARTMENT_SQL = """
SELECT s.emp_id, s.emp_name, s.dept_id, s.source, s.extracted_at, d.dept_name, d.location
FROM staff s JOIN departments d ON s.dept_id = d.dept_id
"""


def department_pairings(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of different department names once, labelled 'smaller Vs larger'."""
    return jn.unordered_pairs(read_table(spark, folder, "departments"), "dept_name", " Vs ", "label")


DEPARTMENT_PAIRINGS_SQL = """
WITH d AS (SELECT DISTINCT dept_name FROM departments WHERE dept_name IS NOT NULL)
SELECT a.dept_name || ' Vs ' || b.dept_name AS label FROM d a JOIN d b ON a.dept_name < b.dept_name
"""


def manager_grandparents(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee with their manager and their manager's manager."""
    cs = current_staff(_staff(spark, folder)).select("emp_id", "manager_id")
    return jn.grandparents(cs, "emp_id", "manager_id", ("child", "parent", "grandparent"))


MANAGER_GRANDPARENTS_SQL = f"""
WITH {STAFF_CTE}
SELECT c.emp_id AS child, c.manager_id AS parent, p.manager_id AS grandparent
FROM cs c JOIN cs p ON c.manager_id = p.emp_id WHERE p.manager_id IS NOT NULL
"""


def staff_feed_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per employee: 'new in source' (HR only), 'new in target' (payroll only) or 'mismatch' of name, email
    or salary; equal employees are omitted."""
    staff = _staff(spark, folder)
    src = dedup_keep_latest(staff.where(F.col("source") == "hr_core"), ["emp_id"], ["extracted_at"])
    tgt = dedup_keep_latest(staff.where(F.col("source") == "payroll"), ["emp_id"], ["extracted_at"])
    return jn.table_diff(src, tgt, ["emp_id"], ["emp_name", "email", "salary"])


STAFF_FEED_DIFF_SQL = """
WITH s AS (SELECT * FROM staff WHERE source = 'hr_core' QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY extracted_at DESC) = 1),
     t AS (SELECT * FROM staff WHERE source = 'payroll' QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY extracted_at DESC) = 1)
SELECT COALESCE(s.emp_id, t.emp_id) AS emp_id,
       CASE WHEN t.emp_id IS NULL THEN 'new in source' WHEN s.emp_id IS NULL THEN 'new in target' ELSE 'mismatch' END AS comment
FROM s FULL JOIN t ON s.emp_id = t.emp_id
WHERE s.emp_id IS NULL OR t.emp_id IS NULL
   OR s.emp_name IS DISTINCT FROM t.emp_name OR s.email IS DISTINCT FROM t.email OR s.salary IS DISTINCT FROM t.salary
"""


def dept_ids_other_than_max(spark: SparkSession, folder: str) -> DataFrame:
    """Staff dept_ids (one per staff row, repeats kept) other than the largest id in `departments`."""
    return jn.exclude_other_max(read_table(spark, folder, "departments"), _staff(spark, folder), "dept_id", "dept_id")


DEPT_IDS_OTHER_THAN_MAX_SQL = """
SELECT dept_id FROM staff WHERE dept_id IS NOT NULL AND dept_id <> (SELECT max(dept_id) FROM departments)
"""


def employees_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """Number of employees per department of their current record (NULL is its own group)."""
    cs = current_staff(_staff(spark, folder))
    return group_count(cs, ["dept_id"], None, "employee_count")


EMPLOYEES_PER_DEPARTMENT_SQL = f"""
WITH {STAFF_CTE}
SELECT dept_id, count(*) AS employee_count FROM cs GROUP BY dept_id
"""


def shared_salary_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Employees whose salary is also earned by at least one other employee."""
    cs = current_staff(_staff(spark, folder)).select("emp_id", "emp_name", "salary")
    return jn.shared_value_rows(cs, "salary").select("emp_id", "emp_name", "salary")


SHARED_SALARY_EMPLOYEES_SQL = f"""
WITH {STAFF_CTE}
SELECT emp_id, emp_name, salary FROM cs
WHERE salary IN (SELECT salary FROM cs WHERE salary IS NOT NULL GROUP BY salary HAVING count(*) > 1)
"""


def distinct_cities_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """Per dept_id, the ascending distinct city values of all its staff rows (compared exactly)."""
    return collect_distinct(_staff(spark, folder), ["dept_id"], "city", "cities")


DISTINCT_CITIES_PER_DEPARTMENT_SQL = """
SELECT dept_id, list_sort(list(DISTINCT city) FILTER (WHERE city IS NOT NULL)) AS cities FROM staff GROUP BY dept_id
"""


def collapse_duplicate_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Staff rows with identical name, email and phone collapse to the smallest emp_id."""
    return dedup_by_identity(_staff(spark, folder).select("emp_name", "email", "phone", "emp_id"), "emp_id")


COLLAPSE_DUPLICATE_CONTACTS_SQL = """
SELECT emp_name, email, phone, min(emp_id) AS emp_id FROM staff GROUP BY emp_name, email, phone
"""


def drop_first_staff_duplicate(spark: SparkSession, folder: str) -> DataFrame:
    """Removes only the first record (by extracted_at, then source) of each employee appearing more than once."""
    staff = _staff(spark, folder).select("emp_id", "source", "extracted_at", "salary")
    return drop_first_duplicate(staff, ["emp_id"], ["extracted_at", "source"])


DROP_FIRST_STAFF_DUPLICATE_SQL = """
SELECT emp_id, source, extracted_at, salary FROM staff
QUALIFY count(*) OVER (PARTITION BY emp_id) = 1
     OR row_number() OVER (PARTITION BY emp_id ORDER BY extracted_at, source) > 1
"""


def second_highest_salary_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Employees on their department's second-highest distinct salary, with the department name."""
    cs = current_staff(_staff(spark, folder)).where(F.col("salary").isNotNull() & F.col("dept_id").isNotNull())
    departments = read_table(spark, folder, "departments")
    second = nth_highest_enriched(cs.select("dept_id", "emp_id", "salary"), departments, "dept_id", "salary", ["dept_name"], 2)
    return second.select("dept_id", "dept_name", "emp_id", "salary")


SECOND_HIGHEST_SALARY_BY_DEPARTMENT_SQL = f"""
WITH {STAFF_CTE},
r AS (
  SELECT dept_id, emp_id, salary, dense_rank() OVER (PARTITION BY dept_id ORDER BY salary DESC) AS rk
  FROM cs WHERE salary IS NOT NULL AND dept_id IS NOT NULL
)
SELECT r.dept_id, d.dept_name, r.emp_id, r.salary FROM r JOIN departments d USING (dept_id) WHERE rk = 2
"""


def mask_staff_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Every staff row's email local part and phone number, masked."""
    staff = _staff(spark, folder).select("emp_id", "email", "phone")
    return tx.mask_contacts(staff, "email", "phone").select("emp_id", "masked_email", "masked_phone")


MASK_STAFF_CONTACTS_SQL = """
WITH x AS (SELECT emp_id, email, phone, split_part(email, '@', 1) AS l, strpos(email, '@') AS atpos FROM staff)
SELECT emp_id,
       CASE WHEN email IS NULL OR atpos = 0 THEN NULL ELSE
         left(l, 1) || '**********' ||
         CASE WHEN length(l) = 1 THEN '**' WHEN length(l) = 2 THEN '*' || right(l, 1) ELSE right(l, 2) END ||
         '@' || substr(email, atpos + 1) END AS masked_email,
       left(phone, 2) || '*****' || right(phone, 3) AS masked_phone
FROM x
"""


def contact_consistent_positions(spark: SparkSession, folder: str) -> DataFrame:
    """0-based positions, in (emp_id, source, extracted_at) order over all staff rows, of rows whose email
    and phone are both missing or both present."""
    staff = _staff(spark, folder).select("emp_id", "source", "extracted_at", "email", "phone")
    return rw.null_consistent_index(staff, ["email", "phone"], ["emp_id", "source", "extracted_at"]).select(
        "position", "emp_id"
    )


CONTACT_CONSISTENT_POSITIONS_SQL = """
WITH p AS (
  SELECT row_number() OVER (ORDER BY emp_id, source, extracted_at) - 1 AS position, emp_id, email, phone FROM staff
)
SELECT position, emp_id FROM p WHERE (email IS NULL) = (phone IS NULL)
"""


def staff_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count of every staff column, one row per column, sorted by column name."""
    return null_profile(_staff(spark, folder), long=True)


STAFF_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM staff"
    for c in ["emp_id", "emp_name", "email", "phone", "age", "dept_id", "manager_id", "salary", "hire_date",
              "city", "source", "extracted_at"]
)

# Shapes and formats of the hire dates the HR extract may carry.
HIRE_DATE_SQL = """
CASE
  WHEN regexp_matches(h, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(h, '%Y-%m-%d') AS DATE)
  WHEN regexp_matches(h, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$') THEN CAST(try_strptime(h, '%d-%m-%Y') AS DATE)
  WHEN regexp_matches(h, '^[0-9]{2}-[A-Z][a-z]{2}-[0-9]{4}$') THEN CAST(try_strptime(h, '%d-%b-%Y') AS DATE)
END"""


def standardize_hire_dates(staff: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(all rows with hire_date parsed and is_valid, quarantine of rows whose hire date does not parse)."""
    out = staff.select(
        "emp_id", "source", "extracted_at", F.col("hire_date").alias("hire_date_raw"),
        parse_date_formats("hire_date").alias("hire_date"),
    ).withColumn("is_valid", F.col("hire_date").isNotNull())
    return out, out.where(~F.col("is_valid"))


def staff_hire_date_standardize(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Hire dates parsed from yyyy-MM-dd, dd-MM-yyyy or dd-MMM-yyyy text, with a validity flag.

    Rows whose hire date does not parse are also written to `quarantine` (a new work folder by default).
    """
    out, bad = standardize_hire_dates(_staff(spark, folder))
    bad.write.mode("overwrite").parquet(quarantine or work_dir(spark, "hire_date_quarantine"))
    return out


STAFF_HIRE_DATE_STANDARDIZE_SQL = f"""
WITH x AS (SELECT *, regexp_replace(hire_date, '^\\s+|\\s+$', '', 'g') AS h FROM staff),
y AS (SELECT emp_id, source, extracted_at, hire_date AS hire_date_raw, {HIRE_DATE_SQL} AS hire_date FROM x)
SELECT *, hire_date IS NOT NULL AS is_valid FROM y
"""


def staff_data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per source feed: rows, repeated rows, missing and malformed emails, unknown departments,
    unparsable hire dates and missing salaries.

    Rows are grouped on all columns once (repeats counted in the group), so every later count is a
    weighted sum over distinct rows; departments are joined to distinct rows only.
    """
    staff = _staff(spark, folder)
    depts = read_table(spark, folder, "departments").select("dept_id", F.lit(True).alias("_known")).distinct()
    g = staff.groupBy(*staff.columns).agg(F.count(F.lit(1)).alias("_c")).join(depts, "dept_id", "left")
    c = F.col("_c")

    def weighted(cond):
        return F.sum(F.when(cond, c).otherwise(0)).cast("bigint")

    return g.groupBy("source").agg(
        F.sum(c).cast("bigint").alias("rows"),
        F.sum(c - 1).cast("bigint").alias("repeated_rows"),
        weighted(F.col("email").isNull()).alias("null_email"),
        weighted(F.col("email").isNotNull() & ~exactly_one_at("email")).alias("bad_email"),
        weighted(F.col("dept_id").isNotNull() & F.col("_known").isNull()).alias("unknown_dept"),
        weighted(parse_date_formats("hire_date").isNull()).alias("bad_hire_date"),
        weighted(F.col("salary").isNull()).alias("null_salary"),
    )


STAFF_DATA_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT source, count(*) AS nd FROM (SELECT DISTINCT * FROM staff) GROUP BY source),
x AS (SELECT *, regexp_replace(hire_date, '^\\s+|\\s+$', '', 'g') AS h FROM staff)
SELECT x.source, count(*) AS rows, count(*) - any_value(d.nd) AS repeated_rows,
       count(*) FILTER (WHERE email IS NULL) AS null_email,
       count(*) FILTER (WHERE email IS NOT NULL AND length(email) - length(replace(email, '@', '')) <> 1) AS bad_email,
       count(*) FILTER (WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments)) AS unknown_dept,
       count(*) FILTER (WHERE ({HIRE_DATE_SQL}) IS NULL) AS bad_hire_date,
       count(*) FILTER (WHERE salary IS NULL) AS null_salary
FROM x JOIN d USING (source) GROUP BY x.source
"""


def clean_missing_ages(staff: DataFrame, min_age: int = 18) -> tuple[DataFrame, DataFrame]:
    """(rows with NULL age filled by the rounded mean age and kept from `min_age`, the rows whose age was NULL)."""
    _complete, missing = rw.null_split(staff, ["age"])
    filled = rw.impute_mean(staff, "age", 0).where(F.col("age") >= min_age)
    return filled, missing


def staff_missing_values_cleanup(spark: SparkSession, folder: str, side_output: str | None = None) -> DataFrame:
    """All staff rows with missing ages filled by the rounded mean age, adults only.

    The rows whose age was missing are written, unchanged, to `side_output` (a new work folder by default).
    """
    staff = _staff(spark, folder).select("emp_id", "emp_name", "age", "city")
    filled, missing = clean_missing_ages(staff)
    missing.write.mode("overwrite").parquet(side_output or work_dir(spark, "missing_age_rows"))
    return filled


STAFF_MISSING_VALUES_CLEANUP_SQL = """
WITH m AS (SELECT CAST(round(CAST(avg(age) AS DECIMAL(38,12)), 0) AS INTEGER) AS m FROM staff)
SELECT emp_id, emp_name, COALESCE(age, (SELECT m FROM m)) AS age, city FROM staff
WHERE COALESCE(age, (SELECT m FROM m)) >= 18
"""


def employee_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row per employee: current HR data, department, latest recorded pay and review summary.

    Pay and reviews are reduced to one row per employee before joining, so every join is one-to-one;
    the latest pay row is found with a hash aggregate of the latest year and a semi-join back
    (repeated pay rows are identical copies).
    """
    cs = current_staff(_staff(spark, folder)).select("emp_id", F.trim("emp_name").alias("emp_name"), "dept_id")
    depts = read_table(spark, folder, "departments").select("dept_id", "dept_name")
    pay_rows = read_table(spark, folder, "pay_history").select("emp_id", "pay_year", "salary")
    pay = top_rows_per_group(pay_rows, ["emp_id"], "pay_year").distinct().select(
        "emp_id", F.col("pay_year").alias("latest_pay_year"), F.col("salary").alias("latest_salary")
    )
    rev = read_table(spark, folder, "reviews").groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("avg_rating")
    )
    return (
        cs.join(depts, "dept_id", "left")
        .join(pay, "emp_id", "left")
        .join(rev, "emp_id", "left")
        .select("emp_id", "emp_name", "dept_id", "dept_name", "latest_pay_year", "latest_salary",
                F.coalesce("review_count", F.lit(0)).alias("review_count"), "avg_rating")
    )


EMPLOYEE_PROFILE_SQL = f"""
WITH {STAFF_CTE},
p AS (SELECT emp_id, pay_year AS latest_pay_year, salary AS latest_salary FROM pay_history
      QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY pay_year DESC) = 1),
r AS (SELECT emp_id, count(*) AS review_count, avg(rating) AS avg_rating FROM reviews GROUP BY emp_id)
SELECT cs.emp_id, trim(cs.emp_name) AS emp_name, cs.dept_id, d.dept_name, p.latest_pay_year, p.latest_salary,
       COALESCE(r.review_count, 0) AS review_count, r.avg_rating
FROM cs LEFT JOIN departments d ON cs.dept_id = d.dept_id LEFT JOIN p ON p.emp_id = cs.emp_id LEFT JOIN r ON r.emp_id = cs.emp_id
"""


def manager_chain_depth(spark: SparkSession, folder: str) -> DataFrame:
    """For each employee, the top of their management chain and the number of hops to it (NULL on loops)."""
    cs = current_staff(_staff(spark, folder)).select("emp_id", "manager_id")
    return graph.chain_top(cs, "emp_id", "manager_id", ("top_id", "depth"))


MANAGER_CHAIN_DEPTH_SQL = f"""
WITH RECURSIVE {STAFF_CTE},
walk(emp_id, cur, depth) AS (
  SELECT emp_id, emp_id, 0 FROM cs
  UNION ALL
  SELECT w.emp_id, c.manager_id, w.depth + 1 FROM walk w JOIN cs c ON c.emp_id = w.cur
  WHERE c.manager_id IS NOT NULL AND w.depth <= (SELECT count(*) FROM cs)
)
SELECT emp_id,
       CASE WHEN max(depth) <= (SELECT count(*) FROM cs) THEN arg_max(cur, depth) END AS top_id,
       CASE WHEN max(depth) <= (SELECT count(*) FROM cs) THEN CAST(max(depth) AS INTEGER) END AS depth
FROM walk GROUP BY emp_id
"""


def payroll_salary_drift(spark: SparkSession, folder: str, threshold: float = 0.1) -> DataFrame:
    """Employees whose latest payroll salary differs from their latest HR salary by more than `threshold`
    of the HR salary; drift = (payroll - hr) / hr rounded half up to 4 places.

    Both feeds are reduced to one row per employee before the join, so the join is one-to-one.
    """
    s = _staff(spark, folder).where(F.col("salary").isNotNull())
    hr = dedup_keep_latest(s.where(F.col("source") == "hr_core"), ["emp_id"], ["extracted_at"]).select(
        "emp_id", F.col("salary").alias("hr_salary")
    )
    pay = dedup_keep_latest(s.where(F.col("source") == "payroll"), ["emp_id"], ["extracted_at"]).select(
        "emp_id", F.col("salary").alias("payroll_salary")
    )
    diff = F.col("payroll_salary") - F.col("hr_salary")
    drift = F.round(diff.cast("decimal(20,0)") / F.col("hr_salary").cast("decimal(20,0)"), 4).cast("double")
    return (
        hr.join(pay, "emp_id")
        .where((F.col("hr_salary") > 0) & (F.abs(diff) > F.lit(threshold) * F.col("hr_salary")))
        .select("emp_id", "hr_salary", "payroll_salary", drift.alias("drift"))
    )


PAYROLL_SALARY_DRIFT_SQL = """
WITH h AS (SELECT emp_id, salary AS hr_salary FROM staff WHERE source = 'hr_core' AND salary IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY extracted_at DESC) = 1),
     p AS (SELECT emp_id, salary AS payroll_salary FROM staff WHERE source = 'payroll' AND salary IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY extracted_at DESC) = 1)
SELECT h.emp_id, hr_salary, payroll_salary,
       CAST(round(CAST(payroll_salary - hr_salary AS DECIMAL(20,0)) / CAST(hr_salary AS DECIMAL(20,0)), 4) AS DOUBLE) AS drift
FROM h JOIN p USING (emp_id)
WHERE hr_salary > 0 AND abs(payroll_salary - hr_salary) > 0.1 * hr_salary
"""


def manager_team_totals(spark: SparkSession, folder: str) -> DataFrame:
    """For every manager: direct reports, all people below at any level, and those people's total salary.

    Where managers form a loop, each of them has all the others below, but never themself.
    """
    cs = dedup_keep_latest(_staff(spark, folder), ["emp_id"], ["extracted_at", "source"]).select(
        "emp_id", "manager_id", F.lit(1).cast("long").alias("all_reports"), F.col("salary").cast("long").alias("team_salary")
    )
    direct = cs.where("emp_id != manager_id").groupBy(F.col("manager_id").alias("emp_id")).agg(F.count("*").alias("direct_reports"))
    totals = graph.descendant_totals(cs, "emp_id", "manager_id", ["all_reports", "team_salary"])
    return direct.join(totals, "emp_id").select("emp_id", "direct_reports", "all_reports", "team_salary")


MANAGER_TEAM_TOTALS_SQL = """
WITH RECURSIVE cs AS (
  SELECT * FROM staff WHERE emp_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY extracted_at DESC NULLS LAST, source DESC NULLS LAST) = 1
),
link AS (SELECT m.emp_id AS boss, e.emp_id AS report, e.salary FROM cs e JOIN cs m ON e.manager_id = m.emp_id),
below(boss, report) AS (
  SELECT boss, report FROM link UNION SELECT b.boss, l.report FROM below b JOIN link l ON l.boss = b.report
)
SELECT b.boss AS emp_id, (SELECT count(*) FROM link l WHERE l.boss = b.boss AND l.report <> l.boss) AS direct_reports,
       count(*) AS all_reports, CAST(coalesce(sum(c.salary), 0) AS BIGINT) AS team_salary
FROM below b JOIN cs c ON c.emp_id = b.report WHERE b.report <> b.boss GROUP BY b.boss
"""


def staff_history_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee's record as versions, with the time span in which each one held.

    A resend that changes nothing makes no version, and a return to earlier values makes a new one.
    """
    attributes = ["emp_name", "email", "phone", "age", "dept_id", "manager_id", "salary", "hire_date", "city"]
    return record_versions(_staff(spark, folder), "emp_id", ["extracted_at", "source"], attributes)


STAFF_HISTORY_VERSIONS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (emp_id, extracted_at, source) *,
         {'n': emp_name, 'e': email, 'p': phone, 'a': age, 'd': dept_id, 'm': manager_id, 's': salary, 'h': hire_date, 'c': city} AS v
  FROM staff
),
c AS (
  SELECT *, row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w AS starts
  FROM r WINDOW w AS (PARTITION BY emp_id ORDER BY extracted_at NULLS FIRST, source NULLS FIRST)
)
SELECT emp_id, CAST(row_number() OVER w AS INTEGER) AS version_no, emp_name, email, phone, age, dept_id, manager_id, salary, hire_date, city,
       extracted_at AS valid_from, lead(extracted_at) OVER w AS valid_to, lead(emp_id) OVER w IS NULL AND row_number() OVER w = count(*) OVER (PARTITION BY emp_id) AS is_current
FROM c WHERE starts WINDOW w AS (PARTITION BY emp_id ORDER BY extracted_at NULLS FIRST, source NULLS FIRST)
"""
