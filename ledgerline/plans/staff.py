"""Staff, department, project and timesheet reports.

Conventions: joins on department keys never match nulls; "staff rows" count
every stored row; averages are exact quotients rounded half away from zero.
The department list is fixed in size, so Spark broadcasts it by its measured
file size; staff, projects and timesheets grow with the data and are joined
by shuffle, after aggregating the larger side down to the join key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import (
    completed_years,
    conform,
    exact_mean,
    false_if_null,
    format_skip_null,
    person_name,
    round_half_up,
    to_whole,
)
from ledgerline.functions.sqltext import exact_div_round, exact_mean_round
from ledgerline.operators.changes import check_option
from ledgerline.operators.joins import left_join_products, not_in_non_null
from ledgerline.operators.ordering import global_order, global_rank
from ledgerline.sources.tables import load


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, data_dir, n) for n in names]


def _staff_per_department(staff: DataFrame) -> DataFrame:
    """Head count and salary aggregates per non-null staff dept_id."""
    return (staff.where(F.col("dept_id").isNotNull()).groupBy("dept_id")
            .agg(F.count(F.lit(1)).alias("employee_count"),
                 F.count("salary").alias("with_salary"),
                 F.sum("salary").alias("total_salaries"),
                 exact_mean("salary").alias("mean_salary"),
                 F.max("salary").alias("max_salary"),
                 F.min("salary").alias("min_salary")))


def _projects_per_department(projects: DataFrame) -> DataFrame:
    return (projects.where(F.col("dept_id").isNotNull()).groupBy("dept_id")
            .agg(F.count(F.lit(1)).alias("project_count"),
                 F.sum("budget").alias("project_budget")))


# ----------------------------------------------------------- aggregates

def department_month_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per department and month of 2025 on the full department x month grid."""
    departments, staff, assignments = _t(spark, data_dir, "departments", "staff", "assignments")
    months = F.sequence(F.lit(dt.date(2025, 1, 1)), F.lit(dt.date(2025, 12, 1)),
                        F.expr("INTERVAL 1 MONTH"))
    grid = departments.select("dept_id", F.explode(months).alias("month"))
    # Reduce timesheet lines to (employee, month) before the join with staff.
    per_employee = (assignments
                    .where((F.col("logged_on") >= F.lit(dt.date(2025, 1, 1)))
                           & (F.col("logged_on") < F.lit(dt.date(2026, 1, 1))))
                    .groupBy("employee_id", F.trunc("logged_on", "month").alias("month"))
                    .agg(F.sum("hours_worked").alias("hours")))
    per_dept = (per_employee
                .join(staff.where(F.col("dept_id").isNotNull()).select("emp_id", "dept_id"),
                      F.col("employee_id") == F.col("emp_id"))
                .groupBy("dept_id", "month").agg(F.sum("hours").alias("hours")))
    out = (grid.join(per_dept, ["dept_id", "month"], "left")
           .withColumn("hours", F.coalesce("hours", F.lit(0))))
    return conform(out, "dept_id INT, month DATE, hours DECIMAL(20,2)")


DEPARTMENT_MONTH_HOURS_SQL = """
WITH months AS (SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(m))
SELECT d.dept_id, m.month,
  CAST(COALESCE((SELECT SUM(a.hours_worked) FROM assignments a JOIN staff s ON a.employee_id = s.emp_id
            WHERE s.dept_id = d.dept_id AND date_trunc('month', a.logged_on) = m.month), 0) AS DECIMAL(20,2)) AS hours
FROM departments d, months m
"""


def staff_salary_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest, lowest and total salary and the row count, as one row."""
    (staff,) = _t(spark, data_dir, "staff")
    out = staff.agg(F.max("salary").alias("max_salary"), F.min("salary").alias("min_salary"),
                    F.sum("salary").alias("total_salary"),
                    F.count(F.lit(1)).alias("staff_count"))
    return conform(out, "max_salary DECIMAL(10,2), min_salary DECIMAL(10,2), "
                        "total_salary DECIMAL(20,2), staff_count BIGINT")


STAFF_SALARY_EXTREMES_SQL = """
SELECT CAST(MAX(salary) AS DECIMAL(10,2)) AS max_salary, CAST(MIN(salary) AS DECIMAL(10,2)) AS min_salary,
       CAST(SUM(salary) AS DECIMAL(20,2)) AS total_salary, COUNT(*) AS staff_count FROM staff
"""


def department_average_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count and average salary per dept_id value; null is its own group."""
    (staff,) = _t(spark, data_dir, "staff")
    out = staff.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("staff_count"),
        round_half_up(exact_mean("salary"), 2).alias("avg_salary"))
    return conform(out, "dept_id INT, staff_count BIGINT, avg_salary DECIMAL(14,2)")


DEPARTMENT_AVERAGE_SALARY_SQL = f"""
SELECT dept_id, COUNT(*) AS staff_count, CAST({exact_mean_round("salary", 2, 2)} AS DECIMAL(14,2)) AS avg_salary
FROM staff GROUP BY dept_id
"""


def large_departments(spark: SparkSession, data_dir: str, min_staff: int = 5,
                      min_avg_salary: float = 55000) -> DataFrame:
    """Department values with more than ``min_staff`` rows and a mean salary above the floor."""
    (staff,) = _t(spark, data_dir, "staff")
    out = (staff.groupBy("dept_id")
           .agg(F.count(F.lit(1)).alias("staff_count"), F.count("salary").alias("with_salary"),
                exact_mean("salary").alias("mean"))
           .where((F.col("staff_count") > min_staff) & (F.col("mean") > F.lit(min_avg_salary)))
           .withColumn("avg_salary", round_half_up("mean", 2)))
    return conform(out, "dept_id INT, staff_count BIGINT, with_salary BIGINT, avg_salary DECIMAL(14,2)")


LARGE_DEPARTMENTS_SQL = f"""
SELECT dept_id, COUNT(*) AS staff_count, COUNT(salary) AS with_salary,
       CAST({exact_mean_round("salary", 2, 2)} AS DECIMAL(14,2)) AS avg_salary
FROM staff GROUP BY dept_id HAVING COUNT(*) > 5 AND SUM(salary) > 55000 * COUNT(salary)
"""


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff per department, zero for departments without staff."""
    departments, staff = _t(spark, data_dir, "departments", "staff")
    counts = staff.where(F.col("dept_id").isNotNull()).groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("employee_count"))
    out = (departments.join(counts, "dept_id", "left")
           .withColumn("employee_count", F.coalesce("employee_count", F.lit(0))))
    return conform(out, "dept_id INT, dept_name STRING, employee_count BIGINT")


DEPARTMENT_HEADCOUNT_SQL = """
SELECT d.dept_id, d.dept_name, COUNT(s.emp_id) AS employee_count
FROM departments d LEFT JOIN staff s ON s.dept_id = d.dept_id GROUP BY d.dept_id, d.dept_name
"""


def dept_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count and average, highest and lowest salary per department, zero-filled."""
    departments, staff = _t(spark, data_dir, "departments", "staff")
    out = (departments.join(_staff_per_department(staff), "dept_id", "left")
           .select("dept_id", "dept_name",
                   F.coalesce("employee_count", F.lit(0)).alias("employee_count"),
                   F.coalesce(round_half_up("mean_salary", 2), F.lit(0)).alias("avg_salary"),
                   F.coalesce("max_salary", F.lit(0)).alias("max_salary"),
                   F.coalesce("min_salary", F.lit(0)).alias("min_salary")))
    return conform(out, "dept_id INT, dept_name STRING, employee_count BIGINT, avg_salary DECIMAL(14,2), "
                        "max_salary DECIMAL(10,2), min_salary DECIMAL(10,2)")


DEPT_STATISTICS_SQL = f"""
SELECT d.dept_id, d.dept_name, COUNT(s.emp_id) AS employee_count,
  CAST(COALESCE({exact_mean_round("s.salary", 2, 2)}, 0) AS DECIMAL(14,2)) AS avg_salary,
  CAST(COALESCE(MAX(s.salary), 0) AS DECIMAL(10,2)) AS max_salary,
  CAST(COALESCE(MIN(s.salary), 0) AS DECIMAL(10,2)) AS min_salary
FROM departments d LEFT JOIN staff s ON s.dept_id = d.dept_id GROUP BY d.dept_id, d.dept_name
"""


def dept_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count, average salary, projects, project budget and budget per head.

    Staff and projects are aggregated separately before joining the
    department, so neither side multiplies the other.
    """
    return dashboard(*_t(spark, data_dir, "departments", "staff", "projects"))


def dashboard(departments: DataFrame, staff: DataFrame, projects: DataFrame) -> DataFrame:
    """Per department: head count, average salary, projects, budget and budget per head."""
    out = (departments
           .join(_staff_per_department(staff), "dept_id", "left")
           .join(_projects_per_department(projects), "dept_id", "left")
           .select("dept_id", "dept_name", "location",
                   F.coalesce("employee_count", F.lit(0)).alias("employee_count"),
                   F.coalesce(round_half_up("mean_salary", 2), F.lit(0)).alias("avg_salary"),
                   F.coalesce("project_count", F.lit(0)).alias("active_projects"),
                   F.coalesce("project_budget", F.lit(0)).alias("total_project_budget"))
           .withColumn("budget_per_employee", F.coalesce(
               round_half_up(F.try_divide("total_project_budget", "employee_count"), 2), F.lit(0))))
    return conform(out, "dept_id INT, dept_name STRING, location STRING, employee_count BIGINT, "
                        "avg_salary DECIMAL(14,2), active_projects BIGINT, "
                        "total_project_budget DECIMAL(22,2), budget_per_employee DECIMAL(22,2)")


DEPT_DASHBOARD_SQL = f"""
WITH e AS (SELECT dept_id, COUNT(*) AS n, {exact_mean_round("salary", 2, 2)} AS a FROM staff GROUP BY dept_id),
     p AS (SELECT dept_id, COUNT(*) AS n, SUM(budget) AS b FROM projects GROUP BY dept_id)
SELECT d.dept_id, d.dept_name, d.location, COALESCE(e.n, 0) AS employee_count,
  CAST(COALESCE(e.a, 0) AS DECIMAL(14,2)) AS avg_salary,
  COALESCE(p.n, 0) AS active_projects,
  CAST(COALESCE(p.b, 0) AS DECIMAL(22,2)) AS total_project_budget,
  CAST(COALESCE({exact_div_round("COALESCE(p.b, 0)", 2, "e.n", 0, 2)}, 0) AS DECIMAL(22,2)) AS budget_per_employee
FROM departments d LEFT JOIN e ON e.dept_id = d.dept_id LEFT JOIN p ON p.dept_id = d.dept_id
"""


def department_summary(departments: DataFrame, staff: DataFrame, projects: DataFrame) -> DataFrame:
    """Per department: staff count and payroll, project count and budget, zero-filled."""
    out = (departments
           .join(_staff_per_department(staff), "dept_id", "left")
           .join(_projects_per_department(projects), "dept_id", "left")
           .select("dept_id", "dept_name",
                   F.coalesce("employee_count", F.lit(0)).alias("total_employees"),
                   F.coalesce("total_salaries", F.lit(0)).alias("total_salaries"),
                   F.coalesce("project_count", F.lit(0)).alias("total_projects"),
                   F.coalesce("project_budget", F.lit(0)).alias("total_project_budget")))
    return conform(out, "dept_id INT, dept_name STRING, total_employees BIGINT, "
                        "total_salaries DECIMAL(20,2), total_projects BIGINT, "
                        "total_project_budget DECIMAL(22,2)")


DEPARTMENT_SUMMARY_SQL = """
WITH e AS (SELECT dept_id, COUNT(*) AS n, SUM(salary) AS s FROM staff GROUP BY dept_id),
     p AS (SELECT dept_id, COUNT(*) AS n, SUM(budget) AS b FROM projects GROUP BY dept_id)
SELECT d.dept_id, d.dept_name, COALESCE(e.n, 0) AS total_employees,
  CAST(COALESCE(e.s, 0) AS DECIMAL(20,2)) AS total_salaries, COALESCE(p.n, 0) AS total_projects,
  CAST(COALESCE(p.b, 0) AS DECIMAL(22,2)) AS total_project_budget
FROM departments d LEFT JOIN e ON e.dept_id = d.dept_id LEFT JOIN p ON p.dept_id = d.dept_id
"""


def dept_pay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dept_id value: head count, average, best-paid person, raised max, capped min.

    The best-paid person is a ``min`` over a sort-key struct (nulls first,
    salary descending, emp_id ascending): an ordinary partial/final aggregate
    rather than a window, so a large department is combined map-side.
    """
    (staff,) = _t(spark, data_dir, "staff")
    best = F.min(F.struct(F.col("salary").isNotNull().alias("has_salary"),
                          (-F.col("salary")).alias("neg_salary"),
                          F.col("emp_id"), person_name().alias("name"))).alias("best")
    out = (staff.groupBy("dept_id")
           .agg(F.count(F.lit(1)).alias("total_employees"),
                round_half_up(exact_mean("salary"), 2).alias("average_salary"), best,
                F.max("salary").alias("mx"), F.min("salary").alias("mn"))
           .select("dept_id", "total_employees", "average_salary",
                   F.when(F.col("dept_id").isNotNull(), F.col("best.name")).alias("highest_paid_employee"),
                   F.greatest("mx", F.lit(100000)).alias("adjusted_max_salary"),
                   F.least("mn", F.lit(50000)).alias("adjusted_min_salary")))
    return conform(out, "dept_id INT, total_employees BIGINT, average_salary DECIMAL(14,2), "
                        "highest_paid_employee STRING, adjusted_max_salary DECIMAL(10,2), "
                        "adjusted_min_salary DECIMAL(10,2)")


DEPT_PAY_PROFILE_SQL = f"""
SELECT s.dept_id, COUNT(*) AS total_employees,
  CAST({exact_mean_round("s.salary", 2, 2)} AS DECIMAL(14,2)) AS average_salary,
  CASE WHEN s.dept_id IS NULL THEN NULL ELSE
    (SELECT t.first_name || ' ' || t.last_name FROM staff t WHERE t.dept_id = s.dept_id
     ORDER BY t.salary DESC NULLS FIRST, t.emp_id LIMIT 1) END AS highest_paid_employee,
  CAST(GREATEST(COALESCE(MAX(s.salary), 100000), 100000) AS DECIMAL(10,2)) AS adjusted_max_salary,
  CAST(LEAST(COALESCE(MIN(s.salary), 50000), 50000) AS DECIMAL(10,2)) AS adjusted_min_salary
FROM staff s GROUP BY s.dept_id
"""


def project_hours(spark: SparkSession, data_dir: str, min_hours: float = 150) -> DataFrame:
    """Hours and distinct people per existing project, for projects above ``min_hours``."""
    projects, assignments = _t(spark, data_dir, "projects", "assignments")
    per_project = assignments.groupBy("project_id").agg(
        F.sum("hours_worked").alias("total_hours"),
        F.count_distinct("employee_id").alias("number_of_employees"))
    out = (per_project.where(F.col("total_hours") > F.lit(min_hours))
           .join(projects.select("project_id", "project_name"), "project_id"))
    return conform(out, "project_id BIGINT, project_name STRING, total_hours DECIMAL(20,2), "
                        "number_of_employees BIGINT")


PROJECT_HOURS_SQL = """
SELECT p.project_id, p.project_name, CAST(SUM(a.hours_worked) AS DECIMAL(20,2)) AS total_hours,
       COUNT(DISTINCT a.employee_id) AS number_of_employees
FROM projects p JOIN assignments a ON a.project_id = p.project_id
GROUP BY p.project_id, p.project_name HAVING SUM(a.hours_worked) > 150
"""


# ----------------------------------------------------------- joins

def employee_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff of existing departments with the department and a salary grade."""
    staff, departments = _t(spark, data_dir, "staff", "departments")
    grade = (F.when(F.col("salary") > 60000, "High")
             .when(F.col("salary") > 50000, "Medium").otherwise("Standard"))
    out = staff.join(departments.select("dept_id", "dept_name", "location"), "dept_id") \
        .withColumn("grade", grade)
    return conform(out, "emp_id BIGINT, first_name STRING, last_name STRING, salary DECIMAL(10,2), "
                        "dept_name STRING, location STRING, grade STRING")


EMPLOYEE_DETAILS_SQL = """
SELECT s.emp_id, s.first_name, s.last_name, s.salary, d.dept_name, d.location,
  CASE WHEN s.salary > 60000 THEN 'High' WHEN s.salary > 50000 THEN 'Medium' ELSE 'Standard' END AS grade
FROM staff s JOIN departments d ON s.dept_id = d.dept_id
"""


def project_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every project with its department's name and location, if any."""
    projects, departments = _t(spark, data_dir, "projects", "departments")
    out = projects.join(departments.select("dept_id", "dept_name", "location"), "dept_id", "left")
    return conform(out, "project_id BIGINT, project_name STRING, budget DECIMAL(12,2), "
                        "dept_name STRING, location STRING")


PROJECT_OVERVIEW_SQL = """
SELECT p.project_id, p.project_name, p.budget, d.dept_name, d.location
FROM projects p LEFT JOIN departments d ON p.dept_id = d.dept_id
"""


def high_earners(spark: SparkSession, data_dir: str, floor: float = 55000) -> DataFrame:
    """Staff paid above ``floor`` with their department's name where known."""
    staff, departments = _t(spark, data_dir, "staff", "departments")
    out = (staff.where(F.col("salary") > F.lit(floor))
           .join(departments.select("dept_id", "dept_name"), "dept_id", "left"))
    return conform(out, "emp_id BIGINT, first_name STRING, last_name STRING, salary DECIMAL(10,2), "
                        "dept_name STRING")


HIGH_EARNERS_SQL = """
SELECT s.emp_id, s.first_name, s.last_name, s.salary, d.dept_name
FROM staff s LEFT JOIN departments d ON s.dept_id = d.dept_id WHERE s.salary > 55000
"""


def project_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every project with its department's name and that department value's head count."""
    projects, departments, staff = _t(spark, data_dir, "projects", "departments", "staff")
    counts = staff.where(F.col("dept_id").isNotNull()).groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("assigned_employees"))
    out = (projects.join(departments.select("dept_id", "dept_name"), "dept_id", "left")
           .join(counts, "dept_id", "left")
           .withColumn("assigned_employees", F.coalesce("assigned_employees", F.lit(0))))
    return conform(out, "project_id BIGINT, project_name STRING, budget DECIMAL(12,2), "
                        "dept_name STRING, assigned_employees BIGINT")


PROJECT_STATS_SQL = """
SELECT p.project_id, p.project_name, p.budget, d.dept_name,
  (SELECT COUNT(*) FROM staff s WHERE s.dept_id = p.dept_id) AS assigned_employees
FROM projects p LEFT JOIN departments d ON p.dept_id = d.dept_id
"""


def high_budget_projects(spark: SparkSession, data_dir: str, floor: float = 75000) -> DataFrame:
    """Projects above ``floor`` with department name and approval tier."""
    projects, departments = _t(spark, data_dir, "projects", "departments")
    tier = (F.when(F.col("budget") > 150000, "Critical Review Required")
            .when(F.col("budget") > 100000, "Management Approval Needed")
            .otherwise("Standard Process"))
    out = (projects.where(F.col("budget") > F.lit(floor))
           .join(departments.select("dept_id", "dept_name"), "dept_id", "left")
           .withColumn("approval_status", tier))
    return conform(out, "project_id BIGINT, project_name STRING, budget DECIMAL(12,2), start_date DATE, "
                        "dept_name STRING, approval_status STRING")


HIGH_BUDGET_PROJECTS_SQL = """
SELECT p.project_id, p.project_name, p.budget, p.start_date, d.dept_name,
  CASE WHEN p.budget > 150000 THEN 'Critical Review Required'
       WHEN p.budget > 100000 THEN 'Management Approval Needed' ELSE 'Standard Process' END AS approval_status
FROM projects p LEFT JOIN departments d ON p.dept_id = d.dept_id WHERE p.budget > 75000
"""


def employee_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average hours per timesheet line and salary rank within the department.

    The rank counts distinct (dept_id, salary) keys and places them by
    cumulative counts, so neither a large department nor a common salary is
    ranked by one task.
    """
    staff, assignments = _t(spark, data_dir, "staff", "assignments")
    hours = assignments.groupBy("employee_id").agg(exact_mean("hours_worked").alias("mean_hours"))
    ranked = global_rank(staff.where(F.col("dept_id").isNotNull() & F.col("salary").isNotNull()),
                         ["salary"], descending=[True], out="salary_rank_in_dept", partition_by=["dept_id"])
    unranked = (staff.where(F.col("dept_id").isNull() | F.col("salary").isNull())
                .withColumn("salary_rank_in_dept", F.lit(1).cast("long")))
    out = (ranked.unionByName(unranked)
           .join(hours, F.col("emp_id") == F.col("employee_id"), "left")
           .withColumn("employee_name", person_name())
           .withColumn("avg_hours_worked", round_half_up("mean_hours", 2)))
    return conform(out, "emp_id BIGINT, employee_name STRING, dept_id INT, salary DECIMAL(10,2), "
                        "avg_hours_worked DECIMAL(14,2), salary_rank_in_dept BIGINT")


EMPLOYEE_WORKLOAD_SQL = f"""
SELECT s.emp_id, s.first_name || ' ' || s.last_name AS employee_name, s.dept_id, s.salary,
  CAST((SELECT {exact_mean_round("a.hours_worked", 2, 2)} FROM assignments a WHERE a.employee_id = s.emp_id)
       AS DECIMAL(14,2)) AS avg_hours_worked,
  CASE WHEN s.salary IS NULL OR s.dept_id IS NULL THEN 1 ELSE
    1 + (SELECT COUNT(*) FROM staff t WHERE t.dept_id = s.dept_id AND t.salary > s.salary) END AS salary_rank_in_dept
FROM staff s
"""


def staff_department_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff joined to their department on the shared key (one key column out)."""
    staff, departments = _t(spark, data_dir, "staff", "departments")
    out = staff.join(departments.select("dept_id", "dept_name", "location"), ["dept_id"], "inner")
    return conform(out, "emp_id BIGINT, first_name STRING, last_name STRING, dept_id INT, "
                        "dept_name STRING, location STRING")


STAFF_DEPARTMENT_JOIN_SQL = """
SELECT emp_id, first_name, last_name, dept_id, dept_name, location
FROM staff JOIN (SELECT dept_id, dept_name, location FROM departments) d USING (dept_id)
"""


def staff_department_left_filtered(spark: SparkSession, data_dir: str,
                                   location: str = "Qaratal") -> DataFrame:
    """Every staff row; department details only where its location is ``location``.

    The location test is part of the join condition, so it filters the
    department side only and no staff row is lost.
    """
    staff, departments = _t(spark, data_dir, "staff", "departments")
    d = departments.select(F.col("dept_id").alias("d_id"), "dept_name", "location")
    out = staff.join(d, (staff["dept_id"] == d["d_id"]) & (d["location"] == F.lit(location)), "left")
    return conform(out, "emp_id BIGINT, dept_id INT, dept_name STRING, location STRING")


STAFF_DEPARTMENT_LEFT_FILTERED_SQL = """
SELECT s.emp_id, s.dept_id, d.dept_name, d.location
FROM staff s LEFT JOIN departments d ON s.dept_id = d.dept_id AND d.location = 'Qaratal'
"""


def department_project_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer match of departments and projects on the department key."""
    departments, projects = _t(spark, data_dir, "departments", "projects")
    p = projects.select("project_id", "project_name", F.col("dept_id").alias("project_dept_id"))
    out = departments.join(p, departments["dept_id"] == p["project_dept_id"], "full")
    return conform(out, "dept_id INT, dept_name STRING, project_id BIGINT, project_name STRING, "
                        "project_dept_id INT")


DEPARTMENT_PROJECT_FULL_SQL = """
SELECT d.dept_id, d.dept_name, p.project_id, p.project_name, p.dept_id AS project_dept_id
FROM departments d FULL OUTER JOIN projects p ON d.dept_id = p.dept_id
"""


def department_staff_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments without staff and staff without an existing department, by side."""
    departments, staff = _t(spark, data_dir, "departments", "staff")
    lonely = (departments.join(staff.select("dept_id"), "dept_id", "left_anti")
              .select(F.lit("department").alias("side"), F.col("dept_id").cast("long").alias("id"),
                      F.col("dept_name").alias("name")))
    homeless = (staff.join(departments.select("dept_id"), "dept_id", "left_anti")
                .select(F.lit("staff").alias("side"), F.col("emp_id").alias("id"),
                        person_name().alias("name")))
    return conform(lonely.unionByName(homeless), "side STRING, id BIGINT, name STRING")


DEPARTMENT_STAFF_ORPHANS_SQL = """
SELECT 'department' AS side, CAST(d.dept_id AS BIGINT) AS id, d.dept_name AS name FROM departments d
WHERE NOT EXISTS (SELECT 1 FROM staff s WHERE s.dept_id = d.dept_id)
UNION ALL
SELECT 'staff', s.emp_id, s.first_name || ' ' || s.last_name FROM staff s
WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.dept_id = s.dept_id)
"""


def department_staff_projects_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department with every (staff, project) pair of it, from two outer joins.

    The output itself has max(1, staff) x max(1, projects) rows per
    department; the pairs of a large department are made by many tasks.
    """
    departments, staff, projects = _t(spark, data_dir, "departments", "staff", "projects")
    out = left_join_products(departments.select("dept_id"), "dept_id", staff.select("dept_id", "emp_id"),
                             projects.select("dept_id", "project_id"))
    return conform(out, "dept_id INT, emp_id BIGINT, project_id BIGINT")


DEPARTMENT_STAFF_PROJECTS_FANOUT_SQL = """
SELECT d.dept_id, s.emp_id, p.project_id FROM departments d
LEFT JOIN staff s ON s.dept_id = d.dept_id LEFT JOIN projects p ON p.dept_id = d.dept_id
"""


def staff_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staff row with its direct manager's name."""
    (staff,) = _t(spark, data_dir, "staff")
    managers = staff.select(F.col("emp_id").alias("m_id"), person_name().alias("manager_name"))
    out = (staff.join(managers, staff["manager_id"] == managers["m_id"], "left")
           .withColumn("employee_name", person_name()))
    return conform(out, "emp_id BIGINT, employee_name STRING, manager_id BIGINT, manager_name STRING")


STAFF_MANAGER_SQL = """
SELECT s.emp_id, s.first_name || ' ' || s.last_name AS employee_name, s.manager_id,
       m.first_name || ' ' || m.last_name AS manager_name
FROM staff s LEFT JOIN staff m ON s.manager_id = m.emp_id
"""


def staff_assignment_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (staff, project) pairs from timesheets, with project and department names."""
    staff, assignments, projects, departments = _t(
        spark, data_dir, "staff", "assignments", "projects", "departments")
    pairs = assignments.select(F.col("employee_id").alias("emp_id"), "project_id").distinct()
    out = (pairs.join(staff.select("emp_id", "dept_id"), "emp_id")
           .join(projects.select("project_id", "project_name"), "project_id")
           .join(departments.select("dept_id", "dept_name"), "dept_id", "left"))
    return conform(out, "emp_id BIGINT, project_id BIGINT, project_name STRING, dept_name STRING")


STAFF_ASSIGNMENT_PROJECTS_SQL = """
SELECT DISTINCT s.emp_id, p.project_id, p.project_name, d.dept_name
FROM staff s JOIN assignments a ON a.employee_id = s.emp_id JOIN projects p ON p.project_id = a.project_id
LEFT JOIN departments d ON d.dept_id = s.dept_id
"""


def restricted_staff_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active staff for a support audience: no pay or contact columns."""
    staff, departments = _t(spark, data_dir, "staff", "departments")
    out = (staff.where(F.col("status") == "Active")
           .join(departments.select("dept_id", "dept_name"), "dept_id", "left"))
    return conform(out, "emp_id BIGINT, first_name STRING, last_name STRING, dept_name STRING")


RESTRICTED_STAFF_VIEW_SQL = """
SELECT s.emp_id, s.first_name, s.last_name, d.dept_name
FROM staff s LEFT JOIN departments d ON s.dept_id = d.dept_id WHERE s.status = 'Active'
"""


# ----------------------------------------------------------- subqueries and sets

def departments_without_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments whose key is not among the non-null staff references."""
    departments, staff = _t(spark, data_dir, "departments", "staff")
    out = not_in_non_null(departments, "dept_id", staff, "dept_id")
    return conform(out, "dept_id INT, dept_name STRING")


DEPARTMENTS_WITHOUT_STAFF_SQL = """
SELECT dept_id, dept_name FROM departments
WHERE dept_id NOT IN (SELECT dept_id FROM staff WHERE dept_id IS NOT NULL)
"""


def staff_with_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff with at least one timesheet line (EXISTS as a semi join)."""
    staff, assignments = _t(spark, data_dir, "staff", "assignments")
    out = staff.join(assignments.select(F.col("employee_id").alias("emp_id")), "emp_id", "left_semi")
    return conform(out, "emp_id BIGINT, first_name STRING, last_name STRING")


STAFF_WITH_ASSIGNMENTS_SQL = """
SELECT s.emp_id, s.first_name, s.last_name FROM staff s
WHERE EXISTS (SELECT 1 FROM assignments a WHERE a.employee_id = s.emp_id)
"""


def staff_on_active_projects(spark: SparkSession, data_dir: str, min_staff: int = 3) -> DataFrame:
    """Staff of departments with more than ``min_staff`` rows who logged time on an active project."""
    staff, assignments, projects = _t(spark, data_dir, "staff", "assignments", "projects")
    active = projects.where(F.col("status") == "Active").select("project_id")
    on_active = assignments.join(active, "project_id", "left_semi").select(
        F.col("employee_id").alias("emp_id"))
    big = (staff.where(F.col("dept_id").isNotNull()).groupBy("dept_id").count()
           .where(F.col("count") > min_staff).select("dept_id"))
    out = staff.join(on_active, "emp_id", "left_semi").join(big, "dept_id", "left_semi")
    return conform(out, "emp_id BIGINT, dept_id INT")


STAFF_ON_ACTIVE_PROJECTS_SQL = """
SELECT emp_id, dept_id FROM staff
WHERE emp_id IN (SELECT employee_id FROM assignments WHERE project_id IN
                   (SELECT project_id FROM projects WHERE status = 'Active'))
  AND dept_id IN (SELECT dept_id FROM staff WHERE dept_id IS NOT NULL GROUP BY dept_id HAVING COUNT(*) > 3)
"""


def staff_above_any(spark: SparkSession, data_dir: str, dept: int = 2) -> DataFrame:
    """Staff paid more than some member of department ``dept`` (``> ANY``).

    ``> ANY`` equals ``>`` the smallest non-null value; the minimum is a
    scalar subquery, evaluated once and broadcast as a single value.
    """
    (staff,) = _t(spark, data_dir, "staff")
    lowest = staff.where(F.col("dept_id") == dept).agg(F.min("salary")).scalar()
    out = staff.where(F.col("salary") > lowest)
    return conform(out, "emp_id BIGINT, dept_id INT, salary DECIMAL(10,2)")


STAFF_ABOVE_ANY_SQL = """
SELECT emp_id, dept_id, salary FROM staff
WHERE salary > ANY (SELECT salary FROM staff WHERE dept_id = 2 AND salary IS NOT NULL)
"""


def unassigned_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff ids minus timesheet employee ids (EXCEPT, duplicates removed)."""
    staff, assignments = _t(spark, data_dir, "staff", "assignments")
    out = staff.select("emp_id").subtract(assignments.select(F.col("employee_id").alias("emp_id")))
    return conform(out, "emp_id BIGINT")


UNASSIGNED_STAFF_SQL = """
SELECT emp_id FROM staff EXCEPT SELECT employee_id FROM assignments
"""


def staff_customer_name_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names present both among staff and among bank customers (INTERSECT)."""
    staff, customers = _t(spark, data_dir, "staff", "bank_customers")
    out = staff.select(person_name().alias("name")).intersect(
        customers.select(F.col("full_name").alias("name")))
    return conform(out, "name STRING")


STAFF_CUSTOMER_NAME_OVERLAP_SQL = """
SELECT first_name || ' ' || last_name AS name FROM staff INTERSECT SELECT full_name FROM bank_customers
"""


def contact_email_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """All distinct e-mail values of customers and staff (UNION)."""
    customers, staff = _t(spark, data_dir, "bank_customers", "staff")
    out = customers.select("email").union(staff.select("email")).distinct()
    return conform(out, "email STRING")


CONTACT_EMAIL_UNION_SQL = """
SELECT email FROM bank_customers UNION SELECT email FROM staff
"""


# ----------------------------------------------------------- expressions

def staff_listing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staff row's position in department order, best paid first."""
    (staff,) = _t(spark, data_dir, "staff")
    order = [F.col("dept_id").asc_nulls_last(), F.col("salary").desc_nulls_first(),
             F.col("last_name").asc_nulls_last(), F.col("emp_id").asc()]
    return conform(global_order(staff, order), "emp_id BIGINT, position BIGINT")


STAFF_LISTING_ORDER_SQL = """
SELECT emp_id, ROW_NUMBER() OVER (ORDER BY dept_id ASC NULLS LAST, salary DESC NULLS FIRST,
  last_name ASC NULLS LAST, emp_id) AS position FROM staff
"""


def staff_missing_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff without e-mail, with the phone or a placeholder."""
    (staff,) = _t(spark, data_dir, "staff")
    out = (staff.where(F.col("email").isNull())
           .withColumn("contact", F.coalesce("phone", F.lit("no contact"))))
    return conform(out, "emp_id BIGINT, contact STRING, manager_id BIGINT")


STAFF_MISSING_CONTACT_SQL = """
SELECT emp_id, COALESCE(phone, 'no contact') AS contact, manager_id FROM staff WHERE email IS NULL
"""


def monthly_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pay to 2 places and the salary as a whole number, rounding half away from zero."""
    (staff,) = _t(spark, data_dir, "staff")
    out = staff.select("emp_id", round_half_up(F.col("salary") / 12, 2).alias("monthly_salary"),
                       to_whole("salary").alias("salary_whole"))
    return conform(out, "emp_id BIGINT, monthly_salary DECIMAL(10,2), salary_whole INT")


MONTHLY_SALARY_SQL = f"""
SELECT emp_id, CAST({exact_div_round("salary", 2, "12", 0, 2)} AS DECIMAL(10,2)) AS monthly_salary,
       CAST(ROUND(salary, 0) AS INTEGER) AS salary_whole FROM staff
"""


def staff_tenure(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Hire year, completed years of service at ``as_of`` and end of a 90-day probation."""
    (staff,) = _t(spark, data_dir, "staff")
    out = staff.select("emp_id", F.year("hire_date").alias("hire_year"),
                       completed_years("hire_date", F.lit(as_of)).alias("tenure_years"),
                       F.date_add("hire_date", 90).alias("probation_end"))
    return conform(out, "emp_id BIGINT, hire_year INT, tenure_years INT, probation_end DATE")


STAFF_TENURE_SQL = """
SELECT emp_id, CAST(year(hire_date) AS INTEGER) AS hire_year,
  CAST(GREATEST(0, year(DATE '2026-01-01') - year(hire_date)
     - CASE WHEN month(DATE '2026-01-01') * 100 + day(DATE '2026-01-01') < month(hire_date) * 100 + day(hire_date) THEN 1 ELSE 0 END) AS INTEGER) AS tenure_years,
  CAST(hire_date + INTERVAL 90 DAY AS DATE) AS probation_end
FROM staff
"""


def project_name_search(spark: SparkSession, data_dir: str, word: str = "Migration") -> DataFrame:
    """Projects whose name contains ``word``, case-sensitive (no wildcards)."""
    (projects,) = _t(spark, data_dir, "projects")
    out = projects.where(F.col("project_name").contains(word))
    return conform(out, "project_id BIGINT, project_name STRING")


PROJECT_NAME_SEARCH_SQL = """
SELECT project_id, project_name FROM projects WHERE project_name LIKE '%Migration%'
"""


def high_earner_check_option(spark: SparkSession, data_dir: str, year: int = 2025,
                             floor: float = 55000) -> DataFrame:
    """New hires admitted through the high-earner view only if visible in it.

    Unlike a table check, a view check option rejects an unknown result, so a
    null salary is rejected.
    """
    (staff,) = _t(spark, data_dir, "staff")
    hires = staff.where(F.year("hire_date") == year)
    visible = F.col("salary") > F.lit(floor)
    accepted, rejected = check_option(hires, visible)
    out = (accepted.withColumn("accepted", F.lit(True))
           .unionByName(rejected.withColumn("accepted", F.lit(False))))
    return conform(out, "emp_id BIGINT, accepted BOOLEAN")


HIGH_EARNER_CHECK_OPTION_SQL = """
SELECT emp_id, COALESCE(salary > 55000, FALSE) AS accepted FROM staff WHERE year(hire_date) = 2025
"""


def department_budget_from_salaries(spark: SparkSession, data_dir: str,
                                    factor: str = "1.20") -> DataFrame:
    """Each department's budget reset to ``factor`` x its staff's average salary."""
    departments, staff = _t(spark, data_dir, "departments", "staff")
    sums = (staff.where(F.col("dept_id").isNotNull()).groupBy("dept_id")
            .agg(F.sum("salary").alias("s"), F.count("salary").alias("n")))
    budget = round_half_up(F.try_divide(F.col("s") * F.lit(factor).cast("decimal(4,2)"), F.col("n")), 2)
    out = departments.drop("budget").join(sums, "dept_id", "left").withColumn("budget", budget)
    return conform(out, "dept_id INT, dept_name STRING, budget DECIMAL(12,2)")


DEPARTMENT_BUDGET_FROM_SALARIES_SQL = f"""
SELECT d.dept_id, d.dept_name,
  CAST((SELECT {exact_div_round("SUM(salary) * 1.20", 4, "COUNT(salary)", 0, 2)} FROM staff s
        WHERE s.dept_id = d.dept_id) AS DECIMAL(12,2)) AS budget
FROM departments d
"""


def project_deadline_extension(spark: SparkSession, data_dir: str, min_budget: float = 50000,
                               min_staff: int = 3, days: int = 30) -> DataFrame:
    """Extend by ``days`` the end date of well-funded projects of well-staffed departments.

    Membership (``dept_id IN (departments with more than min_staff staff)``)
    becomes a left join to the qualifying keys with a marker, so every
    project keeps one row and the update reads the old row.
    """
    projects, staff, departments = _t(spark, data_dir, "projects", "staff", "departments")
    big = (staff.where(F.col("dept_id").isNotNull()).groupBy("dept_id").count()
           .where(F.col("count") > min_staff).join(departments.select("dept_id"), "dept_id", "left_semi")
           .select("dept_id", F.lit(True).alias("_big")))
    marked = projects.join(big, "dept_id", "left")
    qualifies = false_if_null((F.col("budget") > F.lit(min_budget)) & F.col("_big"))
    out = marked.select("project_id",
                        F.when(qualifies, F.date_add("end_date", days)).otherwise(F.col("end_date")).alias("end_date"),
                        qualifies.alias("extended"))
    return conform(out, "project_id BIGINT, end_date DATE, extended BOOLEAN")


PROJECT_DEADLINE_EXTENSION_SQL = """
WITH big AS (SELECT dept_id FROM staff WHERE dept_id IS NOT NULL AND dept_id IN (SELECT dept_id FROM departments)
             GROUP BY dept_id HAVING COUNT(*) > 3)
SELECT project_id,
  CASE WHEN budget > 50000 AND dept_id IN (SELECT dept_id FROM big) THEN CAST(end_date + INTERVAL 30 DAY AS DATE) ELSE end_date END AS end_date,
  COALESCE(budget > 50000 AND dept_id IN (SELECT dept_id FROM big), FALSE) AS extended
FROM projects
"""


def staff_project_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of departments, the staff of one who log hours on projects of the other.

    Timesheet lines are summed per person and project before the joins, so a
    project with very many lines costs one row for each of its people.
    """
    lines = load(spark, data_dir, "assignments").groupBy("employee_id", "project_id").agg(
        F.sum("hours_worked").alias("hours"))
    staff = load(spark, data_dir, "staff").select(F.col("emp_id").alias("employee_id"),
                                                  F.col("dept_id").alias("staff_dept_id"))
    projects = load(spark, data_dir, "projects").select("project_id", F.col("dept_id").alias("project_dept_id"))
    return (lines.join(staff, "employee_id").join(projects, "project_id")
            .where("staff_dept_id <> project_dept_id").groupBy("staff_dept_id", "project_dept_id")
            .agg(F.count_distinct("employee_id").alias("employees"), F.count_distinct("project_id").alias("projects"),
                 F.coalesce(F.sum("hours"), F.lit(0)).cast("decimal(20,2)").alias("hours")))


STAFF_PROJECT_OVERLAP_SQL = """
SELECT s.dept_id AS staff_dept_id, p.dept_id AS project_dept_id, COUNT(DISTINCT a.employee_id) AS employees,
  COUNT(DISTINCT a.project_id) AS projects, CAST(COALESCE(SUM(a.hours_worked), 0) AS DECIMAL(20,2)) AS hours
FROM assignments a, staff s, projects p
WHERE a.employee_id = s.emp_id AND a.project_id = p.project_id AND s.dept_id <> p.dept_id GROUP BY ALL
"""


def project_info_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One readable line per project; missing values print as empty text."""
    budget = F.col("budget").cast("decimal(12,2)")
    return load(spark, data_dir, "projects").select("project_id", format_skip_null(
        "Project: %s - Budget: $%s - Status: %s", "project_name", budget, "status").alias("project_info"))


PROJECT_INFO_LINES_SQL = """
SELECT project_id, 'Project: ' || COALESCE(project_name, '') || ' - Budget: $' || COALESCE(CAST(budget AS VARCHAR), '')
  || ' - Status: ' || COALESCE(status, '') AS project_info
FROM projects
"""
