"""Staff roster jobs (``employees``): derived columns, CSV export and round
trip, department statistics, filter views and analyst-typed SQL filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.functions.numeric import exact_mean
from tesela.functions.text import canonical_text, with_canonical
from tesela.operators import aggregates
from tesela.session import scratch_path
from tesela.sources import csv_files
from tesela.sources.schemas import schema_of
from tesela.sources.tables import read_table, table_path

EMAIL_DOMAIN = "empresa.com"


def read_roster(spark: SparkSession, root: str) -> DataFrame:
    """The roster read with its declared schema."""
    return spark.read.schema(schema_of("employees")).parquet(table_path(root, "employees"))


def with_contact_columns(roster: DataFrame) -> DataFrame:
    """Add upper-case first name, company email and three-letter surname prefix.

    ``concat`` yields null when any part is null, which is what an email with
    a missing name should be.
    """
    return roster.withColumns({
        "name_upper": F.upper("first_name"),
        "email": F.concat(F.col("first_name"), F.lit("."), F.col("last_name"), F.lit("@" + EMAIL_DOMAIN)),
        "last_prefix": F.substring("last_name", 1, 3),
    })


def export_schema():
    """Schema of the exported rows: the roster plus the three contact columns."""
    return schema_of("employees").add("name_upper", "string").add("email", "string").add("last_prefix", "string")


def employee_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole staff job: read the roster, add contact columns, write headerless
    CSV (replacing earlier output at ``out``) and return what was written."""
    out = out or scratch_path(spark, "employee_csv_export")
    csv_files.write_csv(with_contact_columns(read_roster(spark, root)), out, header=False, mode="overwrite")
    return csv_files.read_csv_declared(spark, out, export_schema(), header=False)


EMPLOYEE_CSV_EXPORT_SQL = """
SELECT *, upper(first_name) AS name_upper, first_name || '.' || last_name || '@empresa.com' AS email,
       substr(last_name, 1, 3) AS last_prefix
FROM employees
"""


def employee_csv_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the roster as CSV with a header, read it back with the declared
    schema, and check that an inferred-type read holds the same values.

    Raises ``ValueError`` when any row differs after the round trip.
    """
    out = out or scratch_path(spark, "employee_csv_roundtrip")
    return csv_files.csv_roundtrip(spark, read_roster(spark, root), out, schema_of("employees"))


EMPLOYEE_CSV_ROUNDTRIP_SQL = "SELECT * FROM employees"


def employee_department_stats(spark: SparkSession, root: str) -> DataFrame:
    """Headcount, mean and highest salary per department."""
    return (read_table(spark, root, "employees").groupBy("department")
            .agg(F.count(F.lit(1)).alias("employees"), exact_mean("salary").alias("avg_salary"),
                 F.max("salary").alias("max_salary")))


EMPLOYEE_DEPARTMENT_STATS_SQL = """
SELECT department, count(*) AS employees, sum(salary::DECIMAL(38,10))::DOUBLE / count(salary) AS avg_salary,
       max(salary) AS max_salary
FROM employees GROUP BY department
"""


def employee_high_earners(spark: SparkSession, root: str, threshold: float = 40000.0) -> DataFrame:
    """Employees paid above ``threshold``, highest salary first (the SQL report)."""
    return spark.sql(
        "SELECT emp_id, first_name, department, salary FROM {roster} "
        "WHERE salary > :threshold ORDER BY salary DESC, emp_id",
        args={"threshold": float(threshold)}, roster=read_table(spark, root, "employees"))


EMPLOYEE_HIGH_EARNERS_SQL = """
SELECT emp_id, first_name, department, salary FROM employees WHERE salary > 40000
ORDER BY salary DESC, emp_id
"""


def employee_tenure_days(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Whole days from hire date to ``as_of`` (today when None); negative for
    hires still to start."""
    ref = F.lit(as_of).cast("date") if as_of else F.current_date()
    return read_table(spark, root, "employees").select(
        "emp_id", "hire_date", F.datediff(ref, F.col("hire_date")).cast("int").alias("tenure_days"))


EMPLOYEE_TENURE_DAYS_SQL = """
SELECT emp_id, hire_date, (DATE '2027-01-01' - hire_date)::INTEGER AS tenure_days FROM employees
"""


def employee_describe(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, sample deviation, min and max of age and salary."""
    return aggregates.describe_basic(read_table(spark, root, "employees"), ["age", "salary"])


EMPLOYEE_DESCRIBE_SQL = """
SELECT 'age' AS column_name, count(age) AS count, avg(age::DOUBLE) AS mean, stddev_samp(age::DOUBLE) AS stddev,
       min(age)::DOUBLE AS min, max(age)::DOUBLE AS max FROM employees
UNION ALL
SELECT 'salary', count(salary), avg(salary), stddev_samp(salary), min(salary), max(salary) FROM employees
"""


def employee_flags(spark: SparkSession, root: str, department: str = "Ventas",
                   salary_above: float = 45000.0, city: str = "madrid") -> DataFrame:
    """The roster's four filter views as boolean columns."""
    e = with_canonical(read_table(spark, root, "employees"), "city", "_city_key")
    return e.select(
        "emp_id",
        F.coalesce(F.col("department") == F.lit(department), F.lit(False)).alias("in_sales"),
        F.coalesce(F.col("salary") > F.lit(salary_above), F.lit(False)).alias("high_salary"),
        F.coalesce(F.col("_city_key") == F.lit(canonical_text(city)), F.lit(False)).alias("in_madrid"),
        F.col("active").alias("is_active"))


EMPLOYEE_FLAGS_SQL = """
SELECT emp_id, coalesce(department = 'Ventas', false) AS in_sales, coalesce(salary > 45000, false) AS high_salary,
  coalesce(lower(trim(regexp_replace(nfc_normalize(city), '\\s+', ' ', 'g'))) = 'madrid', false) AS in_madrid,
  active AS is_active
FROM employees
"""


def employee_sql_predicate(spark: SparkSession, root: str,
                           predicate: str = "department = 'IT' AND active AND age >= 30") -> DataFrame:
    """Roster rows for which an analyst's SQL predicate is true.

    Spark parses and resolves the text, so an unknown column is an error and
    the predicate is pushed into the scan like any other filter.
    """
    return read_table(spark, root, "employees").where(F.expr(predicate))


EMPLOYEE_SQL_PREDICATE_SQL = """
SELECT * FROM employees WHERE department = 'IT' AND active AND age >= 30
"""
