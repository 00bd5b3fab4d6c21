"""Declared schemas of the input tables, as Spark DDL.

Jobs that read text formats (CSV, JSON) use these instead of inference, so a
value that does not fit its column is caught rather than silently retyped.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "employees": (
        "emp_id BIGINT, first_name STRING, last_name STRING, age INT, department STRING, "
        "job_title STRING, salary DOUBLE, hire_date DATE, city STRING, active BOOLEAN"
    ),
    "shoppers": (
        "shopper_id BIGINT, name STRING, email STRING, phone STRING, city STRING, country STRING, "
        "age DOUBLE, segment STRING, signup_date DATE, vip BOOLEAN, loyalty_points DOUBLE"
    ),
    "products": (
        "product_id BIGINT, name STRING, category STRING, price DOUBLE, stock BIGINT, brand STRING, "
        "tags ARRAY<STRING>, added_on STRING, active BOOLEAN"
    ),
    "product_changes": (
        "change_id BIGINT, product_id BIGINT, op STRING, changed_at TIMESTAMP_NTZ, name STRING, "
        "category STRING, brand STRING, price DOUBLE, stock BIGINT, active BOOLEAN, amount DOUBLE"
    ),
    "purchase_orders": (
        "order_id BIGINT, shopper_id BIGINT, seller_id BIGINT, product_id BIGINT, product STRING, "
        "category STRING, quantity DOUBLE, unit_price DOUBLE, discount DOUBLE, region STRING, "
        "status STRING, order_date DATE, total DOUBLE, ingested_at TIMESTAMP_NTZ"
    ),
    "books": (
        "book_id BIGINT, title STRING, author STRING, genre STRING, pub_year BIGINT, isbn STRING, "
        "publisher STRING, pages BIGINT, price DOUBLE, stock BIGINT, available BOOLEAN, "
        "tags ARRAY<STRING>, added_on STRING, category_id BIGINT"
    ),
    "students": (
        "student_id BIGINT, name STRING, email STRING, degree STRING, semester BIGINT, age BIGINT, "
        "city STRING, signup_date STRING, active BOOLEAN"
    ),
    "loans": (
        "loan_id BIGINT, book_id BIGINT, student_id BIGINT, loan_date STRING, due_date STRING, "
        "returned_date STRING, status STRING, fine BIGINT"
    ),
    "categories": "category_id BIGINT, name STRING, description STRING, location STRING, book_count BIGINT",
    "category_updates": "update_id BIGINT, category_id BIGINT, name STRING, description STRING, location STRING",
    "task_ops": "seq BIGINT, user_id BIGINT, ts TIMESTAMP_NTZ, op STRING, task STRING",
    "teams": "team_id BIGINT, name STRING, city STRING, coach STRING, founded INT",
    "players": (
        "player_id BIGINT, seq BIGINT, updated_at TIMESTAMP_NTZ, name STRING, age INT, team STRING, "
        "position STRING"
    ),
    "matches": (
        "match_id BIGINT, home_team STRING, home_goals INT, away_team STRING, away_goals INT, "
        "week INT, scorers MAP<STRING, INT>, recorded_at TIMESTAMP_NTZ"
    ),
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


def schema_of(name: str) -> StructType:
    """The declared schema of table ``name`` as a StructType."""
    return StructType.fromDDL(SCHEMAS[name])
