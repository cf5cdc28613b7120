"""Column names, types, feature lists and business thresholds used across the library.

Everything that must stay identical between the dashboard, the trainer and the scorer
lives here, so a threshold changes in one place only.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Employee table columns in table order, with their Spark types.
EMPLOYEE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("employee_id", T.StringType()),
    ("age", T.IntegerType()),
    ("gender", T.StringType()),
    ("department", T.StringType()),
    ("experience", T.IntegerType()),
    ("salary", T.DoubleType()),
    ("attendance_pct", T.DoubleType()),
    ("training_hours", T.IntegerType()),
    ("projects_completed", T.IntegerType()),
    ("overtime_hours", T.IntegerType()),
    ("manager_rating", T.IntegerType()),
    ("performance_rating", T.DoubleType()),
    ("promotion_status", T.IntegerType()),
]
EMPLOYEE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EMPLOYEE_COLUMNS])
COLUMN_NAMES = [n for n, _ in EMPLOYEE_COLUMNS]
COLUMN_TYPES = dict(EMPLOYEE_COLUMNS)

TEXT_COLUMNS = [n for n, t in EMPLOYEE_COLUMNS if isinstance(t, T.StringType)]
DOUBLE_COLUMNS = [n for n, t in EMPLOYEE_COLUMNS if isinstance(t, T.DoubleType)]
INTEGER_COLUMNS = [n for n, t in EMPLOYEE_COLUMNS if isinstance(t, T.IntegerType)]
NUMERIC_COLUMNS = [n for n, t in EMPLOYEE_COLUMNS if not isinstance(t, T.StringType)]

TARGET = "performance_rating"

# The eleven model inputs, in the order requests list them.
FEATURES = [
    "age", "gender", "department", "experience", "salary", "attendance_pct",
    "training_hours", "projects_completed", "overtime_hours", "manager_rating",
    "promotion_status",
]
CATEGORICAL_FEATURES = ["gender", "department"]
NUMERIC_FEATURES = [c for c in FEATURES if c not in CATEGORICAL_FEATURES]

# Display names used as CSV headers in HR exports and as JSON keys in scoring requests.
DISPLAY_NAMES = {
    "employee_id": "Employee ID",
    "age": "Age",
    "gender": "Gender",
    "department": "Department",
    "experience": "Experience",
    "salary": "Salary",
    "attendance_pct": "Attendance Percentage",
    "training_hours": "Training Hours",
    "projects_completed": "Projects Completed",
    "overtime_hours": "Overtime Hours",
    "manager_rating": "Manager Rating",
    "performance_rating": "Performance Rating",
    "promotion_status": "Promotion Status",
}

# Plausible ranges (inclusive unless marked exclusive) used by cleaning and quality checks.
# Each entry: column -> (low, high, low_inclusive, high_inclusive).
VALID_RANGES: dict[str, tuple[float, float, bool, bool]] = {
    "age": (16, 80, True, True),
    "experience": (0, 60, True, True),
    "salary": (0, 10_000_000, False, False),
    "attendance_pct": (0, 100, True, True),
    "training_hours": (0, 1000, True, True),
    "projects_completed": (0, 100, True, True),
    "overtime_hours": (0, 200, True, True),
    "manager_rating": (1, 5, True, True),
    "promotion_status": (0, 1, True, True),
    "performance_rating": (1, 5, True, True),
}

# Tokens that HR export files use for a missing value.
MISSING_TOKENS = ["", "NA", "N/A", "null", "NaN", "nan", "-", "None"]

# Model keys offered to callers; requests that name no model get the default.
MODEL_KEYS = ["random_forest", "linear_regression", "decision_tree"]
DEFAULT_MODEL_KEY = "random_forest"

# Performance tiers shown with a predicted rating: (lower bound, label), highest first.
TIERS = [
    (4.5, "Exceptional Performer"),
    (4.0, "High Performer"),
    (3.5, "Solid Contributor"),
    (3.0, "Average Performer"),
]
LOWEST_TIER = "Needs Improvement"

# Directory rating bands on the 2-place rating: (lower bound, band), highest first.
RATING_BANDS = [(4.5, "high"), (3.5, "medium")]
LOWEST_BAND = "low"

# Coaching advice thresholds.
LOW_ATTENDANCE_BELOW = 90.0
LOW_TRAINING_BELOW = 30
LOW_MANAGER_RATING_AT_MOST = 2
HIGH_MANAGER_RATING_AT_LEAST = 4
HIGH_OVERTIME_ABOVE = 45
HIGH_PROJECTS_AT_LEAST = 8
INSIGHT_CODES = [
    "low_attendance", "low_training", "low_manager_rating", "high_manager_rating",
    "high_overtime", "high_project_volume", "balanced",
]

# Training settings shared by the trainer and the catalog defaults.
SPLIT_SEED = 42
TEST_FRACTION = 0.2
