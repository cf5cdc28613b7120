"""Scoring responses for requests, employees and what-if scenarios.

A scorer is any function from a DataFrame with the eleven feature columns to the same rows
with an unrounded ``raw_prediction`` column: the fixed linear formula below, or a saved
Spark ML model (``talentlens.ml.models.model_scorer``). Everything after the prediction —
rounding, comparison with the workforce, tier and advice — is shared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlens import schema as S
from talentlens.functions import (
    FIXED_SCORER_SQL,
    coaching_insights,
    finite,
    fixed_score,
    performance_tier,
    round_binary,
)
from talentlens.operators.standing import population_stats, with_standing
from talentlens.session import materialize, spread

Scorer = Callable[[DataFrame], DataFrame]

RESPONSE_COLUMNS = [
    "request_id", "received_at", "status", "error_code", "model_key", "model_used",
    "predicted_rating", "average_rating", "difference_from_average", "percentile", "tier",
    "insights",
]

def fixed_scorer(df: DataFrame) -> DataFrame:
    """The fixed linear formula as a scorer; already exact to 3 places."""
    return df.withColumn("raw_prediction", fixed_score())


def catalog_labels(catalog: DataFrame) -> dict[str, str]:
    """Model key to display label; the catalog has a row for each trained model."""
    return {r["model_key"]: r["label"] for r in catalog.select("model_key", "label").collect()}


def default_model_key(catalog: DataFrame) -> str:
    rows = catalog.where(F.col("is_default")).select("model_key").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"model catalog must mark exactly one default model, found {len(rows)}")
    return rows[0]["model_key"]


def label_of(labels: dict[str, str], key: Column) -> Column:
    if not labels:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in labels.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def features_complete(prefix: str = "") -> Column:
    """True when all eleven features are non-null and finite."""
    cond = F.lit(True)
    for c in S.FEATURES:
        col = F.col(prefix + c)
        cond = cond & (finite(col).isNotNull() if c in S.DOUBLE_COLUMNS else col.isNotNull())
    return cond


def assess_requests(
    validated: DataFrame,
    emp: DataFrame | None,
    scorers: dict[str, Scorer],
    labels: dict[str, str],
    known_categories: DataFrame | None = None,
    stats: dict | None = None,
    ratings: DataFrame | None = None,
    durable: bool = True,
) -> DataFrame:
    """The scoring response for every validated request.

    ``scorers`` maps model keys to scorers; ok requests are scored by the scorer of their
    key (each model scores only its own rows, and the results are unioned). When
    ``known_categories`` (``feature``, ``category``) is given, ok requests whose gender or
    department is not among them are rejected as ``unknown_category`` before scoring. Those
    whose key has no scorer are rejected as ``unknown_model``; every request gets a row.
    """
    checked = mark_unserved(validated, scorers)
    if known_categories is not None:
        checked = mark_unknown_categories(checked, known_categories, "status", "error_code")
    ok = checked.where(F.col("status") == "ok")
    # Keys served by the same scorer share one branch.
    groups: dict[int, tuple[Scorer, list[str]]] = {}
    for key, scorer in scorers.items():
        groups.setdefault(id(scorer), (scorer, []))[1].append(key)
    rejected = checked.where(F.col("status") != "ok").withColumn(
        "raw_prediction", F.lit(None).cast("double"))
    scored = rejected
    for scorer, keys in groups.values():
        part = scorer(ok.where(F.col("model_key").isin(*keys)))
        scored = scored.unionByName(part, allowMissingColumns=True)
    return respond(scored, emp, labels, stats, ratings, durable)


def mark_unserved(validated: DataFrame, scorers: dict[str, Scorer]) -> DataFrame:
    """Reject ok requests that name a model without a scorer."""
    served = F.coalesce(F.col("model_key").isin(*scorers), F.lit(False))
    unserved = (F.col("status") == "ok") & ~served
    return validated.withColumns({
        "error_code": F.when(unserved, F.lit("unknown_model")).otherwise(F.col("error_code")),
        "status": F.when(unserved, F.lit("rejected")).otherwise(F.col("status")),
    })


def respond(
    scored: DataFrame, emp: DataFrame | None, labels: dict[str, str],
    stats: dict | None = None, ratings: DataFrame | None = None, durable: bool = True,
) -> DataFrame:
    """Round the prediction, compare it with the workforce, add tier, advice and label.

    The workforce is ``emp``, or ``stats`` and ``ratings`` prepared once by the caller. The
    scored rows are materialised once (see ``talentlens.session.materialize``): the
    percentile lookup needs their distinct predictions before it can be joined back.
    """
    stats = stats or population_stats(emp)
    ok = F.col("status") == "ok"
    pred = materialize(
        scored.withColumn("predicted_rating", F.when(ok, round_binary("raw_prediction", 3))), durable)
    stood = with_standing(pred, emp, "predicted_rating", stats, ratings, durable)
    return stood.select(
        "request_id", "received_at", "status", "error_code", "model_key",
        F.when(ok, label_of(labels, F.col("model_key"))).alias("model_used"),
        "predicted_rating", "average_rating", "difference_from_average", "percentile",
        performance_tier("predicted_rating").alias("tier"),
        F.when(ok, coaching_insights()).alias("insights"),
    )


def mark_unknown_categories(
    df: DataFrame, known: DataFrame, status: str = "status", error: str | None = "error_code",
    only_when: Column | None = None,
) -> DataFrame:
    """Set ``unknown_category`` where gender or department is absent from ``known``.

    ``known`` holds (feature, category) rows of the categories the preprocessor was fitted
    on, one row per category.
    """
    from talentlens.operators.standing import join_small

    g = known.where(F.col("feature") == "gender").select(
        F.col("category").alias("gender"), F.lit(True).alias("_g_known"))
    d = known.where(F.col("feature") == "department").select(
        F.col("category").alias("department"), F.lit(True).alias("_d_known"))
    j = join_small(join_small(df, g, "gender", "left"), d, "department", "left")
    applies = F.col(status) == F.lit("ok") if only_when is None else only_when
    unknown = applies & ~(F.coalesce(F.col("_g_known"), F.lit(False)) & F.coalesce(F.col("_d_known"), F.lit(False)))
    cols = {status: F.when(unknown, F.lit("rejected" if error else "unknown_category")).otherwise(F.col(status))}
    if error:
        cols[error] = F.when(unknown, F.lit("unknown_category")).otherwise(F.col(error))
    return j.withColumns(cols).drop("_g_known", "_d_known")


def assess_employees(
    emp: DataFrame, scorer: Scorer, known_categories: DataFrame | None = None,
    require_complete: bool = True,
) -> DataFrame:
    """Score every employee row as one request: prediction, standing, tier and advice.

    With ``require_complete``, rows with an unusable feature get status ``incomplete``;
    with ``known_categories``, unseen gender or department gives ``unknown_category``.
    """
    stats = population_stats(emp)
    rows = emp.withColumn(
        "status",
        F.when(features_complete(), F.lit("ok")).otherwise(F.lit("incomplete"))
        if require_complete else F.lit("ok"),
    )
    if known_categories is not None:
        rows = mark_unknown_categories(rows, known_categories, "status", None)
    ok = F.col("status") == "ok"
    # Every row is predicted once; what is not ok loses its prediction.
    pred = materialize(scorer(rows).select(
        "employee_id", "status", F.when(ok, round_binary("raw_prediction", 3)).alias("predicted_rating"),
        coaching_insights().alias("insights"),
    ))
    stood = with_standing(pred, emp, "predicted_rating", stats)
    return stood.select(
        "employee_id", "status", "predicted_rating", "average_rating",
        "difference_from_average", "percentile",
        performance_tier("predicted_rating").alias("tier"), "insights",
    )


def assess_employees_fixed(emp: DataFrame) -> DataFrame:
    """Every employee scored by the fixed formula on stored values (null when it cannot be)."""
    return assess_employees(emp, fixed_scorer, require_complete=False).drop("status")


_DUCK_R3 = "CAST(printf('%.3f', {x}) AS DOUBLE) + 0.0"
_DUCK_SCORE = (
    "CASE WHEN isfinite(attendance_pct) THEN "
    + _DUCK_R3.format(x=FIXED_SCORER_SQL) + " END"
)
_DUCK_TIER = """CASE WHEN {p} IS NULL THEN NULL WHEN {p} >= 4.5 THEN 'Exceptional Performer'
  WHEN {p} >= 4.0 THEN 'High Performer' WHEN {p} >= 3.5 THEN 'Solid Contributor'
  WHEN {p} >= 3.0 THEN 'Average Performer' ELSE 'Needs Improvement' END"""
_DUCK_INSIGHTS = """CASE WHEN len(list_filter([
    CASE WHEN isfinite(attendance_pct) AND attendance_pct < 90 THEN 'low_attendance' END,
    CASE WHEN training_hours < 30 THEN 'low_training' END,
    CASE WHEN manager_rating <= 2 THEN 'low_manager_rating' END,
    CASE WHEN manager_rating >= 4 THEN 'high_manager_rating' END,
    CASE WHEN overtime_hours > 45 THEN 'high_overtime' END,
    CASE WHEN projects_completed >= 8 THEN 'high_project_volume' END], lambda x: x IS NOT NULL)) = 0
  THEN ['balanced'] ELSE list_filter([
    CASE WHEN isfinite(attendance_pct) AND attendance_pct < 90 THEN 'low_attendance' END,
    CASE WHEN training_hours < 30 THEN 'low_training' END,
    CASE WHEN manager_rating <= 2 THEN 'low_manager_rating' END,
    CASE WHEN manager_rating >= 4 THEN 'high_manager_rating' END,
    CASE WHEN overtime_hours > 45 THEN 'high_overtime' END,
    CASE WHEN projects_completed >= 8 THEN 'high_project_volume' END], lambda x: x IS NOT NULL) END"""
_DUCK_STANDING = """
u AS (SELECT performance_rating AS r FROM employees WHERE isfinite(performance_rating)),
s AS (SELECT (SELECT count(*) FROM employees) AS n, (SELECT avg(r) FROM u) AS m),
k AS (SELECT DISTINCT predicted_rating FROM scored WHERE predicted_rating IS NOT NULL),
b AS (SELECT k.predicted_rating, (SELECT count(*) FROM u WHERE u.r < k.predicted_rating) AS below FROM k)
"""
_DUCK_STANDING_COLS = """
       CASE WHEN x.predicted_rating IS NOT NULL THEN CAST(printf('%.3f', s.m) AS DOUBLE) + 0.0 END AS average_rating,
       CASE WHEN x.predicted_rating IS NOT NULL THEN CAST(printf('%.3f', x.predicted_rating - s.m) AS DOUBLE) + 0.0 END AS difference_from_average,
       CASE WHEN x.predicted_rating IS NOT NULL THEN CAST(printf('%.1f', 100.0 * b.below / s.n) AS DOUBLE) + 0.0 END AS percentile"""

ASSESS_EMPLOYEES_FIXED_SCORER_SQL = f"""
WITH scored AS (
  SELECT employee_id, {_DUCK_SCORE} AS predicted_rating, {_DUCK_INSIGHTS} AS insights FROM employees
), {_DUCK_STANDING}
SELECT x.employee_id, x.predicted_rating, {_DUCK_STANDING_COLS},
       {_DUCK_TIER.format(p="x.predicted_rating")} AS tier, x.insights
FROM scored x LEFT JOIN b ON x.predicted_rating = b.predicted_rating, s
"""


def assess_requests_fixed_sql(validated_sql: str) -> str:
    """DuckDB statement for fixed-scorer request responses over validated requests."""
    return f"""
WITH v AS ({validated_sql}),
scored AS (
  SELECT v.*, CASE WHEN status = 'ok' THEN {_DUCK_SCORE} END AS predicted_rating,
         CASE WHEN status = 'ok' THEN {_DUCK_INSIGHTS} END AS insights
  FROM v
), {_DUCK_STANDING}
SELECT x.request_id, x.received_at, x.status, x.error_code, x.model_key,
       CASE WHEN x.status = 'ok' THEN c.label END AS model_used,
       x.predicted_rating, {_DUCK_STANDING_COLS},
       {_DUCK_TIER.format(p="x.predicted_rating")} AS tier, x.insights
FROM scored x LEFT JOIN b ON x.predicted_rating = b.predicted_rating
LEFT JOIN model_catalog c ON c.model_key = x.model_key, s
"""


def scenario_rows(scenarios: DataFrame) -> Column:
    """All scenarios as an array literal of (scenario_id, overrides) structs.

    Exploding it pairs every employee row with every scenario inside the scan's stage, with
    no join. Scenarios are written by hand, so the plan has room for all of them.
    """
    kind = scenarios.schema["overrides"].dataType
    items = []
    for r in scenarios.select("scenario_id", "overrides").collect():
        o = r["overrides"].asDict() if r["overrides"] is not None else {}
        fields = [F.lit(o.get(f.name)).cast(f.dataType).alias(f.name) for f in kind.fields]
        items.append(F.struct(F.lit(r["scenario_id"]).cast("bigint").alias("scenario_id"),
                              F.struct(*fields).alias("overrides")))
    return F.array(*items).cast(f"array<struct<scenario_id:bigint,overrides:{kind.simpleString()}>>")


def apply_scenarios(emp: DataFrame, scenarios: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per employee row and scenario, features replaced by non-null overrides.

    Stored values stay available with a ``stored_`` prefix; ``extra`` columns of ``emp``
    (computed once per employee, before the rows multiply) are carried along.
    """
    paired = spread(emp).select(
        *S.COLUMN_NAMES,
        *[F.col(c).alias("stored_" + c) for c in S.FEATURES],
        *[F.col(c) for c in extra],
        F.explode(scenario_rows(scenarios)).alias("_s"),
    )
    override_fields = set(scenarios.schema["overrides"].dataType.fieldNames())
    return paired.select(
        "employee_id",
        F.col("_s.scenario_id").alias("scenario_id"),
        *[
            (F.coalesce(F.col(f"_s.overrides.{c}"), F.col(c)) if c in override_fields else F.col(c))
            .cast(S.COLUMN_TYPES[c]).alias(c)
            for c in S.COLUMN_NAMES if c != "employee_id"
        ],
        *[F.col("stored_" + c) for c in S.FEATURES],
        *[F.col(c) for c in extra],
    )


def score_scenarios(
    emp: DataFrame, scenarios: DataFrame, scorer: Scorer,
    known_categories: DataFrame | None = None, require_complete: bool = True,
) -> DataFrame:
    """Every employee row under every scenario, scored on its effective values."""
    eff = apply_scenarios(emp, scenarios)
    eff = eff.withColumn(
        "status",
        F.when(features_complete(), F.lit("ok")).otherwise(F.lit("incomplete"))
        if require_complete else F.lit("ok"),
    )
    if known_categories is not None:
        eff = mark_unknown_categories(eff, known_categories, "status", None)
    ok = F.col("status") == "ok"
    scored = scorer(eff).withColumn("predicted_rating", F.when(ok, round_binary("raw_prediction", 3)))
    return scored.select(
        "employee_id", "scenario_id", "status", "predicted_rating",
        performance_tier("predicted_rating").alias("tier"),
        coaching_insights().alias("insights"),
    )


def score_scenarios_fixed(emp: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Scenario scoring with the fixed formula; null prediction where an input is unusable."""
    scored = apply_scenarios(emp, scenarios).withColumn("predicted_rating", fixed_score())
    return scored.select(
        "employee_id", "scenario_id", "predicted_rating",
        performance_tier("predicted_rating").alias("tier"), coaching_insights().alias("insights"),
    )


_DUCK_EFFECTIVE = ", ".join(
    f"coalesce(s.overrides.{c}, e.{c}) AS {c}" for c in S.FEATURES
)
SCORE_SCENARIOS_FIXED_SCORER_SQL = f"""
WITH x AS (
  SELECT e.employee_id, s.scenario_id, {_DUCK_EFFECTIVE} FROM employees e, scenarios s
), p AS (
  SELECT employee_id, scenario_id, {_DUCK_SCORE} AS predicted_rating, {_DUCK_INSIGHTS} AS insights FROM x
)
SELECT employee_id, scenario_id, predicted_rating, {_DUCK_TIER.format(p="predicted_rating")} AS tier, insights FROM p
"""


def scenario_impact_by_department(emp: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Mean fixed-formula prediction before and under each scenario, per stored department.

    Scenario pairs are generated and reduced in the same stage (partial aggregation), so
    only one row per task, scenario and department crosses the shuffle.
    """
    with_base = emp.where(F.col("department").isNotNull()).withColumn("_baseline", fixed_score())
    eff = apply_scenarios(with_base, scenarios, extra=("_baseline",))
    # Both values lie on the thousandths grid, so sums are taken exactly in integer
    # thousandths: the means then round the same way whatever the partitioning. Rows without
    # both are left out of the sums; a filter would compute every prediction once more.
    both = eff.select(
        "scenario_id", F.col("stored_department").alias("department"),
        F.round(F.col("_baseline") * 1000).cast("long").alias("b"), F.round(fixed_score() * 1000).cast("long").alias("s"),
    )
    kb = F.when(F.col("s").isNotNull(), F.col("b"))
    ks = F.when(F.col("b").isNotNull(), F.col("s"))
    n = F.count(F.col("b") + F.col("s"))

    def mean(k):
        return round_binary(F.try_divide(F.sum(k).cast("double"), n) / F.lit(1000.0), 3)

    return both.groupBy("scenario_id", "department").agg(
        n.alias("scored_rows"),
        mean(kb).alias("mean_baseline"),
        mean(ks).alias("mean_scenario"),
        mean(ks - kb).alias("mean_change"),
    ).where("scored_rows > 0")


_DUCK_BASE = "CASE WHEN isfinite(e.attendance_pct) THEN " + _DUCK_R3.format(
    x=FIXED_SCORER_SQL.replace("manager_rating", "e.manager_rating")
    .replace("projects_completed", "e.projects_completed")
    .replace("training_hours", "e.training_hours")
    .replace("attendance_pct", "e.attendance_pct")
    .replace("overtime_hours", "e.overtime_hours")
    .replace("promotion_status", "e.promotion_status")) + " END"

SCENARIO_IMPACT_BY_DEPARTMENT_SQL = f"""
WITH x AS (
  SELECT s.scenario_id, e.department, {_DUCK_BASE} AS b, {_DUCK_EFFECTIVE} FROM employees e, scenarios s
), p AS (
  SELECT scenario_id, department, b, {_DUCK_SCORE} AS sv FROM x
)
SELECT scenario_id, department, CAST(count(*) AS BIGINT) AS scored_rows,
       CAST(printf('%.3f', CAST(sum(kb) AS DOUBLE) / count(*) / 1000.0) AS DOUBLE) + 0.0 AS mean_baseline,
       CAST(printf('%.3f', CAST(sum(ks) AS DOUBLE) / count(*) / 1000.0) AS DOUBLE) + 0.0 AS mean_scenario,
       CAST(printf('%.3f', CAST(sum(ks - kb) AS DOUBLE) / count(*) / 1000.0) AS DOUBLE) + 0.0 AS mean_change
FROM (
  SELECT scenario_id, department, CAST(round(b * 1000) AS BIGINT) AS kb, CAST(round(sv * 1000) AS BIGINT) AS ks
  FROM p WHERE department IS NOT NULL AND b IS NOT NULL AND sv IS NOT NULL
) q
GROUP BY scenario_id, department
"""
