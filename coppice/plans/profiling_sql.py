"""DuckDB reference SQL for the ``profiling`` queries with exact expected results."""

from coppice.plans.shared_sql import (
    HAS_CLASS,
    IS_COMPLETE,
    MEASURE_LIST,
    SOIL_INDEX,
    WILDERNESS_INDEX,
    build_unpivot_sql,
)
from coppice.schema import CLASSES, FEATURES, FLAG_GROUPS, FLAGS, LINE_FIELDS, MEASURES

_STATISTICS = "avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min_value, max(value) AS max_value"
_CLASS_COUNT_COLUMNS = ", ".join(
    f"count(*) FILTER (cover_type = {label}) AS class_{label}" for label in CLASSES
)

PREVIEW_AND_SHAPE = f"""
SELECT parcel_id, [{MEASURE_LIST}] AS measures, [{", ".join(FLAGS)}] AS flags, cover_type::DOUBLE AS cover_type,
       count(*) OVER () AS total_rows, 55 AS total_columns
FROM parcels ORDER BY parcel_id LIMIT 5"""

COLUMN_SUMMARY = f"""
SELECT feature_name AS column_name, count(value) AS value_count, count(parcel_id) - count(value) AS null_count,
       {_STATISTICS}
FROM (SELECT unnest({list(LINE_FIELDS)}) AS feature_name)
LEFT JOIN (SELECT parcel_id, {build_unpivot_sql(LINE_FIELDS)} FROM parcels) USING (feature_name) GROUP BY feature_name"""

_ACTIVE_FLAG_COUNTS = ", ".join(
    f"len([1 FOR flag IN [{', '.join(flags)}] IF flag = 1])"
    for flags in FLAG_GROUPS.values()
)

VALIDATE_PARCELS = f"""
WITH ranges AS (SELECT feature_name, lowest, highest FROM feature_catalog UNION ALL SELECT 'cover_type', 1, 7),
checks AS (
    SELECT parcel_id, feature_name, unnest(['missing', 'out_of_range']) AS rule_name,
           unnest([value IS NULL, value NOT BETWEEN lowest AND highest]) AS failed
    FROM (SELECT parcel_id, {build_unpivot_sql(LINE_FIELDS)} FROM parcels) JOIN ranges USING (feature_name)
    UNION ALL
    SELECT parcel_id, feature_name, unnest(['no_flag', 'several_flags']), unnest([value = 0, value > 1])
    FROM (SELECT parcel_id, {build_unpivot_sql(tuple(FLAG_GROUPS), f"[{_ACTIVE_FLAG_COUNTS}]")} FROM parcels)),
rules AS (
    SELECT feature_name, unnest(IF(feature_name IN {tuple(FLAG_GROUPS)}, ['no_flag', 'several_flags'],
                                   ['missing', 'out_of_range'])) AS rule_name
    FROM ranges)
SELECT feature_name AS subject, rule_name, count(*) FILTER (failed) AS failed_rows,
       min(parcel_id) FILTER (failed) AS first_parcel_id
FROM rules LEFT JOIN checks USING (feature_name, rule_name) GROUP BY ALL"""

CLASS_DISTRIBUTION = f"""
WITH counts AS (
    SELECT cover_type, count(*) AS parcels, CASE WHEN {HAS_CLASS} THEN count(*) END AS of_class
    FROM parcels GROUP BY cover_type)
SELECT cover_type, parcels, parcels / sum(parcels) OVER () AS fraction,
       of_class / sum(of_class) OVER () AS class_share,
       CASE WHEN {HAS_CLASS} THEN sum(of_class) OVER (ORDER BY cover_type) / sum(of_class) OVER () END
           AS cumulative_share
FROM counts"""

CLASS_FEATURE_SUMMARY = f"""
SELECT cover_type, feature_name, count(value) AS value_count, {_STATISTICS}
FROM (SELECT cover_type, {build_unpivot_sql(MEASURES)} FROM parcels WHERE {HAS_CLASS}) GROUP BY ALL"""

TRACT_CLASS_MIX = f"""
SELECT tract_id, cover_type, count(*) AS parcels,
       count(*) / sum(count(*)) OVER (PARTITION BY tract_id) AS tract_share,
       sum(count(*)) OVER (PARTITION BY cover_type) / sum(count(*)) OVER () AS overall_share,
       row_number() OVER (PARTITION BY tract_id ORDER BY count(*) DESC, cover_type) = 1 AS is_commonest
FROM parcels WHERE {HAS_CLASS} GROUP BY tract_id, cover_type QUALIFY tract_id IS NOT NULL"""

CATEGORY_CLASS_CROSSTAB = f"""
SELECT {WILDERNESS_INDEX} AS wilderness, {SOIL_INDEX} AS soil, {_CLASS_COUNT_COLUMNS}, count(*) AS parcels
FROM parcels WHERE {HAS_CLASS} AND wilderness IS NOT NULL AND soil IS NOT NULL GROUP BY ALL"""

_CUMULATIVE_CLASS_COUNTS = ", ".join(
    f"sum(class_{label}) OVER (feature ORDER BY value)" for label in CLASSES
)
_CLASS_TOTALS = ", ".join(f"sum(class_{label}) OVER feature" for label in CLASSES)


def _impurity_sql(counts: str) -> str:
    proportions = f"[n / list_sum({counts}) FOR n IN {counts} IF n > 0]"
    return f"""CASE criterion WHEN 'gini' THEN 1 - list_sum([p * p FOR p IN {proportions}])
                              ELSE -list_sum([p * log2(p) FOR p IN {proportions}]) END"""


ROOT_SPLIT_BY_FEATURE = f"""
WITH counts AS (
    SELECT feature_name, value, {_CLASS_COUNT_COLUMNS}
    FROM (SELECT cover_type, {build_unpivot_sql(FEATURES)} FROM parcels WHERE {IS_COMPLETE} AND {HAS_CLASS})
    GROUP BY ALL),
cuts AS (
    SELECT feature_name, (value::DOUBLE + lead(value) OVER (feature ORDER BY value)) / 2 AS threshold,
           [{_CUMULATIVE_CLASS_COUNTS}] AS lefts, [{_CLASS_TOTALS}] AS totals
    FROM counts WINDOW feature AS (PARTITION BY feature_name)),
sides AS (
    SELECT *, [totals[k] - lefts[k] FOR k IN range(1, 8)] AS rights, unnest(['gini', 'entropy']) AS criterion,
           list_sum(lefts)::BIGINT AS left_rows, (list_sum(totals) - list_sum(lefts))::BIGINT AS right_rows
    FROM cuts WHERE threshold IS NOT NULL),
best AS (
    SELECT criterion, feature_name, threshold,
           round({_impurity_sql("totals")} - (left_rows * {_impurity_sql("lefts")} + right_rows * {_impurity_sql("rights")})
                 / (left_rows + right_rows), 9) AS gain,
           left_rows, right_rows,
           list_position(lefts, list_max(lefts)) AS left_class,
           list_position(rights, list_max(rights)) AS right_class
    FROM sides QUALIFY row_number() OVER (PARTITION BY criterion, feature_name ORDER BY gain DESC, threshold) = 1)
SELECT *, row_number() OVER (
    PARTITION BY criterion ORDER BY gain DESC, list_position({list(FEATURES)}, feature_name)) = 1 AS is_best
FROM best"""
