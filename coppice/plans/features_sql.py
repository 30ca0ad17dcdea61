"""DuckDB reference SQL for the queries in ``features`` that have exact results."""

from coppice.plans.shared_sql import (
    FEATURE_LIST,
    HAS_CLASS,
    IS_COMPLETE,
    MEASURE_LIST,
    SOIL_INDEX,
    WILDERNESS_INDEX,
    build_unpivot_sql,
)
from coppice.schema import DECODED_FEATURES, FLAGS

ASSEMBLE_FEATURES = f"""
SELECT parcel_id, [{FEATURE_LIST}]::DOUBLE[] AS features, cover_type::DOUBLE AS label
FROM parcels WHERE {IS_COMPLETE} AND {HAS_CLASS}"""

DECODE_ONEHOT = f"""
SELECT parcel_id, {MEASURE_LIST}, {WILDERNESS_INDEX}::DOUBLE AS wilderness, {SOIL_INDEX}::DOUBLE AS soil, cover_type
FROM parcels"""

_FLAG_CASES = ", ".join(
    f"IF({' = '.join(flag.rsplit('_', 1))}, 1, 0) AS {flag}" for flag in FLAGS
)

ENCODE_ONEHOT = f"SELECT DISTINCT check_id, parcel_id, {_FLAG_CASES} FROM field_checks"

_DECODED_VALUES = build_unpivot_sql(
    DECODED_FEATURES, f"[{MEASURE_LIST}, {WILDERNESS_INDEX}, {SOIL_INDEX}]"
)
_IS_DECODABLE = (
    f"{IS_COMPLETE} AND {WILDERNESS_INDEX} IS NOT NULL AND {SOIL_INDEX} IS NOT NULL"
)

CATEGORY_MAPS = f"""
SELECT feature_name, value AS category_value,
       (row_number() OVER (PARTITION BY feature_name ORDER BY value <> 0, value) - 1)::INT AS category_index,
       count(*) AS parcels
FROM (SELECT {_DECODED_VALUES} FROM parcels WHERE {_IS_DECODABLE} AND {HAS_CLASS})
GROUP BY feature_name, value QUALIFY count(*) OVER (PARTITION BY feature_name) <= 40"""

INDEX_SKIP_UNSEEN = f"""
WITH maps AS ({CATEGORY_MAPS}),
cells AS (
    SELECT DISTINCT message_id, parcel_id, unnest(range(12)) AS place, {_DECODED_VALUES}
    FROM parcel_feed WHERE {_IS_DECODABLE})
SELECT message_id, parcel_id, list(coalesce(category_index, value)::DOUBLE ORDER BY place) AS indexed
FROM cells LEFT JOIN maps ON maps.feature_name = cells.feature_name AND category_value = value
GROUP BY message_id, parcel_id HAVING count(category_index) = (SELECT count(DISTINCT feature_name) FROM maps)"""
