"""DuckDB reference SQL for the queries in ``deliveries``."""

from coppice.plans.shared_sql import CLASS_COUNTS, HAS_CLASS
from coppice.schema import FLAGS, LINE_FIELDS

_SPLIT_LINES = """cut AS (
    SELECT *, string_split(line_text, ',') AS fields,
           list_position([regexp_full_match(field, '(-?[0-9]{1,9})?') FOR field IN fields], false) AS garbled,
           len(fields) = 55 AND garbled IS NULL AS loads,
           CASE WHEN loads THEN nullif(fields[55], '')::INT END AS cover_type
    FROM parcel_lines)"""

_TYPED_FIELDS = ", ".join(
    f"nullif(fields[{position}], '')::{'INT' if name in FLAGS else 'DOUBLE'} AS {name}"
    for position, name in enumerate(LINE_FIELDS, 1)
)

LOAD_PARCEL_FILES = (
    f"WITH {_SPLIT_LINES} SELECT line_id, {_TYPED_FIELDS} FROM cut WHERE loads"
)

STREAM_LOAD_PARCEL_FILES = f"""
WITH {_SPLIT_LINES}
SELECT file_name, count(*) FILTER (loads) AS loaded_lines, count(*) FILTER (NOT loads) AS quarantined_lines,
       {CLASS_COUNTS} AS class_counts
FROM cut GROUP BY file_name"""

QUARANTINE_BAD_LINES = f"""
WITH {_SPLIT_LINES}
SELECT line_id, file_name, line_no,
       CASE WHEN replace(line_text, ' ', '') = '' THEN 'blank'
            WHEN len(fields) <> 55 THEN 'field_count'
            WHEN garbled IS NOT NULL THEN 'not_integer'
            WHEN list_contains(fields, '') THEN 'missing_value'
            WHEN NOT {HAS_CLASS} THEN 'bad_label' END AS reason,
       len(fields)::INT AS field_count,
       CASE reason WHEN 'not_integer' THEN garbled
                   WHEN 'missing_value' THEN list_position(fields, '')
                   WHEN 'bad_label' THEN 55 END AS field_no,
       line_text
FROM cut WHERE reason IS NOT NULL"""

_FIELD_TEXTS = ", ".join(f"coalesce({name}::VARCHAR, '')" for name in LINE_FIELDS)

EXPORT_CLASS_FILES = f"""
SELECT parcel_id, cover_type, concat_ws(',', {_FIELD_TEXTS}) AS line_text FROM parcels WHERE {HAS_CLASS}"""
