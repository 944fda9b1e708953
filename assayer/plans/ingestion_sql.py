"""DuckDB reference queries for :mod:`assayer.plans.ingestion`."""

from assayer.plans.common_sql import parse_integer, parse_number, trim_field
from assayer.sources.tables import MEASURES

SCORE_LINES = f"""
parsed_lines AS (
    SELECT line_id, disk_id, scored_at,
        (SELECT arg_min(drive_model, match_order) FROM drive_models
         WHERE contains(source_path, drive_model)) AS drive_model,
        CASE WHEN third BETWEEN 0 AND 1 THEN third END AS score,
        coalesce(fourth = 1, false)::INTEGER AS failed
    FROM (
        SELECT *,
            {parse_number("string_split(raw_line, ',')[3]")} AS third,
            {parse_number("string_split(raw_line, ',')[4]")} AS fourth
        FROM score_lines
    )
),
latest AS (
    SELECT *, count(*) OVER (PARTITION BY disk_id) AS n_lines
    FROM parsed_lines
    WHERE drive_model IS NOT NULL AND score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY disk_id ORDER BY scored_at DESC, line_id DESC) = 1
)"""

MERGED_SCORES = f"""{SCORE_LINES},
accepted AS (
    SELECT l.disk_id, l.drive_model, l.score, l.failed, l.scored_at,
        CASE WHEN d.disk_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM latest l LEFT JOIN disk_scores d ON l.disk_id = d.disk_id
    WHERE d.disk_id IS NULL OR l.scored_at >= d.scored_at
),
merged AS (
    SELECT * FROM accepted
    UNION ALL
    SELECT disk_id, drive_model, CASE WHEN isfinite(score) THEN score END, failed, scored_at, 'kept'
    FROM disk_scores WHERE disk_id NOT IN (SELECT disk_id FROM accepted)
)"""

DISK_SCORE_UPSERT = f"WITH {MERGED_SCORES} SELECT * FROM merged"

SCORE_FILE_INGEST = f"""
WITH {SCORE_LINES}
SELECT line_id, disk_id, drive_model, score, failed,
    CASE WHEN drive_model IS NULL THEN 'unknown_model'
         WHEN score IS NULL THEN 'bad_score' ELSE 'ok' END AS status
FROM parsed_lines
"""

_TYPED_MEASURES = ", ".join(
    f"CASE WHEN status = 'ok' THEN numbers[{position}] END AS {measure}"
    for position, measure in enumerate(MEASURES, start=1)
)

WINE_FILE_INGEST = f"""
WITH split AS (SELECT *, string_split(raw_line, ';') AS fields FROM wine_lines),
parsed AS (
    SELECT *, [{parse_number("field")} FOR field IN fields[1:11]] AS numbers,
        {parse_integer("fields[12]")} AS grade
    FROM split
),
classified AS (
    SELECT *,
        CASE WHEN {trim_field("raw_line")} = '' THEN 'blank'
             WHEN len(fields) <> 12 THEN 'field_count'
             WHEN {trim_field("fields[12]")} IN ('quality', '"quality"') THEN 'header'
             WHEN list_count(numbers) < 11 OR grade IS NULL THEN 'bad_value'
             ELSE 'ok' END AS status
    FROM parsed
)
SELECT line_id, file_name, status, {_TYPED_MEASURES},
    CASE WHEN status = 'ok' THEN grade END AS quality
FROM classified
"""

WINE_FILE_SCHEMAS = f"""
WITH split AS (
    SELECT file_name, string_split(raw_line, ';') AS fields,
        row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) = 1 AS is_header
    FROM wine_lines
),
headers AS (
    SELECT file_name, fields, unnest(range(1, len(fields) + 1)) AS column_no
    FROM split WHERE is_header
),
cells AS (
    SELECT h.file_name, column_no, h.fields[column_no] AS heading, s.fields[column_no] AS field
    FROM headers h LEFT JOIN (SELECT * FROM split WHERE NOT is_header) s
        ON s.file_name = h.file_name AND len(s.fields) = len(h.fields)
)
SELECT file_name, column_no::INTEGER AS column_no,
    replace(replace({trim_field("heading")}, chr(65279), ''), '"', '') AS column_name,
    count(*) FILTER ({trim_field("field")} = '') AS n_empty,
    count({parse_number("field")}) AS n_numbers,
    count(field) - n_empty - n_numbers AS n_text,
    CASE WHEN n_text > 0 OR n_numbers = 0 THEN 'string'
         WHEN count({parse_integer("field")}) = n_numbers THEN 'int' ELSE 'double' END AS inferred_type
FROM cells
GROUP BY file_name, column_no, heading
"""
