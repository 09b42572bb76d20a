"""Common table expressions (CTEs) shared by the queries' ``*_SQL`` statements."""

from edgeloom.catalog import RELATIONS


def _parse_id_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def _parse_date_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d\\d-\\d\\d') AND {expr} >= '0001'
        THEN try_cast({expr} AS DATE) END"""


def _parse_timestamp_sql(expr: str) -> str:
    time_pattern = r"T([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}[+-]\d\d[0-5]\d"
    offset_minutes = (
        f"try_cast({expr}[25:26] AS INT) * 60 + try_cast({expr}[27:28] AS INT)"
    )
    return f"""CASE WHEN {_parse_date_sql(f"{expr}[1:10]")} IS NOT NULL
            AND regexp_full_match({expr}[11:], '{time_pattern}') AND {expr}[25:] <= '1800'
        THEN try_cast({expr}[1:23] AS TIMESTAMP)
            - to_minutes(if({expr}[24] = '-', -1, 1) * ({offset_minutes})) END"""


def _field_by_header_sql(column_name: str) -> str:
    return f"nullif(fields[list_position(labels, '{column_name}')], '')"


_RELATION_ROWS = ", ".join(
    f"({position}, '{r.name}', '{r.header}', '{r.stored_in}')"
    for position, r in enumerate(RELATIONS, start=1)
)

_RELATIONS = f"""
relations AS (
    SELECT *, len(string_split(header, '|')) AS width, split_part(header, '|', 3) AS prop_name,
        split_part(header, '.id', 1) AS src_label,
        split_part(split_part(header, '|', 2), '.id', 1) AS dst_label
    FROM (VALUES {_RELATION_ROWS}) AS entries(position, relation, header, stored_in))"""

WITH_DELIVERY = f"""
WITH {_RELATIONS},
edge_files AS (
    SELECT * FROM (SELECT DISTINCT file_name FROM edge_lines) JOIN relations
    ON starts_with(file_name, relation) AND ends_with(file_name, '.csv')),
digit_lines AS (
    SELECT *, string_split(line, '|') AS fields, string_split(rtrim(line, '|'), '|') AS kept
    FROM edge_lines JOIN edge_files USING (file_name) WHERE regexp_matches(line, '^[0-9]')),
forward_lines AS (
    SELECT relation, file_name, line_no, fields[1] AS key, line
    FROM digit_lines WHERE len(fields) > 1),
swapped_lines AS (
    SELECT relation, kept[2] AS key, array_to_string([kept[2], kept[1]] || kept[3:], '|') AS line
    FROM digit_lines WHERE len(kept) > 1),
reverse_lines AS (SELECT * FROM swapped_lines WHERE relation <> 'person_knows_person'),
dual_lines AS (
    SELECT * FROM swapped_lines WHERE relation = 'person_knows_person'
    UNION ALL
    SELECT relation, kept[1], rtrim(line, '|')
    FROM digit_lines WHERE len(kept) > 1 AND relation = 'person_knows_person'),
delivered_edges AS (
    SELECT *, fields[1] AS src, fields[2] AS dst, fields[3] AS prop
    FROM digit_lines WHERE len(fields) = width),
delivered_ends AS (
    SELECT relation, 'src' AS side, src_label AS label, src AS vertex_id FROM delivered_edges
    UNION ALL SELECT relation, 'dst', dst_label, dst FROM delivered_edges),
typed_edges AS (
    SELECT * EXCLUDE (prop) FROM (
        SELECT relation, {_parse_id_sql("src")} AS src, {_parse_id_sql("dst")} AS dst, prop,
            CASE WHEN prop_name LIKE '%Date' THEN {_parse_timestamp_sql("prop")} END AS created_at,
            CASE WHEN prop_name NOT LIKE '%Date' AND regexp_full_match(prop, '[0-9]{{4}}')
                THEN try_cast(prop AS INT) END AS edge_year
        FROM delivered_edges)
    WHERE src IS NOT NULL AND dst IS NOT NULL
        AND (coalesce(prop, '') = '' OR created_at IS NOT NULL OR edge_year IS NOT NULL)),
vertex_shard_lines AS (
    SELECT *, split_part(file_name, '_', 1) AS vertex_label, split_part(line, '|', 1) AS vertex_id,
        first(line) OVER (PARTITION BY file_name ORDER BY line_no) AS header
    FROM vertex_lines
    WHERE regexp_full_match(file_name, '(person|forum|post|comment)_[0-9]+_[0-9]+[.]csv')),
vertices AS (SELECT * FROM vertex_shard_lines WHERE line_no > 1),
vertex_fields AS (
    SELECT *, {_parse_id_sql("val")} AS as_id, {_parse_date_sql("val")} AS as_date, {_parse_timestamp_sql("val")} AS as_time
    FROM (
        SELECT vertex_label, vertex_id, line_no, fields[list_position(labels, name)] AS val, name,
            name = labels[1] AS is_leading
        FROM (
            SELECT *, string_split(line, '|') AS fields, string_split(header, '|') AS labels,
                unnest(list_distinct(labels)) AS name
            FROM vertex_shard_lines)
        WHERE len(fields) = len(labels))),
person_fields AS (
    SELECT file_name, line_no, {_parse_id_sql("vertex_id")} AS person_id,
        {_field_by_header_sql("firstName")} AS first_name, {_field_by_header_sql("lastName")} AS last_name,
        {_field_by_header_sql("gender")} AS gender, {_field_by_header_sql("birthday")} AS birthday,
        {_field_by_header_sql("creationDate")} AS created_at, {_field_by_header_sql("about")} AS about
    FROM (
        SELECT *, string_split(line, '|') AS fields, string_split(header, '|') AS labels
        FROM vertices WHERE vertex_label = 'person')
    WHERE len(fields) = len(labels)),
delivered_persons AS (
    SELECT * REPLACE ({_parse_date_sql("birthday")} AS birthday, {_parse_timestamp_sql("created_at")} AS created_at)
    FROM person_fields WHERE person_id IS NOT NULL),
property_shard_lines AS (
    SELECT *, if(starts_with(file_name, 'person_email'), 'email', 'language') AS property,
        string_split(rtrim(line, '|'), '|') AS kept
    FROM property_lines WHERE regexp_full_match(
        file_name, 'person_(email_emailaddress|speaks_language)_[0-9]+_[0-9]+[.]csv')),
delivered_values AS (
    SELECT property, file_name, line_no, kept[1] AS vertex_id, {_parse_id_sql("kept[1]")} AS person_id,
        kept[2] AS val
    FROM property_shard_lines WHERE line_no > 1 AND len(kept) > 1),
merged_lines AS (
    SELECT file_name, line_no, if(line_no = 1, line || '|email|language',
        concat(line, '|', emails, '|', languages)) AS line
    FROM vertex_shard_lines LEFT JOIN (
        SELECT vertex_id,
            string_agg(val, ';' ORDER BY file_name, line_no) FILTER (property = 'email') AS emails,
            string_agg(val, ';' ORDER BY file_name, line_no) FILTER (property = 'language')
                AS languages
        FROM delivered_values GROUP BY vertex_id) USING (vertex_id)
    WHERE vertex_label = 'person')"""

WITH_GRAPH = f"""
WITH RECURSIVE {_RELATIONS},
stored_rows AS (SELECT * FROM (
    SELECT *, 'plain_edges' AS stored_in FROM plain_edges
    UNION ALL BY NAME SELECT *, 'dated_edges' AS stored_in FROM dated_edges
    UNION ALL BY NAME SELECT *, 'year_edges' AS stored_in FROM year_edges
    UNION ALL BY NAME SELECT *, 'catalog_edges' AS stored_in FROM catalog_edges
    UNION ALL BY NAME
    SELECT *, 'knows_edges' AS stored_in, 'person_knows_person' AS relation FROM knows_edges)),
stored AS (SELECT * FROM stored_rows WHERE src IS NOT NULL AND dst IS NOT NULL),
plain AS (SELECT DISTINCT relation, src, dst FROM stored WHERE stored_in = 'plain_edges'),
dated AS (SELECT * FROM stored WHERE stored_in = 'dated_edges'),
listed AS (SELECT DISTINCT relation, src, dst FROM stored WHERE stored_in = 'catalog_edges'),
arcs AS (
    SELECT DISTINCT unnest([src, dst]) AS person_id, unnest([dst, src]) AS friend_id
    FROM knows_edges WHERE src <> dst),
degrees AS (SELECT person_id, count(*) AS friends FROM arcs GROUP BY ALL),
likes AS (
    SELECT split_part(relation, '_', 3) AS kind, dst AS message_id, src AS liker_id, created_at
    FROM dated WHERE relation IN ('person_likes_post', 'person_likes_comment')),
creators AS (
    SELECT split_part(relation, '_', 1) AS kind, src AS message_id, dst AS person_id
    FROM plain WHERE relation IN ('post_hasCreator_person', 'comment_hasCreator_person')),
message_tags AS (
    SELECT split_part(relation, '_', 1) AS kind, src AS message_id, dst AS tag_id
    FROM plain WHERE relation IN ('post_hasTag_tag', 'comment_hasTag_tag')),
homes AS (
    SELECT person_id, town_id, (
        SELECT min(dst) FROM listed WHERE relation = 'place_isPartOf_place' AND src = town_id
    ) AS country_id
    FROM (
        SELECT src AS person_id, min(dst) AS town_id
        FROM plain WHERE relation = 'person_isLocatedIn_place' GROUP BY ALL)),
stored_values AS (
    SELECT * FROM (
        SELECT 'email' AS property, person_id, ord, email AS val FROM person_emails
        UNION ALL SELECT 'language', person_id, ord, lang FROM person_languages)
    WHERE person_id IS NOT NULL AND val IS NOT NULL)"""

TIME_FORMAT = "'%Y-%m-%dT%H:%M:%S.%g+0000'"
