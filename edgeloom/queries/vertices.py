"""Queries that read, merge, update and write vertices and their list properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from edgeloom.catalog import (
    LIST_SEPARATOR,
    PERSON_PROPERTIES,
    PROPERTY_SHARDS,
    vertex_shards,
)
from edgeloom.functions.fields import first_field
from edgeloom.operators import properties as lists
from edgeloom.plans import export, load, merge, reshard, upsert
from edgeloom.plans.archive import unpack_delivery
from edgeloom.queries.sql_views import TIME_FORMAT, WITH_DELIVERY, WITH_GRAPH
from edgeloom.runtime.files import Location
from edgeloom.runtime.scratch import scratch_folder
from edgeloom.runtime.session import bind_to_session
from edgeloom.sinks import shards
from edgeloom.sinks.quarantine import Quarantine
from edgeloom.sinks.tables import VersionedTable
from edgeloom.sources import properties, vertices
from edgeloom.sources.tables import load_table, load_tables
from edgeloom.sources.text import read_lines, read_numbered_lines


def _load_property_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    tables = load_tables(spark, sf_dir, "person_emails", "person_languages")
    return properties.stored_property_values(*tables)


def _build_merged_shards(spark: SparkSession, sf_dir: str) -> Location:
    required_shards = [vertex_shards("person"), *PROPERTY_SHARDS]
    source_dir = unpack_delivery(
        spark, sf_dir, ["vertex_lines", "property_lines"], required_shards
    )
    return merge.merge_vertex_properties(
        spark, source_dir, scratch_folder(spark, "merged-persons")
    )


def scan_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read each delivered vertex line with its label, ID, file name, line number and header.

    The source position lets jobs write a line back in place or cite it in a report.
    """
    return vertices.scan_vertices(
        spark, unpack_delivery(spark, sf_dir, ["vertex_lines"])
    )


SCAN_VERTICES_SQL = f"""{WITH_DELIVERY}
SELECT vertex_label, file_name, line_no, vertex_id, line, header FROM vertices"""


def scan_persons_by_header(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the delivered persons into one typed table, resolving columns by shard header.

    Shards in the same delivery can differ in their columns and column order.
    """
    source_dir = unpack_delivery(
        spark, sf_dir, ["vertex_lines"], [vertex_shards("person")]
    )
    return load.load_typed_persons(
        spark, source_dir, scratch_folder(spark, "typed-persons")
    )


SCAN_PERSONS_BY_HEADER_SQL = f"""{WITH_DELIVERY}
SELECT * EXCLUDE (file_name, line_no) FROM delivered_persons"""


def scan_properties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read each delivered email and language with its ordinal in the person's list.

    The ordinal is needed to restore list order after a shuffle.
    """
    source_dir = unpack_delivery(spark, sf_dir, ["property_lines"])
    quarantine = Quarantine(scratch_folder(spark, "quarantine"))
    return properties.scan_properties(spark, source_dir, on_malformed=quarantine)


SCAN_PROPERTIES_SQL = f"""{WITH_DELIVERY}
SELECT property, vertex_id,
    row_number() OVER (PARTITION BY property, vertex_id ORDER BY file_name, line_no) AS ord, val
FROM delivered_values"""


def write_vertex_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the archived vertex lines to their shards and read them back with line numbers.

    Jobs that modify vertex lines use this writer to preserve file names and line order.
    """
    output_dir = scratch_folder(spark, "vertex-shards")
    lines = vertices.vertex_lines(load_table(spark, sf_dir, "vertex_lines"))
    shards.write_vertex_shards(lines, output_dir)
    return read_numbered_lines(spark, output_dir)


WRITE_VERTEX_SHARDS_SQL = (
    f"{WITH_DELIVERY} SELECT file_name, line_no, line FROM vertex_shard_lines"
)


def merge_vertex_properties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append emails and languages to the person shards and return the numbered output lines.

    A loader can then create each person, including list properties, from a single line.
    """
    return read_numbered_lines(spark, _build_merged_shards(spark, sf_dir))


MERGE_VERTEX_PROPERTIES_SQL = f"{WITH_DELIVERY} SELECT * FROM merged_lines"


def scan_merged_properties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the emails and languages in the merged person shards into one row per value.

    This reverses the merge for stores that use a normalized layout.
    """
    return properties.scan_merged_properties(spark, _build_merged_shards(spark, sf_dir))


SCAN_MERGED_PROPERTIES_SQL = f"""{WITH_DELIVERY},
lists AS (
    SELECT vertex_id, property,
        string_split(nullif(string_agg(val, ';' ORDER BY file_name, line_no), ''), ';') AS vals
    FROM delivered_values GROUP BY ALL)
SELECT file_name, line_no, vertex_id, property, generate_subscripts(vals, 1) AS ord,
    unnest(vals) AS val
FROM vertices JOIN lists USING (vertex_id) WHERE vertex_label = 'person'"""


def collect_property(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each person's stored emails and languages into ordered arrays and delimited text.

    Document and graph stores represent a multi-valued property as a single ordered field.
    """
    values = _load_property_values(spark, sf_dir).dropna(subset=["person_id", "val"])
    property_lists = lists.collect_property(
        values, ["person_id", "property"], "val", ["ord"]
    )
    joined_col = array_join("vals", LIST_SEPARATOR).alias("joined")
    return property_lists.select("property", "person_id", "vals", joined_col)


COLLECT_PROPERTY_SQL = f"""{WITH_GRAPH}
SELECT property, person_id, list(val ORDER BY ord, val) AS vals,
    string_agg(val, ';' ORDER BY ord, val) AS joined
FROM stored_values GROUP BY ALL"""


def attach_properties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every stored person row with ``emails`` and ``languages`` array columns.

    This is the equivalent of the person merge for loaders that take typed rows instead of text.
    """
    persons = load_table(spark, sf_dir, "persons")
    names = [p.name for p in PERSON_PROPERTIES]
    values = _load_property_values(spark, sf_dir).dropna(subset=["person_id", "val"])
    property_lists = lists.collect_properties(values, "person_id", names, ["ord"])
    enriched_persons = lists.attach_properties(persons, property_lists, "person_id")
    return enriched_persons.withColumnsRenamed(
        {"email": "emails", "language": "languages"}
    )


ATTACH_PROPERTIES_SQL = f"""{WITH_GRAPH}
SELECT * FROM persons LEFT JOIN (
    SELECT person_id, list(val ORDER BY ord, val) FILTER (property = 'email') AS emails,
        list(val ORDER BY ord, val) FILTER (property = 'language') AS languages
    FROM stored_values GROUP BY ALL) USING (person_id)"""


def export_persons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the stored persons as merged text shards and return the non-header lines.

    The format has no escaping, so data containing delimiters or line breaks is quarantined.
    """
    persons = load_table(spark, sf_dir, "persons")
    output_dir = scratch_folder(spark, "person-export")
    export.export_persons(persons, _load_property_values(spark, sf_dir), output_dir)
    person_id = first_field(col("line")).try_cast("bigint").alias("person_id")
    return read_lines(spark, output_dir).select(person_id, "line").dropna()


EXPORT_PERSONS_SQL = rf"""{WITH_GRAPH}
SELECT person_id,
    concat(person_id, '|', first_name, '|', last_name, '|', gender, '|', birthday, '|',
        strftime(created_at, {TIME_FORMAT}), '|', about, '|', emails, '|', languages) AS line
FROM persons LEFT JOIN (
    SELECT person_id, string_agg(val, ';' ORDER BY ord, val) FILTER (property = 'email') AS emails,
        string_agg(val, ';' ORDER BY ord, val) FILTER (property = 'language') AS languages
    FROM stored_values WHERE regexp_full_match(val, '[^;|\r\n]+') GROUP BY ALL) USING (person_id)
WHERE NOT regexp_matches(concat(first_name, last_name, gender, about), '[|\r\n]')"""


def upsert_persons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the delivered persons into the stored persons table and return the result.

    The table keeps one row per ID, and each merge is atomic for readers.
    """
    table = VersionedTable(spark, scratch_folder(spark, "persons"))
    upsert.init_persons(table, load_table(spark, sf_dir, "persons"))
    upsert.upsert_persons(table, load_table(spark, sf_dir, "vertex_lines"))
    return table.read()


UPSERT_PERSONS_SQL = f"""{WITH_DELIVERY},
arriving AS (
    SELECT * EXCLUDE (file_name, line_no) FROM delivered_persons
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY file_name DESC, line_no DESC) = 1)
SELECT *, if(person_id IN (SELECT person_id FROM persons), 'replaced', 'inserted') AS outcome
FROM arriving
UNION ALL
SELECT *, 'kept' FROM persons WHERE person_id NOT IN (SELECT person_id FROM arriving)
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY
    created_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
    gender DESC NULLS LAST, birthday DESC NULLS LAST, about DESC NULLS LAST) = 1"""


def append_person_properties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append new delivered values to the stored email and language lists and return the result.

    Order is preserved and duplicates are skipped, so applying a delivery is idempotent.
    """
    table = VersionedTable(spark, scratch_folder(spark, "property-lists"))
    upsert.init_property_lists(table, _load_property_values(spark, sf_dir))
    upsert.append_property_lists(table, load_table(spark, sf_dir, "property_lines"))
    return table.read()


APPEND_PERSON_PROPERTIES_SQL = f"""{WITH_DELIVERY},
all_values AS (
    SELECT 'email' AS property, person_id, email AS val, '' AS file_name, ord FROM person_emails
    UNION ALL SELECT 'language', person_id, lang, '', ord FROM person_languages
    UNION ALL SELECT property, person_id, val, file_name, line_no FROM delivered_values),
firsts AS (
    SELECT * FROM all_values WHERE person_id IS NOT NULL AND val <> ''
    QUALIFY row_number() OVER (PARTITION BY property, person_id, val ORDER BY file_name, ord) = 1)
SELECT property, person_id, list(val ORDER BY file_name, ord, val) AS vals,
    count(*) FILTER (file_name <> '') AS added
FROM firsts GROUP BY ALL"""


def reshard_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reshard each delivered table into up to 16 equally sized files and return their lines.

    This balances the work across 16 parallel loaders regardless of skew in the input shards.
    """
    output_dir = scratch_folder(spark, "resharded")
    reshard.reshard_delivery(
        spark, unpack_delivery(spark, sf_dir), output_dir, pieces=16
    )
    resharded_lines = reshard.read_resharded_lines(spark, output_dir)
    return bind_to_session(resharded_lines, spark)


LINES_IN_GROUP_ORDER_SQL = f"""{WITH_DELIVERY}
SELECT stem, header, row_number() OVER (PARTITION BY stem, header ORDER BY file_name, line_no), line
FROM (
    SELECT relation AS stem, header, file_name, line_no, line FROM digit_lines
    UNION ALL SELECT vertex_label, header, file_name, line_no, line FROM vertices
    UNION ALL
    SELECT regexp_replace(file_name, '_[0-9].*', ''), 'Person.id|' || property, file_name, line_no,
        line
    FROM property_shard_lines WHERE line_no > 1)"""
