"""Read JSON bundles: incoming documents that contain an array of records for each raw table.

Each body is parsed once as a variant, and its declared fields are extracted as strings. Fields are
cast individually in a separate step, so an invalid value does not affect other fields or records
and can be reported with its location. Bodies are never shuffled and never leave the JVM.

Quoting is ignored: "12.5" is a valid number, and 17 is a valid string. Objects and arrays are
invalid for every column type.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from closebook.operators.joins import join_lookup
from closebook.operators.ordered import assign_range_slices, with_running_total
from closebook.sources.constraints import constraint_rules, first_violation
from closebook.sources.schemas import RAW_TABLES, Field, Table
from closebook.sources.scratch import materialize

# Sort order used whenever the earliest or latest record takes precedence.
ARRIVAL_ORDER = ("received_at", "bundle_id", "record_index")

LOADED = "loaded"

# Columns that identify a bundle and report its validation result.
OUTCOME_COLUMNS = ("bundle_id", "received_at", "file_path", "outcome", "reason")

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INTEGER = "-?[0-9]+"

# Required format for each type, whether quoted or not. A plain cast would be too permissive.
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": f"{_INTEGER}([.][0-9]+)?([eE][-+]?[0-9]+)?",
    "date": _DATE,
    "timestamp_ntz": f"{_DATE} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?",
}

# Marks an object or array in a string column. It is invalid UTF-8, so no JSON string equals it.
_NESTED_VALUE_SENTINEL = "string(X'FF')"

# A variant is limited to 128 MiB and can be a few times larger than its source JSON.
_MAX_SAFE_VARIANT_BYTES = 16 * 2**20

# Opening a bundle file takes no longer than parsing this many bytes.
_OPEN_COST_BYTES = 16 * 2**10
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"

_PATHS_PER_TASK = 5_000


def read_bundle_files(
    reader: DataFrameReader | DataStreamReader, path: str, numbered: bool = False
) -> DataFrame:
    """Read one bundle per file, with its ``file_path``, as a batch or streaming DataFrame.

    ``received_at`` is the file's modification time, or the current time for an empty file.
    ``bundle_id`` hashes the path, size and modification time, so a rewritten file is a new bundle.
    Streaming reads process each path once, and only when the file is no longer empty. For batch
    reads, ``numbered`` adds each file's ``position`` from :func:`number_files`.
    """
    if isinstance(reader, DataStreamReader):
        return _as_bundles(reader.text(str(path), wholetext=True), "value")
    files = reader.format("binaryFile").load(str(path))
    listing = list_files(files)
    # Only the text source decompresses files, but it creates a Hadoop reader for each file.
    if listing.filter("file_path NOT LIKE '%.json'").isEmpty():
        bundles = _as_bundles(files, "string(content)")
    else:
        bundles = _as_bundles(reader.text(str(path), wholetext=True), "value")
    # Spark lists empty files but never scans them. The binaryFile source returns the non-empty
    # files' paths without reading their contents.
    empty_files = listing.join(
        files.select("_metadata.file_path"), "file_path", "left_anti"
    )
    empty_files = empty_files.selectExpr(
        "xxhash64(file_path)", "localtimestamp()", "file_path", "''"
    )
    with packing_small_files(bundles):
        bundles = bundles.union(
            materialize(empty_files.toDF(*bundles.columns), lasting=True)
        )
    if not numbered:
        return bundles
    positions = materialize(number_files(listing).select(file_key(), "position"))
    keyed_bundles = bundles.select("*", file_key())
    return join_lookup(keyed_bundles, positions, "file_key", origin=positions).drop(
        "file_key"
    )


def _as_bundles(files: DataFrame, body_sql: str) -> DataFrame:
    return files.selectExpr(
        """xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)
           AS bundle_id""",
        "cast(_metadata.file_modification_time AS timestamp_ntz) AS received_at",
        "_metadata.file_path",
        f"{body_sql} AS body",
    )


@contextmanager
def packing_small_files(bundles: DataFrame) -> Iterator[None]:
    """Temporarily lower the file open cost so bundle files are partitioned by size, not count.

    By default Spark adds 4 MiB to each file's size, limiting a task to 32 files however small they
    are. The setting is session-wide and is restored on exit.
    """
    if "file_path" not in bundles.columns:
        yield
        return
    conf = bundles.sparkSession.conf
    original_open_cost = conf.get(_OPEN_COST_SETTING)
    conf.set(_OPEN_COST_SETTING, _OPEN_COST_BYTES)
    try:
        yield
    finally:
        conf.set(_OPEN_COST_SETTING, original_open_cost)


def file_key() -> Column:
    """Return a hash of ``file_path`` to use as a join key.

    Raw paths compress so well that a very large listing would look small enough to broadcast.
    """
    return F.unhex(F.sha2("file_path", 256)).alias("file_key")


def list_files(df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of each input file that Spark listed for a scan."""
    # Parallelize the listing directly in the JVM. Python would fetch it one path at a time.
    spark = df.sparkSession
    paths = df._jdf.inputFiles()
    scala_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(paths)
    java_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(scala_seq)
    paths_rdd = spark._jsc.parallelize(java_list, len(paths) // _PATHS_PER_TASK + 1)
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    listing = DataFrame(
        spark._jsparkSession.createDataset(paths_rdd.rdd(), encoder).toDF(), spark
    )
    return listing.select(
        F.regexp_replace("value", "^([^:]*):///", "$1:/").alias("file_path")
    )


def number_files(listing: DataFrame) -> DataFrame:
    """Assign a 1-based ``position`` to each ``file_path``.

    Paths are in natural sort order, so 9.json precedes 10.json.
    """
    # Numbers sort before any other character, and then by their count of significant digits.
    digits = "trim(LEADING '0' FROM part)"
    numeric_key = f"concat(char(0), lpad(length({digits}), 5, '0'), {digits})"
    parts = f"""transform(regexp_extract_all(file_path, '[0-9]+|[^0-9]+', 0),
                          part -> if(left(part, 1) BETWEEN '0' AND '9', {numeric_key}, part))"""
    with_sort_key = listing.selectExpr(
        "file_path", f"array_join({parts}, '') AS name", "1 AS files"
    )
    order_by = ["name", "file_path"]
    numbered = with_running_total(
        assign_range_slices(with_sort_key, order_by), order_by, "files"
    )
    return numbered.select("file_path", "position")


def split_sections(
    bundles: DataFrame,
    tables: Iterable[Table] = RAW_TABLES,
    record_type: str | None = None,
    keep_body: bool = False,
) -> DataFrame:
    """Parse each bundle into a row with ``is_object`` and a record array named after each table.

    A table's column is null if the body is not exactly one JSON object or has no array at that
    path. Records are structs of the declared fields as strings, unless ``record_type`` is given.
    For duplicate JSON keys, the last value is kept. Spark only supports this through a session-wide
    setting, which this function enables as a side effect.
    """
    bundles.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores trailing content. To detect it, wrap the body in an array followed by a
    # sentinel it cannot contain: its own hash. The hash is the second element only if the body is
    # exactly one document.
    wrapped_body = """concat('[', body, ',"', seal, '"]')"""
    second_element = f"""if(parsed IS NULL AND octet_length(body) > {_MAX_SAFE_VARIANT_BYTES},
                    get_json_object({wrapped_body}, '$[1]'), try_variant_get(parsed, '$[1]', 'string'))"""
    parsed = (
        bundles.withColumn("seal", F.expr("string(xxhash64(body))"))
        .withColumn("parsed", F.expr(f"try_parse_json({wrapped_body})"))
        .withColumn(
            "is_object",
            F.expr(f"{second_element} <=> seal AND body RLIKE '^[ \t\r\n]*[{{]'"),
        )
    )
    section_exprs = [
        f"{_section_sql(table, record_type)} AS {table.name}" for table in tables
    ]
    passthrough_columns = [
        column for column in bundles.columns if keep_body or column != "body"
    ]
    return parsed.selectExpr(*passthrough_columns, "is_object", *section_exprs)


def _section_sql(table: Table, record_type: str | None) -> str:
    """Build SQL that extracts the records of one section.

    The fast path casts the whole array. It cannot distinguish an object from a string that looks
    like one, and requires the body to fit in a variant. Both cases fall back to per-record casts.
    """
    path = f"$[0].{table.section}"
    string_columns = [f.name for f in table.fields if f.type == "string"]
    bulk_cast = f"try_variant_get(parsed, '{path}', 'array<{record_type or _string_struct_type(table)}>')"
    elements = f"""if(parsed IS NULL,
                      from_json(get_json_object(body, '$.{table.section}'), 'array<variant>'),
                      try_variant_get(parsed, '{path}', 'array<variant>'))"""
    if record_type:
        is_ambiguous = "false"
        element_cast = f"try_cast(element AS {record_type})"
    else:
        # 91 and 123 are the ASCII codes for '[' and '{'.
        looks_nested = " OR ".join(
            f"ascii(record.{name}) IN (91, 123)" for name in string_columns
        )
        is_ambiguous = f"exists(records, record -> {looks_nested})"
        members = f"""transform_values(try_cast(element AS map<string, variant>), (name, value) ->
                          if(ascii(to_json(value)) IN (91, 123), {_NESTED_VALUE_SENTINEL}, string(value)))"""
        fields = ", ".join(
            f"members['{column}'] AS {column}" for column in table.columns
        )
        element_cast = f"transform(array({members}), members -> struct({fields}))[0]"
    per_record_cast = f"transform({elements}, element -> {element_cast})"
    records_sql = f"if(parsed IS NULL OR {is_ambiguous}, {per_record_cast}, records)"
    return f"if(is_object, transform(array({bulk_cast}), records -> {records_sql})[0], NULL)"


def section_records(sections: DataFrame, table: Table) -> DataFrame:
    """Explode a table's non-empty records into typed rows with the :data:`ARRIVAL_ORDER` columns.

    Missing and unparseable values become null, and UUIDs are lowercased.
    """
    # With a non-outer posexplode, Spark would infer an array filter and parse each body twice.
    records = sections.selectExpr(
        "bundle_id",
        "received_at",
        f"posexplode_outer({table.name}) AS (record_index, record)",
    )
    cast_exprs = [f"{_cast_field_sql(field)} AS {field.name}" for field in table.fields]
    return records.filter(f"NOT {is_empty_record(table)}").selectExpr(
        "bundle_id", "received_at", "record_index", *cast_exprs
    )


def delivered_records(bundles: DataFrame, table: Table) -> DataFrame:
    """Extract a table's records from all parseable bundles, ignoring their other sections."""
    return section_records(split_sections(bundles, [table]), table)


def with_violations(sections: DataFrame) -> DataFrame:
    """Add a ``violations`` array listing each value that fails a type or constraint check."""
    violation_arrays = ", ".join(_violations_sql(table) for table in RAW_TABLES)
    return sections.withColumn("violations", F.expr(f"concat({violation_arrays})"))


def validate_bundles(bundles: DataFrame, keep_body: bool = False) -> DataFrame:
    """Split bundles into sections and accept or reject each bundle as a whole.

    ``outcome`` is the first match among 'unreadable', 'missing_section', 'bad_record' and
    'loaded'. For a rejected bundle, ``reason`` gives the error and its location. ``file_path`` is
    null unless the bundle was read from its own file.
    """
    missing_sections = ", ".join(
        f"if({table.name} IS NULL, '{table.section}', NULL)" for table in RAW_TABLES
    )
    outcome_sql = f"""
        CASE WHEN NOT is_object
             THEN struct('unreadable' AS outcome, 'not exactly one JSON object' AS reason)
             WHEN absent != ''
             THEN struct('missing_section' AS outcome, 'no array at ' || absent AS reason)
             WHEN size(violations) > 0
             THEN struct('bad_record' AS outcome, format_string(
                 '%s at %s[%d].%s (%d in all)',
                 violations[0].violation, violations[0].table_name, violations[0].record_index,
                 violations[0].column_name, size(violations)) AS reason)
             ELSE struct('{LOADED}' AS outcome, string(NULL) AS reason) END"""
    if "file_path" not in bundles.columns:
        bundles = bundles.withColumn("file_path", F.expr("string(NULL)"))
    sections = split_sections(bundles, keep_body=keep_body)
    return (
        with_violations(sections)
        .withColumn("absent", F.expr(f"concat_ws(', ', {missing_sections})"))
        .withColumn("decision", F.expr(outcome_sql))
        .selectExpr(*sections.columns, "decision.*")
    )


def is_empty_record(table: Table) -> str:
    """Build a SQL predicate that is true if all of ``record``'s declared fields are null or absent."""
    return f"(coalesce({', '.join(f'record.{column}' for column in table.columns)}) IS NULL)"


def _string_struct_type(table: Table) -> str:
    return f"struct<{', '.join(f'{column}: string' for column in table.columns)}>"


def _cast_field_sql(field: Field) -> str:
    """Build SQL that casts a field of ``record`` to its declared type, or null if it is invalid."""
    raw_value = f"record.{field.name}"
    if field.is_uuid:
        return f"lower(nullif({raw_value}, {_NESTED_VALUE_SENTINEL}))"
    if field.type == "string":
        return f"nullif({raw_value}, {_NESTED_VALUE_SENTINEL})"
    if field.type == "boolean":
        return f"CASE {raw_value} WHEN 'true' THEN true WHEN 'false' THEN false END"
    typed_value = f"try_cast({raw_value} AS {field.type})"
    is_valid = rf"{raw_value} RLIKE r'^{_TYPE_PATTERNS[field.type]}\z'"
    if field.type == "double":
        is_valid += f" AND abs({typed_value}) < double('inf')"
    return f"if({is_valid}, {typed_value}, NULL)"


def _field_rules(table: Table, field: Field) -> dict[str, str]:
    """Map violation names to SQL conditions for a field of ``record``, in priority order."""
    raw_value = f"record.{field.name}"
    rules = constraint_rules(table, field, raw_value)
    if "null_key" in rules:
        rules["null_key"] += f" AND NOT {is_empty_record(table)}"
    if field.type == "string":
        rules["bad_type"] = f"{raw_value} = {_NESTED_VALUE_SENTINEL}"
    else:
        rules["bad_type"] = (
            f"{raw_value} IS NOT NULL AND {_cast_field_sql(field)} IS NULL"
        )
    return rules


def _violations_sql(table: Table) -> str:
    """Build SQL for the array of violations in one section, empty if the section is missing."""
    rules_by_column = {
        field.name: rules
        for field in table.fields
        if (rules := _field_rules(table, field))
    }
    is_invalid = " OR ".join(
        f"({condition})"
        for rules in rules_by_column.values()
        for condition in rules.values()
    )
    check_results = ", ".join(
        f"""struct('{table.name}' AS table_name, place AS record_index,
                   '{column}' AS column_name, {first_violation(rules)} AS violation)"""
        for column, rules in rules_by_column.items()
    )
    record_violations = (
        f"filter(array({check_results}), finding -> finding.violation IS NOT NULL)"
    )
    # Nearly all sections are valid, and exists() is much cheaper than building per-field results.
    return f"""if(exists({table.name}, record -> {is_invalid}),
                  flatten(transform({table.name}, (record, place) -> {record_violations})),
                  array())"""
