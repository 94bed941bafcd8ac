"""Parse blocks of CSV text (see `rowprose.sources.deliveries`) into typed rows, rejected records and reports."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    expr,
    map_filter,
    map_from_arrays,
    posexplode,
    size,
    transform,
    when,
)

from rowprose.functions.csv_fields import has_value, is_integer, is_number, cast_field
from rowprose.functions.csv_text import split_fields
from rowprose.functions.literals import constant_array, quoted
from rowprose.session import enable_codegen_method_splitting

RECORD_KEY = ("file_id", "record_no")


def parse_csv_blocks(
    blocks: DataFrame,
    schema: Mapping[str, str],
    strict_cols: Sequence[str] = (),
    blank_if_absent: bool = False,
) -> DataFrame:
    """Return one row per record: `file_id`, `record_no`, the `schema` columns, and its invalid and missing fields.

    Columns are matched by exact header name. NA markers, missing trailing fields and unparseable values become null.
    So does a column missing from the file's header, unless it is a string column and `blank_if_absent` is set. A field
    is invalid if it belongs to one of the `strict_cols` and has a non-numeric value.

    `kept_records`, `rejected_records` and `missing_fields` each select part of the result, and Spark computes only
    that part. A job that needs several should materialize the result so that each record is split only once. Blocks
    with `source_lines` also yield each record's `source_line`.
    """
    enable_codegen_method_splitting(blocks.sparkSession)
    # Look up each column's header index (-1 if absent) once per block.
    header_indices = transform(
        constant_array(schema),
        lambda name: (array_position("header", name) - 1).cast("int"),
    )
    exploded = posexplode(transform("records", split_fields)).alias("index", "fields")
    records = blocks.withColumn("places", header_indices).select("*", exploded)
    fields = {
        name: f"get(fields, places[{index}])" for index, name in enumerate(schema)
    }
    select_exprs = []
    for index, (name, dtype) in enumerate(schema.items()):
        value = cast_field(fields[name], dtype)
        if blank_if_absent and dtype == "string":
            value = f"if(places[{index}] < 0, '', {value})"
        select_exprs.append(f"{value} AS {quoted(name)}")
    if "source_lines" in blocks.columns:
        select_exprs.insert(0, "source_lines[index] AS source_line")
    missing = expr(
        f"filter(header, (name, place) -> NOT {has_value('get(fields, place)')})"
    )
    diagnostics = {
        "_bad": _bad_values({name: fields[name] for name in strict_cols}),
        "_missing": missing,
    }
    return records.withColumns(diagnostics).selectExpr(
        "file_id",
        "records_before + index + 1 AS record_no",
        *select_exprs,
        *diagnostics,
    )


def kept_records(parsed: DataFrame) -> DataFrame:
    """Return the key and declared columns of the records with no invalid fields."""
    return parsed.filter("_bad IS NULL").drop("_bad", "_missing")


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Return each invalid record's key, invalid column names (`bad_columns`) and map of raw values (`bad_values`).

    Other fields are omitted so that the quarantine does not hold a second copy of names and card numbers.
    """
    reasons = ("array_join(map_keys(_bad), ',') AS bad_columns", "_bad AS bad_values")
    return parsed.filter("_bad IS NOT NULL").selectExpr(*RECORD_KEY, *reasons)


def missing_fields(parsed: DataFrame) -> DataFrame:
    """Count missing values (`n_missing`) and affected files (`n_files`) per incomplete header column, declared or not."""
    # With a plain explode, Spark would evaluate the array a second time to filter out empty arrays first.
    return (
        parsed.selectExpr("file_id", "explode_outer(_missing) AS column_name")
        .filter("column_name IS NOT NULL")
        .groupBy("column_name", "file_id")
        .count()
        .groupBy("column_name")
        .agg(F.sum("count").alias("n_missing"), count("*").alias("n_files"))
    )


def line_counts(blocks: DataFrame) -> DataFrame:
    """Count records and physical lines after the header per file. Blank lines and quoted newlines make them differ."""
    return blocks.groupBy("file_id").agg(
        F.sum("n_lines").alias("n_lines"), F.sum(size("records")).alias("n_records")
    )


def with_input_totals(blocks: DataFrame, observation: Observation) -> DataFrame:
    """Attach the `n_files`, `n_lines` and `n_records` metrics, available in `observation` once the blocks are read."""
    return blocks.observe(
        observation,
        expr("count_if(starts_file) AS n_files"),
        expr("coalesce(sum(n_lines), 0) AS n_lines"),
        expr("coalesce(sum(size(records)), 0) AS n_records"),
    )


def schema_report(blocks: DataFrame, columns: Collection[str]) -> DataFrame:
    """Report each column's `status` against the declared columns, its `position` and its inferred type, per file.

    Before the shuffle, each block is reduced to the widest type at each position, ranked from 0 (empty) to 3 (text).
    """
    type_rank = f"if({has_value('f')}, CASE WHEN {is_integer('f')} THEN 1 WHEN {is_number('f')} THEN 2 ELSE 3 END, 0)"
    widen_types = f"(kinds, fields) -> zip_with(kinds, fields, (so_far, f) -> greatest(so_far, {type_rank}))"
    per_column = (
        blocks.withColumns(
            {
                "declared": constant_array(columns),
                "rows": transform("records", split_fields),
            }
        )
        .withColumn(
            "kinds",
            expr(f"aggregate(rows, CAST(array() AS array<int>), {widen_types})"),
        )
        .selectExpr(
            "*",
            "posexplode(concat(header, array_except(declared, header))) AS (place, column_name)",
        )
    )
    header_status = expr(
        "if(array_contains(declared, column_name), 'present', 'extra')"
    )
    status = when(col("place") < size("header"), header_status).otherwise("absent")
    per_file = per_column.groupBy(
        "file_id", "column_name", status.alias("status"), "place"
    )
    return per_file.agg(expr("coalesce(max(get(kinds, place)), 0) AS kind")).selectExpr(
        "file_id",
        "column_name",
        "status",
        "if(status = 'absent', NULL, place + 1) AS position",
        "if(status = 'absent', NULL, array('empty', 'integer', 'decimal', 'text')[kind]) AS inferred_type",
    )


def _bad_values(fields: Mapping[str, str]) -> Column:
    """Return a map of column name to raw text for fields with a non-numeric value, or null if there are none."""
    conditions = [
        f"{has_value(field)} AND NOT {is_number(field)}" for field in fields.values()
    ]
    values_sql = ", ".join(
        f"if({condition}, {field}, NULL)"
        for condition, field in zip(conditions, fields.values(), strict=True)
    )
    by_name = map_from_arrays(
        constant_array(fields), expr(f"CAST(array({values_sql}) AS array<string>)")
    )
    return when(
        expr(" OR ".join(conditions) or "false"),
        map_filter(by_name, lambda _, text: text.isNotNull()),
    )
