"""Validate delivered CSV files and parse them into string rows.

A delivery is a set of five files from one site office. Each file is a row with binary content, so all files are
validated in parallel during the scan and only the check results are shuffled.
"""

from pyspark.sql import DataFrame, SparkSession

from rentfold.functions import csv_text
from rentfold.operators.frames import aggregate, add_optimizer_barrier
from rentfold.operators.joins import salted_lookup
from rentfold.runtime import materialize_with_stats
from rentfold.sources.extracts import SOURCES, Source
from rentfold.sources.tables import read_table

_REQUIRED_COLUMNS = "case filename {} end".format(
    " ".join(
        f"when '{source.filename}' then array({', '.join(map(repr, source.columns))})"
        for source in SOURCES
    )
)


def inspect_files(files: DataFrame) -> DataFrame:
    """Replace each file's `content` with its `records`, `header`, `row_count`, `status` and `missing_columns`.

    The status is unreadable, missing_columns, no_rows or ok, in that order of precedence. Files whose `filename` does
    not match a source are not parsed and have a null status.
    """
    metadata_columns = [column for column in files.columns if column != "content"]
    parsed = (
        files.selectExpr("*", f"{_REQUIRED_COLUMNS} as required")
        .selectExpr(
            "*",
            f"if(required is null, null, {csv_text.records(csv_text.decode_utf8('content'))}) as records",
        )
        .selectExpr("*", f"{csv_text.fields('get(records, 0)')} as header")
        .selectExpr("*", "sort_array(array_except(required, header)) as absent")
    )
    status = f"""case
        when required is null then null
        when header is null or not {csv_text.is_complete_record("element_at(records, -1)")} then 'unreadable'
        when exists(records, record -> {csv_text.exceeds_field_count("record", "size(header)")}) then 'unreadable'
        when size(absent) > 0 then 'missing_columns'
        when size(records) = 1 then 'no_rows'
        else 'ok'
    end"""
    checked = add_optimizer_barrier(
        parsed.selectExpr(
            *metadata_columns, "records", "header", "absent", f"{status} as status"
        )
    )
    return checked.selectExpr(
        "* except (absent)",
        "bigint(size(records) - 1) as row_count",
        "if(status = 'missing_columns', array_join(absent, ', '), null) as missing_columns",
    )


def explode_text_rows(inspected: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each valid file into one row per data record.

    Each row has a `record_number` and the `field_values` of the required columns, in source column order.
    """
    positions_expr = f"transform({_REQUIRED_COLUMNS}, name -> int(array_position(header, name)) - 1) as positions"
    valid_files = inspected.where("status = 'ok'").selectExpr(
        *passthrough_columns, "filename", "records", positions_expr
    )
    explode_expr = f"posexplode(transform(records, record -> {csv_text.fields('record')})) as (record_number, fields)"
    return (
        valid_files.selectExpr(
            *passthrough_columns, "filename", "positions", explode_expr
        )
        .where("record_number > 0")
        .selectExpr(
            *passthrough_columns,
            "filename",
            "bigint(record_number) as record_number",
            "transform(positions, position -> coalesce(get(fields, position), '')) as field_values",
        )
    )


def source_rows(text_rows: DataFrame, source: Source) -> DataFrame:
    """Filter the output of `explode_text_rows` to one source and project it to that source's raw table schema."""
    columns = [
        f"get(field_values, {position}) as {column}"
        for position, column in enumerate(source.columns)
    ]
    return text_rows.where(f"filename = '{source.filename}'").selectExpr(*columns)


def summarize_deliveries(files: DataFrame) -> DataFrame:
    """Return one row per delivery with `delivery_ok` and the check results for its five `files`. Supports streaming.

    The aggregation holds one value per source, so unrecognized files never grow its state. The latest upload of each
    source file takes precedence.
    """
    result_expr = (
        "struct(uploaded_at, filename, status, missing_columns, row_count, sha256)"
    )
    latest_results = aggregate(
        inspect_files(files.selectExpr("*", "sha2(content, 256) as sha256")),
        ["delivery_id"],
        *(
            f"max(if(filename = '{source.filename}', {result_expr}, null)) as {source.name}"
            for source in SOURCES
        ),
    )
    file_structs = [
        f"""struct('{source.filename}' as filename, coalesce({source.name}.status, 'missing') as status,
            {source.name}.missing_columns, {source.name}.row_count, {source.name}.sha256, {source.name}.uploaded_at)"""
        for source in SOURCES
    ]
    return latest_results.selectExpr(
        "delivery_id", f"array({', '.join(file_structs)}) as files"
    ).selectExpr("*", "forall(files, file -> file.status = 'ok') as delivery_ok")


def file_check_results(files: DataFrame) -> DataFrame:
    """Return five rows per delivery, one for each expected source file."""
    return summarize_deliveries(files).selectExpr(
        "delivery_id", "inline(files)", "delivery_ok"
    )


def complete_delivery_rows(files: DataFrame) -> DataFrame:
    """Apply `explode_text_rows` to deliveries whose five files are all valid. Each file is read and inspected once."""
    valid_files = inspect_files(files.where("delivery_id is not null")).where(
        "status = 'ok'"
    )
    files_with_counts = valid_files.selectExpr(
        "*", "count(*) over (partition by delivery_id) as files_ok"
    )
    return explode_text_rows(
        files_with_counts.where(f"files_ok = {len(SOURCES)}"), "delivery_id"
    )


def find_resent_deliveries(files: DataFrame) -> DataFrame:
    """Find deliveries whose five source files are byte-identical to an earlier delivery's, without parsing them."""
    hash_exprs = ", ".join(
        f"max(if(filename = '{source.filename}', sha256, null))" for source in SOURCES
    )
    hashed = files.where(f"{_REQUIRED_COLUMNS} is not null").selectExpr(
        "*", "sha2(content, 256) as sha256"
    )
    fingerprints = aggregate(
        hashed,
        ["delivery_id"],
        "max(uploaded_at) as uploaded_at",
        f"sha2(concat({hash_exprs}), 256) as fingerprint",
    )
    deliveries = materialize_with_stats(fingerprints.where("fingerprint is not null"))
    originals = aggregate(
        deliveries, ["fingerprint"], "min(struct(uploaded_at, delivery_id)) as original"
    )
    return (
        salted_lookup(deliveries, originals, ["fingerprint"])
        .where("delivery_id <> original.delivery_id")
        .selectExpr(
            "delivery_id",
            "uploaded_at",
            "original.delivery_id as original_delivery_id",
            "original.uploaded_at as original_uploaded_at",
        )
    )


def extract_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each of a delivery's five source files can be ingested, with the reason for any failure.

    The `status` is missing, unreadable, missing_columns, no_rows or ok. It tells a site office which files to resend.
    """
    check_results = file_check_results(read_table(spark, data_dir, "extract_files"))
    return check_results.select(
        "delivery_id", "filename", "status", "missing_columns", "delivery_ok"
    )


def extract_text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid file into numbered records, with values in the column order of its raw table.

    Header columns can be in any order. Values are only unquoted, so validation sees the data as it was sent.
    """
    return explode_text_rows(
        inspect_files(read_table(spark, data_dir, "extract_files")), "delivery_id"
    )


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates of earlier deliveries to detect stale exports from a site office."""
    return find_resent_deliveries(read_table(spark, data_dir, "extract_files"))
