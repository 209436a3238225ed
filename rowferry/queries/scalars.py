"""Queries that apply the legacy database's scalar functions to full tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions import dates, numbers, text
from rowferry.queries.tables import read_table


def null_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply null/zero conversions, default values and safe division to the summary feed."""
    df = read_table(spark, data_dir, "summary_feed")
    return df.select(
        "seq_id",
        numbers.null_if_zero(df.tax_paid).alias("tax_or_null"),
        numbers.zero_if_null(df.tax_paid).alias("tax_or_zero"),
        F.coalesce("currency", F.lit("EUR")).alias("currency_or_default"),
        F.coalesce("revenue", "profit", "tax_paid").alias("first_amount"),
        numbers.safe_divide(df.revenue, df.employees).alias("revenue_per_employee"),
    )


def string_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate substrings and the end of the first digit sequence in member tax IDs and names."""
    df = read_table(spark, data_dir, "member_feed")
    return df.select(
        "seq_id",
        text.position_of(df.tin, "NL").alias("nl_at"),
        text.position_of(df.tin, "B", start=9).alias("b_from_9"),
        text.position_after(df.tin, "[0-9]+").alias("after_digits"),
        text.position_of(df.member_name, ".").alias("dot_at"),
    )


def string_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply trim, substring, character removal, padding and concatenation to member names and tax IDs."""
    df = read_table(spark, data_dir, "member_feed")
    trimmed_name = F.trim("member_name")
    compact_tin = text.delete_characters(df.tin, ".-")
    return df.select(
        "seq_id",
        trimmed_name.alias("name_trimmed"),
        F.length(trimmed_name).alias("name_length"),
        F.substring(trimmed_name, 3, 10).alias("name_piece"),
        compact_tin.alias("tin_compact"),
        text.zero_pad(compact_tin, 12).alias("tin_padded"),
        text.concat_with_separator("_", df.batch_id, df.entity_tin).alias(
            "batch_label"
        ),
    )


def date_arithmetic(
    spark: SparkSession, data_dir: str, today: date = date(2025, 1, 1)
) -> DataFrame:
    """Add intervals to each message's report period and received time, and compute its age as of ``today``."""
    df = read_table(spark, data_dir, "message_headers")
    report_period = df.report_period
    received_at = df.received_at
    return df.select(
        "message_id",
        dates.shift_date(report_period, months=2).alias("plus_2_months"),
        dates.shift_date(report_period, years=-1).alias("minus_1_year"),
        dates.shift_date(report_period, days=90).alias("plus_90_days"),
        F.year(report_period).alias("period_year"),
        dates.shift_timestamp(received_at, seconds=-1).alias("second_before"),
        dates.shift_timestamp(received_at, hours=36, minutes=30).alias("due_at"),
        dates.date_diff_units("day", received_at.cast("date"), F.lit(today)).alias(
            "age_days"
        ),
    )


def date_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the day, month and year boundaries between each employee's birth date and hire date."""
    df = read_table(spark, data_dir, "employee_source")
    diff_columns = (
        dates.date_diff_units(unit, df.birthdate, df.hiredate).alias(f"{unit}_gap")
        for unit in ("day", "month", "year")
    )
    return df.select("empno", "birthdate", "hiredate", *diff_columns)


def date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parse sender-supplied timestamps and format dates as ISO and compact strings."""
    df = read_table(spark, data_dir, "message_headers")
    return df.select(
        "message_id",
        dates.parse_timestamp(df.sent_text).alias("sent_at"),
        dates.parse_date(df.sent_text).alias("sent_on"),
        dates.format_iso(df.report_period).alias("period_iso"),
        dates.format_compact(df.report_period).alias("period_compact"),
        dates.format_compact(df.received_at).alias("received_compact"),
    )


def number_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format pay with thousands separators and convert employee numbers to integers and back."""
    df = read_table(spark, data_dir, "employee_source")
    parsed_empno = numbers.parse_digits(F.trim("empno"))
    return df.select(
        "empno",
        numbers.format_thousands(df.salary).alias("salary_text"),
        numbers.format_thousands(df.comm).alias("comm_text"),
        numbers.truncate_to_int(df.comm).alias("comm_whole"),
        parsed_empno.alias("empno_number"),
        parsed_empno.cast("string").alias("empno_plain"),
    )


def random_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic, uniformly distributed pseudorandom number for each message."""
    df = read_table(spark, data_dir, "message_headers")
    return df.select(
        "message_id", numbers.random_value(42, "message_id").alias("random_value")
    )
