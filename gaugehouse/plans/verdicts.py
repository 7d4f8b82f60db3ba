"""Audit records for nightly runs: outcome, data quality results and table row counts."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from gaugehouse.operators.history import get_current_versions
from gaugehouse.operators.merge import union_by_name
from gaugehouse.plans.facts import check_raw_freshness, report_null_codes
from gaugehouse.sources.warehouse import Warehouse


def record_verdict(
    warehouse: Warehouse, day: date, outcome: str, failed_stage: str | None = None
) -> None:
    """Test the warehouse as of the end of ``day``, and store its row in ``quality.night_verdicts``.

    The tests only report. Null codes are summed from their counts by day, so the detail fact is
    read only where it has not been checked yet.
    """

    def sum_metric(metric: str, column_name: str) -> Column:
        return zeroifnull(F.sum(when(col("column_name") == column_name, col(metric))))

    report_null_codes(warehouse)
    end_of_day = datetime.combine(day + timedelta(days=1), time())
    check_results = [
        warehouse.read("quality.null_codes"),
        check_raw_freshness(warehouse, end_of_day),
    ]
    tables_to_count = {
        "stations_in_use": get_current_versions(
            warehouse.read("warehouse.station_history")
        ),
        "prediction_rows": warehouse.read("published.predictions"),
        "published_rows": warehouse.read("published.temperatures"),
    }
    row_markers = [
        df.select(lit(1).alias(name)) for name, df in tables_to_count.items()
    ]
    audit_record = union_by_name([*check_results, *row_markers]).agg(
        lit(day).alias("business_date"),
        lit(outcome).alias("outcome"),
        lit(failed_stage).cast("string").alias("failed_stage"),
        sum_metric("checked_rows", "city_code").alias("fact_rows"),
        sum_metric("failures", "province_code").alias("null_provinces"),
        sum_metric("failures", "city_code").alias("null_cities"),
        (count_if(~col("passed")) == 0).alias("codes_passed"),
        F.max("status").alias("freshness"),
        *(count(name).alias(name) for name in tables_to_count),
    )
    warehouse.table("quality.night_verdicts").replace_days(audit_record, [day])
