"""Call-log jobs against reference SQL."""

from __future__ import annotations

import pytest

from laneshift.plans import calls

CASES = {
    "station_calls_tumbling": calls.station_calls_tumbling_job,
    "sql_tumble_duration": calls.sql_tumble_duration_job,
    "sql_hop_duration": calls.sql_hop_duration_job,
    "sql_group_count": calls.sql_group_count_job,
    "stream_as_table": calls.stream_as_table_job,
    "distinct_rows": calls.distinct_rows_job,
    "project_fields": calls.project_fields_job,
    "table_filter_select": calls.table_filter_select_job,
    "rename_add_columns": calls.rename_add_columns_job,
}


def test_schema_text_names_event_time(spark, small_dir):
    from laneshift.sources.tables import read_table

    table = calls.register_calls(read_table(spark, small_dir, "calls"))
    text = calls.schema_text(table)
    assert "call_ts: timestamp" in text
