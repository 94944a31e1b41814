"""Runnable jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``JOBS`` names every job that reads its inputs as ``<base_dir>/<table>.parquet``.
Jobs over landing folders of files (word counts over landed text, restartable
copies) take the folders as arguments instead and are called directly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tideline.plans import (
    feed_jobs,
    layout_jobs,
    number_jobs,
    sensor_jobs,
    sensor_tables,
    stream_jobs,
    text_jobs,
    text_tables,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "running_sum": sensor_jobs.running_sum,
    "running_max": sensor_jobs.running_max,
    "running_min": sensor_jobs.running_min,
    "running_max_by": sensor_jobs.running_max_by,
    "running_min_by": sensor_jobs.running_min_by,
    "running_reduce": sensor_jobs.running_reduce,
    "running_stats": sensor_jobs.running_stats,
    "running_fold_custom": sensor_jobs.running_fold_custom,
    "group_sum": sensor_jobs.group_sum,
    "map_project": sensor_jobs.map_project,
    "filter_equals": sensor_jobs.filter_equals,
    "flat_map_conditional": sensor_jobs.flat_map_conditional,
    "sink_render": sensor_jobs.sink_render,
    "parse_int_lines": number_jobs.parse_int_lines,
    "rich_map": number_jobs.rich_map_job,
    "split_by_filter": number_jobs.split_by_filter,
    "partition_custom": number_jobs.partition_custom,
    "connect_co_map": number_jobs.connect_co_map,
    "connect_co_flat_map": number_jobs.connect_co_flat_map,
    "tokenize": text_jobs.tokenize,
    "word_count_running_table": text_jobs.word_count_running_table,
    "keyed_inner_join": feed_jobs.keyed_inner_join_job,
    "keyed_join_render": feed_jobs.keyed_join_render,
    "partition_by_key": layout_jobs.partition_by_key,
    "partition_random": layout_jobs.partition_random,
    "partition_rebalance": layout_jobs.partition_rebalance,
    "partition_rescale": layout_jobs.partition_rescale,
    "partition_broadcast": layout_jobs.partition_broadcast,
    "partition_global": layout_jobs.partition_global,
    "stream_running_state": stream_jobs.stream_running_state,
    "running_sum_stream": stream_jobs.running_sum_stream,
    "running_max_stream": stream_jobs.running_max_stream,
    "running_min_stream": stream_jobs.running_min_stream,
    "running_max_by_stream": stream_jobs.running_max_by_stream,
    "running_min_by_stream": stream_jobs.running_min_by_stream,
    "running_stats_stream": stream_jobs.running_stats_stream,
    "side_outputs_to_folders": stream_jobs.side_outputs_to_folders,
    "union_all_stream": stream_jobs.union_all_stream,
    "keyed_inner_join_stream": stream_jobs.keyed_inner_join_stream,
    "keyed_inner_join_stream_hot_keys": stream_jobs.keyed_inner_join_stream_hot_keys,
    "sensor_new_highs": stream_jobs.sensor_new_highs,
    "sensor_latest_reading": sensor_tables.sensor_latest_reading,
    "sensor_hourly_levels": sensor_tables.sensor_hourly_levels,
    "sensor_topic_delivery_check": sensor_tables.sensor_topic_delivery_check,
    "sensor_silences": sensor_tables.sensor_silences,
    "daily_top_words": text_tables.daily_top_words,
    "landed_files_compact": text_tables.landed_files_compact,
    "flat_map_custom": text_tables.flat_map_custom,
    "sink_custom_commits": stream_jobs.sink_custom_commits,
    "side_outputs": stream_jobs.side_outputs,
    "kafka_read_decode": stream_jobs.kafka_read_decode,
    "kafka_sensor_ingest": stream_jobs.kafka_sensor_ingest,
    "sensor_topic_hourly_files": stream_jobs.sensor_topic_hourly_files,
    "sensor_lines_to_kafka_keyed": stream_jobs.sensor_lines_to_kafka_keyed,
    "sensor_lines_to_database": stream_jobs.sensor_lines_to_database,
    "sink_custom": stream_jobs.sink_custom,
}
