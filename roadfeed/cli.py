"""Run a named job from the command line.

    python -m roadfeed <job> <root> [--show N | --write PATH] [--master URL]

``root`` is the folder holding the tables as ``<name>.parquet``. ``--write``
saves the result as Parquet (the path must not exist yet); by default the
first rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from roadfeed.plans import approx, current, events, history, jobs, messages, snapshots, spatial, streams, summaries

JOBS = {
    "congestion_by_city": current.congestion_by_city,
    "worst_current_jams": current.worst_current_jams,
    "newest_incidents": current.newest_incidents,
    "top_incident_types_per_city": current.top_incident_types_per_city,
    "jam_metrics_by_city": current.jam_metrics_by_city,
    "jam_profile_by_road_type": current.jam_profile_by_road_type,
    "delay_histogram": current.delay_histogram,
    "daily_incidents_by_type": current.daily_incidents_by_type,
    "city_traffic_summary": current.city_traffic_summary,
    "incidents_on_jammed_streets": current.incidents_on_jammed_streets,
    "active_jams_at_end": current.active_jams_at_end,
    "current_jams_by_event_time": current.current_jams_by_event_time,
    "jam_delay_estimate": current.jam_delay_estimate,
    "dedupe_jam_log": jobs.dedupe_jam_log_table,
    "city_hourly_congestion": history.city_hourly_congestion,
    "jam_time_series": history.jam_time_series,
    "jam_speed_profile_by_hour": history.jam_speed_profile_by_hour,
    "incident_grid": history.incident_grid,
    "incident_metrics_by_type": history.incident_metrics_by_type,
    "incident_thumbs_growth": history.incident_thumbs_growth,
    "incident_confirmation_rate": history.incident_confirmation_rate,
    "jam_lifetimes": history.jam_lifetimes,
    "jam_clearance_times": history.jam_clearance_times,
    "jam_episodes": history.jam_episodes,
    "reporter_activity": history.reporter_activity,
    "search_incident_streets": history.search_incident_streets,
    "filter_jams_by_range": history.filter_jams_by_range,
    "top_jam_streets": history.top_jam_streets,
    "history_batch_audit": history.history_batch_audit,
    "city_name_variants": history.city_name_variants,
    "approx_distinct_jams_by_city": approx.approx_distinct_jams_by_city,
    "approx_delay_quantiles_by_city": approx.approx_delay_quantiles_by_city,
    "approx_frequent_cities": approx.approx_frequent_cities,
    "incident_hotspots": spatial.incident_hotspots,
    "merge_duplicate_reports": events.merge_duplicate_reports,
    "jams_after_incidents": events.jams_after_incidents,
    "incident_state_at_jam": events.incident_state_at_jam,
    "streets_jammed_together": events.streets_jammed_together,
    "jam_spread_order": events.jam_spread_order,
    "delay_by_any_period": summaries.delay_by_any_period,
    "unusual_congestion_hours": summaries.unusual_congestion_hours,
    "incident_totals_all_levels": summaries.incident_totals_all_levels,
    "jammed_road_map": spatial.jammed_road_map,
    "region_catalog": snapshots.region_catalog,
    "tag_region": snapshots.tag_region,
    "snapshot_rejects": snapshots.snapshot_rejects,
    "incidents_from_snapshots": snapshots.incidents_from_snapshots,
    "jams_from_snapshots": snapshots.jams_from_snapshots,
    "poll_gaps_by_region": snapshots.poll_gaps_by_region,
    "region_coverage": snapshots.region_coverage,
    "region_feed_volume_by_hour": snapshots.region_feed_volume_by_hour,
    "out_of_bounds_incidents": snapshots.out_of_bounds_incidents,
    "incidents_in_region_boxes": snapshots.incidents_in_region_boxes,
    "crawl_snapshots_to_topics": jobs.crawl_snapshots_to_topics,
    "backfill_snapshots_to_stores": jobs.backfill_snapshots_to_stores,
    "decode_incidents": messages.decode_incidents,
    "decode_jams": messages.decode_jams,
    "decode_jams_fractional_speed": messages.decode_jams_fractional_speed,
    "undecodable_messages": jobs.quarantine_undecodable,
    "unrouted_messages": messages.unrouted_messages,
    "message_key_mismatch": messages.message_key_mismatch,
    "duplicate_messages": messages.duplicate_messages,
    "message_quality_report": messages.message_quality_report,
    "late_jam_updates": messages.late_jam_updates,
    "topic_lag_report": messages.topic_lag_report,
    "keyed_store_incidents": jobs.keyed_store_incidents,
    "current_incidents": jobs.current_incidents_table,
    "current_jams": jobs.current_jams_table,
    "current_incidents_from_log": jobs.compact_incident_log,
    "current_jams_from_log": jobs.compact_jam_log,
    "upsert_jam_batches": jobs.upsert_jam_batches,
    "replay_topics_from_earliest": streams.replay_topics_stream,
    "ingest_snapshot_stream": streams.ingest_snapshot_stream,
    "stream_topics_to_stores": streams.stream_topics_to_stores,
    "delivery_audit": streams.delivery_audit,
    "streaming_congestion_by_city": streams.streaming_congestion_by_city,
    "streaming_jam_counts_per_minute": streams.streaming_jam_counts_per_minute,
    "streaming_incident_counts_by_type": streams.streaming_incident_counts_by_type,
    "streaming_dedup_messages": streams.streaming_dedup_messages,
    "streaming_last_fetch_per_region": streams.streaming_last_fetch_per_region,
    "streaming_cleared_jams": streams.streaming_cleared_jams,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadfeed", description="Run a roadfeed job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--write", help="save the result as Parquet at this new path")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    from roadfeed.session import build_session

    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.root)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
