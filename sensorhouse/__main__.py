"""Command line: run one job over a warehouse folder, or the full landing-to-Gold refresh.

    python -m sensorhouse jobs
    python -m sensorhouse run device_alerts --tables /data/warehouse [--out /data/out/alerts]
    python -m sensorhouse refresh --landing /landing/bronze --out /lake/telemetry

The session comes from ``SparkSession.builder.getOrCreate()``, so spark-submit
settings (master, ``spark.checkpoint.dir``, memory) apply as usual.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from sensorhouse.plans import (
    catalog,
    estimates,
    facility,
    faults,
    gold,
    insights,
    landing,
    predictive,
    refresh,
    typed,
)

JOBS = {
    module.__name__.rsplit(".", 1)[1] + "." + name: getattr(module, name)
    for module, names in [
        (gold, ["location_metrics", "hourly_metrics", "device_metrics", "device_health", "device_alerts",
                "hourly_overheating_rooms", "latest_event_time"]),
        (typed, ["typed_silver_layer", "validity_flags", "rule_violations", "silver_time_order",
                 "duplicate_report", "quality_by_device"]),
        (insights, ["busiest_devices", "building_metrics", "daily_energy_by_building",
                    "hourly_energy_by_room_type", "device_hourly_coverage", "late_events", "moved_devices",
                    "room_renames", "device_location_history", "overheating_episodes", "offline_intervals", "reading_anomalies", "device_uptime",
                    "room_occupancy_profile"]),
        (facility, ["operations_dashboard", "unoccupied_energy"]),
        (estimates, ["approx_unique_devices", "approx_temperature_quantiles", "approx_heavy_devices"]),
        (faults, ["inject_faults", "inject_duplicates", "fault_detection_check"]),
        (catalog, ["flatten_buildings", "rooms_without_template", "device_catalog", "catalog_mismatches",
                   "silent_devices", "template_range_breaches", "catalog_coverage"]),
        (landing, ["malformed_lines", "parse_readings", "parse_timestamps", "coerce_events",
                   "silver_run_counts", "quality_by_file", "quarantine_records", "quarantine_reasons"]),
        (refresh, ["gold_layer", "bronze_append"]),
        (predictive, ["energy_forecast", "anomaly_model", "predictive_maintenance"]),
    ]
    for name in names
}
BY_SHORT_NAME = {key.split(".", 1)[1]: job for key, job in JOBS.items()}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sensorhouse", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a warehouse folder")
    run.add_argument("job", choices=sorted(BY_SHORT_NAME))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result here as Parquet instead of printing it")
    full = sub.add_parser("refresh", help="landing files to Silver, quarantine and Gold")
    full.add_argument("--landing", required=True)
    full.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for key, job in sorted(JOBS.items()):
            print(f"{key.split('.', 1)[1]:32s} {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName("sensorhouse").getOrCreate()
    if args.command == "run":
        result = BY_SHORT_NAME[args.job](spark, args.tables)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(50, truncate=False)
    else:
        refresh.medallion_refresh(spark, args.landing, args.out).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
