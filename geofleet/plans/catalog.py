"""The ready-made jobs by name, for running them from the command line."""

from __future__ import annotations

from geofleet.plans import map as map_jobs
from geofleet.plans import messages as message_jobs
from geofleet.plans import requests as request_jobs
from geofleet.plans import store as store_jobs
from geofleet.plans import streams as stream_jobs
from geofleet.plans import tiles as tile_jobs
from geofleet.plans import tracks as track_jobs

JOBS = {
    "map_refresh": map_jobs.map_refresh,
    "time_range_filter": map_jobs.time_range_filter,
    "viewport_filter": map_jobs.viewport_filter,
    "field_filter": map_jobs.field_filter,
    "text_match": map_jobs.text_match,
    "readings_in_view": map_jobs.readings_in_view,
    "entity_counts": map_jobs.entity_counts,
    "sensors_in_view": map_jobs.sensors_in_view,
    "data_bounds": map_jobs.data_bounds,
    "search_page": map_jobs.search_page,
    "hit_count": map_jobs.hit_count,
    "latest_positions_text": map_jobs.latest_positions_text,
    "recent_readings": map_jobs.recent_readings,
    "duplicate_event_ids": map_jobs.duplicate_event_ids,
    "approx_sensor_count": map_jobs.approx_sensor_count,
    "geo_wkt": tile_jobs.geo_wkt,
    "geo_tile": tile_jobs.geo_tile,
    "tile_counts": tile_jobs.tile_counts,
    "tile_pyramid_counts": tile_jobs.tile_pyramid_counts,
    "tile_history_by_hour": tile_jobs.tile_history_by_hour,
    "points_by_tile": tile_jobs.points_by_tile,
    "latest_positions_by_tile": tile_jobs.latest_positions_by_tile,
    "approx_tile_sensor_counts": tile_jobs.approx_tile_sensor_counts,
    "view_request_hit_counts": request_jobs.view_request_hit_counts,
    "answer_view_requests": request_jobs.answer_view_requests,
    "view_request_tiles": request_jobs.view_request_tiles,
    "refresh_snapshots": request_jobs.refresh_snapshots,
    "nearest_sensors": request_jobs.nearest_sensors,
    "did_you_mean": request_jobs.did_you_mean,
    "sequence_time": track_jobs.sequence_time,
    "reconstruct_tracks": track_jobs.reconstruct_tracks,
    "sensor_tracks": track_jobs.sensor_tracks,
    "track_linestrings": track_jobs.track_linestrings,
    "sensor_speeds": track_jobs.sensor_speeds,
    "hourly_tracks": track_jobs.hourly_tracks,
    "sensor_trips": track_jobs.sensor_trips,
    "sensor_encounters": track_jobs.sensor_encounters,
    "sensor_areas": track_jobs.sensor_areas,
    "gathering_places": track_jobs.gathering_places,
    "common_routes": track_jobs.common_routes,
    "simplified_tracks": track_jobs.simplified_tracks,
    "status_with_position": track_jobs.status_with_position,
    "ingest_quality": message_jobs.ingest_quality,
    "inspect_payloads": message_jobs.inspect_payloads,
    "payload_field_profile": message_jobs.payload_field_profile,
    "encode_readings": message_jobs.encode_readings,
    "parse_event_time": message_jobs.parse_event_time,
    "late_arrivals": message_jobs.late_arrivals,
    "replay_log": message_jobs.replay_log,
    "bridge_device_messages": message_jobs.bridge_device_messages,
    "publish_and_replay": message_jobs.publish_and_replay,
    "batch_ingest": store_jobs.batch_ingest,
    "ingest_rejects": store_jobs.ingest_rejects,
    "device_to_index": store_jobs.device_to_index,
    "thin_old_readings": store_jobs.thin_old_readings,
    "active_sensors": store_jobs.active_sensors,
    "describe_fields": store_jobs.describe_fields,
    "index_setup": store_jobs.index_setup,
    "stream_ingest": stream_jobs.stream_ingest,
    "ingest_fan_out": stream_jobs.ingest_fan_out,
    "raw_log_console": stream_jobs.raw_log_console,
    "search_index_sink": stream_jobs.search_index_sink,
}
