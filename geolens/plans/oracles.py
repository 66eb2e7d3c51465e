"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each statement reads the input tables as views of the same names and returns
the job's columns. The tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

SENSOR_UNION = """
SELECT DISTINCT sensor_id, lon, lat
FROM (SELECT sensor_id, lon, lat FROM sensors_main
      UNION ALL SELECT sensor_id, lon, lat FROM sensors_extra)
"""

TAG_VALUE_COUNTS = """
WITH tags AS (
  SELECT 'point' AS layer, 'highway' AS geo_feature, highway AS feature_type FROM osm_points
  UNION ALL SELECT 'line', 'highway', highway FROM osm_lines
  UNION ALL SELECT 'line', 'waterway', waterway FROM osm_lines
  UNION ALL SELECT 'line', 'aerialway', aerialway FROM osm_lines
  UNION ALL SELECT 'line', 'man_made', man_made FROM osm_lines
  UNION ALL SELECT 'polygon', 'aeroway', aeroway FROM osm_multipolygons
  UNION ALL SELECT 'polygon', 'amenity', amenity FROM osm_multipolygons
  UNION ALL SELECT 'polygon', 'building', building FROM osm_multipolygons
  UNION ALL SELECT 'polygon', 'landuse', landuse FROM osm_multipolygons
  UNION ALL SELECT 'polygon', 'natural', "natural" FROM osm_multipolygons
  UNION ALL SELECT 'polygon', 'tourism', tourism FROM osm_multipolygons
)
SELECT layer, geo_feature, feature_type, count(*) AS n_rows
FROM tags WHERE feature_type IS NOT NULL
GROUP BY layer, geo_feature, feature_type
"""

SENSOR_DUPLICATES_REPORT = """
WITH rows AS (
  SELECT sensor_id, lon, lat, 'main' AS list FROM sensors_main
  UNION ALL SELECT sensor_id, lon, lat, 'extra' FROM sensors_extra
)
SELECT sensor_id, count(*) AS n_rows, count(DISTINCT list) AS n_lists,
       count(DISTINCT CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN (lon, lat) END) AS n_positions,
       count(*) FILTER (WHERE lon IS NULL OR lat IS NULL) AS n_null_positions
FROM rows GROUP BY sensor_id HAVING count(*) >= 2
"""

COLOCATED_SENSORS = """
WITH ids AS (SELECT DISTINCT lon, lat, sensor_id FROM sensors_main WHERE lon IS NOT NULL AND lat IS NOT NULL)
SELECT lon, lat, list_sort(list(sensor_id)) AS sensor_ids, count(*) AS n_ids
FROM ids GROUP BY lon, lat HAVING count(*) >= 2
"""

SENSOR_POINTS = """
SELECT sensor_id, lon, lat,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN {'x': lon, 'y': lat} END AS geom_point
FROM sensors_main
"""

TABLE_APPEND = """
SELECT sensor_id, lon, lat FROM sensors_main
UNION ALL SELECT sensor_id, lon, lat FROM sensors_extra
"""

ORACLES = {
    "sensor_union": SENSOR_UNION,
    "table_replace": SENSOR_UNION,
    "table_append": TABLE_APPEND,
    "tag_value_counts": TAG_VALUE_COUNTS,
    "sensor_duplicates_report": SENSOR_DUPLICATES_REPORT,
    "colocated_sensors": COLOCATED_SENSORS,
    "sensor_points": SENSOR_POINTS,
}

#: Mean PM2.5 per sensor and day over usable readings, each counted once.
READINGS_DAILY_MEANS = """
WITH known AS (SELECT sensor_id FROM sensors_main UNION SELECT sensor_id FROM sensors_extra),
kept AS (
    SELECT DISTINCT sensor_id, reading_time, pm25
    FROM sensor_readings
    WHERE pm25 BETWEEN 0 AND 1000 AND NOT isnan(pm25) AND sensor_id IN (SELECT sensor_id FROM known)
)
SELECT sensor_id, CAST(reading_time AS DATE) AS day, count(*) AS n_readings, avg(pm25) AS mean_pm25
FROM kept
GROUP BY ALL
"""
