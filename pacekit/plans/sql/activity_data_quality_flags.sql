-- Distinct published rows breaking plausibility rules, with the sorted rule names.
WITH s AS (SELECT DISTINCT * FROM activity_store),
f AS (SELECT activity_id, athlete_id, list_sort(list_filter([
  CASE WHEN activity_timestamp IS NULL
         OR NOT regexp_matches(activity_timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$')
         OR try_strptime(activity_timestamp, '%Y-%m-%dT%H:%M:%SZ') IS NULL
       THEN 'bad_timestamp' END,
  CASE WHEN abs(activity_begin_latitude) > 90 OR abs(activity_end_latitude) > 90
         OR abs(activity_begin_longitude) > 180 OR abs(activity_end_longitude) > 180
       THEN 'coordinates_out_of_range' END,
  CASE WHEN activity_max_speed > 100 THEN 'implausible_max_speed' END,
  CASE WHEN activity_elevation_low > activity_elevation_high THEN 'low_above_high' END,
  CASE WHEN activity_max_speed < activity_avg_speed THEN 'max_below_avg' END,
  CASE WHEN activity_distance < 0 THEN 'negative_distance' END,
  CASE WHEN (activity_begin_latitude IS NULL)::INT + (activity_begin_longitude IS NULL)::INT
          + (activity_end_latitude IS NULL)::INT + (activity_end_longitude IS NULL)::INT
          BETWEEN 1 AND 3 THEN 'partial_coordinates' END,
  CASE WHEN activity_duration_seconds <= 0 THEN 'zero_duration' END
  ], lambda x: x IS NOT NULL)) AS flags FROM s)
SELECT * FROM f WHERE len(flags) > 0
