-- needs:
WITH renames(source_column, bronze_column) AS (
  VALUES ('VendorID', 'vendor_id'), ('tpep_pickup_datetime', 'pickup_datetime'),
    ('tpep_dropoff_datetime', 'dropoff_datetime'), ('passenger_count', 'passenger_count'),
    ('trip_distance', 'trip_distance'), ('RatecodeID', 'ratecode_id'), ('store_and_fwd_flag', 'store_and_fwd_flag'),
    ('PULocationID', 'pickup_location_id'), ('DOLocationID', 'dropoff_location_id'), ('payment_type', 'payment_type'),
    ('fare_amount', 'fare_amount'), ('extra', 'extra'), ('mta_tax', 'mta_tax'), ('tip_amount', 'tip_amount'),
    ('tolls_amount', 'tolls_amount'), ('improvement_surcharge', 'improvement_surcharge'),
    ('total_amount', 'total_amount'), ('congestion_surcharge', 'congestion_surcharge'),
    ('Airport_fee', 'airport_fee'), ('airport_fee', 'airport_fee'), ('cbd_congestion_fee', 'cbd_congestion_fee')
),
bronze(bronze_column) AS (SELECT DISTINCT bronze_column FROM renames),
files(source_table) AS (VALUES ('taxi_trips_legacy'), ('taxi_trips')),
cols AS (
  SELECT table_name AS source_table, column_name AS source_column,
    CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
      WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS source_type
  FROM information_schema.columns WHERE table_name IN ('taxi_trips_legacy', 'taxi_trips')
),
mapped AS (
  SELECT c.*, r.bronze_column FROM cols c LEFT JOIN renames r ON c.source_column = r.source_column
)
SELECT m.source_table, m.bronze_column, m.source_column, m.source_type,
  CASE WHEN m.bronze_column IS NULL THEN 'unknown' WHEN m.bronze_column = m.source_column THEN 'kept' ELSE 'renamed' END AS status
FROM mapped m
UNION ALL
SELECT f.source_table, b.bronze_column, NULL, NULL, 'missing'
FROM files f, bronze b
WHERE NOT EXISTS (SELECT 1 FROM mapped m WHERE m.source_table = f.source_table AND m.bronze_column = b.bronze_column)
