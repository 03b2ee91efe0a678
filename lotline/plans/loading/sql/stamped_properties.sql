-- uses: load_properties
SELECT
    property_id, pool, commercial, flood_zone, highway_nearby, train_nearby, occupancy, source,
    created_at, updated_at
FROM load_properties
