-- uses: property_decades
SELECT decade, count(*) AS property_count
FROM property_decades
GROUP BY ALL
ORDER BY property_count DESC, decade
