-- uses: uk_address_cleanse
WITH placed AS (
    SELECT address_id, town_or_city, region_1,
           translate(town_or_city, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS town,
           coalesce(replace(region_1, ' ', ''), '') = '' AS is_missing
    FROM uk_address_cleanse
    WHERE town_or_city IS NOT NULL
), votes AS (
    SELECT town, region_1 AS suggested_county, count(*) AS support_count,
           (sum(count(*)) OVER (PARTITION BY town))::BIGINT AS vote_count
    FROM placed
    WHERE NOT is_missing
    GROUP BY town, region_1
)
SELECT address_id, town_or_city, region_1, suggested_county, if(is_missing, 'MISSING', 'DIFFERENT') AS reason,
       support_count, vote_count, support_count / (vote_count + 1) AS confidence
FROM placed JOIN votes USING (town)
WHERE confidence > 0.5 AND region_1 IS DISTINCT FROM suggested_county
