-- Every census record with its trimmed name, its residents and its place among the repeats.
WITH bare AS (
    SELECT *,
           regexp_replace(neighborhood_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS name,
           regexp_replace(neighborhood_type, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS kind,
           try_cast(trunc(try_cast(regexp_extract(
               replace(total_population, ',', ''),
               '^[\s\v\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1
           ) AS DOUBLE)) AS BIGINT) AS residents
    FROM census_rows
)
SELECT *,
       CASE
           WHEN coalesce(name, '') = '' THEN 'blank_name'
           WHEN coalesce(residents, 0) < 1 THEN 'bad_population'
           WHEN row_id > min(row_id) FILTER (residents >= 1) OVER (PARTITION BY name, acs_year)
               THEN 'repeat'
           WHEN upper(kind) = 'CD' OR name IN ('Outlying Tracts', 'Far Shore/Grey Bluff')
               THEN 'unmappable'
           ELSE 'passed'
       END AS outcome
FROM bare
