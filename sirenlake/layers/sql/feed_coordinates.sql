-- Every coordinate text of the two feeds, trimmed and read as a number.
WITH texts AS (
    SELECT unnest([latitude, longitude]) AS text FROM dispatch_calls
    UNION SELECT unnest([latitude, longitude]) FROM crime_reports
)
SELECT text,
       regexp_replace(text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS bare,
       IF(regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
          try_cast(bare AS DOUBLE), NULL) AS degrees
FROM texts
