-- Every time text of the two feeds, read strictly and leniently.
WITH texts AS (
    SELECT datetime AS text FROM dispatch_calls
    UNION SELECT report_date_time FROM crime_reports
    UNION SELECT offense_date FROM crime_reports
), stripped AS (
    SELECT text,
           rtrim(regexp_replace(text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 'Z') AS bare
    FROM texts
), readings AS (
    SELECT text,
           list_transform(
               [text, IF(bare[20] IN ('+', '-'), bare[:19], bare)],
               lambda form: IF(
                   regexp_full_match(
                           form, '\d{4}-\d\d?-\d\d?(T([01]?\d|2[0-3])(:[0-5]?\d){2}(\.\d{1,6})?)?')
                       AND form NOT LIKE '0000%',
                   try_cast(form AS TIMESTAMP),
                   NULL)) AS times
    FROM stripped
)
SELECT text, times[1] AS strict_time, times[2] AS lenient_time FROM readings
