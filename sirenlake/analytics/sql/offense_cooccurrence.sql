-- The pairs of categories that share a report, with their lift.
-- uses: silver_crime
WITH members AS (
    SELECT report_number, offense_category AS category,
           count(*) OVER (PARTITION BY offense_category) AS reports
    FROM silver_crime WHERE report_number <> '' GROUP BY report_number, offense_category
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS reports_both,
       a.reports AS reports_a, b.reports AS reports_b,
       count(*) * (SELECT count(DISTINCT report_number) FROM members) / (a.reports * b.reports)
           AS lift
FROM members a JOIN members b ON a.report_number = b.report_number AND a.category < b.category
GROUP BY 1, 2, 4, 5
