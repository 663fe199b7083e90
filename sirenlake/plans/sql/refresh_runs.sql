-- The two runs of a replayed history, each with the time before which it sees deliveries.
SELECT * FROM (VALUES (1, TIMESTAMP '2025-07-01'), (2, TIMESTAMP 'infinity')) runs(run, cutoff)
