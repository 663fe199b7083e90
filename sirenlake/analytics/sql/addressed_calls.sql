-- The clean calls that have an address, with the address upper-cased.
-- uses: silver_calls
SELECT * REPLACE (upper(address) AS address) FROM silver_calls WHERE address <> ''
