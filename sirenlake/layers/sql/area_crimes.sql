-- Each clean crime once for every census area that its neighborhood is paired with.
-- uses: clean_crime, bridge_pairs
SELECT dst_area AS neighborhood_name, clean_crime.*
FROM clean_crime JOIN bridge_pairs ON src_area = neighborhood
