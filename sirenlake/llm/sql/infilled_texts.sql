-- Each document cut at two drawn token boundaries, and the digest of its rearranged pieces.
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS tokens, len(tokens) AS n,
           list_transform(
               [1, 9, 17, 25],
               lambda place: ('0x' || substr(sha256('1:' || doc_id), place, 8))::BIGINT) AS draws,
           list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts
    FROM documents
), pieces AS (
    SELECT *,
           CASE
               WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
               WHEN draws[4] % 100 < 20 THEN 'spm'
               ELSE 'psm'
           END AS form,
           coalesce(array_to_string(tokens[1:cuts[1]], ''), '') AS prefix,
           coalesce(array_to_string(tokens[cuts[1] + 1:cuts[2]], ''), '') AS middle,
           coalesce(array_to_string(tokens[cuts[2] + 1:], ''), '') AS suffix
    FROM drawn
)
SELECT doc_id, n, form,
       IF(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       IF(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form
           WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
           WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
           ELSE whole
       END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM pieces
