WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, length(body) AS n,
        [('0x' || substring(sha256('1:' || doc_id), 8 * place + 1, 8))::BIGINT FOR place IN range(4)] AS h
    FROM documents
),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        '<P>' || left(body, low) AS head, '<M>' || substring(body, low + 1, high - low) AS gap,
        '<S>' || substring(body, high + 1) AS tail,
        CASE WHEN n = 0 OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, low) AS prefix_chars,
    if(form = 'plain', NULL, high - low) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN head || tail || gap WHEN 'spm' THEN tail || head || gap ELSE body END)
        AS output_sha256,
    sha256(body) AS restored_sha256
FROM cut
