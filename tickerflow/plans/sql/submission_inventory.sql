-- Reference answer of submission_inventory, in DuckDB SQL over the raw tables.
SELECT submission_link, count(*) AS n_copies, max(length(content)) AS n_chars,
       coalesce(max(CASE WHEN content IS NULL THEN NULL WHEN contains(content, '<XML>') THEN 'xml'
                         WHEN regexp_matches(content, '(?i)<DOCUMENT>') THEN 'document' ELSE 'other' END), 'empty') AS kind,
       coalesce(max(len(regexp_extract_all(content, '(?i)<DOCUMENT>'))), 0) AS n_documents
FROM submissions GROUP BY submission_link
