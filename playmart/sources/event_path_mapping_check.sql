, cols AS (
  SELECT * FROM (VALUES (1, 'artist'), (2, 'auth'), (3, 'firstName'), (4, 'gender'), (5, 'itemInSession'),
    (6, 'lastName'), (7, 'length'), (8, 'level'), (9, 'location'), (10, 'method'), (11, 'page'),
    (12, 'registration'), (13, 'sessionId'), (14, 'song'), (15, 'status'), (16, 'ts'), (17, 'userAgent'),
    (18, 'userId')) AS t(ordinal, column_name)
), keyed AS (
  SELECT c.ordinal, c.column_name, p.json_path,
         CASE WHEN regexp_matches(trim(p.json_path), '^\$\[\s*''([^'']*)''\s*\]$')
                THEN regexp_extract(trim(p.json_path), '^\$\[\s*''([^'']*)''\s*\]$', 1)
              WHEN regexp_matches(trim(p.json_path), '^\$\.([A-Za-z_][A-Za-z0-9_]*)$')
                THEN regexp_extract(trim(p.json_path), '^\$\.([A-Za-z_][A-Za-z0-9_]*)$', 1) END AS key_name
  FROM cols c LEFT JOIN event_paths p ON CAST(p.ordinal AS INTEGER) = c.ordinal
)
SELECT ordinal, column_name, json_path, key_name,
       CASE WHEN json_path IS NULL THEN 'missing' WHEN key_name IS NULL THEN 'nested'
            WHEN key_name = column_name THEN 'ok' ELSE 'renamed' END AS status
FROM keyed
