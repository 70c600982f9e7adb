-- Seeded maximal independent set (seed 42), unrolled round by round.
WITH e0 AS MATERIALIZED (SELECT file_name, u AS src, v AS dst FROM (
    SELECT p.file_name, p.line_no,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS u,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS v, len(f) AS nf
    FROM (SELECT file_name, line_no, CASE WHEN tl = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(tl, '[ \t]+') END AS f
          FROM (SELECT file_name, line_no, regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS tl FROM pair_lines)) p
    LEFT JOIN (SELECT file_name, min(line_no) AS end_line FROM pair_lines
               WHERE line_no > 1 AND regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') = '' GROUP BY file_name) t
      ON t.file_name = p.file_name
    WHERE p.line_no > 1 AND (t.end_line IS NULL OR p.line_no < t.end_line))
  WHERE nf >= 2 AND u IS NOT NULL AND v IS NOT NULL AND u <> v
  UNION SELECT file_name, v, u FROM (
    SELECT p.file_name,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS u,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS v, len(f) AS nf
    FROM (SELECT file_name, line_no, CASE WHEN tl = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(tl, '[ \t]+') END AS f
          FROM (SELECT file_name, line_no, regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS tl FROM pair_lines)) p
    LEFT JOIN (SELECT file_name, min(line_no) AS end_line FROM pair_lines
               WHERE line_no > 1 AND regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') = '' GROUP BY file_name) t
      ON t.file_name = p.file_name
    WHERE p.line_no > 1 AND (t.end_line IS NULL OR p.line_no < t.end_line))
  WHERE nf >= 2 AND u IS NOT NULL AND v IS NOT NULL AND u <> v),
s0 AS MATERIALIZED (SELECT DISTINCT file_name, src AS id, NULL::BOOLEAN AS in_set, NULL::INT AS dr FROM e0),
u1 AS MATERIALIZED (SELECT file_name, id, md5('42:1:' || id::VARCHAR) AS pr FROM s0 WHERE dr IS NULL),
e1 AS MATERIALIZED (SELECT e.* FROM e0 e JOIN u1 a ON a.file_name = e.file_name AND a.id = e.src JOIN u1 b ON b.file_name = e.file_name AND b.id = e.dst),
w1 AS MATERIALIZED (SELECT u.file_name, u.id FROM u1 u WHERE NOT EXISTS (
  SELECT 1 FROM e1 e JOIN u1 b ON b.file_name = e.file_name AND b.id = e.dst WHERE e.file_name = u.file_name AND e.src = u.id AND (b.pr > u.pr OR (b.pr = u.pr AND b.id > u.id)))),
l1 AS MATERIALIZED (SELECT DISTINCT e.file_name, e.dst AS id FROM e1 e JOIN w1 w ON w.file_name = e.file_name AND w.id = e.src),
s1 AS MATERIALIZED (
  SELECT s.file_name, s.id,
         CASE WHEN w.id IS NOT NULL THEN true WHEN l.id IS NOT NULL THEN false ELSE s.in_set END AS in_set,
         CASE WHEN w.id IS NOT NULL OR l.id IS NOT NULL THEN 1 ELSE s.dr END AS dr
  FROM s0 s LEFT JOIN w1 w ON w.file_name = s.file_name AND w.id = s.id LEFT JOIN l1 l ON l.file_name = s.file_name AND l.id = s.id),
u2 AS MATERIALIZED (SELECT file_name, id, md5('42:2:' || id::VARCHAR) AS pr FROM s1 WHERE dr IS NULL),
e2 AS MATERIALIZED (SELECT e.* FROM e1 e JOIN u2 a ON a.file_name = e.file_name AND a.id = e.src JOIN u2 b ON b.file_name = e.file_name AND b.id = e.dst),
w2 AS MATERIALIZED (SELECT u.file_name, u.id FROM u2 u WHERE NOT EXISTS (
  SELECT 1 FROM e2 e JOIN u2 b ON b.file_name = e.file_name AND b.id = e.dst WHERE e.file_name = u.file_name AND e.src = u.id AND (b.pr > u.pr OR (b.pr = u.pr AND b.id > u.id)))),
l2 AS MATERIALIZED (SELECT DISTINCT e.file_name, e.dst AS id FROM e2 e JOIN w2 w ON w.file_name = e.file_name AND w.id = e.src),
s2 AS MATERIALIZED (
  SELECT s.file_name, s.id,
         CASE WHEN w.id IS NOT NULL THEN true WHEN l.id IS NOT NULL THEN false ELSE s.in_set END AS in_set,
         CASE WHEN w.id IS NOT NULL OR l.id IS NOT NULL THEN 2 ELSE s.dr END AS dr
  FROM s1 s LEFT JOIN w2 w ON w.file_name = s.file_name AND w.id = s.id LEFT JOIN l2 l ON l.file_name = s.file_name AND l.id = s.id),
u3 AS MATERIALIZED (SELECT file_name, id, md5('42:3:' || id::VARCHAR) AS pr FROM s2 WHERE dr IS NULL),
e3 AS MATERIALIZED (SELECT e.* FROM e2 e JOIN u3 a ON a.file_name = e.file_name AND a.id = e.src JOIN u3 b ON b.file_name = e.file_name AND b.id = e.dst),
w3 AS MATERIALIZED (SELECT u.file_name, u.id FROM u3 u WHERE NOT EXISTS (
  SELECT 1 FROM e3 e JOIN u3 b ON b.file_name = e.file_name AND b.id = e.dst WHERE e.file_name = u.file_name AND e.src = u.id AND (b.pr > u.pr OR (b.pr = u.pr AND b.id > u.id)))),
l3 AS MATERIALIZED (SELECT DISTINCT e.file_name, e.dst AS id FROM e3 e JOIN w3 w ON w.file_name = e.file_name AND w.id = e.src),
s3 AS MATERIALIZED (
  SELECT s.file_name, s.id,
         CASE WHEN w.id IS NOT NULL THEN true WHEN l.id IS NOT NULL THEN false ELSE s.in_set END AS in_set,
         CASE WHEN w.id IS NOT NULL OR l.id IS NOT NULL THEN 3 ELSE s.dr END AS dr
  FROM s2 s LEFT JOIN w3 w ON w.file_name = s.file_name AND w.id = s.id LEFT JOIN l3 l ON l.file_name = s.file_name AND l.id = s.id),
u4 AS MATERIALIZED (SELECT file_name, id, md5('42:4:' || id::VARCHAR) AS pr FROM s3 WHERE dr IS NULL),
e4 AS MATERIALIZED (SELECT e.* FROM e3 e JOIN u4 a ON a.file_name = e.file_name AND a.id = e.src JOIN u4 b ON b.file_name = e.file_name AND b.id = e.dst),
w4 AS MATERIALIZED (SELECT u.file_name, u.id FROM u4 u WHERE NOT EXISTS (
  SELECT 1 FROM e4 e JOIN u4 b ON b.file_name = e.file_name AND b.id = e.dst WHERE e.file_name = u.file_name AND e.src = u.id AND (b.pr > u.pr OR (b.pr = u.pr AND b.id > u.id)))),
l4 AS MATERIALIZED (SELECT DISTINCT e.file_name, e.dst AS id FROM e4 e JOIN w4 w ON w.file_name = e.file_name AND w.id = e.src),
s4 AS MATERIALIZED (
  SELECT s.file_name, s.id,
         CASE WHEN w.id IS NOT NULL THEN true WHEN l.id IS NOT NULL THEN false ELSE s.in_set END AS in_set,
         CASE WHEN w.id IS NOT NULL OR l.id IS NOT NULL THEN 4 ELSE s.dr END AS dr
  FROM s3 s LEFT JOIN w4 w ON w.file_name = s.file_name AND w.id = s.id LEFT JOIN l4 l ON l.file_name = s.file_name AND l.id = s.id),
u5 AS MATERIALIZED (SELECT file_name, id, md5('42:5:' || id::VARCHAR) AS pr FROM s4 WHERE dr IS NULL),
e5 AS MATERIALIZED (SELECT e.* FROM e4 e JOIN u5 a ON a.file_name = e.file_name AND a.id = e.src JOIN u5 b ON b.file_name = e.file_name AND b.id = e.dst),
w5 AS MATERIALIZED (SELECT u.file_name, u.id FROM u5 u WHERE NOT EXISTS (
  SELECT 1 FROM e5 e JOIN u5 b ON b.file_name = e.file_name AND b.id = e.dst WHERE e.file_name = u.file_name AND e.src = u.id AND (b.pr > u.pr OR (b.pr = u.pr AND b.id > u.id)))),
l5 AS MATERIALIZED (SELECT DISTINCT e.file_name, e.dst AS id FROM e5 e JOIN w5 w ON w.file_name = e.file_name AND w.id = e.src),
s5 AS MATERIALIZED (
  SELECT s.file_name, s.id,
         CASE WHEN w.id IS NOT NULL THEN true WHEN l.id IS NOT NULL THEN false ELSE s.in_set END AS in_set,
         CASE WHEN w.id IS NOT NULL OR l.id IS NOT NULL THEN 5 ELSE s.dr END AS dr
  FROM s4 s LEFT JOIN w5 w ON w.file_name = s.file_name AND w.id = s.id LEFT JOIN l5 l ON l.file_name = s.file_name AND l.id = s.id),
u6 AS MATERIALIZED (SELECT file_name, id, md5('42:6:' || id::VARCHAR) AS pr FROM s5 WHERE dr IS NULL),
e6 AS MATERIALIZED (SELECT e.* FROM e5 e JOIN u6 a ON a.file_name = e.file_name AND a.id = e.src JOIN u6 b ON b.file_name = e.file_name AND b.id = e.dst),
w6 AS MATERIALIZED (SELECT u.file_name, u.id FROM u6 u WHERE NOT EXISTS (
  SELECT 1 FROM e6 e JOIN u6 b ON b.file_name = e.file_name AND b.id = e.dst WHERE e.file_name = u.file_name AND e.src = u.id AND (b.pr > u.pr OR (b.pr = u.pr AND b.id > u.id)))),
l6 AS MATERIALIZED (SELECT DISTINCT e.file_name, e.dst AS id FROM e6 e JOIN w6 w ON w.file_name = e.file_name AND w.id = e.src),
s6 AS MATERIALIZED (
  SELECT s.file_name, s.id,
         CASE WHEN w.id IS NOT NULL THEN true WHEN l.id IS NOT NULL THEN false ELSE s.in_set END AS in_set,
         CASE WHEN w.id IS NOT NULL OR l.id IS NOT NULL THEN 6 ELSE s.dr END AS dr
  FROM s5 s LEFT JOIN w6 w ON w.file_name = s.file_name AND w.id = s.id LEFT JOIN l6 l ON l.file_name = s.file_name AND l.id = s.id),
u7 AS MATERIALIZED (SELECT file_name, id, md5('42:7:' || id::VARCHAR) AS pr FROM s6 WHERE dr IS NULL),
e7 AS MATERIALIZED (SELECT e.* FROM e6 e JOIN u7 a ON a.file_name = e.file_name AND a.id = e.src JOIN u7 b ON b.file_name = e.file_name AND b.id = e.dst),
w7 AS MATERIALIZED (SELECT u.file_name, u.id FROM u7 u WHERE NOT EXISTS (
  SELECT 1 FROM e7 e JOIN u7 b ON b.file_name = e.file_name AND b.id = e.dst WHERE e.file_name = u.file_name AND e.src = u.id AND (b.pr > u.pr OR (b.pr = u.pr AND b.id > u.id)))),
l7 AS MATERIALIZED (SELECT DISTINCT e.file_name, e.dst AS id FROM e7 e JOIN w7 w ON w.file_name = e.file_name AND w.id = e.src),
s7 AS MATERIALIZED (
  SELECT s.file_name, s.id,
         CASE WHEN w.id IS NOT NULL THEN true WHEN l.id IS NOT NULL THEN false ELSE s.in_set END AS in_set,
         CASE WHEN w.id IS NOT NULL OR l.id IS NOT NULL THEN 7 ELSE s.dr END AS dr
  FROM s6 s LEFT JOIN w7 w ON w.file_name = s.file_name AND w.id = s.id LEFT JOIN l7 l ON l.file_name = s.file_name AND l.id = s.id),
u8 AS MATERIALIZED (SELECT file_name, id, md5('42:8:' || id::VARCHAR) AS pr FROM s7 WHERE dr IS NULL),
e8 AS MATERIALIZED (SELECT e.* FROM e7 e JOIN u8 a ON a.file_name = e.file_name AND a.id = e.src JOIN u8 b ON b.file_name = e.file_name AND b.id = e.dst),
w8 AS MATERIALIZED (SELECT u.file_name, u.id FROM u8 u WHERE NOT EXISTS (
  SELECT 1 FROM e8 e JOIN u8 b ON b.file_name = e.file_name AND b.id = e.dst WHERE e.file_name = u.file_name AND e.src = u.id AND (b.pr > u.pr OR (b.pr = u.pr AND b.id > u.id)))),
l8 AS MATERIALIZED (SELECT DISTINCT e.file_name, e.dst AS id FROM e8 e JOIN w8 w ON w.file_name = e.file_name AND w.id = e.src),
s8 AS MATERIALIZED (
  SELECT s.file_name, s.id,
         CASE WHEN w.id IS NOT NULL THEN true WHEN l.id IS NOT NULL THEN false ELSE s.in_set END AS in_set,
         CASE WHEN w.id IS NOT NULL OR l.id IS NOT NULL THEN 8 ELSE s.dr END AS dr
  FROM s7 s LEFT JOIN w8 w ON w.file_name = s.file_name AND w.id = s.id LEFT JOIN l8 l ON l.file_name = s.file_name AND l.id = s.id),
u9 AS MATERIALIZED (SELECT file_name, id, md5('42:9:' || id::VARCHAR) AS pr FROM s8 WHERE dr IS NULL),
e9 AS MATERIALIZED (SELECT e.* FROM e8 e JOIN u9 a ON a.file_name = e.file_name AND a.id = e.src JOIN u9 b ON b.file_name = e.file_name AND b.id = e.dst),
w9 AS MATERIALIZED (SELECT u.file_name, u.id FROM u9 u WHERE NOT EXISTS (
  SELECT 1 FROM e9 e JOIN u9 b ON b.file_name = e.file_name AND b.id = e.dst WHERE e.file_name = u.file_name AND e.src = u.id AND (b.pr > u.pr OR (b.pr = u.pr AND b.id > u.id)))),
l9 AS MATERIALIZED (SELECT DISTINCT e.file_name, e.dst AS id FROM e9 e JOIN w9 w ON w.file_name = e.file_name AND w.id = e.src),
s9 AS MATERIALIZED (
  SELECT s.file_name, s.id,
         CASE WHEN w.id IS NOT NULL THEN true WHEN l.id IS NOT NULL THEN false ELSE s.in_set END AS in_set,
         CASE WHEN w.id IS NOT NULL OR l.id IS NOT NULL THEN 9 ELSE s.dr END AS dr
  FROM s8 s LEFT JOIN w9 w ON w.file_name = s.file_name AND w.id = s.id LEFT JOIN l9 l ON l.file_name = s.file_name AND l.id = s.id),
u10 AS MATERIALIZED (SELECT file_name, id, md5('42:10:' || id::VARCHAR) AS pr FROM s9 WHERE dr IS NULL),
e10 AS MATERIALIZED (SELECT e.* FROM e9 e JOIN u10 a ON a.file_name = e.file_name AND a.id = e.src JOIN u10 b ON b.file_name = e.file_name AND b.id = e.dst),
w10 AS MATERIALIZED (SELECT u.file_name, u.id FROM u10 u WHERE NOT EXISTS (
  SELECT 1 FROM e10 e JOIN u10 b ON b.file_name = e.file_name AND b.id = e.dst WHERE e.file_name = u.file_name AND e.src = u.id AND (b.pr > u.pr OR (b.pr = u.pr AND b.id > u.id)))),
l10 AS MATERIALIZED (SELECT DISTINCT e.file_name, e.dst AS id FROM e10 e JOIN w10 w ON w.file_name = e.file_name AND w.id = e.src),
s10 AS MATERIALIZED (
  SELECT s.file_name, s.id,
         CASE WHEN w.id IS NOT NULL THEN true WHEN l.id IS NOT NULL THEN false ELSE s.in_set END AS in_set,
         CASE WHEN w.id IS NOT NULL OR l.id IS NOT NULL THEN 10 ELSE s.dr END AS dr
  FROM s9 s LEFT JOIN w10 w ON w.file_name = s.file_name AND w.id = s.id LEFT JOIN l10 l ON l.file_name = s.file_name AND l.id = s.id),
u11 AS MATERIALIZED (SELECT file_name, id, md5('42:11:' || id::VARCHAR) AS pr FROM s10 WHERE dr IS NULL),
e11 AS MATERIALIZED (SELECT e.* FROM e10 e JOIN u11 a ON a.file_name = e.file_name AND a.id = e.src JOIN u11 b ON b.file_name = e.file_name AND b.id = e.dst),
w11 AS MATERIALIZED (SELECT u.file_name, u.id FROM u11 u WHERE NOT EXISTS (
  SELECT 1 FROM e11 e JOIN u11 b ON b.file_name = e.file_name AND b.id = e.dst WHERE e.file_name = u.file_name AND e.src = u.id AND (b.pr > u.pr OR (b.pr = u.pr AND b.id > u.id)))),
l11 AS MATERIALIZED (SELECT DISTINCT e.file_name, e.dst AS id FROM e11 e JOIN w11 w ON w.file_name = e.file_name AND w.id = e.src),
s11 AS MATERIALIZED (
  SELECT s.file_name, s.id,
         CASE WHEN w.id IS NOT NULL THEN true WHEN l.id IS NOT NULL THEN false ELSE s.in_set END AS in_set,
         CASE WHEN w.id IS NOT NULL OR l.id IS NOT NULL THEN 11 ELSE s.dr END AS dr
  FROM s10 s LEFT JOIN w11 w ON w.file_name = s.file_name AND w.id = s.id LEFT JOIN l11 l ON l.file_name = s.file_name AND l.id = s.id),
u12 AS MATERIALIZED (SELECT file_name, id, md5('42:12:' || id::VARCHAR) AS pr FROM s11 WHERE dr IS NULL),
e12 AS MATERIALIZED (SELECT e.* FROM e11 e JOIN u12 a ON a.file_name = e.file_name AND a.id = e.src JOIN u12 b ON b.file_name = e.file_name AND b.id = e.dst),
w12 AS MATERIALIZED (SELECT u.file_name, u.id FROM u12 u WHERE NOT EXISTS (
  SELECT 1 FROM e12 e JOIN u12 b ON b.file_name = e.file_name AND b.id = e.dst WHERE e.file_name = u.file_name AND e.src = u.id AND (b.pr > u.pr OR (b.pr = u.pr AND b.id > u.id)))),
l12 AS MATERIALIZED (SELECT DISTINCT e.file_name, e.dst AS id FROM e12 e JOIN w12 w ON w.file_name = e.file_name AND w.id = e.src),
s12 AS MATERIALIZED (
  SELECT s.file_name, s.id,
         CASE WHEN w.id IS NOT NULL THEN true WHEN l.id IS NOT NULL THEN false ELSE s.in_set END AS in_set,
         CASE WHEN w.id IS NOT NULL OR l.id IS NOT NULL THEN 12 ELSE s.dr END AS dr
  FROM s11 s LEFT JOIN w12 w ON w.file_name = s.file_name AND w.id = s.id LEFT JOIN l12 l ON l.file_name = s.file_name AND l.id = s.id)
SELECT file_name, id, in_set, dr::INT AS decided_round FROM s12
