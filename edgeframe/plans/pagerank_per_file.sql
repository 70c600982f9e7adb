-- Weighted PageRank per edge-list file, unrolled step by step.
WITH e AS (SELECT file_name, src, dst, weight FROM (
    SELECT file_name, len(f) AS nf,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS src,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS dst,
           CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[3] AS DOUBLE) END AS weight
    FROM (SELECT file_name, CASE WHEN tl = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(tl, '[ \t]+') END AS f
          FROM (SELECT file_name, regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS tl FROM link_lines)))
  WHERE nf >= 3 AND src IS NOT NULL AND dst IS NOT NULL AND isfinite(weight) AND weight > 0 AND src <> dst),
pairs AS (SELECT file_name, src, dst, sum(weight) AS w FROM e GROUP BY ALL),
outw AS (SELECT file_name, src AS id, sum(w) AS ow FROM pairs GROUP BY ALL),
v AS (SELECT file_name, src AS id FROM e UNION SELECT file_name, dst FROM e),
vs AS (SELECT v.*, outw.ow IS NULL AS dangles FROM v LEFT JOIN outw ON outw.file_name = v.file_name AND outw.id = v.id),
nn AS (SELECT file_name, count(*)::DOUBLE AS n FROM v GROUP BY ALL),
h AS (SELECT p.*, p.w / o.ow AS prob FROM pairs p JOIN outw o ON o.file_name = p.file_name AND o.id = p.src),
r0 AS MATERIALIZED (SELECT v.*, 1.0e0 / nn.n AS rank FROM v JOIN nn ON nn.file_name = v.file_name AND true),
d0 AS (SELECT vs.file_name, sum(CASE WHEN vs.dangles THEN r.rank ELSE 0.0e0 END) AS d, sum(r.rank) AS t
       FROM r0 r JOIN vs ON vs.file_name = r.file_name AND vs.id = r.id GROUP BY vs.file_name),
m1 AS (SELECT h.file_name, h.dst AS id, sum(r.rank * h.prob) AS m FROM h JOIN r0 r ON r.file_name = h.file_name AND r.id = h.src GROUP BY ALL),
r1 AS MATERIALIZED (
  SELECT vs.file_name, vs.id,
         0.85e0 * (coalesce(lm.m, 0.0e0) + (s.d - CASE WHEN vs.dangles THEN p.rank ELSE 0.0e0 END) / (nn.n - 1))
         + 0.15e0 * s.t / nn.n AS rank
  FROM vs JOIN r0 p ON p.file_name = vs.file_name AND p.id = vs.id JOIN nn ON nn.file_name = vs.file_name AND true JOIN d0 s ON s.file_name = vs.file_name AND true
  LEFT JOIN m1 lm ON lm.file_name = vs.file_name AND lm.id = vs.id
),
d1 AS (SELECT vs.file_name, sum(CASE WHEN vs.dangles THEN r.rank ELSE 0.0e0 END) AS d, sum(r.rank) AS t
       FROM r1 r JOIN vs ON vs.file_name = r.file_name AND vs.id = r.id GROUP BY vs.file_name),
m2 AS (SELECT h.file_name, h.dst AS id, sum(r.rank * h.prob) AS m FROM h JOIN r1 r ON r.file_name = h.file_name AND r.id = h.src GROUP BY ALL),
r2 AS MATERIALIZED (
  SELECT vs.file_name, vs.id,
         0.85e0 * (coalesce(lm.m, 0.0e0) + (s.d - CASE WHEN vs.dangles THEN p.rank ELSE 0.0e0 END) / (nn.n - 1))
         + 0.15e0 * s.t / nn.n AS rank
  FROM vs JOIN r1 p ON p.file_name = vs.file_name AND p.id = vs.id JOIN nn ON nn.file_name = vs.file_name AND true JOIN d1 s ON s.file_name = vs.file_name AND true
  LEFT JOIN m2 lm ON lm.file_name = vs.file_name AND lm.id = vs.id
),
d2 AS (SELECT vs.file_name, sum(CASE WHEN vs.dangles THEN r.rank ELSE 0.0e0 END) AS d, sum(r.rank) AS t
       FROM r2 r JOIN vs ON vs.file_name = r.file_name AND vs.id = r.id GROUP BY vs.file_name),
m3 AS (SELECT h.file_name, h.dst AS id, sum(r.rank * h.prob) AS m FROM h JOIN r2 r ON r.file_name = h.file_name AND r.id = h.src GROUP BY ALL),
r3 AS MATERIALIZED (
  SELECT vs.file_name, vs.id,
         0.85e0 * (coalesce(lm.m, 0.0e0) + (s.d - CASE WHEN vs.dangles THEN p.rank ELSE 0.0e0 END) / (nn.n - 1))
         + 0.15e0 * s.t / nn.n AS rank
  FROM vs JOIN r2 p ON p.file_name = vs.file_name AND p.id = vs.id JOIN nn ON nn.file_name = vs.file_name AND true JOIN d2 s ON s.file_name = vs.file_name AND true
  LEFT JOIN m3 lm ON lm.file_name = vs.file_name AND lm.id = vs.id
),
d3 AS (SELECT vs.file_name, sum(CASE WHEN vs.dangles THEN r.rank ELSE 0.0e0 END) AS d, sum(r.rank) AS t
       FROM r3 r JOIN vs ON vs.file_name = r.file_name AND vs.id = r.id GROUP BY vs.file_name),
m4 AS (SELECT h.file_name, h.dst AS id, sum(r.rank * h.prob) AS m FROM h JOIN r3 r ON r.file_name = h.file_name AND r.id = h.src GROUP BY ALL),
r4 AS MATERIALIZED (
  SELECT vs.file_name, vs.id,
         0.85e0 * (coalesce(lm.m, 0.0e0) + (s.d - CASE WHEN vs.dangles THEN p.rank ELSE 0.0e0 END) / (nn.n - 1))
         + 0.15e0 * s.t / nn.n AS rank
  FROM vs JOIN r3 p ON p.file_name = vs.file_name AND p.id = vs.id JOIN nn ON nn.file_name = vs.file_name AND true JOIN d3 s ON s.file_name = vs.file_name AND true
  LEFT JOIN m4 lm ON lm.file_name = vs.file_name AND lm.id = vs.id
),
d4 AS (SELECT vs.file_name, sum(CASE WHEN vs.dangles THEN r.rank ELSE 0.0e0 END) AS d, sum(r.rank) AS t
       FROM r4 r JOIN vs ON vs.file_name = r.file_name AND vs.id = r.id GROUP BY vs.file_name),
m5 AS (SELECT h.file_name, h.dst AS id, sum(r.rank * h.prob) AS m FROM h JOIN r4 r ON r.file_name = h.file_name AND r.id = h.src GROUP BY ALL),
r5 AS MATERIALIZED (
  SELECT vs.file_name, vs.id,
         0.85e0 * (coalesce(lm.m, 0.0e0) + (s.d - CASE WHEN vs.dangles THEN p.rank ELSE 0.0e0 END) / (nn.n - 1))
         + 0.15e0 * s.t / nn.n AS rank
  FROM vs JOIN r4 p ON p.file_name = vs.file_name AND p.id = vs.id JOIN nn ON nn.file_name = vs.file_name AND true JOIN d4 s ON s.file_name = vs.file_name AND true
  LEFT JOIN m5 lm ON lm.file_name = vs.file_name AND lm.id = vs.id
),
d5 AS (SELECT vs.file_name, sum(CASE WHEN vs.dangles THEN r.rank ELSE 0.0e0 END) AS d, sum(r.rank) AS t
       FROM r5 r JOIN vs ON vs.file_name = r.file_name AND vs.id = r.id GROUP BY vs.file_name),
m6 AS (SELECT h.file_name, h.dst AS id, sum(r.rank * h.prob) AS m FROM h JOIN r5 r ON r.file_name = h.file_name AND r.id = h.src GROUP BY ALL),
r6 AS MATERIALIZED (
  SELECT vs.file_name, vs.id,
         0.85e0 * (coalesce(lm.m, 0.0e0) + (s.d - CASE WHEN vs.dangles THEN p.rank ELSE 0.0e0 END) / (nn.n - 1))
         + 0.15e0 * s.t / nn.n AS rank
  FROM vs JOIN r5 p ON p.file_name = vs.file_name AND p.id = vs.id JOIN nn ON nn.file_name = vs.file_name AND true JOIN d5 s ON s.file_name = vs.file_name AND true
  LEFT JOIN m6 lm ON lm.file_name = vs.file_name AND lm.id = vs.id
),
d6 AS (SELECT vs.file_name, sum(CASE WHEN vs.dangles THEN r.rank ELSE 0.0e0 END) AS d, sum(r.rank) AS t
       FROM r6 r JOIN vs ON vs.file_name = r.file_name AND vs.id = r.id GROUP BY vs.file_name),
m7 AS (SELECT h.file_name, h.dst AS id, sum(r.rank * h.prob) AS m FROM h JOIN r6 r ON r.file_name = h.file_name AND r.id = h.src GROUP BY ALL),
r7 AS MATERIALIZED (
  SELECT vs.file_name, vs.id,
         0.85e0 * (coalesce(lm.m, 0.0e0) + (s.d - CASE WHEN vs.dangles THEN p.rank ELSE 0.0e0 END) / (nn.n - 1))
         + 0.15e0 * s.t / nn.n AS rank
  FROM vs JOIN r6 p ON p.file_name = vs.file_name AND p.id = vs.id JOIN nn ON nn.file_name = vs.file_name AND true JOIN d6 s ON s.file_name = vs.file_name AND true
  LEFT JOIN m7 lm ON lm.file_name = vs.file_name AND lm.id = vs.id
),
d7 AS (SELECT vs.file_name, sum(CASE WHEN vs.dangles THEN r.rank ELSE 0.0e0 END) AS d, sum(r.rank) AS t
       FROM r7 r JOIN vs ON vs.file_name = r.file_name AND vs.id = r.id GROUP BY vs.file_name),
m8 AS (SELECT h.file_name, h.dst AS id, sum(r.rank * h.prob) AS m FROM h JOIN r7 r ON r.file_name = h.file_name AND r.id = h.src GROUP BY ALL),
r8 AS MATERIALIZED (
  SELECT vs.file_name, vs.id,
         0.85e0 * (coalesce(lm.m, 0.0e0) + (s.d - CASE WHEN vs.dangles THEN p.rank ELSE 0.0e0 END) / (nn.n - 1))
         + 0.15e0 * s.t / nn.n AS rank
  FROM vs JOIN r7 p ON p.file_name = vs.file_name AND p.id = vs.id JOIN nn ON nn.file_name = vs.file_name AND true JOIN d7 s ON s.file_name = vs.file_name AND true
  LEFT JOIN m8 lm ON lm.file_name = vs.file_name AND lm.id = vs.id
),
d8 AS (SELECT vs.file_name, sum(CASE WHEN vs.dangles THEN r.rank ELSE 0.0e0 END) AS d, sum(r.rank) AS t
       FROM r8 r JOIN vs ON vs.file_name = r.file_name AND vs.id = r.id GROUP BY vs.file_name),
m9 AS (SELECT h.file_name, h.dst AS id, sum(r.rank * h.prob) AS m FROM h JOIN r8 r ON r.file_name = h.file_name AND r.id = h.src GROUP BY ALL),
r9 AS MATERIALIZED (
  SELECT vs.file_name, vs.id,
         0.85e0 * (coalesce(lm.m, 0.0e0) + (s.d - CASE WHEN vs.dangles THEN p.rank ELSE 0.0e0 END) / (nn.n - 1))
         + 0.15e0 * s.t / nn.n AS rank
  FROM vs JOIN r8 p ON p.file_name = vs.file_name AND p.id = vs.id JOIN nn ON nn.file_name = vs.file_name AND true JOIN d8 s ON s.file_name = vs.file_name AND true
  LEFT JOIN m9 lm ON lm.file_name = vs.file_name AND lm.id = vs.id
),
d9 AS (SELECT vs.file_name, sum(CASE WHEN vs.dangles THEN r.rank ELSE 0.0e0 END) AS d, sum(r.rank) AS t
       FROM r9 r JOIN vs ON vs.file_name = r.file_name AND vs.id = r.id GROUP BY vs.file_name),
m10 AS (SELECT h.file_name, h.dst AS id, sum(r.rank * h.prob) AS m FROM h JOIN r9 r ON r.file_name = h.file_name AND r.id = h.src GROUP BY ALL),
r10 AS MATERIALIZED (
  SELECT vs.file_name, vs.id,
         0.85e0 * (coalesce(lm.m, 0.0e0) + (s.d - CASE WHEN vs.dangles THEN p.rank ELSE 0.0e0 END) / (nn.n - 1))
         + 0.15e0 * s.t / nn.n AS rank
  FROM vs JOIN r9 p ON p.file_name = vs.file_name AND p.id = vs.id JOIN nn ON nn.file_name = vs.file_name AND true JOIN d9 s ON s.file_name = vs.file_name AND true
  LEFT JOIN m10 lm ON lm.file_name = vs.file_name AND lm.id = vs.id
),
l1 AS (
SELECT a.file_name, 1 AS step, sum(abs(a.rank - b.rank)) AS l1 FROM r1 a JOIN r0 b ON a.file_name = b.file_name AND a.id = b.id GROUP BY a.file_name
  UNION ALL SELECT a.file_name, 2 AS step, sum(abs(a.rank - b.rank)) AS l1 FROM r2 a JOIN r1 b ON a.file_name = b.file_name AND a.id = b.id GROUP BY a.file_name
  UNION ALL SELECT a.file_name, 3 AS step, sum(abs(a.rank - b.rank)) AS l1 FROM r3 a JOIN r2 b ON a.file_name = b.file_name AND a.id = b.id GROUP BY a.file_name
  UNION ALL SELECT a.file_name, 4 AS step, sum(abs(a.rank - b.rank)) AS l1 FROM r4 a JOIN r3 b ON a.file_name = b.file_name AND a.id = b.id GROUP BY a.file_name
  UNION ALL SELECT a.file_name, 5 AS step, sum(abs(a.rank - b.rank)) AS l1 FROM r5 a JOIN r4 b ON a.file_name = b.file_name AND a.id = b.id GROUP BY a.file_name
  UNION ALL SELECT a.file_name, 6 AS step, sum(abs(a.rank - b.rank)) AS l1 FROM r6 a JOIN r5 b ON a.file_name = b.file_name AND a.id = b.id GROUP BY a.file_name
  UNION ALL SELECT a.file_name, 7 AS step, sum(abs(a.rank - b.rank)) AS l1 FROM r7 a JOIN r6 b ON a.file_name = b.file_name AND a.id = b.id GROUP BY a.file_name
  UNION ALL SELECT a.file_name, 8 AS step, sum(abs(a.rank - b.rank)) AS l1 FROM r8 a JOIN r7 b ON a.file_name = b.file_name AND a.id = b.id GROUP BY a.file_name
  UNION ALL SELECT a.file_name, 9 AS step, sum(abs(a.rank - b.rank)) AS l1 FROM r9 a JOIN r8 b ON a.file_name = b.file_name AND a.id = b.id GROUP BY a.file_name
  UNION ALL SELECT a.file_name, 10 AS step, sum(abs(a.rank - b.rank)) AS l1 FROM r10 a JOIN r9 b ON a.file_name = b.file_name AND a.id = b.id GROUP BY a.file_name
),
allr AS (
SELECT 0 AS step, * FROM r0
  UNION ALL SELECT 1 AS step, * FROM r1
  UNION ALL SELECT 2 AS step, * FROM r2
  UNION ALL SELECT 3 AS step, * FROM r3
  UNION ALL SELECT 4 AS step, * FROM r4
  UNION ALL SELECT 5 AS step, * FROM r5
  UNION ALL SELECT 6 AS step, * FROM r6
  UNION ALL SELECT 7 AS step, * FROM r7
  UNION ALL SELECT 8 AS step, * FROM r8
  UNION ALL SELECT 9 AS step, * FROM r9
  UNION ALL SELECT 10 AS step, * FROM r10
),
stop AS (SELECT file_name, coalesce(min(step) FILTER (WHERE l1 < 0.01e0), 10) AS s FROM l1 GROUP BY file_name),
fin AS (SELECT a.file_name, a.id, a.rank FROM allr a JOIN stop ON stop.file_name = a.file_name AND a.step = stop.s)
SELECT file_name, id, rank FROM fin
