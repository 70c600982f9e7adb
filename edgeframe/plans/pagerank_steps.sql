-- Weighted PageRank with teleport 0.15 over the cleaned link graph, unrolled step by step.
WITH e AS (SELECT src, dst, weight FROM links
  WHERE src IS NOT NULL AND dst IS NOT NULL AND isfinite(weight) AND weight > 0 AND src <> dst),
pairs AS (SELECT src, dst, sum(weight) AS w FROM e GROUP BY ALL),
outw AS (SELECT src AS id, sum(w) AS ow FROM pairs GROUP BY ALL),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
vs AS (SELECT v.*, outw.ow IS NULL AS dangles FROM v LEFT JOIN outw ON outw.id = v.id),
nn AS (SELECT count(*)::DOUBLE AS n FROM v GROUP BY ALL),
h AS (SELECT p.*, p.w / o.ow AS prob FROM pairs p JOIN outw o ON o.id = p.src),
r0 AS MATERIALIZED (SELECT v.*, 1.0e0 / nn.n AS rank FROM v JOIN nn ON true),
d0 AS (SELECT sum(CASE WHEN vs.dangles THEN r.rank ELSE 0.0e0 END) AS d, sum(r.rank) AS t
       FROM r0 r JOIN vs ON vs.id = r.id ),
m1 AS (SELECT h.dst AS id, sum(r.rank * h.prob) AS m FROM h JOIN r0 r ON r.id = h.src GROUP BY ALL),
r1 AS MATERIALIZED (
  SELECT vs.id,
         0.85e0 * (coalesce(lm.m, 0.0e0) + (s.d - CASE WHEN vs.dangles THEN p.rank ELSE 0.0e0 END) / (nn.n - 1))
         + 0.15e0 * s.t / nn.n AS rank
  FROM vs JOIN r0 p ON p.id = vs.id JOIN nn ON true JOIN d0 s ON true
  LEFT JOIN m1 lm ON lm.id = vs.id
),
d1 AS (SELECT sum(CASE WHEN vs.dangles THEN r.rank ELSE 0.0e0 END) AS d, sum(r.rank) AS t
       FROM r1 r JOIN vs ON vs.id = r.id ),
m2 AS (SELECT h.dst AS id, sum(r.rank * h.prob) AS m FROM h JOIN r1 r ON r.id = h.src GROUP BY ALL),
r2 AS MATERIALIZED (
  SELECT vs.id,
         0.85e0 * (coalesce(lm.m, 0.0e0) + (s.d - CASE WHEN vs.dangles THEN p.rank ELSE 0.0e0 END) / (nn.n - 1))
         + 0.15e0 * s.t / nn.n AS rank
  FROM vs JOIN r1 p ON p.id = vs.id JOIN nn ON true JOIN d1 s ON true
  LEFT JOIN m2 lm ON lm.id = vs.id
),
d2 AS (SELECT sum(CASE WHEN vs.dangles THEN r.rank ELSE 0.0e0 END) AS d, sum(r.rank) AS t
       FROM r2 r JOIN vs ON vs.id = r.id ),
m3 AS (SELECT h.dst AS id, sum(r.rank * h.prob) AS m FROM h JOIN r2 r ON r.id = h.src GROUP BY ALL),
r3 AS MATERIALIZED (
  SELECT vs.id,
         0.85e0 * (coalesce(lm.m, 0.0e0) + (s.d - CASE WHEN vs.dangles THEN p.rank ELSE 0.0e0 END) / (nn.n - 1))
         + 0.15e0 * s.t / nn.n AS rank
  FROM vs JOIN r2 p ON p.id = vs.id JOIN nn ON true JOIN d2 s ON true
  LEFT JOIN m3 lm ON lm.id = vs.id
),
d3 AS (SELECT sum(CASE WHEN vs.dangles THEN r.rank ELSE 0.0e0 END) AS d, sum(r.rank) AS t
       FROM r3 r JOIN vs ON vs.id = r.id ),
m4 AS (SELECT h.dst AS id, sum(r.rank * h.prob) AS m FROM h JOIN r3 r ON r.id = h.src GROUP BY ALL),
r4 AS MATERIALIZED (
  SELECT vs.id,
         0.85e0 * (coalesce(lm.m, 0.0e0) + (s.d - CASE WHEN vs.dangles THEN p.rank ELSE 0.0e0 END) / (nn.n - 1))
         + 0.15e0 * s.t / nn.n AS rank
  FROM vs JOIN r3 p ON p.id = vs.id JOIN nn ON true JOIN d3 s ON true
  LEFT JOIN m4 lm ON lm.id = vs.id
),
d4 AS (SELECT sum(CASE WHEN vs.dangles THEN r.rank ELSE 0.0e0 END) AS d, sum(r.rank) AS t
       FROM r4 r JOIN vs ON vs.id = r.id ),
m5 AS (SELECT h.dst AS id, sum(r.rank * h.prob) AS m FROM h JOIN r4 r ON r.id = h.src GROUP BY ALL),
r5 AS MATERIALIZED (
  SELECT vs.id,
         0.85e0 * (coalesce(lm.m, 0.0e0) + (s.d - CASE WHEN vs.dangles THEN p.rank ELSE 0.0e0 END) / (nn.n - 1))
         + 0.15e0 * s.t / nn.n AS rank
  FROM vs JOIN r4 p ON p.id = vs.id JOIN nn ON true JOIN d4 s ON true
  LEFT JOIN m5 lm ON lm.id = vs.id
),
d5 AS (SELECT sum(CASE WHEN vs.dangles THEN r.rank ELSE 0.0e0 END) AS d, sum(r.rank) AS t
       FROM r5 r JOIN vs ON vs.id = r.id ),
m6 AS (SELECT h.dst AS id, sum(r.rank * h.prob) AS m FROM h JOIN r5 r ON r.id = h.src GROUP BY ALL),
r6 AS MATERIALIZED (
  SELECT vs.id,
         0.85e0 * (coalesce(lm.m, 0.0e0) + (s.d - CASE WHEN vs.dangles THEN p.rank ELSE 0.0e0 END) / (nn.n - 1))
         + 0.15e0 * s.t / nn.n AS rank
  FROM vs JOIN r5 p ON p.id = vs.id JOIN nn ON true JOIN d5 s ON true
  LEFT JOIN m6 lm ON lm.id = vs.id
),
d6 AS (SELECT sum(CASE WHEN vs.dangles THEN r.rank ELSE 0.0e0 END) AS d, sum(r.rank) AS t
       FROM r6 r JOIN vs ON vs.id = r.id ),
m7 AS (SELECT h.dst AS id, sum(r.rank * h.prob) AS m FROM h JOIN r6 r ON r.id = h.src GROUP BY ALL),
r7 AS MATERIALIZED (
  SELECT vs.id,
         0.85e0 * (coalesce(lm.m, 0.0e0) + (s.d - CASE WHEN vs.dangles THEN p.rank ELSE 0.0e0 END) / (nn.n - 1))
         + 0.15e0 * s.t / nn.n AS rank
  FROM vs JOIN r6 p ON p.id = vs.id JOIN nn ON true JOIN d6 s ON true
  LEFT JOIN m7 lm ON lm.id = vs.id
),
d7 AS (SELECT sum(CASE WHEN vs.dangles THEN r.rank ELSE 0.0e0 END) AS d, sum(r.rank) AS t
       FROM r7 r JOIN vs ON vs.id = r.id ),
m8 AS (SELECT h.dst AS id, sum(r.rank * h.prob) AS m FROM h JOIN r7 r ON r.id = h.src GROUP BY ALL),
r8 AS MATERIALIZED (
  SELECT vs.id,
         0.85e0 * (coalesce(lm.m, 0.0e0) + (s.d - CASE WHEN vs.dangles THEN p.rank ELSE 0.0e0 END) / (nn.n - 1))
         + 0.15e0 * s.t / nn.n AS rank
  FROM vs JOIN r7 p ON p.id = vs.id JOIN nn ON true JOIN d7 s ON true
  LEFT JOIN m8 lm ON lm.id = vs.id
),
d8 AS (SELECT sum(CASE WHEN vs.dangles THEN r.rank ELSE 0.0e0 END) AS d, sum(r.rank) AS t
       FROM r8 r JOIN vs ON vs.id = r.id ),
m9 AS (SELECT h.dst AS id, sum(r.rank * h.prob) AS m FROM h JOIN r8 r ON r.id = h.src GROUP BY ALL),
r9 AS MATERIALIZED (
  SELECT vs.id,
         0.85e0 * (coalesce(lm.m, 0.0e0) + (s.d - CASE WHEN vs.dangles THEN p.rank ELSE 0.0e0 END) / (nn.n - 1))
         + 0.15e0 * s.t / nn.n AS rank
  FROM vs JOIN r8 p ON p.id = vs.id JOIN nn ON true JOIN d8 s ON true
  LEFT JOIN m9 lm ON lm.id = vs.id
),
d9 AS (SELECT sum(CASE WHEN vs.dangles THEN r.rank ELSE 0.0e0 END) AS d, sum(r.rank) AS t
       FROM r9 r JOIN vs ON vs.id = r.id ),
m10 AS (SELECT h.dst AS id, sum(r.rank * h.prob) AS m FROM h JOIN r9 r ON r.id = h.src GROUP BY ALL),
r10 AS MATERIALIZED (
  SELECT vs.id,
         0.85e0 * (coalesce(lm.m, 0.0e0) + (s.d - CASE WHEN vs.dangles THEN p.rank ELSE 0.0e0 END) / (nn.n - 1))
         + 0.15e0 * s.t / nn.n AS rank
  FROM vs JOIN r9 p ON p.id = vs.id JOIN nn ON true JOIN d9 s ON true
  LEFT JOIN m10 lm ON lm.id = vs.id
),
l1 AS (
SELECT 1 AS step, sum(abs(a.rank - b.rank)) AS l1 FROM r1 a JOIN r0 b ON a.id = b.id 
  UNION ALL SELECT 2 AS step, sum(abs(a.rank - b.rank)) AS l1 FROM r2 a JOIN r1 b ON a.id = b.id 
  UNION ALL SELECT 3 AS step, sum(abs(a.rank - b.rank)) AS l1 FROM r3 a JOIN r2 b ON a.id = b.id 
  UNION ALL SELECT 4 AS step, sum(abs(a.rank - b.rank)) AS l1 FROM r4 a JOIN r3 b ON a.id = b.id 
  UNION ALL SELECT 5 AS step, sum(abs(a.rank - b.rank)) AS l1 FROM r5 a JOIN r4 b ON a.id = b.id 
  UNION ALL SELECT 6 AS step, sum(abs(a.rank - b.rank)) AS l1 FROM r6 a JOIN r5 b ON a.id = b.id 
  UNION ALL SELECT 7 AS step, sum(abs(a.rank - b.rank)) AS l1 FROM r7 a JOIN r6 b ON a.id = b.id 
  UNION ALL SELECT 8 AS step, sum(abs(a.rank - b.rank)) AS l1 FROM r8 a JOIN r7 b ON a.id = b.id 
  UNION ALL SELECT 9 AS step, sum(abs(a.rank - b.rank)) AS l1 FROM r9 a JOIN r8 b ON a.id = b.id 
  UNION ALL SELECT 10 AS step, sum(abs(a.rank - b.rank)) AS l1 FROM r10 a JOIN r9 b ON a.id = b.id 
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
)
