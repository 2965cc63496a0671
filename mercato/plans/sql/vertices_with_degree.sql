WITH v AS (SELECT DISTINCT id, label, type FROM prior_vertices WHERE id IS NOT NULL),
e AS (SELECT DISTINCT src, dst, action FROM prior_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
d AS (SELECT id, count(*) AS degree FROM (SELECT src AS id FROM e UNION ALL SELECT dst FROM e) GROUP BY id)
SELECT v.id, v.label, v.type, coalesce(d.degree, 0)::BIGINT AS degree FROM v LEFT JOIN d USING (id)
