WITH RECURSIVE edges AS (
  SELECT DISTINCT id AS c, parent_id AS p FROM t_organization WHERE parent_id IS NOT NULL
), walk(id, ancestor_id, depth) AS (
  SELECT c, p, 1 FROM edges WHERE c <> p
  UNION
  SELECT w.id, e.p, w.depth + 1 FROM walk w JOIN edges e ON e.c = w.ancestor_id
  WHERE e.p <> w.id AND w.depth < (SELECT count(*) FROM t_organization)
)
SELECT id, ancestor_id, min(depth)::INTEGER AS depth FROM walk GROUP BY 1, 2
