"""Expected results stated in SQL (DuckDB dialect) for the category jobs."""

# Recursive walk from the roots; the sort key of a node is its path of (position, id) pairs,
# whose lexicographic order is the pre-order of the tree.
FLATTEN_HIERARCHY_SQL = """
WITH RECURSIVE walk(cat_id, root_id, depth, path, k) AS (
  SELECT cat_id, cat_id, 0, [cat_id], [[coalesce(position, 2147483647), CAST(position IS NULL AS BIGINT), cat_id]]
  FROM categories WHERE parent_id IS NULL
  UNION ALL
  SELECT c.cat_id, w.root_id, w.depth + 1, list_append(w.path, c.cat_id),
         list_append(w.k, [coalesce(c.position, 2147483647), CAST(c.position IS NULL AS BIGINT), c.cat_id])
  FROM categories c JOIN walk w ON c.parent_id = w.cat_id
)
SELECT cat_id, root_id, CAST(depth AS INTEGER) AS depth, path,
       CAST(row_number() OVER (PARTITION BY root_id ORDER BY k) - 1 AS BIGINT) AS preorder
FROM walk
"""

CATEGORY_PARENT_JOIN_SQL = """
SELECT c.cat_id, c.name, c.parent_id, p.cat_id AS parent_cat_id, p.name AS parent_name
FROM categories c JOIN categories p ON c.parent_id = p.cat_id
"""

# All pairs of a category and an ancestor; a category on a cycle is an ancestor of itself.
CATEGORY_TREE_REPAIR_SQL = """
WITH RECURSIVE linked AS (
  SELECT c.*, p.cat_id AS known FROM categories c LEFT JOIN categories p ON c.parent_id = p.cat_id
), above AS (
  SELECT cat_id, known AS anc FROM linked WHERE known IS NOT NULL
  UNION
  SELECT a.cat_id, l.known FROM above a JOIN linked l ON l.cat_id = a.anc WHERE l.known IS NOT NULL
), cuts AS (
  SELECT cat_id FROM above GROUP BY cat_id HAVING bool_or(anc = cat_id) AND min(anc) = cat_id
), mended AS (
  SELECT l.cat_id, CASE WHEN k.cat_id IS NULL THEN known END AS parent_id, position, name,
         CASE WHEN k.cat_id IS NOT NULL THEN 'cycle' WHEN l.parent_id IS NOT NULL AND known IS NULL THEN 'orphan' END AS fault
  FROM linked l LEFT JOIN cuts k ON k.cat_id = l.cat_id
)
SELECT cat_id, parent_id, CAST(row_number() OVER (PARTITION BY parent_id ORDER BY position NULLS LAST, cat_id) - 1 AS INTEGER) AS position, name, fault
FROM mended
"""
