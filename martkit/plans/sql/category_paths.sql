, tree AS (
    SELECT * FROM (
        WITH RECURSIVE t(category_code, root_code, depth, path) AS (
            SELECT category_code, category_code, 0, category_name FROM acc_category WHERE parent_category_code IS NULL
            UNION ALL
            SELECT c.category_code, t.root_code, t.depth + 1, t.path || ' > ' || c.category_name
            FROM acc_category c JOIN t ON c.parent_category_code = t.category_code
        ) SELECT * FROM t)
)
SELECT category_code, root_code, CAST(depth AS INTEGER) AS depth, path FROM tree
