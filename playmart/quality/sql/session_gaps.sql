WITH items AS (SELECT DISTINCT userid, sessionid, iteminsession::int AS item FROM log_events)
SELECT userid, sessionid, earlier.item + 1 AS first_missing, min(later.item) - 1 AS last_missing,
    min(later.item) - earlier.item - 1 AS missing_items
FROM items AS earlier JOIN items AS later USING (userid, sessionid)
WHERE later.item > earlier.item
GROUP BY userid, sessionid, earlier.item
HAVING missing_items > 0
