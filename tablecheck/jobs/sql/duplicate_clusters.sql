WITH RECURSIVE described AS (
    SELECT DISTINCT itemnum, lower(trim(description, ' ')) AS text
    FROM item_master
    WHERE regexp_full_match(itemnum, '[A-Z]{2}-[0-9]{8}') AND trim(description, ' ') <> ''
),
links AS (
    SELECT DISTINCT a.itemnum AS one, b.itemnum AS other
    FROM described a JOIN described b ON a.text = b.text AND a.itemnum <> b.itemnum
),
reached AS (
    SELECT one, other FROM links
    UNION
    SELECT r.one, l.other FROM reached r JOIN links l ON l.one = r.other
)
SELECT one AS itemnum, min(other) AS cluster_itemnum, count(*) AS cluster_size FROM reached GROUP BY one
