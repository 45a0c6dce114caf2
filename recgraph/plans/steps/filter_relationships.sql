-- uses: scan_classifications
SELECT c.*, leaning
FROM scan_classifications c
JOIN (
    VALUES ('IDENTITY', 'RIGHT'), ('KINSHIP', 'RIGHT'), ('OPPOSITION', 'LEFT')
) labels(relationship, leaning) USING (relationship)
WHERE anchor_id = 'CHq7Anchor4mT9xKe2LwZb5r' AND channel_id IS NOT NULL
