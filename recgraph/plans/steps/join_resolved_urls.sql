-- uses: scan_shares
SELECT user_id, url, creation_date, validated_url
FROM scan_shares
JOIN (SELECT DISTINCT url, validated_url FROM resolved_urls) USING (url)
