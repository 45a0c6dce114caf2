-- uses: link_host_and_video
SELECT DISTINCT s.user_id, l.video_id, s.creation_date
FROM url_shares s
JOIN resolved_urls USING (url)
JOIN link_host_and_video l USING (validated_url)
WHERE l.on_site AND l.video_id IS NOT NULL AND s.creation_date IS NOT NULL
