-- uses: parsed_addresses
SELECT validated_url, host, video_id, host IS NOT DISTINCT FROM 'www.video.example' AS on_site
FROM parsed_addresses
