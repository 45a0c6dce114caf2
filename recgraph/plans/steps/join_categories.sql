-- uses: video_versions
SELECT DISTINCT * FROM video_versions
