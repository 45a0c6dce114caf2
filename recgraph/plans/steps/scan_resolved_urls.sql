SELECT url, validated_url, retrieved_at FROM resolved_urls
