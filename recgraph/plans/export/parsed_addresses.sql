-- The parts of every distinct final address; all null when it is malformed.
WITH split AS (
    SELECT DISTINCT
        validated_url,
        regexp_extract(
            validated_url,
            '^([^:/?#]*:)?(?://(?:[^/?#]*@)?([^/?#:]*)[^/?#]*)?([^?#]*)(?:\?([^#]*))?',
            ['scheme', 'host', 'path', 'query']
        ) AS part
    FROM resolved_urls
    WHERE validated_url IS NOT NULL
),
judged AS (
    SELECT
        *,
        regexp_full_match(
            validated_url, '([\w\-.!~*''();/?:@&=+$,#]|%[0-9A-Fa-f]{2}|\pL)*'
        )
        AND validated_url NOT LIKE '%#%#%'
        AND regexp_full_match(part.scheme, '([A-Za-z][A-Za-z0-9+.\-]*:)?')
        AND regexp_full_match(part.host, '[[:ascii:]]*') AS well_formed,
        [pair[3:] FOR pair IN string_split(part.query, '&') IF pair LIKE 'v=%'][1] AS written_id
    FROM split
)
SELECT
    validated_url,
    if(well_formed, nullif(part.host, ''), NULL) AS host,
    if(well_formed, part.path, NULL) AS path,
    url_decode(replace(if(well_formed, written_id, NULL), '+', ' ')) AS video_id
FROM judged
