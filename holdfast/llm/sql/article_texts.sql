-- For pages whose main text is exactly their one article element, which holds only headings and paragraphs.
WITH articles AS (
    SELECT page_id, url, regexp_extract(coalesce(html, ''), '(?s)<article>(.*)</article>', 1) AS markup FROM pages
), blocks AS (
    SELECT page_id, url, [
        trim(regexp_replace(regexp_replace(replace(block, '<br>', ' '), '</?b>', '', 'g'), '[\s\p{Z}]+', ' ', 'g'))
        FOR block IN regexp_split_to_array(markup, '</?(p|h1)>')
    ] AS blocks
    FROM articles
), escaped AS (
    SELECT page_id, url, coalesce(array_to_string([block FOR block IN blocks IF block != ''], chr(10)), '') AS escaped
    FROM blocks
)
SELECT page_id, url, regexp_replace(regexp_replace(escaped, '&quot;?', '"', 'g'), '&amp;?', '&', 'g') AS text,
       length(text) AS n_chars
FROM escaped
