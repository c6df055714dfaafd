SELECT r.hero_id, v.role, CAST(list_contains(r.roles, v.role) AS INTEGER) AS has_role
FROM (WITH latest AS (SELECT url, arg_max(roles, fetched_at) AS roles FROM (SELECT url, fetched_at, string_split(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_extract(html, '(?is)<p\s[^>]*\bid\s*=\s*(?:"heroBioRoles"|''heroBioRoles'')[^>]*>(.*?)</p\s*>', 1), '(?s)<[^>]*>', '', 'g'),
  '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#39;', ''''), '&amp;', '&'), ' - ') AS roles
FROM (SELECT DISTINCT * FROM hero_pages) WHERE regexp_matches(html, '(?is)<p\s[^>]*\bid\s*=\s*(?:"heroBioRoles"|''heroBioRoles'')[^>]*>(.*?)</p\s*>')) GROUP BY url),
hs AS (SELECT replace(regexp_replace(regexp_replace(localized_name, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '_', 'g'), '''', '') AS slug, hero_id FROM heroes)
SELECT string_split(l.link, '/')[-2] AS slug, hs.hero_id, latest.roles
FROM (SELECT DISTINCT link FROM (SELECT DISTINCT page_url, CASE WHEN regexp_matches(tag, '(?is)\shref\s*=') THEN
           coalesce(nullif(regexp_extract(tag, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''=<>`]+))', 1), ''),
                    nullif(regexp_extract(tag, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''=<>`]+))', 2), ''),
                    regexp_extract(tag, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''=<>`]+))', 3)) END AS link
FROM (SELECT url AS page_url, unnest(regexp_extract_all(html, '(?is)<a\s[^>]*>', 0)) AS tag FROM hero_pages) a
WHERE list_contains(string_split_regex(trim(coalesce(nullif(regexp_extract(tag, '(?is)\sclass\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''=<>`]+))', 1), ''),
                nullif(regexp_extract(tag, '(?is)\sclass\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''=<>`]+))', 2), ''),
                regexp_extract(tag, '(?is)\sclass\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''=<>`]+))', 3))), '\s+'), 'heroPickerIconLink')
  AND CASE WHEN regexp_matches(tag, '(?is)\shref\s*=') THEN
           coalesce(nullif(regexp_extract(tag, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''=<>`]+))', 1), ''),
                    nullif(regexp_extract(tag, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''=<>`]+))', 2), ''),
                    regexp_extract(tag, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''=<>`]+))', 3)) END IS NOT NULL)) l
JOIN latest ON latest.url = l.link
LEFT JOIN hs ON hs.slug = string_split(l.link, '/')[-2]) r, (SELECT role, CAST(row_number() OVER (ORDER BY role COLLATE "binary") - 1 AS INTEGER) AS position FROM (
  SELECT DISTINCT unnest(roles) AS role FROM (WITH latest AS (SELECT url, arg_max(roles, fetched_at) AS roles FROM (SELECT url, fetched_at, string_split(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_extract(html, '(?is)<p\s[^>]*\bid\s*=\s*(?:"heroBioRoles"|''heroBioRoles'')[^>]*>(.*?)</p\s*>', 1), '(?s)<[^>]*>', '', 'g'),
  '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#39;', ''''), '&amp;', '&'), ' - ') AS roles
FROM (SELECT DISTINCT * FROM hero_pages) WHERE regexp_matches(html, '(?is)<p\s[^>]*\bid\s*=\s*(?:"heroBioRoles"|''heroBioRoles'')[^>]*>(.*?)</p\s*>')) GROUP BY url),
hs AS (SELECT replace(regexp_replace(regexp_replace(localized_name, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '_', 'g'), '''', '') AS slug, hero_id FROM heroes)
SELECT string_split(l.link, '/')[-2] AS slug, hs.hero_id, latest.roles
FROM (SELECT DISTINCT link FROM (SELECT DISTINCT page_url, CASE WHEN regexp_matches(tag, '(?is)\shref\s*=') THEN
           coalesce(nullif(regexp_extract(tag, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''=<>`]+))', 1), ''),
                    nullif(regexp_extract(tag, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''=<>`]+))', 2), ''),
                    regexp_extract(tag, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''=<>`]+))', 3)) END AS link
FROM (SELECT url AS page_url, unnest(regexp_extract_all(html, '(?is)<a\s[^>]*>', 0)) AS tag FROM hero_pages) a
WHERE list_contains(string_split_regex(trim(coalesce(nullif(regexp_extract(tag, '(?is)\sclass\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''=<>`]+))', 1), ''),
                nullif(regexp_extract(tag, '(?is)\sclass\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''=<>`]+))', 2), ''),
                regexp_extract(tag, '(?is)\sclass\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''=<>`]+))', 3))), '\s+'), 'heroPickerIconLink')
  AND CASE WHEN regexp_matches(tag, '(?is)\shref\s*=') THEN
           coalesce(nullif(regexp_extract(tag, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''=<>`]+))', 1), ''),
                    nullif(regexp_extract(tag, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''=<>`]+))', 2), ''),
                    regexp_extract(tag, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''=<>`]+))', 3)) END IS NOT NULL)) l
JOIN latest ON latest.url = l.link
LEFT JOIN hs ON hs.slug = string_split(l.link, '/')[-2]) r)
WHERE role NOT IN ('Pusher', 'Ranged', 'Melee', 'Durable', 'Escape', 'Jungler', 'Nuker')) v WHERE r.hero_id IS NOT NULL
