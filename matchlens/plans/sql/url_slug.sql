SELECT url, CASE WHEN len(string_split(url, '/')) >= 2 THEN string_split(url, '/')[-2] END AS slug
FROM (SELECT DISTINCT url FROM hero_pages)
