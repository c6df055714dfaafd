WITH flags AS (SELECT g.match_id,
       CAST(coalesce(fb.radiant_firstblood = 1, false) AS INTEGER) AS radiant_first_blood,
       CAST(coalesce(fb.radiant_firstblood = 0, false) AS INTEGER) AS dire_first_blood
FROM (SELECT DISTINCT match_id FROM games) g LEFT JOIN (SELECT match_id, time, slot, CAST(slot < 5 AS INTEGER) AS radiant_firstblood FROM (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY time, slot) AS rn
  FROM (SELECT DISTINCT match_id, time, slot FROM objectives
        WHERE subtype = 'CHAT_MESSAGE_FIRSTBLOOD' AND time <= 600 AND slot IS NOT NULL)
) WHERE rn = 1) fb USING (match_id)),
labelled AS (SELECT match_id, CAST(radiant_win AS INTEGER) AS label
FROM (SELECT DISTINCT g.*
FROM games g
JOIN (SELECT match_id, max(ingested_at) AS latest FROM games GROUP BY match_id) l
  ON g.match_id = l.match_id AND g.ingested_at = l.latest) latest
WHERE radiant_win IS NOT NULL),
j AS (SELECT l.label, CASE WHEN radiant_first_blood = 1 THEN 'radiant' WHEN dire_first_blood = 1 THEN 'dire' ELSE 'none' END AS side
      FROM labelled l JOIN flags USING (match_id))
SELECT side AS first_blood_side, count(*) AS matches, CAST(sum(label) AS BIGINT) AS radiant_wins,
       sum(label) / count(*) AS radiant_win_rate
FROM j GROUP BY 1
