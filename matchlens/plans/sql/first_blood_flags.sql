SELECT g.match_id,
       CAST(coalesce(fb.radiant_firstblood = 1, false) AS INTEGER) AS radiant_first_blood,
       CAST(coalesce(fb.radiant_firstblood = 0, false) AS INTEGER) AS dire_first_blood
FROM (SELECT DISTINCT match_id FROM games) g LEFT JOIN (SELECT match_id, time, slot, CAST(slot < 5 AS INTEGER) AS radiant_firstblood FROM (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY time, slot) AS rn
  FROM (SELECT DISTINCT match_id, time, slot FROM objectives
        WHERE subtype = 'CHAT_MESSAGE_FIRSTBLOOD' AND time <= 600 AND slot IS NOT NULL)
) WHERE rn = 1) fb USING (match_id)
