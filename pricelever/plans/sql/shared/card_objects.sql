SELECT card_id, CASE WHEN json_type(card) = 'OBJECT' THEN card END AS card
FROM (SELECT card_id, TRY_CAST(card_json AS JSON) AS card FROM model_cards)
