SELECT page_number, page_position::INT AS page_position, fetch_id,
    result_offset + page_position AS feed_position,
    feature ->> '$.attributes.id_esek' AS business_id,
    feature ->> '$.attributes.OBJECTID' AS object_id
FROM used_features
WHERE feed = 'businesses'
