held AS (
    UNPIVOT (SELECT entity_id, contact, vehicle, device, licence FROM entity_profile)
    ON contact, vehicle, device, licence INTO NAME kind VALUE identifier
),
links AS (
    SELECT a.entity_id AS source, b.entity_id AS target
    FROM held AS a JOIN held AS b USING (kind, identifier)
    WHERE identifier <> ''
),
reached (entity_id, origin) AS (
    SELECT entity_id, entity_id FROM entity_profile
    UNION
    SELECT target, origin FROM reached JOIN links ON source = entity_id WHERE origin < target
),
account_groups AS (
    SELECT entity_id, min(origin) AS group_id,
        count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached
    GROUP BY entity_id
),
