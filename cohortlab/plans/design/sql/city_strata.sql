-- The population and strata of stratified_split. Its arms are drawn at random.
SELECT entity_id, lower(city) AS stratum FROM entity_profile
