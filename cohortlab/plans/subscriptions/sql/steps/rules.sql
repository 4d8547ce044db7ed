rules AS (
    SELECT rule_id, rule_name, list_price,
        try(validity_json ->> '$[0].type') AS plan_type,
        try((validity_json ->> '$[0].max_value')::DOUBLE) AS plan_limit
    FROM subscription_rules
),
