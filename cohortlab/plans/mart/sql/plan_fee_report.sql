SELECT entity_id, sum(spread_plan_fee) AS spread_plan_fee FROM earnings_daily GROUP BY entity_id
