WITH
-- include plans/readout/sql/steps/first_confirmations.sql
-- include plans/sql/panel.sql
totals AS (
    SELECT anchors.city, if(day < anchor_day, 'pre', 'post') AS period,
        count(*) AS opened_days,
        count(*) FILTER (online) AS online_days,
        count(*) FILTER (offered) AS offered_days,
        count(*) FILTER (accepted) AS accepted_days,
        count(*) FILTER (completed) AS ride_days,
        sum(rides) AS rides, sum(hours) AS hours, sum(earnings) AS earnings,
        sum(rides) / greatest(ride_days, 1) AS rides_per_day,
        sum(hours) / greatest(ride_days, 1) AS hours_per_day,
        sum(earnings) / greatest(ride_days, 1) AS earnings_per_day
    FROM anchors JOIN panel USING (entity_id)
    WHERE day - anchor_day BETWEEN -14 AND 13
    GROUP BY entity_id, anchors.city, period
)
SELECT city, period, count(*) AS entities, avg(COLUMNS(* EXCLUDE (city, period)))
FROM totals
GROUP BY city, period
