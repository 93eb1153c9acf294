WITH slots AS (
    SELECT business_id, unnest(map_keys(time_slots)) AS slot,
           unnest(map_values(time_slots)) AS visits
    FROM current_checkins
), valid AS (
    SELECT business_id, visits, slot[1:3] AS weekday, try_cast(slot[5:] AS INTEGER) AS clock
    FROM slots
    WHERE regexp_full_match(slot, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun)-[0-9]{1,2}') AND clock <= 23
), peak_days AS (
    SELECT business_id, weekday FROM valid GROUP BY business_id, weekday
    QUALIFY row_number() OVER (
        PARTITION BY business_id
        ORDER BY sum(visits) DESC, instr('MonTueWedThuFriSatSun', weekday)) = 1
), peak_hours AS (
    SELECT business_id, clock FROM valid GROUP BY business_id, clock
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY sum(visits) DESC, clock) = 1
), totals AS (
    SELECT business_id, sum(visits) AS total,
           sum(if(weekday IN ('Sat', 'Sun'), visits, 0)) AS weekend
    FROM valid GROUP BY business_id
)
SELECT business_id,
       coalesce(total, 0)::BIGINT AS valid_total,
       checkin_total - valid_total AS other_total,
       CASE WHEN total > 0 THEN weekend / total END AS weekend_share,
       CASE WHEN total > 0 THEN weekday END AS peak_day,
       CASE WHEN total > 0 THEN clock END AS peak_hour
FROM checkin_summary
LEFT JOIN totals USING (business_id)
LEFT JOIN peak_days USING (business_id)
LEFT JOIN peak_hours USING (business_id)
