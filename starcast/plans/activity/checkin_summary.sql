SELECT business_id,
       cardinality(time_slots)::BIGINT AS slot_count,
       coalesce(list_sum(map_values(time_slots)), 0)::BIGINT AS checkin_total,
       checkin_total / greatest(slot_count, 1) AS checkin_avg
FROM current_checkins
